"""Streaming jobs over a data folder: each source table is read as a
stream in arrival order, kept as per-bucket state, and the current
15-minute result is returned once everything present has arrived."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT
from ..session import run_folder
from ..sources.telemetry import read_table, stream_path, training_cut
from ..streaming.buckets import current_frame, run_to_end, start_bucket_stream
from .features import assemble_features, to_output


def stream_source(spark: SparkSession, data_dir: str, name: str, folder: str | None = None,
                  before_ms: int | None = None) -> str:
    """Run one source's stream over everything present; returns its folder."""
    folder = folder or run_folder(spark, f"stream_{name}")
    run_to_end(start_bucket_stream(spark, name, stream_path(data_dir, name), folder, before_ms=before_ms))
    return folder


def _current(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return to_output(current_frame(spark, name, stream_source(spark, data_dir, name)))


def stream_angle_means_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean solar angles per bucket, kept current from the angle stream."""
    return _current(spark, data_dir, "saaf")


def stream_command_counts_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Command-group counts per bucket, kept current from the command stream."""
    return _current(spark, data_dir, "dmop")


def stream_event_keyword_counts_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event keyword counts per bucket, kept current from the event stream."""
    return _current(spark, data_dir, "evtf")


def stream_pointing_start_counts_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pointing-start counts per bucket, kept current from the pointing stream."""
    return _current(spark, data_dir, "ftl")


def stream_context_asof_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of context per bucket, kept current from the context stream."""
    return _current(spark, data_dir, "ltdata")


def stream_power_target_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interpolated target per bucket, re-interpolated from the current
    bucket means of the power stream."""
    return _current(spark, data_dir, "power")


def stream_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training feature table rebuilt from the six source streams'
    current buckets: buckets whose inputs changed get new values and the
    fill is redone from them."""
    cut = training_cut(read_table(spark, data_dir, "power", ["ut_ms"]))
    names = ("saaf", "dmop", "evtf", "ftl", "ltdata", "power")
    folders = {n: run_folder(spark, f"stream_{n}") for n in names}
    # The six streams are independent: run them side by side.
    running = [start_bucket_stream(spark, n, stream_path(data_dir, n), folders[n], before_ms=cut) for n in names]
    for q in running:
        run_to_end(q)
    frames = {n: current_frame(spark, n, folders[n]) for n in names}
    return assemble_features(frames, DEFAULT, with_target=True)
