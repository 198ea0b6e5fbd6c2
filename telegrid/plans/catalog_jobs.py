"""Publishing sources and features where other jobs and SQL users find them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, SOURCES
from ..session import materialize
from ..sources.catalog import describe_tables, publish_tables
from ..sources.telemetry import read_sources, split_period, training_cut
from .features import build_features

PERIODS = ("train", "test")


def publish_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish <source>_train, <source>_test, preprocessed_train and
    preprocessed_test; returns their data dictionary.

    The features are built from the published source tables, so both always
    tell the same.  They are ranged by craft and time, by which most readers
    choose rows.
    """
    sources = read_sources(spark, data_dir)
    cut = training_cut(sources["power"])
    halves = {p: split_period(sources, cut, p) for p in PERIODS}
    published = {f"{s}_{p}": halves[p][s] for s in SOURCES for p in PERIODS}
    publish_tables(spark, published)

    features = {}
    for p in PERIODS:
        rows = build_features({s: spark.table(f"{s}_{p}") for s in SOURCES}, DEFAULT, with_target=p == "train")
        order = [*DEFAULT.keys, "bucket_start"]
        # Written first: ranging samples its input, which would build it twice.
        features[f"preprocessed_{p}"] = materialize(rows, f"features_{p}").repartitionByRange(*order).sortWithinPartitions(*order)
    publish_tables(spark, features)
    return describe_tables(spark, [*published, *features])
