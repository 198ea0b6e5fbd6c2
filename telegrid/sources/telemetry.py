"""Reading the six raw telemetry sources from a folder of Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CHUNK_MS, SOURCES

# The time column each source is bucketed on.
TIME_COLUMN = {"saaf": "ut_ms", "dmop": "ut_ms", "ftl": "utb_ms", "evtf": "ut_ms", "ltdata": "ut_ms", "power": "ut_ms"}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder: <data_dir>/<name>.parquet."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """A path a file stream can watch for a table: the table folder, or a
    one-name glob when the table is a single file (streams need a folder or
    a pattern)."""
    path = table_path(data_dir, name)
    return path if os.path.isdir(path) else path[:-1] + "[" + path[-1] + "]"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one table; with `columns`, only those are read from storage."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def read_sources(spark: SparkSession, data_dir: str, names: Sequence[str] = SOURCES) -> dict[str, DataFrame]:
    """All raw sources as lazy DataFrames, keyed by table name."""
    return {n: read_table(spark, data_dir, n) for n in names}


def split_period(sources: dict[str, DataFrame], cut_ms: int, part: str) -> dict[str, DataFrame]:
    """Rows of each source before (`train`) or at and after (`test`) a cut.

    The filter is on the source's own time column, so it reaches the
    Parquet scan as a pushed predicate and prunes row groups.
    """
    if part not in ("train", "test"):
        raise ValueError("part must be 'train' or 'test'")
    out = {}
    for name, df in sources.items():
        t = F.col(TIME_COLUMN[name])
        out[name] = df.where(t < F.lit(cut_ms)) if part == "train" else df.where(t >= F.lit(cut_ms))
    return out


def training_cut(power: DataFrame, fraction: float = 0.75) -> int:
    """The default training/test cut in epoch milliseconds.

    Of the UTC days from the target's first reading to its last, both
    counted, `fraction` rounded down are for training; all series share the
    cut.  Computes one two-value aggregate.
    """
    lo, hi = power.agg(F.min("ut_ms"), F.max("ut_ms")).first()
    if lo is None:
        raise ValueError("the target table is empty")
    first = lo // CHUNK_MS
    days = hi // CHUNK_MS - first + 1
    return (first + int(fraction * days)) * CHUNK_MS
