"""Reporting operators behind the dashboard's charts.

All of them reduce per key first (totals, extents, rollups) and rank only
the small reduced tables, so a large feature table is scanned once with
pruned columns and a pushed time filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import normalize_year


def _midnight(d) -> F.Column:
    """A date or datetime bound as a zone-less timestamp literal; a date
    means its midnight.  Built from text, so the session time zone plays no
    part."""
    if isinstance(d, dt.datetime):
        text = d.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(d, dt.date):
        text = d.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(d)
    return F.lit(text).cast("timestamp_ntz")


def between_times(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows with start <= ts <= end; a date bound means its midnight, so the
    end day contributes only its 00:00 row."""
    return df.where((F.col(ts) >= _midnight(start)) & (F.col(ts) <= _midnight(end)))


def time_extent(df: DataFrame, keys: Sequence[str], ts: str = "bucket_start") -> DataFrame:
    """First and last time per key, and their calendar dates."""
    return df.groupBy(*keys).agg(F.min(ts).alias("first_bucket"), F.max(ts).alias("last_bucket")).select(
        *keys, "first_bucket", "last_bucket",
        F.to_date("first_bucket").alias("start_date"), F.to_date("last_bucket").alias("end_date"))


def energy_series(features: DataFrame, keys: Sequence[str], angle: str, start, end,
                  ts: str = "bucket_start") -> DataFrame:
    """One received-energy feature over a date range."""
    if angle not in ("sa", "sx", "sy", "sz"):
        raise ValueError("angle must be one of sa, sx, sy, sz")
    return between_times(features, ts, start, end).select(
        *keys, ts, F.col(f"energy_received_{angle}").alias("energy_received"))


def column_range(df: DataFrame, start: int, stop: int, skip: Sequence[str] = ()) -> list[str]:
    """Column names by position (after dropping `skip`), [start, stop)."""
    return [c for c in df.columns if c not in skip][start:stop]


def column_totals(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(keys, name, total): the sum of each column per key."""
    sums = df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])
    return sums.unpivot(list(keys), list(columns), "name", "total")


def top_columns(totals: DataFrame, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The k names with the largest totals per key, ranked 1..k; ties by
    name in ascending binary order."""
    w = Window.partitionBy(*keys).orderBy(F.col("total").desc(), F.col("name").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*keys, "rank", "name", "total")


def top_series(df: DataFrame, keys: Sequence[str], columns: Sequence[str], top: DataFrame,
               ts: str = "bucket_start") -> DataFrame:
    """The time series of each key's top columns: (keys, name, ts, value).

    `top` holds at most k rows per key, so it is small; Spark broadcasts it
    when its size is under the broadcast threshold and joins by shuffle
    otherwise.
    """
    long = df.unpivot([*keys, ts], list(columns), "name", "value")
    return long.join(top.select(*keys, "name"), [*keys, "name"], "left_semi").select(*keys, "name", ts, "value")


def daily_rollup(df: DataFrame, keys: Sequence[str], columns: Sequence[str], ts: str = "bucket_start") -> DataFrame:
    """Per key and day, the sum of each column: a table 96 times smaller
    than a 15-minute feature table, kept beside it for range totals."""
    return df.groupBy(*keys, F.to_date(ts).alias("day")).agg(*[F.sum(c).alias(c) for c in columns])


def rollup_totals(rollup: DataFrame, df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  start, end, ts: str = "bucket_start") -> DataFrame:
    """Range totals from whole days of the rollup plus the end day's 00:00
    row of the fine table: (keys, name, total) as doubles."""
    start_d = F.to_date(_midnight(start))
    end_d = F.to_date(_midnight(end))
    days = rollup.where((F.col("day") >= start_d) & (F.col("day") < end_d)).select(*keys, *columns)
    edge = df.where(F.col(ts) == _midnight(end)).where(_midnight(end) >= _midnight(start)).select(*keys, *columns)
    both = days.unionByName(edge)
    sums = both.groupBy(*keys).agg(*[F.sum(c).cast("double").alias(c) for c in columns])
    return sums.unpivot(list(keys), list(columns), "name", "total")


def change_points(segments: DataFrame, keys: Sequence[str], year: int = 2000) -> DataFrame:
    """Each segment's start placed on a common year (model changes overlay)."""
    return segments.select(*keys, "segment_no", "model_name", normalize_year("start_ts", year).alias("change_point"))


def prediction_overlay(predictions: DataFrame, start, end, year: int = 2000) -> DataFrame:
    """Predictions in a date range, each also placed on a common year."""
    kept = between_times(predictions, "timestamp", start, end)
    return kept.select("craft_id", "timestamp", "predicted_value", normalize_year("timestamp", year).alias("overlay_time"))
