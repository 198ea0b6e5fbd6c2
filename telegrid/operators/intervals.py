"""Unions of overlapping intervals, and the readings that fall into them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import CHUNK_MS


def merge_intervals(intervals: DataFrame, keys: Sequence[str], begin: str = "begin_ms", end: str = "end_ms") -> DataFrame:
    """Per keys, the separate intervals that cover what the given half-open
    ones cover.  Intervals without an end, or ending at or before their
    begin, cover nothing."""
    rows = intervals.where(F.col(begin) < F.col(end)).groupBy(*keys, begin).agg(F.max(end).alias(end))
    order = Window.partitionBy(*keys).orderBy(begin)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn("_new", F.coalesce(F.col(begin) > reached, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_run", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_run").agg(F.min(begin).alias(begin), F.max(end).alias(end)).drop("_run")


def within_intervals(readings: DataFrame, intervals: DataFrame, keys: Sequence[str], ts: str,
                     begin: str = "begin_ms", end: str = "end_ms", bin_ms: int = CHUNK_MS) -> DataFrame:
    """Readings joined to every interval of their keys with begin <= ts < end.

    Both sides are cut into bins of time, so the join is on equal keys and
    bins and compares a reading only with the intervals of its own bin.
    Intervals are first clipped to the span of all readings.
    """
    lo, hi = readings.agg(F.min(ts), F.max(ts)).first()
    if lo is None:
        lo, hi = 0, 0
    bins = F.sequence(F.floor(F.greatest(F.col(begin), F.lit(lo)) / bin_ms), F.floor(F.least(F.col(end) - 1, F.lit(hi)) / bin_ms))
    placed = intervals.where((F.col(begin) <= hi) & (F.col(end) > lo)).withColumn("_bin", F.explode(bins))
    rows = readings.withColumn("_bin", F.floor(F.col(ts) / bin_ms))
    return rows.join(placed, [*keys, "_bin"]).where((F.col(ts) >= F.col(begin)) & (F.col(ts) < F.col(end))).drop("_bin")
