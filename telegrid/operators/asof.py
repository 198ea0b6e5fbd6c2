"""As-of resampling: each bucket takes the latest sample at or before its start.

A sample at time u can serve every bucket starting at or after u, so it is
grouped on u rounded up to the grid.  Per rounded-up bucket only the
latest sample survives (a map-side reducible max_by), the survivors are
placed on the grid of the source's span and carried forward as one struct,
so all columns come from the same sample and nulls inside it stay null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BUCKET_MS, CHUNK_MS
from ..functions.time import ceil_ms, floor_ms
from ..session import materialize
from .fill import CHUNK, forward_fill
from .grid import time_grid


def asof_candidates(keys: Sequence[str], ts: str, columns: Sequence[str], tie_break: Sequence[Column] = ()) -> list[Column]:
    """Aggregates over samples grouped on their time rounded up to the grid:
    the latest sample (ties broken by `tie_break`, greatest wins, then by the
    remaining columns) and the earliest and latest sample times."""
    values = F.struct(*[F.col(c) for c in columns])
    order = F.struct(F.col(ts), *tie_break, *[F.col(c) for c in columns])
    return [F.max_by(values, order).alias("_row"), F.min(F.col(ts)).alias("_first"), F.max(F.col(ts)).alias("_last")]


def asof_finish(latest: DataFrame, keys: Sequence[str], columns: Sequence[str], every_ms: int = BUCKET_MS,
                chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Place the per-bucket candidates on the grid of the source's span (its
    first to last bucket, rounded down) and carry them forward as one row."""
    extent = latest.groupBy(*keys).agg(floor_ms(F.min("_first"), every_ms).alias("_lo"),
                                       floor_ms(F.max("_last"), every_ms).alias("_hi"))
    grid = time_grid(extent, keys, "_lo", "_hi", every_ms=every_ms, chunk_ms=chunk_ms)
    placed = grid.join(latest.select(*keys, "bucket_ms", "_row"), [*keys, "bucket_ms"], "left")
    filled = forward_fill(placed, ["_row"], keys, "bucket_ms", chunk_ms)
    return filled.select(*keys, "bucket_ms", *[F.col("_row")[c].alias(c) for c in columns])


def resample_asof(df: DataFrame, keys: Sequence[str], ts: str, columns: Sequence[str],
                  tie_break: Sequence[Column] = (), every_ms: int = BUCKET_MS,
                  chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Backward as-of join of the bucket grid to irregular samples.

    The grid spans the source's first to last bucket (rounded down).  The
    first bucket is null unless a sample lies on its start; samples after
    the last bucket start are never used.  When several samples share the
    chosen time, `tie_break` expressions (greatest wins) pick one; the
    remaining columns then break any exact tie.
    """
    latest = (df.withColumn("bucket_ms", ceil_ms(ts, every_ms))
                .groupBy(*keys, "bucket_ms")
                .agg(*asof_candidates(keys, ts, columns, tie_break)))
    return asof_finish(materialize(latest, "asof_candidates"), keys, columns, every_ms, chunk_ms)
