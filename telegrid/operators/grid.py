"""Regular time grids.

A grid lists every bucket from a series' first to its last bucket.  The
span is exploded in two steps, first into day-wide chunks and then into
buckets, so no row ever holds an array as long as a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BUCKET_MS, CHUNK_MS
from ..functions.time import floor_ms


def bucketize(df: DataFrame, ts: str, every_ms: int = BUCKET_MS, out: str = "bucket_ms") -> DataFrame:
    """Add the bucket start (epoch ms) of an epoch-millisecond column."""
    return df.withColumn(out, floor_ms(ts, every_ms))


def time_extent(df: DataFrame, keys: Sequence[str], ts: str, lo: str = "lo_ms", hi: str = "hi_ms") -> DataFrame:
    """Earliest and latest value of `ts` per key."""
    return df.groupBy(*keys).agg(F.min(ts).alias(lo), F.max(ts).alias(hi))


def time_grid(
    extent: DataFrame,
    keys: Sequence[str],
    lo: str = "lo_ms",
    hi: str = "hi_ms",
    every_ms: int = BUCKET_MS,
    chunk_ms: int = CHUNK_MS,
    out: str = "bucket_ms",
) -> DataFrame:
    """Every bucket start from `lo` to `hi` (both bucket-aligned) per key.

    Returns (keys..., out).  Widths must nest: chunk_ms is a multiple of
    every_ms.
    """
    if chunk_ms % every_ms:
        raise ValueError("chunk width must be a whole number of buckets")
    chunks = extent.where(F.col(lo) <= F.col(hi)).select(
        *keys,
        F.col(lo).alias("_lo"),
        F.col(hi).alias("_hi"),
        F.explode(F.sequence(floor_ms(lo, chunk_ms), F.col(hi), F.lit(chunk_ms))).alias("_chunk"),
    )
    return chunks.select(
        *keys,
        F.explode(
            F.sequence(
                F.greatest(F.col("_chunk"), F.col("_lo")),
                F.least(F.col("_chunk") + F.lit(chunk_ms - every_ms), F.col("_hi")),
                F.lit(every_ms),
            )
        ).alias(out),
    )


def dense_grid(df: DataFrame, keys: Sequence[str], bucket: str = "bucket_ms",
               every_ms: int = BUCKET_MS, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """The grid spanning the buckets present in `df`, per key."""
    return time_grid(time_extent(df, keys, bucket), keys, every_ms=every_ms, chunk_ms=chunk_ms, out=bucket)
