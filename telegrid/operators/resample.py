"""Downsampling of irregular samples onto the bucket grid.

Each reduction groups on (keys, bucket) first, which Spark runs as a
partial (map-side) aggregation followed by one shuffle of the partial
rows.  A key holding a large share of the rows is therefore spread over
its many buckets and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BUCKET_MS, CHUNK_MS
from ..functions.encode import nan_to_null
from ..session import materialize
from .grid import bucketize, dense_grid


def _bucketed(df: DataFrame, ts: str, every_ms: int) -> DataFrame:
    return bucketize(df, ts, every_ms)


def resample_agg(df: DataFrame, keys: Sequence[str], ts: str, aggs: Sequence[Column],
                 every_ms: int = BUCKET_MS) -> DataFrame:
    """Per (keys, bucket) aggregates over occupied buckets only."""
    return _bucketed(df, ts, every_ms).groupBy(*keys, "bucket_ms").agg(*aggs)


def densify(agg: DataFrame, keys: Sequence[str], fill: dict | None = None,
            every_ms: int = BUCKET_MS, chunk_ms: int = CHUNK_MS, write_first: bool = True) -> DataFrame:
    """Left-join per-bucket aggregates onto the full grid of their span.

    Empty buckets are null, or take `fill[column]` when given.  The
    aggregates are checkpointed first: the grid's extent and the join then
    read that small table instead of scanning the raw source twice.
    """
    if write_first:
        agg = materialize(agg, "bucket_aggregates")
    grid = dense_grid(agg, keys, "bucket_ms", every_ms, chunk_ms)
    out = grid.join(agg, [*keys, "bucket_ms"], "left")
    if fill:
        out = out.select(
            *keys, "bucket_ms",
            *[F.coalesce(F.col(c), F.lit(fill[c])).alias(c) if c in fill else F.col(c)
              for c in agg.columns if c not in (*keys, "bucket_ms")],
        )
    return out


def resample_mean(df: DataFrame, keys: Sequence[str], ts: str, columns: Sequence[str],
                  every_ms: int = BUCKET_MS, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Mean per bucket over every bucket of the span; empty buckets are null.

    NaN counts as missing.  Rows whose values are all null still extend
    the span.
    """
    agg = resample_agg(df, keys, ts, [F.avg(nan_to_null(c)).alias(c) for c in columns], every_ms)
    return densify(agg, keys, None, every_ms, chunk_ms)


def resample_sum(df: DataFrame, keys: Sequence[str], ts: str, columns: Sequence[Column],
                 every_ms: int = BUCKET_MS, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Aggregates (sums or counts) per bucket over the span; empty buckets are 0.

    `columns` are aliased aggregate expressions, such as count_if(...).
    """
    agg = resample_agg(df, keys, ts, columns, every_ms)
    names = [c for c in agg.columns if c not in (*keys, "bucket_ms")]
    return densify(agg, keys, {n: 0 for n in names}, every_ms, chunk_ms)


def resample_counts(df: DataFrame, keys: Sequence[str], ts: str, column: Column,
                    vocabulary: Sequence[str], names: Sequence[str] | None = None,
                    every_ms: int = BUCKET_MS) -> DataFrame:
    """Wide counts per bucket and category, for occupied buckets only.

    A bucket is occupied when it holds a row with a non-null `column`; a
    bucket whose rows all fall outside the vocabulary is a row of zeros.
    """
    names = list(names) if names is not None else list(vocabulary)
    src = df.where(column.isNotNull()).withColumn("_cat", column)
    aggs = [F.count_if(F.col("_cat") == F.lit(v)).alias(n) for v, n in zip(vocabulary, names)]
    return resample_agg(src, keys, ts, aggs, every_ms)
