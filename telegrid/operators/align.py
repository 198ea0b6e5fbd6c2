"""Alignment of per-bucket frames on (keys, bucket).

Frames that are unique per (keys, bucket) are stacked with a by-name
union and collapsed with one grouping, which gives the rows of a chain of
full outer joins with a single shuffle instead of one per join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fill import CHUNK


def align(frames: Sequence[DataFrame], keys: Sequence[str], bucket: str = "bucket_ms",
          partition_by: Sequence[str] | None = None) -> DataFrame:
    """Full outer alignment of frames unique on (keys, bucket).

    Each non-key column must come from exactly one frame.  The output
    column order follows the frames.  With `partition_by`, the union is
    hash-partitioned on those columns first (they must be among the
    grouping columns), so a following window on them needs no new shuffle.
    """
    key_cols = [*keys, bucket]
    extra_keys = [c for c in (partition_by or []) if c not in key_cols]
    value_cols: list[str] = []
    for f in frames:
        for c in f.columns:
            if c not in key_cols and c not in extra_keys:
                if c in value_cols:
                    raise ValueError(f"column {c} appears in more than one frame")
                value_cols.append(c)
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if partition_by:
        stacked = stacked.repartition(*partition_by)
    return stacked.groupBy(*key_cols, *extra_keys).agg(*[F.max(c).alias(c) for c in value_cols])


def attach(left: DataFrame, right: DataFrame, keys: Sequence[str], bucket: str = "bucket_ms") -> DataFrame:
    """Keep the left frame's rows and add the right frame's columns."""
    return left.join(right, [*keys, bucket], "left")
