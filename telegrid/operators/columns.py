"""Column-level helpers of the feature tables: selecting, conforming and
ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_target(df: DataFrame, target: str, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame] | None:
    """(features, target) frames, both keeping the `keep` columns; None when
    the target column is absent (such a table has nothing to train on)."""
    if target not in df.columns:
        return None
    feats = df.select(*keep, *[c for c in df.columns if c not in (*keep, target)])
    return feats, df.select(*keep, target)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of numeric columns; booleans are not numeric."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def conform_columns(df: DataFrame, vocabulary: Sequence[str], keep: Sequence[str] = (), fill=0) -> DataFrame:
    """Exactly the vocabulary's columns in its order (after `keep`): absent
    ones are added as `fill`, unlisted ones dropped."""
    return df.select(*keep, *[F.col(c) if c in df.columns else F.lit(fill).alias(c) for c in vocabulary])


def sort_by_time(df: DataFrame, ts: str = "bucket_start", keys: Sequence[str] = ("craft_id",)) -> DataFrame:
    """Rows in ascending (keys, time) order (a range-partitioned sort)."""
    return df.orderBy(*keys, ts)


def preview(df: DataFrame, n: int = 5, ts: str = "bucket_start") -> DataFrame:
    """The earliest n rows by time: a top-n, not a full sort."""
    return df.orderBy(ts).limit(n)
