"""Runs of outlying buckets, and what stands out in them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import BUCKET_MS


def outlier_runs(rows: DataFrame, keys: Sequence[str], value: str, deviations: float = 3.0, every_ms: int = BUCKET_MS) -> DataFrame:
    """(keys, bucket_ms, deviation, episode_no) of buckets whose value is more
    than `deviations` population deviations from the mean of its keys.

    Outliers one bucket apart share an episode, numbered from 1 in time order.
    """
    stats = rows.groupBy(*keys).agg(F.avg(value).alias("_m"), F.stddev_pop(value).alias("_s"))
    far = rows.join(stats, list(keys)).where(F.abs(F.col(value) - F.col("_m")) > deviations * F.col("_s"))
    order = Window.partitionBy(*keys).orderBy("bucket_ms")
    new = F.coalesce(F.col("bucket_ms") - F.lag("bucket_ms").over(order) != every_ms, F.lit(True)).cast("long")
    marked = far.select(*keys, "bucket_ms", ((F.col(value) - F.col("_m")) / F.col("_s")).alias("deviation"), new.alias("_new"))
    return marked.withColumn("episode_no", F.sum("_new").over(order)).drop("_new")


def standing_out(members: DataFrame, background: DataFrame, keys: Sequence[str], group: str, columns: Sequence[str],
                 tie: float = 1e-9) -> DataFrame:
    """(keys, group, top): the column whose mean over the group's rows is the
    most population deviations above its mean over all `background` rows of
    the same keys.

    Columns constant in the background are left out; top is null if all are.
    Scores within `tie` of the best are equal, and the first name wins.
    """
    inside = members.groupBy(*keys, group).agg(*(F.avg(c).alias(c) for c in columns))
    normal = background.groupBy(*keys).agg(*(F.when(F.min(c) < F.max(c), F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s"))).alias(f"_{c}") for c in columns))
    scores = F.array(*(F.struct(((F.col(c) - F.col(f"_{c}.m")) / F.col(f"_{c}.s")).alias("z"), F.lit(c).alias("name")) for c in columns))
    scored = inside.join(normal, list(keys)).select(*keys, group, F.filter(scores, lambda s: s["z"].isNotNull()).alias("_z"))
    best = F.array_max("_z")["z"]
    return scored.withColumn("_best", best).select(
        *keys, group, F.array_min(F.transform(F.filter("_z", lambda s: s["z"] >= F.col("_best") - tie), lambda s: s["name"])).alias("top"))
