"""How far two groups of rows differ in the distribution of each column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize


def distribution_distance(rows: DataFrame, is_second: Column, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """(keys, feature, first_mean, second_mean, ks) per key with rows in both
    groups: both means and the largest difference of the shares of values at
    or below any number (the Kolmogorov-Smirnov distance).

    Equal values are counted first.  The counts are then ordered over all
    tasks together: each sums its own stretch and starts from the totals of
    the stretches before, so no column is sorted in one task.
    """
    keys = [*keys, "feature"]
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
    long = rows.select(*keys[:-1], is_second.alias("_second"), F.inline(F.array(*values)))
    counts = long.groupBy(*keys, "value").agg(F.count_if(~F.col("_second")).alias("a"), F.count_if("_second").alias("b"))
    # Ranges are found by sampling, which would otherwise count twice.
    counts = materialize(counts, "distinct_values")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = counts.repartitionByRange(tasks, *keys, "value").withColumn("_part", F.spark_partition_id())
    placed = materialize(placed, "value_counts")

    parts = placed.groupBy(*keys, "_part").agg(*(F.sum(c).alias(f"{c}_here") for c in "ab"), *(F.sum(F.col(c) * F.col("value")).alias(f"{c}_sum") for c in "ab"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, "_part", *(F.coalesce(F.sum(f"{c}_here").over(before), F.lit(0)).alias(f"{c}_before") for c in "ab"),
                         *(F.sum(f"{c}_here").over(whole).alias(f"{c}_all") for c in "ab"),
                         *((F.sum(f"{c}_sum").over(whole) / F.sum(f"{c}_here").over(whole)).alias(f"{c}_mean") for c in "ab"))
    parts = materialize(parts.where("a_all > 0 and b_all > 0"), "value_offsets")

    upto = Window.partitionBy(*keys, "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda c: (F.sum(c).over(upto) + F.col(f"{c}_before")) / F.col(f"{c}_all")
    apart = placed.join(parts, [*keys, "_part"]).select(*keys, "a_mean", "b_mean", F.abs(share("a") - share("b")).alias("apart"))
    return apart.groupBy(*keys).agg(F.first("a_mean").alias("first_mean"), F.first("b_mean").alias("second_mean"), F.max("apart").alias("ks"))
