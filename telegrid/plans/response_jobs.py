"""Jobs that relate power to what happens at the time: eclipses and
occultations, and commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import BUCKET_MS, DEFAULT, WINDOW_SIZE_MS
from ..functions.encode import nan_to_null
from ..functions.time import from_epoch_ms
from ..operators.intervals import within_intervals
from ..session import materialize
from ..sources.telemetry import read_table
from . import features as fx
from .fleet_jobs import measured_power

K = list(DEFAULT.keys)
#: What the event log reports both the start and the end of.
PASSAGES = [k.removesuffix("_START") for k in DEFAULT.event_keywords
            if k.endswith("_START") and k.removesuffix("_START") + "_END" in DEFAULT.event_keywords]


def find_passages(events: DataFrame) -> DataFrame:
    """(keys, kind, start_ms, end_ms): from each start of a kind to the next
    later end, unless another start comes between them."""
    text = F.col("description")
    marks = F.array(*(F.struct(F.lit(k).alias("kind"), text.contains(f"{k}_START").alias("starts"), text.contains(f"{k}_END").alias("ends")) for k in PASSAGES))
    found = events.select(*K, "ut_ms", F.inline(marks)).where("starts or ends")
    times = found.groupBy(*K, "kind", "ut_ms").agg(F.max("starts").alias("starts"), F.max("ends").alias("ends"))
    later = Window.partitionBy(*K, "kind").orderBy(F.desc("ut_ms")).rowsBetween(Window.unboundedPreceding, -1)
    following = lambda side: F.min(F.when(F.col(side), F.col("ut_ms"))).over(later)
    spans = times.select(*K, "kind", "starts", F.col("ut_ms").alias("start_ms"), following("ends").alias("end_ms"), following("starts").alias("_next"))
    return spans.where("starts and end_ms is not null and (_next is null or _next >= end_ms)").select(*K, "kind", "start_ms", "end_ms")


def passage_power(events: DataFrame, power: DataFrame) -> DataFrame:
    """Every passage with the mean power in it and in the equally long
    stretch before it; null where there are no readings."""
    passages = materialize(find_passages(events), "passages")
    readings = power.select(*K, "ut_ms", nan_to_null(DEFAULT.target).alias("value")).where(F.col("value").isNotNull())
    length = F.col("end_ms") - F.col("start_ms")
    spans = passages.select(*K, "kind", "start_ms", F.inline(F.array(
        F.struct(F.lit(False).alias("before"), F.col("start_ms").alias("from_ms"), F.col("end_ms").alias("to_ms")),
        F.struct(F.lit(True).alias("before"), (F.col("start_ms") - length).alias("from_ms"), F.col("start_ms").alias("to_ms")))))
    inside = within_intervals(readings, spans, K, "ut_ms", "from_ms", "to_ms")
    means = inside.groupBy(*K, "kind", "start_ms").agg(
        F.count_if(~F.col("before")).alias("n_readings"), F.avg(F.when(~F.col("before"), F.col("value"))).alias("mean_power"),
        F.avg(F.when(F.col("before"), F.col("value"))).alias("power_before"))
    return passages.join(means, [*K, "kind", "start_ms"], "left").select(
        *K, "kind", from_epoch_ms("start_ms").alias("start_time"), from_epoch_ms("end_ms").alias("end_time"),
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"), "mean_power", "power_before")


def eclipse_passage_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power in every eclipse and occultation, and just before it."""
    return passage_power(read_table(spark, data_dir, "evtf", [*K, "ut_ms", "description"]),
                         read_table(spark, data_dir, "power", [*K, "ut_ms", DEFAULT.target]))


def command_response(commands: DataFrame, power: DataFrame) -> DataFrame:
    """(keys, command_group, offset_min, n_onsets, mean_change): how power has
    changed, at each time after a command group sets in, from the bucket
    before its onset.

    commands: dmop rows.  A group sets in where the bucket before has none of
    it.  Onsets are kept per bucket, so that a bucket meets each later power
    value once for all groups that set in.
    """
    counts = fx.command_counts(commands)
    groups = F.filter(F.array(*(F.when(F.col(g) > 0, F.lit(g)) for g in DEFAULT.command_groups)), lambda g: g.isNotNull())
    held = counts.select(*K, "bucket_ms", groups.alias("groups"))
    order = Window.partitionBy(*K).orderBy("bucket_ms")
    before = F.when(F.lag("bucket_ms").over(order) == F.col("bucket_ms") - BUCKET_MS, F.lag("groups").over(order))
    onsets = held.select(*K, "bucket_ms", F.array_except("groups", F.coalesce(before, F.array().cast("array<string>"))).alias("groups")).where(F.size("groups") > 0)

    actual = materialize(measured_power(power), "bucket_power")
    base = actual.select(*K, (F.col("bucket_ms") + BUCKET_MS).alias("bucket_ms"), F.col("actual").alias("base"))
    steps = F.explode(F.sequence(F.lit(0), F.lit(WINDOW_SIZE_MS // BUCKET_MS)))
    asked = onsets.join(base, [*K, "bucket_ms"]).withColumn("step", steps).withColumn("bucket_ms", F.col("bucket_ms") + F.col("step") * BUCKET_MS)
    changes = asked.join(actual, [*K, "bucket_ms"]).select(*K, "step", (F.col("actual") - F.col("base")).alias("change"), F.explode("groups").alias("command_group"))
    return changes.groupBy(*K, "command_group", (F.col("step") * (BUCKET_MS // 60_000)).alias("offset_min")).agg(
        F.count("*").alias("n_onsets"), F.avg("change").alias("mean_change"))


def command_power_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of power in the seven hours after each command group sets in."""
    return command_response(read_table(spark, data_dir, "dmop", [*K, "ut_ms", "subsystem"]),
                            read_table(spark, data_dir, "power", [*K, "ut_ms", DEFAULT.target]))
