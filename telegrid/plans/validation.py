"""Checks on the raw sources before the feature build.

Rows the build cannot use are set aside in a quarantine table with a
reason; everything else passes unchanged.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..session import run_folder
from ..sources.telemetry import read_sources

log = logging.getLogger(__name__)
K = list(DEFAULT.keys)

# (source, time column, reason, column that must not be null), in the
# order reasons apply.
NULL_RULES = (
    ("evtf", "ut_ms", "null_description", "description"),
    ("dmop", "ut_ms", "null_subsystem", "subsystem"),
    ("ftl", "utb_ms", "null_type", "type"),
)


def set_aside(sources: dict[str, DataFrame]) -> DataFrame:
    """(source, craft_id, row_time, reason) for every unusable source row.

    Context rows whose (craft, time) occurs more than once are all set
    aside as duplicate_time; the count runs per (craft, time) group, so the
    shuffle is spread over all times.
    """
    parts = []
    for name, ts, reason, column in NULL_RULES:
        parts.append(sources[name].where(F.col(column).isNull()).select(
            F.lit(name).alias("source"), *K, F.col(ts).alias("row_time"), F.lit(reason).alias("reason")))
    lt = sources["ltdata"].withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*K, "ut_ms")))
    parts.append(lt.where(F.col("_n") > 1).select(
        F.lit("ltdata").alias("source"), *K, F.col("ut_ms").alias("row_time"), F.lit("duplicate_time").alias("reason")))
    return reduce(DataFrame.unionByName, parts)


def keep_usable(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The sources without the rows set_aside lists."""
    out = dict(sources)
    for name, _, _, column in NULL_RULES:
        out[name] = sources[name].where(F.col(column).isNotNull())
    lt = sources["ltdata"].withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*K, "ut_ms")))
    out["ltdata"] = lt.where(F.col("_n") == 1).drop("_n")
    return out


def validate_feature_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table, log counts per source and reason, and
    return the quarantined rows."""
    folder = run_folder(spark, "quarantine")
    set_aside(read_sources(spark, data_dir)).write.parquet(folder)
    quarantine = spark.read.parquet(folder)
    for r in quarantine.groupBy("source", "reason").count().collect():
        log.info("set aside %d %s rows: %s", r["count"], r["source"], r["reason"])
    return quarantine


VALIDATE_FEATURE_SOURCES_SQL = """
SELECT 'evtf' AS source, craft_id, ut_ms AS row_time, 'null_description' AS reason FROM evtf WHERE description IS NULL
UNION ALL
SELECT 'dmop', craft_id, ut_ms, 'null_subsystem' FROM dmop WHERE subsystem IS NULL
UNION ALL
SELECT 'ftl', craft_id, utb_ms, 'null_type' FROM ftl WHERE type IS NULL
UNION ALL
SELECT 'ltdata', craft_id, ut_ms, 'duplicate_time' FROM ltdata
QUALIFY count(*) OVER (PARTITION BY craft_id, ut_ms) > 1
"""
