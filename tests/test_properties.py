"""Results do not depend on chunk width or partition count, and the
feature plan stays in the JVM without single-partition windows."""

import contextlib
import io
from dataclasses import replace

from telegrid.config import BUCKET_MS, DEFAULT
from telegrid.plans import feature_jobs, features as fx
from telegrid.sources.telemetry import read_sources, read_table

from .compare import assert_same_rows


def test_fills_do_not_depend_on_chunk_width(spark, sf001):
    hourly = replace(DEFAULT, chunk_ms=4 * BUCKET_MS)
    power = read_table(spark, sf001, "power")
    ltdata = read_table(spark, sf001, "ltdata")
    for build in (fx.power_target, fx.context_asof):
        src = power if build is fx.power_target else ltdata
        a = fx.to_output(build(src, DEFAULT))
        b = fx.to_output(build(src, hourly)).toPandas()
        assert_same_rows(a, b, key=["craft_id", "bucket_start"])


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    base = feature_jobs.power_target_15min(spark, sf001).toPandas()
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert_same_rows(feature_jobs.power_target_15min(spark, sf001), base, key=["craft_id", "bucket_start"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_feature_plan_has_no_python_and_no_single_partition(spark, sf0001):
    df = fx.build_features(read_sources(spark, sf0001))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "Window" in plan
    for bad in ("SinglePartition", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad
