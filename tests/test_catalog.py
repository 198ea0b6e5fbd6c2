"""Published catalog tables: whole replacement, failed loads and the dictionary."""

import pytest
from pyspark.sql import functions as F

from telegrid.plans import catalog_jobs, feature_jobs
from telegrid.sources.catalog import describe_tables, publish_tables

from .compare import assert_same_rows


def test_a_load_replaces_and_a_failed_one_changes_nothing(spark):
    first = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (2, None)], "a long, b double")
    publish_tables(spark, {"load_x": first, "load_y": first})
    assert [tuple(r) for r in describe_tables(spark, ["load_x"]).orderBy("position").collect()] == [
        ("load_x", "a", 1, "bigint", 3, 0), ("load_x", "b", 2, "double", 3, 1)]
    broken = first.withColumn("b", F.raise_error(F.lit("no data")).cast("double"))
    with pytest.raises(Exception, match="no data"):
        publish_tables(spark, {"load_x": first.limit(1), "load_y": broken})
    assert spark.table("load_x").count() == spark.table("load_y").count() == 3
    publish_tables(spark, {"load_x": first.limit(1)})
    assert spark.table("load_x").count() == 1
    publish_tables(spark, {"load_x": first.select(F.lit("new").alias("c"))})
    assert spark.table("load_x").columns == ["c"] and spark.table("load_x").count() == 3


def test_tables_of_others_are_refused(spark):
    rows = spark.range(3)
    rows.write.mode("overwrite").saveAsTable("kept_by_others")
    with pytest.raises(ValueError, match="kept_by_others"):
        publish_tables(spark, {"kept_by_others": rows.limit(1)})
    assert spark.table("kept_by_others").count() == 3


def test_published_tables_hold_sources_and_features(spark, odd_dir):
    for _ in range(2):
        found = catalog_jobs.publish_catalog_tables(spark, odd_dir).collect()
    rows = {r.table_name: r.n_rows for r in found}
    periods = {"training": "train", "test": "test"}
    counts = {f"{r['source']}_{periods[r['period']]}": r.n_rows for r in feature_jobs.count_periods(spark, odd_dir).collect()}
    assert len(rows) == 14 and counts.items() <= rows.items()
    assert all(r.n_nulls == 0 for r in found if r.table_name.startswith("preprocessed"))
    assert "NPWD2372" not in spark.table("preprocessed_test").columns
    assert_same_rows(spark.table("preprocessed_train"), feature_jobs.build_training_features(spark, odd_dir).toPandas())
