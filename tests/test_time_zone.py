"""Results do not depend on the session time zone."""

from telegrid.plans import dashboard_jobs, dashboard_sql, feature_jobs, feature_sql

from .compare import assert_same_rows, duck


def test_queries_ignore_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        got = feature_jobs.angle_means_15min(spark, sf001)
        assert_same_rows(got, duck(sf001, feature_sql.ANGLE_MEANS_15MIN_SQL), key=["craft_id", "bucket_start"])
        got = dashboard_jobs.dashboard_energy_series(spark, sf001)
        assert_same_rows(got, duck(sf001, dashboard_sql.DASHBOARD_ENERGY_SERIES_SQL), key=["craft_id", "bucket_start"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
