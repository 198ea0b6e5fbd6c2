import datetime as dt

import pytest
from pyspark.sql import functions as F

from telegrid.config import DEFAULT
from telegrid.operators.reports import daily_rollup
from telegrid.plans import dashboard_jobs as jobs
from telegrid.plans import dashboard_sql as sql

from .compare import assert_same_rows, duck

CASES = [
    ("dashboard_time_extent", sql.DASHBOARD_TIME_EXTENT_SQL, ["craft_id"]),
    ("dashboard_energy_series", sql.DASHBOARD_ENERGY_SERIES_SQL, ["craft_id", "bucket_start"]),
    ("dashboard_top_commands", sql.DASHBOARD_TOP_COMMANDS_SQL, ["craft_id", "rank"]),
    ("dashboard_top_commands_approx", sql.DASHBOARD_TOP_COMMANDS_APPROX_SQL, ["craft_id", "rank"]),
    ("dashboard_top_command_series", sql.DASHBOARD_TOP_COMMAND_SERIES_SQL, ["craft_id", "name", "bucket_start"]),
    ("dashboard_model_change_points", sql.DASHBOARD_MODEL_CHANGE_POINTS_SQL, ["craft_id", "segment_no"]),
]


@pytest.mark.parametrize("name,reference,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, reference, key):
    sf001 = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, sf001)
    expected = duck(sf001, reference)
    assert_same_rows(got, expected, key=key)


def test_dates_within_a_stored_table(spark):
    """The end day adds only its 00:00 bucket, from the table and its rollup."""
    commands = DEFAULT.command_slice()
    hours = spark.range(96).select(F.lit(7).alias("craft_id"), F.expr("timestamp_ntz'2031-03-01' + make_dt_interval(0, id)").alias("bucket_start"))
    table = hours.select("*", F.lit(2.0).alias("energy_received_sa"), *[F.lit(i).alias(c) for i, c in enumerate(commands)])
    dates = {"start_date": dt.date(2031, 3, 2), "end_date": dt.date(2031, 3, 3), "features": table}
    assert jobs.dashboard_energy_series(spark, "", **dates).count() == 25
    exact = [tuple(r) for r in jobs.dashboard_top_commands(spark, "", **dates).collect()]
    assert exact[0] == (7, 1, commands[-1], 25 * (len(commands) - 1)) and len(exact) == 10
    rollup = daily_rollup(table, ["craft_id"], commands)
    assert [tuple(r) for r in jobs.dashboard_top_commands_approx(spark, "", rollup=rollup, **dates).collect()] == exact
