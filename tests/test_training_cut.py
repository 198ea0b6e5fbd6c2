import datetime as dt

import pytest

from telegrid.plans import feature_jobs, feature_sql
from telegrid.sources.telemetry import training_cut

from .compare import assert_same_rows, duck

HOUR = 3_600_000


@pytest.mark.parametrize("days, training", [(1, 0), (3, 2), (14, 10), (60, 45), (2748, 2061)])
def test_three_quarters_of_the_days_are_for_training(spark, days, training):
    start = 1_704_067_200_000  # 2024-01-01 00:00 UTC
    power = spark.createDataFrame([(start + 23 * HOUR,), (start + ((days - 1) * 24 + 23) * HOUR,)], "ut_ms long")
    assert training_cut(power) == start + training * 24 * HOUR


def test_rows_of_both_periods(spark, odd_dir):
    got = feature_jobs.count_periods(spark, odd_dir)
    assert got.count() == 12 and got.first()["cut_time"].time() == dt.time(0)
    assert_same_rows(got, duck(odd_dir, feature_sql.TRAINING_CUT_SQL))
