import pytest

from telegrid.plans import feature_jobs as jobs
from telegrid.plans import feature_sql as sql

from .compare import assert_same_rows, duck

CASES = [
    ("angle_means_15min", sql.ANGLE_MEANS_15MIN_SQL),
    ("angle_cosines_15min", sql.ANGLE_COSINES_15MIN_SQL),
    ("command_group_counts_15min", sql.COMMAND_GROUP_COUNTS_15MIN_SQL),
    ("command_pair_flags_15min", sql.COMMAND_PAIR_FLAGS_15MIN_SQL),
    ("pointing_start_counts_15min", sql.POINTING_START_COUNTS_15MIN_SQL),
    ("event_keyword_counts_15min", sql.EVENT_KEYWORD_COUNTS_15MIN_SQL),
    ("context_asof_15min", sql.CONTEXT_ASOF_15MIN_SQL),
    ("received_energy_15min", sql.RECEIVED_ENERGY_15MIN_SQL),
    ("power_target_15min", sql.POWER_TARGET_15MIN_SQL),
    ("time_grid_15min", sql.TIME_GRID_15MIN_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, reference):
    data_dir = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, data_dir)
    expected = duck(data_dir, reference)
    keys = ["craft_id", "source", "bucket_start"] if name == "time_grid_15min" else ["craft_id", "bucket_start"]
    assert_same_rows(got, expected, key=keys)


@pytest.mark.parametrize("part", ["train", "test"])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_feature_table_matches_reference_sql(spark, request, folder, part):
    data_dir = request.getfixturevalue(folder)
    if part == "train":
        got, reference = jobs.build_training_features(spark, data_dir), sql.TRAINING_FEATURES_SQL
    else:
        got, reference = jobs.build_test_features(spark, data_dir), sql.TEST_FEATURES_SQL
    expected = duck(data_dir, reference)
    assert_same_rows(got, expected, key=["craft_id", "bucket_start"])
