import csv
import os
import threading

from telegrid.plans import validation

from .compare import assert_same_rows, duck


def test_validation_matches_reference_sql(spark, odd_dir):
    got = validation.validate_feature_sources(spark, odd_dir)
    assert_same_rows(got, duck(odd_dir, validation.VALIDATE_FEATURE_SOURCES_SQL))
