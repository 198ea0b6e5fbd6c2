"""Dashboard jobs over a data folder.

The dashboard reads the training feature table.  Each job takes (spark,
data_dir) and, where it has a date range, start_date and end_date; the default
is the table's first to last calendar date.  Given a stored feature table as
`features`, a job reads that instead of building one from the raw tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..operators import reports as rp
from ..session import materialize
from ..sources.artifacts import read_segments
from .feature_jobs import build_training_features
from .window_jobs import baseline_segment_run

K = list(DEFAULT.keys)
ANGLE = "sa"
COMMANDS = DEFAULT.command_slice()


def feature_table(spark: SparkSession, data_dir: str, columns: Sequence[str], features: DataFrame | None = None) -> DataFrame:
    """The given columns of the stored feature table, or of one built now."""
    if features is not None:
        return features.select(*K, "bucket_start", *columns)
    return materialize(build_training_features(spark, data_dir, columns=columns), "features")


def date_range(features: DataFrame, start_date: dt.date | None, end_date: dt.date | None) -> tuple[dt.date, dt.date]:
    """The chosen dates; the table's first and last date where none is given."""
    if start_date is None or end_date is None:
        first, last = features.agg(F.to_date(F.min("bucket_start")), F.to_date(F.max("bucket_start"))).first()
        start_date, end_date = start_date or first, end_date or last
    return start_date, end_date


def dashboard_time_extent(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """First and last bucket (and date) of each craft's feature table."""
    return rp.time_extent(feature_table(spark, data_dir, [], features), K)


def dashboard_energy_series(spark: SparkSession, data_dir: str, angle: str = ANGLE, start_date: dt.date | None = None,
                            end_date: dt.date | None = None, features: DataFrame | None = None) -> DataFrame:
    """One received-energy feature over a date range."""
    f = feature_table(spark, data_dir, [f"energy_received_{angle}"], features)
    return rp.energy_series(f, K, angle, *date_range(f, start_date, end_date))


def _top_commands(kept: DataFrame) -> DataFrame:
    return rp.top_columns(rp.column_totals(kept, K, COMMANDS), K, 10)


def dashboard_top_commands(spark: SparkSession, data_dir: str, start_date: dt.date | None = None,
                           end_date: dt.date | None = None, features: DataFrame | None = None) -> DataFrame:
    """The ten command columns with the largest totals per craft."""
    f = feature_table(spark, data_dir, COMMANDS, features)
    top = _top_commands(rp.between_times(f, "bucket_start", *date_range(f, start_date, end_date)))
    return top.select(*K, "rank", "name", F.col("total").cast("long").alias("total"))


def dashboard_top_command_series(spark: SparkSession, data_dir: str, start_date: dt.date | None = None,
                                 end_date: dt.date | None = None, features: DataFrame | None = None) -> DataFrame:
    """The time series of each craft's ten top command columns."""
    f = feature_table(spark, data_dir, COMMANDS, features)
    kept = rp.between_times(f, "bucket_start", *date_range(f, start_date, end_date))
    top = _top_commands(kept)
    kept = kept.select(*K, "bucket_start", *[F.col(c).cast("long").alias(c) for c in COMMANDS])
    return rp.top_series(kept, K, COMMANDS, top)


def dashboard_top_commands_approx(spark: SparkSession, data_dir: str, start_date: dt.date | None = None, end_date: dt.date | None = None,
                                  features: DataFrame | None = None, rollup: DataFrame | None = None) -> DataFrame:
    """Top-ten command columns from a daily rollup of the feature table:
    whole days come from the rollup, the end day's midnight row from the
    fine table.  `rollup` is a stored result of reports.daily_rollup()."""
    f = feature_table(spark, data_dir, COMMANDS, features)
    days = rp.daily_rollup(f, K, COMMANDS) if rollup is None else rollup
    totals = rp.rollup_totals(days, f, K, COMMANDS, *date_range(f, start_date, end_date))
    return rp.top_columns(totals, K, 10).select(*K, "rank", "name", "total")


def dashboard_model_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment starts placed on the year 2000, read from the segment JSON."""
    folder = baseline_segment_run(spark, data_dir)
    return rp.change_points(read_segments(spark, f"{folder}/segments"), K)
