"""Jobs that look at all crafts together: one power model for the fleet and
what its errors, the commands and the pointing say about power."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import CHUNK_MS, DEFAULT
from ..functions.encode import nan_to_null
from ..functions.time import from_epoch_ms, to_epoch_ms
from ..operators.backtest import models_before, value_of
from ..operators.drift import distribution_distance
from ..operators.episodes import outlier_runs, standing_out
from ..operators.intervals import merge_intervals, within_intervals
from ..operators.linear import Gauge, LinearModel, fit_linear, gauge, product_sums, solve
from ..session import materialize, run_folder
from ..sources.telemetry import read_table, training_cut
from . import features as fx
from .feature_jobs import build_test_features, build_training_features

K = list(DEFAULT.keys)
FEATURES = DEFAULT.feature_columns(with_target=False)
#: Columns that count what a craft did in a bucket.
ACTIVITY = [*DEFAULT.command_groups, *DEFAULT.event_keywords, *DEFAULT.pointing_columns]


def measured_power(power: DataFrame) -> DataFrame:
    """(keys, bucket_ms, actual): the mean reading of every bucket that has
    one.  Nothing is interpolated."""
    means = fx.aggregate_source("power", power.select(*K, "ut_ms", DEFAULT.target)).where(F.col(DEFAULT.target).isNotNull())
    return means.withColumnRenamed(DEFAULT.target, "actual")


def read_test_period(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The test period's features and its measured power."""
    power = read_table(spark, data_dir, "power")
    cut = training_cut(power)
    return build_test_features(spark, data_dir, cut), measured_power(power.where(F.col("ut_ms") >= cut))


def train_fleet_model(spark: SparkSession, data_dir: str) -> str:
    """Fit one linear power model on the training rows of all crafts and
    store it; returns its path, for score_fleet()."""
    rows = materialize(build_training_features(spark, data_dir), "training_features")
    path = run_folder(spark, "fleet_model")
    fit_linear(rows, FEATURES, DEFAULT.target).save(spark, path)
    return path


def score_fleet(features: DataFrame, model_path: str, actual: DataFrame) -> DataFrame:
    """A stored fleet model's prediction for every feature row, beside the
    bucket's measured power."""
    model = LinearModel.load(features.sparkSession, model_path)
    scored = features.select(*K, to_epoch_ms("bucket_start").alias("bucket_ms"), model.value().alias("predicted_value"))
    return scored.join(actual, [*K, "bucket_ms"], "left")


def fleet_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test period's power as one model of all crafts predicts it."""
    path = train_fleet_model(spark, data_dir)
    features, actual = read_test_period(spark, data_dir)
    scored = score_fleet(features, path, actual)
    return scored.select(*K, from_epoch_ms("bucket_ms").alias("bucket_start"), "predicted_value", "actual")


def feature_source_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much larger the fleet model's errors are without each source.

    The products of all columns are added up once; each model takes its part
    of them, so leaving a source out costs no further pass over the rows.
    """
    energy = DEFAULT.energy_columns  # made of angles and distances, so it goes with either
    source_columns = {
        "saaf": [*DEFAULT.angles, *energy], "dmop": [*DEFAULT.command_groups, *DEFAULT.pair_columns],
        "evtf": DEFAULT.event_keywords, "ftl": DEFAULT.pointing_columns, "ltdata": [*DEFAULT.context_columns, *energy]}
    train = materialize(build_training_features(spark, data_dir), "training_features")
    by = gauge(train, [*FEATURES, DEFAULT.target])
    sums = product_sums(train, by)
    fit = lambda without=(): solve(sums, by, [f for f in FEATURES if f not in without], DEFAULT.target).value()

    features, actual = read_test_period(spark, data_dir)
    rows = features.withColumn("bucket_ms", to_epoch_ms("bucket_start")).join(actual, [*K, "bucket_ms"])
    rmse = lambda value: F.sqrt(F.avg(F.pow(value - F.col("actual"), 2)))
    errors = rows.groupBy(*K).agg(F.count("*").alias("n_scored"), rmse(fit()).alias("rmse_all"), *(rmse(fit(c)).alias(s) for s, c in source_columns.items()))
    return errors.select(*K, "n_scored", "rmse_all", F.inline(F.array(*(F.struct(F.lit(s).alias("source"), F.col(s).alias("rmse_without")) for s in source_columns)))).select(
        *K, "source", "n_scored", "rmse_all", "rmse_without")


def backtest_power_model(features: DataFrame, actual: DataFrame) -> DataFrame:
    """(keys, day, n_fitted, n_scored, rmse, bias): errors of a fleet model
    that is refitted before every UTC day from what was measured until then.

    `features` is a feature table and `actual` its measured_power(); buckets
    without a measurement take no part.  Columns are centred by the features
    of all days, but the target by its first day, so that no later power value
    touches an earlier day's result.
    """
    rows = features.select(*K, *FEATURES, to_epoch_ms("bucket_start").alias("bucket_ms")).join(actual, [*K, "bucket_ms"])
    rows = materialize(rows.withColumn("day_no", F.expr(f"bucket_ms div {CHUNK_MS}")), "backtest_rows")
    by, first = gauge(rows, FEATURES), rows.where(F.col("day_no") == rows.agg(F.min("day_no")).first()[0])
    power = gauge(first, ["actual"])
    by = Gauge((*by.columns, "actual"), np.r_[by.centre, power.centre], np.r_[by.scale, power.scale])
    models = materialize(models_before(rows, "day_no", by, FEATURES, "actual"), "daily_models")
    scored = rows.join(models, "day_no").select(*K, "day_no", "n_fitted", (value_of(by, FEATURES) - F.col("actual")).alias("miss"))
    errors = scored.groupBy(*K, "day_no", "n_fitted").agg(
        F.count("*").alias("n_scored"), F.sqrt(F.avg(F.col("miss") * F.col("miss"))).alias("rmse"), F.avg("miss").alias("bias"))
    return errors.select(*K, F.date_from_unix_date(F.col("day_no").cast("int")).alias("day"), "n_fitted", "n_scored", "rmse", "bias")


def power_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the fleet model on each training day when it knows only the
    days before."""
    power = read_table(spark, data_dir, "power")
    cut = training_cut(power)
    return backtest_power_model(build_training_features(spark, data_dir, cut), measured_power(power.where(F.col("ut_ms") < cut)))


def find_power_anomalies(scored: DataFrame, features: DataFrame) -> DataFrame:
    """Stretches in which power departs from its prediction, each with the
    activity that stands out.

    `scored` has (keys, bucket_ms, predicted_value, actual), `features` the
    activity counts of the same buckets.
    """
    known = scored.where(F.col("actual").isNotNull()).select(*K, "bucket_ms", (F.col("actual") - F.col("predicted_value")).alias("residual"))
    outliers = materialize(outlier_runs(known, K, "residual"), "outliers")
    first_peak = F.struct(F.abs("deviation"), -F.col("bucket_ms"))
    episodes = outliers.groupBy(*K, "episode_no").agg(
        from_epoch_ms(F.min("bucket_ms")).alias("first_bucket"), from_epoch_ms(F.max("bucket_ms")).alias("last_bucket"),
        F.count("*").alias("n_buckets"), F.max_by("deviation", first_peak).alias("peak_deviation"))
    activity = features.select(*K, to_epoch_ms("bucket_start").alias("bucket_ms"), *ACTIVITY)
    inside = outliers.select(*K, "bucket_ms", "episode_no").join(activity, [*K, "bucket_ms"])
    top = standing_out(inside, activity, K, "episode_no", ACTIVITY)
    return episodes.join(top, [*K, "episode_no"]).withColumnRenamed("top", "top_activity")


def power_anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous stretches of the test period under the fleet model."""
    path = train_fleet_model(spark, data_dir)
    features, actual = read_test_period(spark, data_dir)
    features = materialize(features, "test_features")
    scored = materialize(score_fleet(features, path, actual), "fleet_scores")
    return find_power_anomalies(scored, features)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's values in the test period are from the training
    period's, per craft."""
    train, test = build_training_features(spark, data_dir), build_test_features(spark, data_dir)
    rows = train.select(*K, *FEATURES, F.lit(False).alias("is_test")).unionByName(test.select(*K, *FEATURES, F.lit(True).alias("is_test")))
    drift = distribution_distance(rows, F.col("is_test"), FEATURES, K)
    return drift.withColumnsRenamed({"first_mean": "training_mean", "second_mean": "test_mean"})


def mode_power(pointing: DataFrame, power: DataFrame) -> DataFrame:
    """(keys, mode, n_readings, mean_power, difference): the power a craft
    draws in each pointing mode, and how far that is from its usual power.

    A reading counts once for each mode that holds its time.
    """
    readings = power.select(*K, "ut_ms", nan_to_null(DEFAULT.target).alias("value")).where(F.col("value").isNotNull())
    known = pointing.where(F.col("type").isin(*DEFAULT.pointing_types))
    modes = merge_intervals(known.select(*K, F.col("type").alias("mode"), F.col("utb_ms").alias("begin_ms"), F.col("ute_ms").alias("end_ms")), [*K, "mode"])
    per_mode = within_intervals(readings, modes, K, "ut_ms").groupBy(*K, "mode").agg(F.count("*").alias("n_readings"), F.avg("value").alias("mean_power"))
    usual = readings.groupBy(*K).agg(F.avg("value").alias("_usual"))
    return per_mode.join(usual, K).select(*K, "mode", "n_readings", "mean_power", (F.col("mean_power") - F.col("_usual")).alias("difference"))


def pointing_mode_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power per craft and pointing mode."""
    return mode_power(read_table(spark, data_dir, "ftl", [*K, "utb_ms", "ute_ms", "type"]),
                      read_table(spark, data_dir, "power", [*K, "ut_ms", DEFAULT.target]))


def frequent_command_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Command groups that occur in the same buckets, most frequent pair first.

    Buckets are first counted by the set of groups they hold; pairs are then
    made of these sets only.
    """
    dmop = read_table(spark, data_dir, "dmop", [*K, "ut_ms", "subsystem"])
    groups = sorted(DEFAULT.command_groups)
    held = F.filter(F.array(*(F.when(F.col(g) > 0, F.lit(g)) for g in groups)), lambda g: g.isNotNull())
    sets = fx.command_counts(dmop).groupBy(held.alias("held")).count()
    pairs = F.flatten(F.transform("held", lambda a, i: F.transform(
        F.slice("held", i + 2, F.size("held")), lambda b: F.struct(a.alias("group_a"), b.alias("group_b")))))
    counts = sets.select("count", F.inline(pairs)).groupBy("group_a", "group_b").agg(F.sum("count").alias("n_buckets"))
    # At most one row per pair of the vocabulary is left to rank.
    order = F.row_number().over(Window.orderBy(F.desc("n_buckets"), "group_a", "group_b"))
    used = F.array(*(F.lit("|".join(sorted(p))) for p in DEFAULT.command_pairs))
    return counts.select(order.cast("long").alias("rank"), "group_a", "group_b", "n_buckets",
                         F.array_contains(used, F.concat_ws("|", "group_a", "group_b")).alias("in_use"))


def evaluate_predictions(predictions: DataFrame, actual: DataFrame) -> DataFrame:
    """(keys, day, n_predictions, n_scored, rmse, bias, craft_rmse) of
    predictions (keys, timestamp, predicted_value) against measured_power().

    Errors are summed per craft and day and per craft in one pass.  Rows
    without a prediction or a measurement are counted, not scored.
    """
    rows = predictions.select(*K, to_epoch_ms("timestamp").alias("bucket_ms"), F.to_date("timestamp").alias("day"), "predicted_value")
    rows = rows.join(actual, [*K, "bucket_ms"], "left")
    miss = nan_to_null("predicted_value") - F.col("actual")
    rows = rows.select(*K, "day", miss.alias("miss"))
    both = rows.groupingSets([[*K, "day"], K], *K, "day").agg(
        F.grouping("day").alias("whole"), F.count("*").alias("n_predictions"), F.count("miss").alias("n_scored"),
        F.sqrt(F.avg(F.col("miss") * F.col("miss"))).alias("rmse"), F.avg("miss").alias("bias"))
    craft_rmse = F.max(F.when(F.col("whole") == 1, F.col("rmse"))).over(Window.partitionBy(*K))
    return both.withColumn("craft_rmse", craft_rmse).where("whole = 0").drop("whole")
