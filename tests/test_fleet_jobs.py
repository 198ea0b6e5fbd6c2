"""Fleet jobs against hand-worked examples, NumPy and reference SQL."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from telegrid.config import DEFAULT
from telegrid.operators.drift import distribution_distance
from telegrid.operators.episodes import outlier_runs, standing_out
from telegrid.operators.linear import LinearModel, fit_linear, gauge, product_sums, solve
from telegrid.plans import feature_jobs, fleet_jobs, fleet_sql

from .compare import assert_same_rows, duck

MINUTE = 60_000
BUCKET = 15 * MINUTE


def test_linear_model_equals_numpy(spark, scratch_dir):
    rng = np.random.default_rng(2)
    x = np.c_[rng.normal(size=(500, 3)), 2e8 + 1e3 * rng.normal(size=500), np.full(500, 0.1)]
    x[:, 1] += x[:, 0]
    y = x[:, 0] - 3 * x[:, 1] + (x[:, 3] - 2e8) / 500 + rng.normal(size=500) + 7
    names = ["a", "b", "c", "far", "same"]
    rows = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], ", ".join(f"{n} double" for n in [*names, "y"]))
    model = fit_linear(rows.repartition(6), names, "y")
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 1e-9, x.std(axis=0), 1)
    # Least squares with one further row per weight states the penalty.
    system = np.r_[np.c_[np.ones(500), z] / math.sqrt(500), np.c_[np.zeros(5), np.eye(5)]]
    want = np.linalg.lstsq(system, np.r_[y / math.sqrt(500), np.zeros(5)])[0]
    assert np.allclose([model.intercept, *model.weights], want, atol=1e-9)
    model.save(spark, f"{scratch_dir}/model")
    again = LinearModel.load(spark, f"{scratch_dir}/model")
    got = np.array([r[0] for r in rows.select(again.value()).collect()])
    assert np.allclose(np.sort(got), np.sort(want[0] + z @ want[1:]), atol=1e-9)


def test_distribution_distance(spark):
    rows = [(1, float(v), float(v), False) for v in (1, 2, 3, 4)] + [(1, float(v), v + 9.0, True) for v in (3, 4)]
    rng = random.Random(1)
    many = [(2, float(rng.randint(0, 40)), rng.random() ** (2 if t else 1), t) for t in [True] * 300 + [False] * 500]
    rows += many + [(3, 1.0, 1.0, True)]
    df = spark.createDataFrame(rows, "craft_id long, x double, y double, late boolean")
    got = {(r.craft_id, r.feature): r for r in distribution_distance(df, F.col("late"), ["x", "y"], ["craft_id"]).collect()}
    assert set(got) == {(1, "x"), (1, "y"), (2, "x"), (2, "y")}
    assert got[1, "x"].ks == 0.5 and got[1, "y"].ks == 1.0 and (got[1, "x"].first_mean, got[1, "x"].second_mean) == (2.5, 3.5)
    for i, name in ((1, "x"), (2, "y")):
        a, b = (np.array([r[i] for r in many if r[3] == t]) for t in (False, True))
        want = max(abs((a <= v).mean() - (b <= v).mean()) for v in np.r_[a, b])
        assert got[2, name].ks == pytest.approx(want, abs=1e-12)


def test_episodes_and_their_activity(spark):
    # Buckets 10, 11 and 13 of 60 are far off; made-up activity counts.
    value = {10: 50.0, 11: -50.0, 13: 50.0}
    rows = spark.createDataFrame([(1, i * BUCKET, value.get(i, 0.0)) for i in range(60)], "craft_id long, bucket_ms long, value double")
    runs = outlier_runs(rows, ["craft_id"], "value")
    assert [(r.bucket_ms // BUCKET, r.episode_no, r.deviation > 0) for r in runs.orderBy("bucket_ms").collect()] == [(10, 1, True), (11, 1, False), (13, 2, True)]
    busy = [(1, i * BUCKET, int(i == 11), int(i == 11), int(i == 13), 5) for i in range(60)]
    activity = spark.createDataFrame(busy, "craft_id long, bucket_ms long, b int, Z int, a int, same int")
    top = standing_out(activity.join(runs, ["craft_id", "bucket_ms"]), activity, ["craft_id"], "episode_no", ["same", "b", "a", "Z"])
    assert {r.episode_no: r.top for r in top.collect()} == {1: "Z", 2: "a"}


def test_first_of_equal_peaks_is_kept(spark):
    start = 1_704_067_200_000
    actual = {10: -50.0, 11: 50.0}
    scored = spark.createDataFrame([(1, start + i * BUCKET, 0.0, actual.get(i, 1.0 if i % 2 else -1.0)) for i in range(60)] + [(1, start + 60 * BUCKET, 0.0, None)],
                                   "craft_id long, bucket_ms long, predicted_value double, actual double")
    counts = [F.lit(0).alias(c) for c in fleet_jobs.ACTIVITY if c != "AAAA"]
    features = scored.select("craft_id", fleet_jobs.from_epoch_ms("bucket_ms").alias("bucket_start"), (F.col("actual") == 50).cast("int").alias("AAAA"), *counts).fillna(0)
    episode, = fleet_jobs.find_power_anomalies(scored, features).collect()
    assert (episode.episode_no, episode.n_buckets, episode.top_activity) == (1, 2, "AAAA") and episode.peak_deviation < -3
    assert episode.last_bucket - episode.first_bucket == dt.timedelta(minutes=15)


def test_overlapping_intervals_hold_a_reading_once(spark):
    day = 24 * 60
    intervals = [(0, 10, "EARTH"), (5, 20, "EARTH"), (0, 10, "EARTH"), (20, 30, "EARTH"), (8, 9, "SLEW"), (8, None, "NADIR"), (9, 9, "NADIR"),
                 (9, 3, "NADIR"), (0, 99, "earth"), (0, 99, None), (40, 3 * day, "SPOT"), (1000 * day, 9_000_000 * day, "SPOT")]
    ftl = spark.createDataFrame([(1, b * MINUTE, None if e is None else e * MINUTE, t) for b, e, t in intervals], "craft_id long, utb_ms long, ute_ms long, type string")
    readings = [(7, 1.0), (8, 3.0), (8, 3.0), (30, 5.0), (30, None), (31, math.nan), (2 * day, 8.0), (3 * day, 4.0)]
    power = spark.createDataFrame([(1, m * MINUTE, v) for m, v in readings], "craft_id long, ut_ms long, NPWD2372 double")
    got = {r["mode"]: (r.n_readings, r.mean_power, r.difference) for r in fleet_jobs.mode_power(ftl, power).collect()}
    assert got == {"EARTH": (3, pytest.approx(7 / 3), pytest.approx(7 / 3 - 4)), "SLEW": (2, 3.0, -1.0), "SPOT": (1, 8.0, 4.0)}
    assert fleet_jobs.mode_power(ftl, power.limit(0)).count() == 0


def test_pairs_in_use_equal_the_sums_of_their_flags(spark, sf001):
    pairs = fleet_jobs.frequent_command_pairs(spark, sf001).where("in_use").collect()
    flags = feature_jobs.command_pair_flags_15min(spark, sf001).agg(*(F.sum(c).alias(c) for c in DEFAULT.pair_columns)).first()
    names = {tuple(sorted(p)): c for p, c in zip(DEFAULT.command_pairs, DEFAULT.pair_columns)}
    assert {names[r.group_a, r.group_b]: r.n_buckets for r in pairs} == flags.asDict()


def test_jobs_equal_reference_sql(spark, odd_dir):
    assert_same_rows(fleet_jobs.frequent_command_pairs(spark, odd_dir), duck(odd_dir, fleet_sql.FREQUENT_COMMAND_PAIRS_SQL))
    assert_same_rows(fleet_jobs.pointing_mode_power(spark, odd_dir), duck(odd_dir, fleet_sql.POINTING_MODE_POWER_SQL))


def test_errors_per_day_and_craft(spark):
    at = lambda day, minute: dt.datetime(2024, 1, day, 0, minute)
    # Made-up predictions: one without a value, one without a measurement.
    lines = [(1, at(1, 0), 3.0), (1, at(1, 15), 1.0), (1, at(1, 30), None), (1, at(2, 0), 9.0), (1, at(2, 15), 4.0), (1, at(3, 0), 1.0)]
    predictions = spark.createDataFrame(lines, "craft_id long, timestamp timestamp_ntz, predicted_value double")
    ms = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    power = [(at(1, 0), 1.0), (at(1, 14), 1.0), (at(1, 15), 1.0), (at(1, 30), 5.0), (at(2, 0), math.nan), (at(2, 15), 5.0), (at(2, 16), 8.0), (at(2, 16), 8.0)]
    readings = spark.createDataFrame([(1, ms(t), v) for t, v in power], "craft_id long, ut_ms long, NPWD2372 double")
    got = [tuple(r) for r in fleet_jobs.evaluate_predictions(predictions, fleet_jobs.measured_power(readings)).orderBy("day").collect()]
    craft = pytest.approx(math.sqrt((4 + 0 + 9) / 3))
    day = lambda d: dt.date(2024, 1, d)
    assert got == [(1, day(1), 3, 2, pytest.approx(math.sqrt(2)), 1.0, craft), (1, day(2), 2, 1, 3.0, -3.0, craft), (1, day(3), 1, 0, None, None, craft)]


def test_models_of_fewer_columns_come_from_the_same_sums(spark):
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([tuple(map(float, r)) for r in rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4)) + 5], "a double, b double, c double, y double")
    by = gauge(rows, ["a", "b", "c", "y"])
    part, alone = solve(product_sums(rows, by), by, ["c", "a"], "y"), fit_linear(rows, ["c", "a"], "y")
    assert np.allclose(part.weights, alone.weights) and np.allclose(part.means, alone.means) and np.isclose(part.intercept, alone.intercept)


def test_each_day_is_predicted_from_the_days_before(spark):
    rng = np.random.default_rng(6)
    start, day = 1_704_067_200_000, 24 * 60 * MINUTE
    # Made-up rows: "a" is the same until day 3, day 2 has no measurement.
    used, at = ["AAAA", "sunmars_km"], []
    for d in range(6):
        for craft in (1, 2):
            at += [(craft, d, start + d * day + i * BUCKET, float(rng.integers(0, 5)) if d > 3 else 2.0, 2e8 + 1e4 * d + 10 * rng.normal()) for i in range(5)]
    power = [None if d == 2 else 3 * a + (far - 2e8) / 1e4 + rng.normal() for _, d, _, a, far in at]
    others = [F.lit(0).alias(c) for c in fleet_jobs.FEATURES if c not in used]
    rows = spark.createDataFrame([(c, ms, a, far) for c, _, ms, a, far in at], "craft_id long, ms long, AAAA double, sunmars_km double")
    features = rows.select("craft_id", fleet_jobs.from_epoch_ms("ms").alias("bucket_start"), *used, *others)

    def run(power):
        readings = spark.createDataFrame([(r[0], r[2], p) for r, p in zip(at, power)], "craft_id long, ut_ms long, NPWD2372 double")
        found = fleet_jobs.backtest_power_model(features, fleet_jobs.measured_power(readings)).collect()
        return {(r.craft_id, (r.day - dt.date(2024, 1, 1)).days): (r.n_fitted, r.n_scored, r.rmse, r.bias) for r in found}

    got = run(power)
    assert set(got) == {(c, d) for c in (1, 2) for d in (1, 3, 4, 5)}
    x, y = np.array([r[3:] for r in at]), np.array([np.nan if p is None else p for p in power])
    days, crafts = np.array([r[1] for r in at]), np.array([r[0] for r in at])
    for (craft, d), (n_fitted, n_scored, rmse, bias) in got.items():
        before, now = (days < d) & ~np.isnan(y), (days == d) & (crafts == craft)
        mean, scale = x[before].mean(axis=0), x[before].std(axis=0)
        z = lambda part: (x[part] - mean) / np.where(scale > 0, scale, 1)
        inner = z(before).T @ z(before) / before.sum() + np.eye(2)
        weights = np.linalg.solve(inner, z(before).T @ (y[before] - y[before].mean()) / before.sum())
        miss = y[before].mean() + z(now) @ weights - y[now]
        assert (n_fitted, n_scored) == (before.sum(), 5)
        assert (rmse, bias) == (pytest.approx(math.sqrt((miss**2).mean())), pytest.approx(miss.mean()))
    later = run([p and p + 50 * (r[1] == 4) for r, p in zip(at, power)])
    assert all(later[k] == pytest.approx(got[k], rel=1e-12) for k in got if k[1] < 4) and later[1, 5] != got[1, 5]
