"""Whitening against the covariance NumPy computes."""

import math

import numpy as np
import pytest

from telegrid.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, id string, x int, n int"


def vectors(n=300, dims=6):
    rng = np.random.default_rng(5)
    v = (rng.normal(size=(n, dims)) @ rng.normal(size=(dims, dims))).astype(np.float32)
    rows = [(i, r.tolist(), "x", 1, 2) for i, r in enumerate(v)]
    rows += [(n + i, v[7].tolist(), "x", 1, 2) for i in range(40)] + [(None, v[3].tolist(), None, None, None), (5, v[5].tolist(), None, None, None)]
    rows += [(900, None, "", 0, 0), (901, [1.0, None] + [0.0] * (dims - 2), "", 0, 0), (902, [math.nan] * dims, "", 0, 0), (903, [0.0] * dims, "", 0, 0), (904, [1.0], "", 0, 0)]
    return rows


@pytest.mark.parametrize("offset", [0, 1_000_000])
def test_whitening_equals_numpy(spark, offset):
    rows = vectors()
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4, offset=offset).toPandas()
    kept = [r for r in rows if r[1] and None not in r[1] and not any(map(math.isnan, r[1]))]
    x = [tuple(math.floor(64 * c) + offset for c in (r[1] + [0.0] * 5)[:6]) for r in kept]
    fit = np.array(sorted(set(x)), np.int64)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((fit - offset).T.astype(float), bias=True))
    assert len(got) == 4 * len(kept) and set(got["n"]) == {n}
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    want = {}
    for r, one in zip(kept, x):
        off = np.array(one) - total / n
        for k in range(4):
            want.setdefault((r[0] if r[0] is not None else -1, k + 1), set()).add(
                (sum(int(n * a - b) ** 2 for a, b in zip(one, total)), round(abs(float(off @ directions[:, -1 - k])) / math.sqrt(values[-1 - k]), 6)))
    for r in got.itertuples():
        deviation, whitened = next(iter(want[-1 if r.id != r.id else int(r.id), r.component]))
        assert r.deviation == deviation and abs(abs(r.whitened) - whitened) < 2e-6
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9


def test_vectors_without_variance(spark):
    make = lambda rows: whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert make([]).count() == make([(1, [])]).count() == make([(1, [2.0, 3.0]), (2, [2.0, 3.0])]).count() == 0
    line = make([(i, [float(i), 5.0, 2.0 * i]) for i in range(9)]).toPandas()
    assert len(line) == 9 and abs(line["explained"] - 1).max() < 1e-12


def test_large_components_stay_exact(spark):
    rows = [(i, [(-1.0) ** i * 1e9 + i, 1e300 if i == 3 else float(i * i)]) for i in range(7)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert len(got) == 14 and got["identity_error"][0] < 1e-4 and got["deviation"].isna().all()
