"""The neighbour search against all inner products."""

import numpy as np
import pytest

from telegrid.llm import neighbours
from telegrid.llm.neighbours import BITS, common_prefix, nearest

SCHEMA = "vec_id long, embedding array<double>, id long, query string, v int"


def clustered(clusters, size, dims=24, seed=5):
    """Unit vectors in tight clusters of equal size."""
    rng = np.random.default_rng(seed)
    v = np.repeat(rng.normal(size=(clusters, dims)), size, axis=0)
    v += 0.15 * rng.normal(size=v.shape)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def table_of(spark, v):
    """The vectors under the ids 0, 1, ..., beside columns named like internal ones."""
    return spark.createDataFrame([(i, x.tolist(), 7, "x", 1) for i, x in enumerate(v)], SCHEMA)


def searched(found):
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    return got


def all_pairs(v, query, k):
    score = (v * v[query]).sum(axis=1)
    order = np.lexsort((np.arange(len(v)), -score))
    return [(i, score[i]) for i in order if i != query][:k]


def test_clustered_vectors_need_no_search_of_the_whole_table(spark, monkeypatch):
    v = clustered(150, 20)
    table = table_of(spark, v)
    went_on = []
    ascend = neighbours.ascend
    monkeypatch.setattr(neighbours, "ascend", lambda asked, *rest: went_on.append(asked.count()) or ascend(asked, *rest))
    got = searched(nearest(table.where("vec_id % 20 = 0"), table, k=10, reach=64))
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in all_pairs(v, q, 10)}) for q in got)
    assert len(got) == 150 and hits >= 0.95 * 1500
    assert sum(went_on) <= 15


@pytest.mark.parametrize("copies", [40, 400])
def test_equal_vectors_give_the_smallest_ids(spark, copies):
    v = clustered(30, 4)
    v = np.concatenate([v[:50], np.repeat(v[50:51], copies, axis=0), v[51:]])
    table = table_of(spark, v)
    got = searched(nearest(table, table, k=10))
    assert len(got) == len(v)
    for q in (50, 55, 50 + copies - 1):
        assert got[q] == all_pairs(v, q, 10)


def test_few_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
            (6, [1.0, 1.0, 1.0]), (None, [1.0, 1.0]), (8, [])]
    table = spark.createDataFrame([(*r, 7, "x", 1) for r in rows], SCHEMA)
    assert searched(nearest(table, table)) == {0: [(1, 0.0)], 1: [(0, 0.0)]}
    assert nearest(table, table.limit(0)).count() == nearest(table.limit(0), table).count() == 0


def test_common_prefix():
    top = 1 << (BITS - 1)
    a, b = np.array([0, 5, top, 2**BITS - 1]), np.array([0, 4, 0, 2**BITS - 2])
    assert common_prefix(a, b).tolist() == [BITS, BITS - 1, 0, BITS - 1]
