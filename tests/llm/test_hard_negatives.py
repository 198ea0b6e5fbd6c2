"""Hard negatives against all scores."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from telegrid.llm.hard_negatives import hard_negatives
from telegrid.llm.hilbert import hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int, id string, anchor string, block string"


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_neighbouring_cells(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = hilbert_keys(cells, bits)
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(keys) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def expected(rows, most=5):
    q = {r[0]: (r[2], [math.floor(256 * c) for c in r[1]]) for r in rows}
    out = set()
    for a in (i for i in q if i % 10 == 0):
        score = lambda i: sum(x * y for x, y in itertools.zip_longest(q[a][1], q[i][1], fillvalue=0))
        ranked = sorted((-score(i), i) for i in q if i != a)
        for s, p in [x for x in ranked if q[x[1]][0] == q[a][0]][:most]:
            fits = [x for x in ranked if q[x[1]][0] != q[a][0] and 80 * -s <= 100 * -x[0] <= 100 * -s][:most]
            out |= {(a, p, rank, n, -s, -t) for rank, (t, n) in enumerate(fits, 1)}
    return out


def test_equals_all_scores(spark):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, 0.3))) for c in centres[i % 6]], rng.randint(0, 3), "x", "y", "z") for i in range(400)]
    rows += [(400 + i, rows[3][1], i % 2, "x", "y", "z") for i in range(60)]
    rows += [(500, [0.0] * 8, 1, "", "", ""), (510, [1.0, 2.0], 1, "", "", ""), (520, rows[0][1], 77, "", "", "")]
    odd = [(None, rows[0][1], 1, "", "", ""), (530, None, 1, "", "", ""), (540, rows[0][1], None, "", "", ""), (550, [math.inf] * 8, 1, "", "", ""), (560, [None] * 8, 1, "", "", "")]
    vectors = spark.createDataFrame(rows + odd + rows[:3], SCHEMA).repartition(4)
    for block, chunk in ((4096, 4096), (32, 9)):
        got = hard_negatives(vectors, F.col("vec_id") % 10 == 0, block=block, chunk=chunk)
        assert sorted(map(tuple, got.collect())) == sorted(expected(rows))
    assert hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
