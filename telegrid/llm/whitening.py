"""Whitening of embeddings by their polarised covariance.

Squares are all that is summed: those of every dimension and of the sum of
every two dimensions.  The variance of a sum less the two variances is twice
the covariance.  Vectors are whole numbers in fixed point, so every sum is
exact, in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegrid.session import materialize

from .common import NO_ID
from .vectors import finite, padded

#: Components are clamped to this size in fixed point, where doubles still
#: hold every whole number.
LARGEST = 2**50
ROW = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def exact(rows: np.ndarray, peak: int, terms: int) -> np.ndarray:
    """Whole numbers of at most `peak`, of which `terms` squares are summed:
    as int64 where that cannot overflow, else as Python's integers."""
    return rows.astype(np.int64) if terms * peak * peak < 2**63 else rows.astype(object)


def column_sums(x: np.ndarray) -> list[int]:
    """Sums of every column, halves of 32 bits apart so that none overflows."""
    return ((x >> 32).sum(axis=0).astype(object) * 2**32 + (x & 0xFFFFFFFF).sum(axis=0)).tolist()


def pair_squares(z: np.ndarray, peak: int, rows: int = 4096) -> list[int]:
    """Sums of squares of every column i and of column i plus every later one."""
    total = np.zeros(z.shape[1] * (z.shape[1] + 1) // 2, object)
    for start in range(0, len(z), rows):
        part = exact(z[start:start + rows], 2 * peak, rows)
        sums = []
        for i in range(z.shape[1]):
            sums.append((part[:, i] ** 2).sum(keepdims=True))
            sums.append(((part[:, i:i + 1] + part[:, i + 1:]) ** 2).sum(axis=0))
        total = total + np.concatenate(sums).astype(object)
    return total.tolist()


def covariance(squares: list[int], sums: list[int], n: int) -> np.ndarray:
    """The covariance from pair_squares() and column sums of n rows."""
    dims = len(sums)
    pairs = [(i, j) for i in range(dims) for j in range(i, dims)]
    # n * n times the variance of a column, or of the sum of two.
    times = {(i, j): n * q - (sums[i] + (sums[j] if i != j else 0)) ** 2 for (i, j), q in zip(pairs, squares)}
    out = np.zeros((dims, dims))
    for i, j in pairs:
        cross = 2 * times[i, i] if i == j else times[i, j] - times[i, i] - times[j, j]
        out[i, j] = out[j, i] = cross / (2 * n * n)
    return out


def principal(v: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns) by falling eigenvalue.

    Directions without variance beyond rounding are left out.  The largest
    entry of each vector is positive.
    """
    values, vectors = np.linalg.eigh(v)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > len(v) * np.finfo(float).eps * max(values.max(initial=0), 0)]
    vectors = vectors[:, order]
    peaks = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))]
    return values[order], vectors * np.sign(peaks)


def summed(df: DataFrame, partial: Callable[[np.ndarray], list], kind: str) -> list:
    """Sums of equally long lists of numbers, one per batch of rows of df.x."""
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                new = partial(np.array(batch["x"].tolist(), np.int64))
                total = new if total is None else [a + b for a, b in zip(total, new)]
        if total is not None:
            yield pd.DataFrame({"at": range(len(total)), "part": [str(t) for t in total]})

    rows = df.mapInPandas(parts, "at int, part string").groupBy("at").agg(F.sum(F.col("part").cast(kind)).alias("total")).collect()
    return [r["total"] for r in sorted(rows, key=lambda r: r["at"])]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16,
           scale: int = 64, offset: int = 0) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error): one
    row per vector and principal component, numbered from 1 by falling variance.

    A component c of a vector becomes x = floor(scale * c) + offset.  The
    covariance is that of the n distinct x vectors, so copies have no weight.
    whitened is the centred vector along the component over its deviation.
    explained is the component's share of all variance.  deviation is the
    exact squared length of n * x less the sum of all, null beyond a long.
    identity_error is the largest difference between the covariance of the
    whitened distinct vectors and the identity, measured on them.

    Rows whose vector is null or has a null or non-finite entry are left out.
    Zero vectors and rows without an id stay, repeated rows are all returned.
    Shorter vectors count as padded with zeros.  Components without variance
    are left out: equal vectors alone give no rows.

    One task's result and what the driver holds grow with the square of the
    number of dimensions, never with the rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(finite("v"))
    dims = rows.agg(F.max(F.size("v"))).first()[0] or 0
    limit = F.lit(float(LARGEST))
    fixed = lambda c: (F.floor(F.greatest(F.least(c * scale, limit), -limit)) + offset).cast("long")
    rows = rows.select("id", F.transform(padded("v", dims), fixed).alias("x"))
    fit = materialize(rows.select("x").distinct(), "distinct_vectors")
    n = fit.count()
    if not n or not dims:
        return spark.createDataFrame([], ROW)

    sums = [int(s) for s in summed(fit, column_sums, "decimal(38,0)")]
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    # What the whole-number centre leaves over: n * x - sums = n * z - rest.
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], object)
    far = F.array_max(F.zip_with("x", F.lit(centre.tolist()), lambda a, b: F.abs(a - b)))
    peak = fit.agg(F.max(far)).first()[0]
    squares = [int(q) for q in summed(fit, lambda x: pair_squares(x - centre, peak), "decimal(38,0)")]
    v = covariance(squares, rest.tolist(), n)
    values, directions = principal(v, components)
    if not len(values):
        return spark.createDataFrame([], ROW)
    part = (rest / n).astype(np.float64)
    project = lambda x: ((x - centre) - part) @ directions / np.sqrt(values)

    def moments(x: np.ndarray) -> list[float]:
        w = project(x)
        return [*w.sum(axis=0).tolist(), *(w.T @ w).ravel().tolist()]

    k = len(values)
    found = np.array(summed(fit, moments, "double")) / n
    error = float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())
    shares = values / np.trace(v)

    reach = n * (peak + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.array(batch["x"].tolist(), np.int64)
                off = n * exact(x - centre, reach, dims) - exact(rest, reach, dims)
                deviation = [int(d) if d < 2**63 else None for d in (off * off).sum(axis=1)]
                yield pd.DataFrame({
                    "id": batch["id"].to_numpy().repeat(k), "component": np.tile(np.arange(1, k + 1), len(x)), "n": n,
                    "deviation": pd.array(deviation, "Int64").repeat(k), "whitened": project(x).ravel(),
                    "explained": np.tile(shares, len(x)), "identity_error": error})

    known = rows.select(F.coalesce("id", F.lit(NO_ID)).alias("id"), "x")
    return known.mapInPandas(score, ROW).withColumn("id", F.nullif("id", F.lit(NO_ID)))
