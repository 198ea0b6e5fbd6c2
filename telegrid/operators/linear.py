"""A penalised linear model over rows of any number.

Spark adds up the products of every two columns; what reaches the driver is
one square system as wide as the model, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MODEL = "feature string, weight double, mean double, scale double"


@dataclass(frozen=True)
class Gauge:
    """Centre and scale of each column, by which products are kept near 1."""

    columns: tuple[str, ...]
    centre: np.ndarray
    scale: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """intercept + sum of weight * (feature - mean) / scale."""

    features: tuple[str, ...]
    weights: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    intercept: float

    def value(self) -> Column:
        """The model's value as a column expression."""
        slopes = self.weights / self.scales
        terms = [F.lit(float(w)) * (F.col(f).cast("double") - float(m)) for f, w, m in zip(self.features, slopes, self.means)]
        return sum(terms, F.lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per feature, and one without a feature for the intercept."""
        rows = [(None, self.intercept, 0.0, 1.0)]
        rows += [(f, float(w), float(m), float(s)) for f, w, m, s in zip(self.features, self.weights, self.means, self.scales)]
        spark.createDataFrame(rows, _MODEL).coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> LinearModel:
        rows = spark.read.schema(_MODEL).parquet(path).toPandas()
        terms = rows[rows["feature"].notna()]
        return LinearModel(tuple(terms["feature"]), *(terms[c].to_numpy() for c in ("weight", "mean", "scale")),
                           float(rows.loc[rows["feature"].isna(), "weight"].iloc[0]))


def gauge(rows: DataFrame, columns: Sequence[str]) -> Gauge:
    """The mean and deviation of every column; a column whose values are all
    equal gets that value and the scale 1."""
    aggs = [f(F.col(c).cast("double")) for c in columns for f in (F.avg, F.stddev_pop, F.min, F.max)]
    found = np.array(rows.agg(*aggs).first(), np.float64).reshape(-1, 4)
    varies = found[:, 2] < found[:, 3]
    return Gauge(tuple(columns), np.where(varies, found[:, 0], found[:, 2]), np.where(varies, found[:, 1], 1.0))


def product_sums(rows: DataFrame, by: Gauge) -> np.ndarray:
    """Sums over all rows of the products of every two columns of `by`, as it
    scales them, with a column of ones in front."""
    wide = len(by.columns) + 1
    upper = np.triu_indices(wide)
    centre, scale = by.centre, by.scale

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((wide, wide))
        for batch in batches:
            x = np.c_[np.ones(len(batch)), (batch.to_numpy(np.float64) - centre) / scale]
            total += x.T @ x
        yield pd.DataFrame({"at": range(len(upper[0])), "part": total[upper]})

    given = rows.select(*(F.col(c).cast("double") for c in by.columns))
    parts = given.mapInPandas(partial, "at int, part double").groupBy("at").agg(F.sum("part").alias("total")).collect()
    out = np.zeros((wide, wide))
    for r in parts:
        i, j = upper[0][r["at"]], upper[1][r["at"]]
        out[i, j] = out[j, i] = r["total"]
    return out


def solve(sums: np.ndarray, by: Gauge, features: Sequence[str], target: str, penalty: float = 1.0,
          constant: Sequence[str] = ()) -> LinearModel:
    """The weights that minimise the mean squared error plus `penalty` times
    the sum of squared weights, the intercept's excepted.

    `sums` are product_sums() of rows that hold the features and the target.
    Features are scaled to mean 0 and deviation 1 over these rows; those in
    `constant`, equal in all of them, are only centred.
    """
    place = {c: i + 1 for i, c in enumerate(by.columns)}
    at = np.array([place[f] for f in features], int)
    n, y = sums[0, 0], place[target]
    mean = sums[0] / n
    spread = sums / n - np.outer(mean, mean)
    flat = np.isin(features, list(constant))
    deviation = np.where(flat, 1.0, np.sqrt(np.maximum(spread[at, at], 0)))
    deviation[deviation == 0] = 1.0
    inner = spread[np.ix_(at, at)] / np.outer(deviation, deviation)
    inner[flat] = inner[:, flat] = 0
    slope = np.where(flat, 0, spread[at, y] / deviation)
    weights = np.linalg.solve(inner + penalty * np.eye(len(at)), slope)
    centre, scale = by.centre[at - 1], by.scale[at - 1]
    return LinearModel(tuple(features), weights * by.scale[y - 1], centre + mean[at] * scale, deviation * scale,
                       float(by.centre[y - 1] + mean[y] * by.scale[y - 1]))


def fit_linear(rows: DataFrame, features: Sequence[str], target: str, penalty: float = 1.0) -> LinearModel:
    """The model of solve() over `rows`, which it reads twice."""
    by = gauge(rows, [*features, target])
    return solve(product_sums(rows, by), by, features, target, penalty)
