"""Linear models refitted as time goes on, each from the rows before it.

No step's model reads the rows again: every step's products are added up once,
and running totals over the steps give what each model needs.  All of it stays
in Spark; a task solves one step's system, as wide as the model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import ship_package
from .linear import Gauge, solve


def step_products(rows: DataFrame, step: str, by: Gauge) -> DataFrame:
    """(step, at, total, low, high): the sums of products of every two columns
    of `by` over the rows of each step, one row per entry of the upper
    triangle.  Entries of the first line also have their column's extremes.

    Rows are ranged by step, so a task holds one step's sums at a time and a
    step of very many rows is shared between tasks.
    """
    wide = len(by.columns) + 1
    upper = np.triu_indices(wide)
    centre, scale = by.centre, by.scale

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, now = np.arange(len(upper[0])), None

        def result() -> pd.DataFrame:
            edge = lambda values: np.r_[values, np.full(len(at) - wide, np.nan)]
            return pd.DataFrame({step: now, "at": at, "total": total[upper], "low": edge(low), "high": edge(high)})

        for batch in batches:
            for this, part in batch.groupby(step):
                x = np.c_[np.ones(len(part)), (part.drop(columns=step).to_numpy(np.float64) - centre) / scale]
                if this != now:
                    if now is not None:
                        yield result()
                    now, total, low, high = this, np.zeros((wide, wide)), np.full(wide, np.inf), np.full(wide, -np.inf)
                total += x.T @ x
                low, high = np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
        if now is not None:
            yield result()

    given = rows.select(F.col(step).cast("long"), *(F.col(c).cast("double") for c in by.columns))
    spread = given.repartitionByRange(step, F.xxhash64(*by.columns)).sortWithinPartitions(step)
    parts = spread.mapInPandas(partial, f"{step} long, at int, total double, low double, high double")
    return parts.groupBy(step, "at").agg(*(f(c).alias(c) for f, c in ((F.sum, "total"), (F.min, "low"), (F.max, "high"))))


def models_before(rows: DataFrame, step: str, by: Gauge, features: Sequence[str], target: str, penalty: float = 1.0) -> DataFrame:
    """(step, n_fitted, base, slopes): for every step but the first, the model
    of linear.solve() over the rows of all earlier steps.

    Its value is `base` plus each slope times its feature's distance from the
    feature's centre in `by`; see value_of().
    """
    ship_package(rows.sparkSession)
    wide, features = len(by.columns) + 1, list(features)
    places = [by.columns.index(f) for f in features]

    def fit(entries: pd.DataFrame) -> pd.DataFrame:
        entries = entries.sort_values("at")
        sums = np.zeros((wide, wide))
        sums[np.triu_indices(wide)] = entries["total"]
        sums += np.triu(sums, 1).T
        equal = (entries["low"] == entries["high"]).to_numpy()[1:wide]
        model = solve(sums, by, features, target, penalty, constant=[f for f, p in zip(features, places) if equal[p]])
        slopes = model.weights / model.scales
        base = model.intercept - float(slopes @ (model.means - by.centre[places]))
        return pd.DataFrame({step: entries[step].iloc[:1].to_numpy(), "n_fitted": [round(sums[0, 0])], "base": [base], "slopes": [slopes]})

    earlier = Window.partitionBy("at").orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    sums = step_products(rows, step, by).select(
        step, "at", *(f(c).over(earlier).alias(c) for f, c in ((F.sum, "total"), (F.min, "low"), (F.max, "high"))))
    return sums.where(F.col("total").isNotNull()).groupBy(step).applyInPandas(fit, f"{step} long, n_fitted long, base double, slopes array<double>")


def value_of(by: Gauge, features: Sequence[str]) -> Column:
    """The value that a row's model of models_before() gives the row."""
    centre = dict(zip(by.columns, by.centre))
    return sum((F.col("slopes")[i] * (F.col(f).cast("double") - float(centre[f])) for i, f in enumerate(features)), F.col("base"))
