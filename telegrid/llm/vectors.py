"""Vectors as matrices, and the rows of a vector table that take part."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(column: pd.Series) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    return np.array(column.tolist(), np.float64) if len(column) else np.zeros((0, 1))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow or underflow on the way."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def finite(vector: str) -> Column:
    """Whether a column of doubles is given and has neither null nor non-finite entries."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def padded(vector: str, dims: int) -> Column:
    """A column of doubles with zeros behind it, up to `dims` entries."""
    return F.concat(F.col(vector), F.array_repeat(F.lit(0.0), F.lit(dims) - F.size(vector)))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) of the rows whose vector has a direction.

    Null, empty and zero vectors and those with a null or non-finite
    component are left out, as are rows without an id.  An id given several
    times keeps its smallest vector.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & finite("v") & F.exists("v", lambda x: x != 0.0))
    return rows.groupBy("id").agg(F.min("v").alias("v"))
