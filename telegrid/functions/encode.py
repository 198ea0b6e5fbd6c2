"""Scalar encoders that turn raw values into feature columns.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so that aggregates skip it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def split_code(c, width: int = 4) -> tuple[Column, Column]:
    """First `width` characters of a code and its remainder, exactly.

    No trimming and no case folding; a code shorter than `width` keeps its
    short prefix, which then matches no vocabulary entry of full width.
    """
    c = _col(c)
    return F.substring(c, 1, width), F.substr(c, F.lit(width + 1))


def group_prefix(c, width: int = 4) -> Column:
    """The subsystem group of a command code: its first `width` characters."""
    return F.substring(_col(c), 1, width)


def count_matches(c, vocabulary: Iterable[str], names: Sequence[str] | None = None) -> list[Column]:
    """Aggregate columns counting rows whose value equals each entry exactly."""
    c = _col(c)
    vocabulary = list(vocabulary)
    names = list(names) if names is not None else vocabulary
    return [F.count_if(c == F.lit(v)).alias(n) for v, n in zip(vocabulary, names)]


def one_hot(c, vocabulary: Iterable[str], names: Sequence[str] | None = None) -> list[Column]:
    """0/1 column per category by exact match; unknown or null gives zeros."""
    c = _col(c)
    vocabulary = list(vocabulary)
    names = list(names) if names is not None else vocabulary
    return [F.coalesce((c == F.lit(v)).cast("int"), F.lit(0)).alias(n) for v, n in zip(vocabulary, names)]


def keyword_flags(c, keywords: Iterable[str]) -> list[Column]:
    """0/1 column per keyword: case-sensitive substring; null text gives 0."""
    c = _col(c)
    return [F.coalesce(c.contains(F.lit(k)).cast("int"), F.lit(0)).alias(k) for k in keywords]


def cooccurrence_flags(pairs: Iterable[tuple[str, str]], names: Sequence[str]) -> list[Column]:
    """1 when both counts of a pair are positive, else 0."""
    return [((F.col(a) > 0) & (F.col(b) > 0)).cast("int").alias(n) for (a, b), n in zip(pairs, names)]


def cos_degrees(c) -> Column:
    """Cosine of an angle given in degrees."""
    return F.cos(F.radians(_col(c)))


def received_energy(angle, distance, p_max: float = 2e17) -> Column:
    """p_max * cos(angle in degrees) / distance squared.

    Null when either input is null or the distance is 0 (instead of an
    infinity); negative values are kept.
    """
    d = _col(distance)
    return F.try_divide(F.lit(p_max) * cos_degrees(angle), d * d)
