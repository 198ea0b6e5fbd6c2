"""Ordered gap filling without a single-partition window.

A window ordered over a whole series would pull each series into one task.
Instead time is cut into day-wide chunks: the fill runs inside each
(keys, chunk) partition, and the value a chunk inherits from earlier (or
later) chunks comes from a small per-chunk summary table, filled with a
window over chunks and joined back.  A series of a year is 365 summary
rows, so the carry step stays tiny whatever the row volume.

The summaries are aggregated from the rows before the window runs, so the
window itself is evaluated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CHUNK_MS
from ..functions.time import floor_ms

CHUNK = "_chunk"


def with_chunk(df: DataFrame, order: str = "bucket_ms", chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Add the chunk column the fills partition on (idempotent)."""
    if CHUNK in df.columns:
        return df
    return df.withColumn(CHUNK, floor_ms(order, chunk_ms))


def _known_at(c: str, order: str):
    return F.when(F.col(c).isNotNull(), F.col(order))


def forward_fill(df: DataFrame, columns: Sequence[str], keys: Sequence[str],
                 order: str = "bucket_ms", chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Carry each column's last non-null value forward, without limit.

    Rows keep their other columns.  Values before a column's first non-null
    stay null.  The result keeps the chunk column; drop it when done.
    """
    columns = list(columns)
    x = with_chunk(df, order, chunk_ms)
    others = [c for c in x.columns if c not in columns]
    w = Window.partitionBy(*keys, CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = x.select(*others, *[F.last(c, ignorenulls=True).over(w).alias(c) for c in columns])

    # Each chunk's last known value per column, then the latest of those
    # from strictly earlier chunks.
    last_known = x.groupBy(*keys, CHUNK).agg(
        *[F.max_by(F.col(c), _known_at(c, order)).alias(f"_k{i}") for i, c in enumerate(columns)]
    )
    wc = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_known.select(
        *keys, CHUNK, *[F.last(f"_k{i}", ignorenulls=True).over(wc).alias(f"_c{i}") for i in range(len(columns))]
    )
    out = filled.join(carry, [*keys, CHUNK], "left")
    return out.select(*others, *[F.coalesce(F.col(c), F.col(f"_c{i}")).alias(c) for i, c in enumerate(columns)])


def interpolate(df: DataFrame, column: str, keys: Sequence[str], order: str = "bucket_ms",
                chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Linear fill of `column` between known rows, by the `order` value.

    On a dense grid the order value is proportional to the row position, so
    this is positional interpolation.  Leading nulls stay null; trailing
    nulls take the last known value.  Returns the chunk column as well.
    """
    x = with_chunk(df, order, chunk_ms)
    known = F.when(F.col(column).isNotNull(), F.struct(F.col(order).alias("t"), F.col(column).alias("v")))
    x = x.withColumn("_known", known)

    ends = x.groupBy(*keys, CHUNK).agg(
        F.max_by(F.col("_known"), _known_at(column, order)).alias("_last_known"),
        F.min_by(F.col("_known"), _known_at(column, order)).alias("_first_known"),
    )
    wk = Window.partitionBy(*keys)
    carry = ends.select(
        *keys, CHUNK,
        F.last("_last_known", ignorenulls=True).over(
            wk.orderBy(F.col(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)).alias("_cprev"),
        F.last("_first_known", ignorenulls=True).over(
            wk.orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)).alias("_cnext"),
    )

    base = Window.partitionBy(*keys, CHUNK)
    fwd = base.orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = base.orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = (x.withColumn("_prev", F.last("_known", ignorenulls=True).over(fwd))
          .withColumn("_next", F.last("_known", ignorenulls=True).over(bwd))
          .drop("_known"))
    x = x.join(carry, [*keys, CHUNK], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_cprev"))
    nxt = F.coalesce(F.col("_next"), F.col("_cnext"))
    t = F.col(order)
    value = (
        F.when(F.col(column).isNotNull(), F.col(column))
        .when(prev.isNotNull() & nxt.isNotNull(),
              prev["v"] + (nxt["v"] - prev["v"]) * (t - prev["t"]).cast("double") / (nxt["t"] - prev["t"]).cast("double"))
        .when(prev.isNotNull(), prev["v"])
    )
    return x.withColumn(column, value).drop("_prev", "_next", "_cprev", "_cnext")
