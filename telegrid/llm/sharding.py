"""Balanced shards from global prefix sums of byte sizes."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telegrid.session import materialize

from .common import NO_ID

#: Bytes counted for every document besides its text.
OVERHEAD = 16
#: Groups of equal texts above this share of a shard are placed before the rest.
LARGE = 0.01


def _running(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number a task's rows and sum their sizes in the order they arrive."""
    rows = total = 0
    for batch in batches:
        batch["part"] = TaskContext.get().partitionId()
        batch["row"] = range(rows, rows + len(batch))
        batch["upto"] = batch["size"].cumsum() + total
        rows, total = rows + len(batch), int(batch["upto"].iloc[-1]) if len(batch) else total
        yield batch


def with_running_sums(rows: DataFrame, *order: str) -> DataFrame:
    """rows with `row`, their number in the given order over all tasks, and
    `upto`, the sum of sizes up to and with the row."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    summed = materialize(ordered.mapInPandas(_running, f"{columns}, part int, row long, upto long"), "running_sizes")
    totals = summed.groupBy("part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(totals.select("part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("rows", "bytes"))), "offsets")
    return summed.join(offsets, "part").select(
        *rows.columns, (F.col("row") + F.col("rows_before")).alias("row"), (F.col("upto") + F.col("bytes_before")).alias("upto"))


def place_groups(groups: list[tuple[int, int]], shards: int) -> tuple[dict[int, int], list[int]]:
    """({group: shard}, bytes per shard) of (group, bytes): the largest first,
    each to the shard that holds least."""
    loads = [(0, k) for k in range(shards)]
    home = {}
    for group, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        load, k = heapq.heappop(loads)
        home[group] = k
        heapq.heappush(loads, (load + size, k))
    return home, [load for load, _ in sorted(loads, key=lambda x: x[1])]


def cuts(loads: list[int], rest: int) -> list[float]:
    """Where `rest` more bytes are cut so that shards with these loads come
    as near to equal as they can: the inner ends of their stretches."""
    level, left = 0.0, sorted(loads)
    for n in range(1, len(left) + 1):
        level = (rest + sum(left[:n])) / n
        if n == len(left) or level <= left[n]:
            break
    return list(accumulate(max(0.0, level - load) for load in loads))[:-1]


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, print, size, text_crc32, shard, slot) per row of docs.

    Documents are put in the order of a hash of their text, so equal texts
    stand together, then of their id.  That order is cut where the running
    sum of sizes (UTF-8 bytes plus 16; a null text has none) reaches equal
    shares, into shards 0 to shards - 1.  Equal texts share a shard, unless
    they alone are larger than one: groups above a hundredth of a shard are
    placed first, and the cuts leave room for them; a cut that falls into a
    smaller group moves to its nearer end.  slot numbers a shard's rows from
    0.  Repeated rows are kept, each with its own slot; a row without an id
    comes after its equals and returns null.

    Only ids, hashes and sizes are sorted, over all tasks; running sums start
    from the totals of the tasks before.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text_col).alias("print"),
                       (F.coalesce(F.octet_length(text_col), F.lit(0)) + OVERHEAD).cast("long").alias("size"),
                       F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"))
    rows = materialize(rows, "text_sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    # At most a hundred such groups fit each shard.
    large = rows.groupBy("print").agg(F.sum("size").alias("bytes")).where((F.col("bytes") > LARGE * share) & (F.col("bytes") <= share)).collect()
    home, loads = place_groups([tuple(g) for g in large], shards)
    homes = rows.sparkSession.createDataFrame(list(home.items()), "print long, shard int")
    placed = rows.join(F.broadcast(homes), "print")
    rest = with_running_sums(rows.join(F.broadcast(homes), "print", "left_anti"), "print", "id")

    ends = F.lit(cuts(loads, total - sum(loads))).cast("array<double>")
    shard_at = lambda place: F.size(F.filter(ends, lambda end: end <= place))
    start = F.col("upto") - F.col("size")
    # At most one group of equal texts lies across each cut.
    crossed = materialize(rest.where(shard_at(start) < shard_at(F.col("upto"))).select("print").distinct(), "cut_texts")
    groups = rest.join(crossed, "print").groupBy("print").agg(F.min(start).alias("start"), F.max("upto").alias("end"))
    whole = groups.where(F.col("end") - F.col("start") <= share).select("print", shard_at((F.col("start") + F.col("end")) / 2).alias("whole"))
    rest = rest.join(materialize(whole, "whole_texts"), "print", "left").withColumn("shard", F.coalesce("whole", shard_at(F.col("upto") - F.col("size") / 2)))

    dealt = materialize(placed.unionByName(rest.select(placed.columns)), "dealt_rows")
    numbered = with_running_sums(dealt, "shard", "print", "id")
    first = materialize(dealt.groupBy("shard").count().select(
        "shard", F.coalesce(F.sum("count").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first")), "shard_starts")
    return numbered.join(first, "shard").select(F.when(F.col("id") != NO_ID, F.col("id")).alias("id"), "print", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
