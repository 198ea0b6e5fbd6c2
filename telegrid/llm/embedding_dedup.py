"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random sign flips and fast Hadamard transforms; its
hash is the axis it then lies closest to.  A bucket combines two such hashes.
Each vector is put into the few likeliest buckets of every table, and the
vectors that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegrid.session import materialize

from .common import tasks_for
from .components import connected_components, forest
from .vectors import matrix, unit, usable

#: Candidates of either hash that are combined into buckets to probe.
NEXT_AXES = 4


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; its length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x


def nearest_axes(x: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """After a pseudo-random rotation, each row's closest signed axes and how
    much farther than the first each is."""
    rng = np.random.default_rng(seed)
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], x.shape[1])) / np.sqrt(x.shape[1])
    size = np.abs(x)
    order = np.argsort(-size, axis=1, kind="stable")[:, :NEXT_AXES]
    top = np.take_along_axis(size, order, 1)
    return 2 * order + (np.take_along_axis(x, order, 1) < 0), top[:, :1] - top


def buckets(rows: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """The `probes` likeliest buckets of each unit row in every table:
    shape (rows, tables * probes), table by table, likeliest first."""
    width = 1 << max(2, (rows.shape[1] - 1).bit_length())
    x = np.zeros((len(rows), width))
    x[:, : rows.shape[1]] = rows
    out = []
    for table in range(tables):
        (first, loss_1), (second, loss_2) = nearest_axes(x, 2 * table), nearest_axes(x, 2 * table + 1)
        code = (first[:, :, None] * 2 * width + second[:, None, :]).reshape(len(x), -1)
        loss = (loss_1[:, :, None] + loss_2[:, None, :]).reshape(len(x), -1)
        best = np.argsort(loss, axis=1, kind="stable")[:, :probes]
        out.append(np.take_along_axis(code, best, 1) + table * 4 * width * width)
    return np.concatenate(out, axis=1)


def _met_before(a: np.ndarray, b: np.ndarray, bucket: int) -> np.ndarray:
    """Whether paired rows share a bucket that comes before `bucket`."""
    out = np.zeros(len(a), bool)
    for k in range(a.shape[1]):
        shared = (a[:, k, None] == b).any(axis=1) & (a[:, k] < bucket)
        out |= shared
    return out


def compare(x: dict, y: dict, bucket: int, least: float, same: bool, step: int = 512) -> Iterator[tuple]:
    """Linked pairs (i, j) between two blocks of a bucket that no earlier
    bucket has found, a few rows of x at a time."""
    for k in range(0, len(x["v"]), step):
        i, j = np.nonzero(x["v"][k:k + step] @ y["v"].T >= least)
        i = i + k
        if same:
            i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 1 << 17):
            p, q = i[part:part + (1 << 17)], j[part:part + (1 << 17)]
            new = ~_met_before(x["codes"][p], y["codes"][q], bucket)
            yield p[new], q[new]


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.95,
                     tables: int = 6, probes: int = 4, block: int = 2048) -> DataFrame:
    """(id, n_links, component_id) per row of `vectors`.

    Vectors with a cosine of at least `least_cosine`, in double precision,
    are linked.  n_links counts the other vectors linked directly,
    component_id is the smallest id reachable by links, itself included.
    With the default tables and probes a pair at cosine 0.95 in 64 dimensions
    is missed about once in a million; closer pairs more rarely.

    Null, zero and non-finite vectors link with nothing.  An id given several
    times counts as one vector, its smallest, and returns one row for every
    row given; a row without an id returns null, 0, null.  Equal vectors are
    compared once for all.  A bucket of more than `block` vectors is dealt to
    several tasks, one for each pair of its blocks; links are counted and
    reduced to a forest there, so pairs never leave a task.
    """
    rows = materialize(usable(vectors, id_col, vector_col), "usable_vectors")
    kinds = materialize(rows.groupBy("v").agg(F.min("id").alias("kind"), F.count("*").alias("copies")), "vector_kinds")

    def hash_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["v"].str.len()):
                v = unit(matrix(part["v"]))
                codes = buckets(v, tables, probes)
                yield pd.DataFrame({"kind": part["kind"].to_numpy(), "copies": part["copies"].to_numpy(), "codes": list(codes), "v": list(v)})

    hashed = materialize(kinds.mapInPandas(hash_rows, "kind long, copies long, codes array<long>, v array<double>"), "hashed_vectors")
    members = hashed.select("kind", F.size("v").alias("dims"), F.explode("codes").alias("bucket"))
    full = members.groupBy("dims", "bucket").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / block).cast("int"))
    full = materialize(full.select("dims", "bucket", "blocks"), "full_buckets")
    # Block i of a bucket meets every block: the task (low, high) compares two.
    own = F.pmod(F.xxhash64("kind"), F.col("blocks")).cast("int")
    sent = (hashed.withColumn("dims", F.size("v")).withColumn("bucket", F.explode("codes")).join(full, ["dims", "bucket"])
            .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("dims", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "kind", "copies", "codes", "v"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = held[["dims", "bucket", "low", "high"]].iloc[-1]
            open_ = (held[["dims", "bucket", "low", "high"]] == last).all(axis=1).to_numpy()
            yield link_groups(held[~open_])
            held = held[open_]
        if held is not None:
            yield link_groups(held)

    def link_groups(table: pd.DataFrame) -> pd.DataFrame:
        kinds_, counts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(table):
            key = table[["dims", "bucket", "low", "high"]].to_numpy()
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1), len(table)]
            ids, copies, own_ = (table[c].to_numpy() for c in ("kind", "copies", "own"))
            v_all, codes_all = table["v"].to_numpy(), table["codes"].to_numpy()
            for s, e in zip(cuts[:-1], cuts[1:]):
                if e - s < 2:
                    continue
                _, bucket, low, high = key[s]
                at = np.arange(s, e)
                sides = [at[own_[s:e] == side] for side in ((low,) if low == high else (low, high))]
                blocks = [{"v": np.stack(v_all[i]), "codes": np.stack(codes_all[i])} if len(i) else None for i in sides]
                if blocks[0] is None or blocks[-1] is None:
                    continue
                for i, j in compare(blocks[0], blocks[-1], bucket, least_cosine, low == high):
                    i, j = sides[0][i], sides[-1][j]
                    found = np.bincount(np.concatenate([i, j]) - s, np.concatenate([copies[j], copies[i]]), e - s).astype(np.int64)
                    hit = np.flatnonzero(found)
                    a, b = forest(ids[i], ids[j])
                    to = dict(zip(a.tolist(), b.tolist()))
                    kinds_.append(ids[s + hit])
                    counts.append(found[hit])
                    ends.append(np.array([to.get(x, x) for x in ids[s + hit].tolist()], np.int64))
        return pd.DataFrame({"kind": np.concatenate(kinds_), "links": np.concatenate(counts), "to": np.concatenate(ends)})

    tasks = tasks_for(hashed.count() * tables * probes, 50_000, vectors.sparkSession.sparkContext.defaultParallelism)
    key = ["dims", "bucket", "low", "high"]
    found = materialize(sent.repartition(tasks, *key).sortWithinPartitions(*key).mapInPandas(link, "kind long, links long, to long"), "vector_links")
    groups = connected_components(found.select(F.col("kind").alias("a"), F.col("to").alias("b")))
    per_kind = (kinds.join(found.groupBy("kind").agg(F.sum("links").alias("links")), "kind", "left")
                .join(groups.withColumnRenamed("id", "kind"), "kind", "left")
                .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "kind").alias("component_id")))
    result = rows.join(per_kind, "v").select("id", "n_links", "component_id")
    given = vectors.select(F.col(id_col).cast("long").alias("id"))
    return given.join(result, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
