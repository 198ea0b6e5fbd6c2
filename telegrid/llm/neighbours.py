"""Approximate nearest neighbours with a hash-prefix forest.

Every tree gives a vector a string of 52 bits, each the side of a random
hyperplane, and keeps all vectors sorted by their strings, cut into ranges that
Spark spreads over tasks.  A query is sorted in with them, so it lies beside
the vectors that share the longest prefixes with it, and takes those as its
first candidates.  They tell how short a prefix must be for nearer vectors not
to be missed.  Queries whose ranges held all such prefixes are done; the others
ascend in all trees at once to that prefix length and take every vector below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telegrid.session import materialize

from .common import tasks_for
from .vectors import matrix, usable

#: Bits of a hash string; a double holds such a number exactly.
BITS = 52
#: Queries with equal vectors are answered together, in up to this many groups.
GROUPS = 64


def hash_strings(v: np.ndarray, trees: int) -> np.ndarray:
    """The hash string of every row in every tree, first bit highest."""
    rng = np.random.default_rng(11)
    worth = 2.0 ** np.arange(BITS)[::-1]
    return np.array([(v @ rng.normal(size=(v.shape[1], BITS)) > 0) @ worth for _ in range(trees)]).astype(np.int64)


def inner(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products that do not depend on which other rows are compared."""
    return (rows * query).sum(axis=-1)


def common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first bits two hash strings share."""
    return BITS - np.frexp((a ^ b).astype(float))[1]


def beside(v: np.ndarray, ids: np.ndarray, strings: np.ndarray, q: np.ndarray, asked: np.ndarray, k: int, reach: int) -> tuple[np.ndarray, ...]:
    """The best k of the `reach` vectors on either side of each query.

    `strings` are sorted.  Returns per query the prefix length from which on
    no vector was left out (BITS + 1: none), and positions and inner products,
    best first; places without a vector have the product -inf.
    """
    at = np.searchsorted(strings, asked)
    low, high = np.maximum(at - reach, 0), np.minimum(at + reach, len(strings))
    whole = 1 + np.maximum(common_prefix(asked, strings[low.clip(max=len(strings) - 1)]), common_prefix(asked, strings[high - 1]))
    places, scores = [], []
    for k0 in range(0, len(q), 64):
        part = slice(k0, k0 + 64)
        place = low[part, None] + np.arange(min(2 * reach, len(strings)))
        inside = place < high[part, None]
        place = np.where(inside, place, 0)
        score = np.where(inside, inner(v[place], q[part, None]), -np.inf)
        best = np.lexsort((ids[place], -score))[:, :k]
        places.append(np.take_along_axis(place, best, 1))
        scores.append(np.take_along_axis(score, best, 1))
    return whole, np.concatenate(places), np.concatenate(scores)


def below(v: np.ndarray, q: np.ndarray, depth: np.ndarray, least: np.ndarray, trees: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per query, the vectors that share its first `depth` bits in any tree and
    have an inner product of `least` or more: positions and products."""
    strings = hash_strings(v, trees)
    order = np.argsort(strings, axis=1, kind="stable")
    span = np.int64(1) << (BITS - depth)
    low = hash_strings(q, trees) // span * span
    ranges = [(np.searchsorted(s[o], a), np.searchsorted(s[o], a + span)) for s, o, a in zip(strings, order, low)]
    for n in range(len(q)):
        mark = np.zeros(len(v), bool)
        for o, (first, last) in zip(order, ranges):
            mark[o[first[n]:last[n]]] = True
        found = np.flatnonzero(mark)
        score = inner(v[found], q[n])
        near = score >= least[n]
        yield found[near], score[near]


def nearest(queries: DataFrame, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
            trees: int = 24, missed: float = 0.03, reach: int = 128, rows_per_task: int = 65_536, block: int = 16_384,
            queries_per_task: int = 16_384) -> DataFrame:
    """(query_id, rank, id, score): the k rows of `vectors` with the largest
    inner product for each row of `queries`, nearest first, ties to the
    smaller id, never the query's own id.

    A query is done once a vector as near as its k-th best so far would have
    been found but for a chance of `missed`.  Where vectors lie in clusters,
    the `reach` vectors on either side of it in each tree are enough, and what
    is shuffled grows in proportion to the table.  Queries without near
    neighbours go on to search all blocks of about `block` vectors, up to
    `queries_per_task` of them at a time.  About 1 - missed of the true
    neighbours are found either way.

    Null, zero and non-finite vectors and rows without an id take no part on
    either side; an id given several times keeps its smallest vector.  With
    fewer than k other vectors, all are returned.  Vectors whose lengths
    differ are only compared with queries of the same length.
    """
    spark = vectors.sparkSession
    cores = spark.sparkContext.defaultParallelism
    wanted = k + 1  # the query's own row may be among them
    single = all(df.schema[vector_col].dataType.simpleString() == "array<float>" for df in (queries, vectors))

    @F.pandas_udf("array<long>")
    def strings(v: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(v), dtype=object)
        for _, part in v.reset_index(drop=True).groupby(v.map(len).to_numpy()):
            out[part.index] = list(hash_strings(matrix(part), trees).T)
        return out

    def hashed(df: DataFrame) -> DataFrame:
        length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
        return df.select("*", F.size("v").alias("dims"), length.alias("length"), strings("v").alias("strings"))

    def given(df: DataFrame) -> DataFrame:
        return usable(df, id_col, vector_col).withColumn("v", F.col("v").cast("array<float>" if single else "array<double>"))

    # Of equal vectors only those with the smallest ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    index = materialize(hashed(given(vectors).withColumn("copy", copy).where(F.col("copy") <= wanted).drop("copy")), "indexed_vectors")
    same = Window.partitionBy("v", F.pmod(F.xxhash64("id"), F.lit(GROUPS)))
    members = materialize(given(queries).withColumn("query", F.min("id").over(same)), "query_vectors")
    asked = materialize(hashed(members.where("id = query").drop("query")), "distinct_queries")
    n_index, longest = index.agg(F.count("*"), F.max("length")).first()
    n_asked = asked.count()

    def look_beside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(batches)
        if not rows:
            return
        for _, part in pd.concat(rows).groupby(["dims", "tree"]):
            part = part.sort_values("string", kind="stable")
            q, v = part[part["asks"]], part[~part["asks"]]
            if not len(q):
                continue
            out = pd.DataFrame({"query": q["id"], "whole": BITS + 1, "less": [[]] * len(q), "id": [[]] * len(q)})
            if len(v):
                ids = v["id"].to_numpy()
                whole, place, score = beside(matrix(v["v"]), ids, v["string"].to_numpy(), matrix(q["v"]), q["string"].to_numpy(), wanted, reach)
                real = score > -np.inf
                out["whole"] = whole
                out["less"] = [-s[r] for s, r in zip(score, real)]
                out["id"] = [ids[p[r]] for p, r in zip(place, real)]
            yield out

    row = lambda df, asks: df.select(F.lit(asks).alias("asks"), "dims", "id", "v", F.posexplode("strings").alias("tree", "string"))
    tasks = tasks_for(trees * (n_index + n_asked), rows_per_task, cores)
    ranges = row(index, False).unionByName(row(asked, True)).repartitionByRange(tasks, "dims", "tree", "string", "id")
    seen = ranges.mapInPandas(look_beside, "query long, whole int, less array<double>, id array<long>")
    near = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("less", "id")))))
    first = seen.groupBy("query").agg(F.collect_list("whole").alias("whole"), F.slice(near, 1, wanted).alias("near"))
    first = first.join(asked.select(F.col("id").alias("query"), "length"), "query")
    last = F.when(F.size("near") == wanted, -F.element_at("near", -1)["less"])
    first = first.withColumn("last", last).withColumn("agree", agreement(F.col("last"), F.col("length") * F.lit(longest)))
    chance = F.aggregate("whole", F.lit(1.0), lambda p, bits: p * F.when(bits > BITS, 1.0).otherwise(1 - F.pow("agree", bits)))
    first = materialize(first.withColumn("done", F.coalesce(chance <= missed, F.lit(False))), "first_neighbours")
    found = first.select("query", F.inline("near"))

    ascending = first.where(~F.col("done")).select(F.col("query").alias("id"), "last", "agree")
    n_ascending = ascending.count()
    if n_ascending:
        found = found.unionByName(ascend(asked.join(ascending, "id"), index, trees, missed, tasks_for(n_ascending, queries_per_task),
                                         tasks_for(n_index, block, cores))).distinct()
    pairs = members.select(F.col("id").alias("query_id"), "query").join(found, "query").where(F.col("id") != F.col("query_id"))
    order = Window.partitionBy("query_id").orderBy("less", "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", (-F.col("less")).alias("score"))


def agreement(product: Column, most: Column) -> Column:
    """The chance that a random hyperplane leaves two vectors on one side, given
    their inner product and the most it could be."""
    cosine = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(product, most)))
    return 1 - F.acos(cosine) / np.pi


def ascend(asked: DataFrame, index: DataFrame, trees: int, missed: float, chunks: int, blocks: int) -> DataFrame:
    """(query, less, id): what queries find below the prefixes that are short
    enough for them, in every block of the index; less is the negative product."""
    needed = np.log(1 - missed ** (1 / trees))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query": [], "less": [], "id": []})
        with np.errstate(divide="ignore", invalid="ignore"):
            depth = np.floor(needed / np.log(left["agree"].to_numpy(float)))
        depth = np.nan_to_num(depth, nan=0, posinf=BITS, neginf=BITS).clip(0, BITS).astype(np.int64)
        least = left["last"].fillna(-np.inf).to_numpy(float)
        hits = list(below(matrix(right["v"]), matrix(left["v"]), depth, least, trees))
        return pd.DataFrame({"query": np.repeat(left["id"].to_numpy(), [len(p) for p, _ in hits]),
                             "less": -np.concatenate([s for _, s in hits]),
                             "id": right["id"].to_numpy()[np.concatenate([p for p, _ in hits])]})

    deal = lambda df, own, n, other, m, *more: df.select(
        "dims", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other), "id", "v", *more)
    key = ["dims", "block", "chunk"]
    left = deal(asked, "chunk", chunks, "block", blocks, "last", "agree").repartition(blocks * chunks, *key)
    right = deal(index, "block", blocks, "chunk", chunks).repartition(blocks * chunks, *key)
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(search, "query long, less double, id long")
