"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegrid.session import materialize


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of n nodes by the links (a, b)."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        if not len(a):
            break
        np.minimum.at(root, high, low)
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up
    return root


def forest(ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links reduced to one per node: (id, smallest id it reaches here)."""
    nodes, at = np.unique(np.concatenate([ids_a, ids_b]), return_inverse=True)
    root = local_roots(len(nodes), at[: len(ids_a)], at[len(ids_a):])
    own = root != np.arange(len(nodes))
    return nodes[own], nodes[root[own]]


def _reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold a task's links into a forest while they arrive."""
    a = b = np.zeros(0, np.int64)
    for batch in batches:
        a = np.concatenate([a, batch["a"].to_numpy()])
        b = np.concatenate([b, batch["b"].to_numpy()])
        a, b = forest(a, b)
    yield pd.DataFrame({"a": a, "b": b})


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id that has a link to another id.

    links: columns a and b, long; direction and repeats do not matter, and a
    link from an id to itself or to null is ignored.  component_id is the
    smallest id of the component.

    Each task first folds its links into a forest, so that a group of n
    copies leaves n links at most.  Then rounds of contraction follow: every
    node takes the neighbour (or itself) that comes first in a random order
    as its representative, and links between representatives remain.  Their
    number falls by a constant factor a round, whatever the graph's shape,
    and no task ever holds a node's whole neighbourhood.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    edges = materialize(links.mapInPandas(_reduce, "a long, b long").distinct(), "links")
    nodes = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct()
    members = materialize(nodes.withColumn("at", F.col("id")), "nodes")
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        # The same order serves two rounds: a star then vanishes in them.
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn // 2), c).alias("order"), c.alias("id"))
        best = both.groupBy("a").agg(F.min(rank(F.col("b"))).alias("near"))
        step = materialize(best.select(F.col("a").alias("node"), F.least("near", rank(F.col("a")))["id"].alias("to")), "step")
        to_a, to_b = (step.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        moved = edges.join(to_a, "a").join(to_b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        edges = materialize(moved.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        members = materialize(members.join(step.withColumnRenamed("node", "at"), "at", "left")
                              .select("id", F.coalesce("to", "at").alias("at")), "nodes")
        turn += 1
    smallest = members.groupBy("at").agg(F.min("id").alias("component_id"))
    return members.join(materialize(smallest, "roots"), "at").select("id", "component_id")
