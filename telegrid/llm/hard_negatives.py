"""Hard negatives from Hilbert-ordered blocks with zone maps.

All vectors are stored in the order of a Hilbert curve, in blocks that know
the least and greatest value of every dimension.  Interval arithmetic then
bounds the scores an anchor can reach in a block, and only blocks that may
hold a score the anchor looks for are read.  No bound drops a true result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telegrid.session import materialize

from .common import tasks_for
from .hilbert import hilbert_keys
from .vectors import finite, padded

#: Bits per dimension of the cells that the curve orders.
CURVE_BITS = 4
#: No score is as large: components are clamped so that it holds.
FAR = 2**55
_BLOCK = "block long, least binary, most binary, kinds binary, ids binary, labels binary, anchors binary, v binary"


def _rows(packed: pd.Series) -> np.ndarray:
    """Packed vectors as a matrix of doubles."""
    return np.frombuffer(b"".join(packed), np.int32).reshape(len(packed), -1).astype(np.float64)


def curve_order(low: int, high: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds every row's place on the curve through the cube from low to high."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                v = np.array(batch["v"].tolist(), np.int64)
                cells = (v - low) * (1 << CURVE_BITS) // (high - low + 1)
                yield batch.assign(key=hilbert_keys(cells, CURVE_BITS), v=[r.tobytes() for r in v.astype(np.int32)])

    return run


def pack(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Every `size` rows of an ordered partition as one block with its zone map."""
    def block(rows: pd.DataFrame, number: int) -> pd.DataFrame:
        v, labels = _rows(rows["v"]).astype(np.int32), rows["label"].to_numpy(np.int64)
        parts = [v.min(axis=0), v.max(axis=0), np.unique(labels), rows["id"].to_numpy(np.int64), labels, rows["anchor"].to_numpy(bool), v]
        names = ["least", "most", "kinds", "ids", "labels", "anchors", "v"]
        return pd.DataFrame({"block": [(TaskContext.get().partitionId() << 32) + number], **{n: [p.tobytes()] for n, p in zip(names, parts)}})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, number = None, 0
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while len(held) >= size:
                yield block(held[:size], number)
                held, number = held[size:], number + 1
        if held is not None and len(held):
            yield block(held, number)

    return run


class Block:
    """One block's rows."""

    def __init__(self, packed: pd.Series):
        self.ids, self.labels = np.frombuffer(packed["ids"], np.int64), np.frombuffer(packed["labels"], np.int64)
        self.anchors = np.flatnonzero(np.frombuffer(packed["anchors"], bool))
        self.v = np.frombuffer(packed["v"], np.int32).reshape(len(self.ids), -1)

    def scores(self, v: np.ndarray) -> np.ndarray:
        """Exact inner products of rows of v with all rows here."""
        peak = np.abs(v).max(initial=0) * np.abs(self.v.astype(np.float64)).max(initial=0)
        kind = np.float64 if peak * v.shape[1] < 2**53 else np.int64
        return (v.astype(kind) @ self.v.T.astype(kind)).astype(np.int64)

    def best(self, score: np.ndarray, allowed: np.ndarray, most: int) -> np.ndarray:
        """Up to `most` allowed rows, highest score first, ties by smaller id."""
        at = np.flatnonzero(allowed)
        if len(at) > most:
            at = at[score[at] >= np.partition(score[at], -most)[-most]]
        return at[np.lexsort((self.ids[at], -score[at]))[:most]]


def first_windows(most: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Every anchor with the scores among which its positives are.

    Its own block already holds neighbours: the last of their `most` best
    is the least score that a positive can have.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, packed in batch.iterrows():
                b = Block(packed)
                for part in np.array_split(b.anchors, len(b.anchors) // 512 + 1):
                    low = []
                    for i, score in zip(part, b.scores(b.v[part].astype(np.float64))):
                        near = b.best(score, (b.labels == b.labels[i]) & (b.ids != b.ids[i]), most)
                        low.append(score[near[-1]] if len(near) == most else -FAR)
                    yield pd.DataFrame({
                        "anchor_id": b.ids[part], "label": b.labels[part], "v": [r.tobytes() for r in b.v[part]],
                        "home": packed["block"], "partner": b.ids[part], "low": np.array(low, np.int64), "high": FAR})

    return run


def may_hold(windows: pd.DataFrame, v: np.ndarray, zones: pd.DataFrame, same: bool) -> np.ndarray:
    """Which windows (rows) may find something in which blocks (columns).

    A component times a value between two bounds lies between its products
    with them; their sums bound the score.
    """
    least, most = _rows(zones["least"]).T, _rows(zones["most"]).T
    up, down = np.maximum(v, 0), np.minimum(v, 0)
    slack = np.abs(v) @ np.maximum(np.abs(least), np.abs(most)) * 1e-12
    out = up @ most + down @ least + slack >= windows["low"].to_numpy()[:, None]
    out &= up @ least + down @ most - slack <= windows["high"].to_numpy()[:, None]
    for i, packed in enumerate(zones["kinds"]):
        kinds = np.frombuffer(packed, np.int64)
        held = np.isin(windows["label"], kinds)
        out[:, i] &= held if same else ~held | (len(kinds) > 1)
    return out


def read_windows(blocks: DataFrame, windows: DataFrame, same: bool, most: int, zones_per_task: int = 512) -> DataFrame:
    """(anchor_id, partner, high, id, score, rank): the first `most` rows in
    every window of scores, of the anchor's own label (`same`) or of others.

    Windows come in chunks.  Zone maps say which blocks a chunk needs; each
    such pair is one group, whose size is that of a block and a chunk.
    """
    chunks = (windows.agg(F.max("chunk")).first()[0] or 0) + 1
    packs = tasks_for(blocks.count(), zones_per_task)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    zones = blocks.select("block", "least", "most", "kinds", F.pmod(F.xxhash64("block"), F.lit(packs)).cast("int").alias("pack"), every(chunks).alias("chunk"))
    asked = windows.select("chunk", "label", "v", "low", "high", every(packs).alias("pack"))

    def choose(zone: pd.DataFrame, window: pd.DataFrame) -> pd.DataFrame:
        if not len(zone) or not len(window):
            return pd.DataFrame({"block": [], "chunk": []})
        needed = may_hold(window, _rows(window["v"]), zone, same).any(axis=0)
        return zone.loc[needed, ["block", "chunk"]]

    pairs = materialize(zones.groupBy("pack", "chunk").cogroup(asked.groupBy("pack", "chunk")).applyInPandas(choose, "block long, chunk int"), "needed_blocks")

    def search(block: pd.DataFrame, window: pd.DataFrame) -> pd.DataFrame:
        names = ["anchor_id", "partner", "high"]
        found = [np.zeros((0, len(names) + 2), np.int64)]
        if len(block) and len(window):
            b = Block(block.iloc[0])
            window = window.sort_values("anchor_id")
            for start in range(0, len(window), 512):
                w = window[start:start + 512]
                w = w[may_hold(w, _rows(w["v"]), block, same)[:, 0]]
                # The windows of one anchor share its scores.
                _, first, of = np.unique(w["anchor_id"].to_numpy(), return_index=True, return_inverse=True)
                scores = b.scores(_rows(w["v"].iloc[first])) if len(w) else []
                for i, own, label, low in zip(of, w[names].to_numpy(), w["label"], w["low"]):
                    s = scores[i]
                    best = b.best(s, (s >= low) & (s <= own[2]) & ((b.labels == label) == same) & (b.ids != own[0]), most)
                    found.append(np.c_[np.tile(own, (len(best), 1)), b.ids[best], s[best]])
        return pd.DataFrame(np.concatenate(found), columns=[*names, "id", "score"])

    key = ["block", "chunk"]
    found = (blocks.join(pairs, "block").groupBy(*key).cogroup(windows.join(pairs, "chunk").groupBy(*key))
             .applyInPandas(search, "anchor_id long, partner long, high long, id long, score long"))
    order = Window.partitionBy("anchor_id", "partner").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
                   block: int = 4096, chunk: int = 4096) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Vectors are compared by the inner product of floor(scale * component),
    in whole numbers.  The positives of a row for which `is_anchor` holds are
    the `positives` nearest other rows of its label.  Each positive gets the
    first `negatives` rows of other labels that score at most as high as it,
    and at least `least_percent` of that.  Nearer rows come first, ties go to
    the smaller id.  A positive with a negative score has no such rows.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part; an id given several times keeps its smallest vector.
    Shorter vectors count as padded with zeros.  The result is exact: it
    depends neither on `block`, the vectors per block, nor on `chunk`, the
    anchors searched for together.  Vectors without structure need all blocks.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    given = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite("v"))
    dims, low, high = given.agg(F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    if not dims:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    limit = min(isqrt((FAR - 1) // dims), 2**31 - 1)
    whole = lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(limit))), F.lit(float(-limit)))).cast("int")
    clamp = lambda x: int(np.floor(min(max(x * scale, -limit), limit)))
    kept = given.groupBy("id").agg(F.min(F.struct("v", "label", "anchor")).alias("row"))
    kept = kept.select("id", "row.label", "row.anchor", F.transform(padded("row.v", dims), whole).alias("v"))
    placed = kept.mapInPandas(curve_order(min(0, clamp(low)), max(0, clamp(high))), "id long, label long, anchor boolean, v binary, key binary")
    ordered = materialize(placed, "curve_places").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    blocks = materialize(ordered.mapInPandas(pack(block), _BLOCK), "vector_blocks")

    anchors = materialize(blocks.mapInPandas(
        first_windows(positives), "anchor_id long, label long, v binary, home long, partner long, low long, high long"), "anchors")
    # Anchors that are near each other on the curve need much the same blocks.
    chunks = tasks_for(anchors.count(), chunk)
    anchors = materialize(anchors.repartitionByRange(chunks, "home", "anchor_id").withColumn("chunk", F.spark_partition_id()), "anchor_chunks")
    near = read_windows(blocks, anchors, True, positives).where("score >= 0")
    least = F.expr(f"({int(least_percent)} * score + 99) div 100")
    windows = near.select("anchor_id", F.col("id").alias("partner"), least.alias("low"), F.col("score").alias("high"))
    windows = materialize(windows.join(anchors.select("anchor_id", "label", "v", "chunk"), "anchor_id"), "negative_windows")
    found = read_windows(blocks, windows, False, negatives)
    return found.select("anchor_id", F.col("partner").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
