"""Document quality from random-indexing word vectors and a small network.

Every word has a fixed random index vector.  A word's context vector is the
sum of the index vectors of the words around it, over the whole corpus.  A
document is the mean of its words' context vectors, which a two-layer network
turns into a probability; a temperature fitted on rows kept apart calibrates
it.  The same is done for word shapes (letter case, digits, symbols), since
junk shows in them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import labelled_sample, shared, spread, summed_over_tasks

WORDS, SHAPES, DIMS, NONZERO, REACH = 1 << 14, 1 << 10, 48, 4, 2
#: Words whose numbers a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Words handled at once; longer texts are taken in several parts.
CHUNK = 1 << 17
_SHAPE = [(re.compile(p), s) for p, s in ((r"\d+", "0"), (r"[^\W\d_]+", ""), (r"(.)\1+", r"\1"))]


def _letters(word: str) -> str:
    return "A" if word.isupper() and len(word) > 1 else "a"


class Units:
    """Numbers for words and for their shapes."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def number(self, word: str) -> int:
        shape = _SHAPE[0][0].sub("0", word)
        shape = _SHAPE[1][0].sub(lambda m: _letters(m[0]), shape)
        shape = _SHAPE[2][0].sub(r"\1", shape)[:16]
        unit = zlib.crc32(word.encode("utf-8", "replace")) % WORDS * SHAPES + 1 + zlib.crc32(shape.encode("utf-8", "replace")) % (SHAPES - 1)
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[word] = unit
        return unit

    def of(self, texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(text's row, word number, shape number) of up to about CHUNK words at a time.

        A word that repeats the one before it has shape 0.
        """
        rows, units, held = [], [], 0
        get, number = self.known.get, self.number
        for row, text in enumerate(texts):
            words = text.split() if text else []
            for k in range(0, len(words), CHUNK):
                part = [get(w) or number(w) for w in words[k:k + CHUNK]]
                rows.append(np.full(len(part), row))
                units.append(np.array(part, np.int64))
                held += len(part)
                if held >= CHUNK:
                    yield self._split(rows, units)
                    rows, units, held = [], [], 0
        if held:
            yield self._split(rows, units)

    @staticmethod
    def _split(rows: list, units: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, unit = np.concatenate(rows), np.concatenate(units)
        word, shape = unit // SHAPES, unit % SHAPES
        shape[1:][(unit[1:] == unit[:-1]) & (row[1:] == row[:-1])] = 0
        return row, word, shape


def _index_vectors(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The few places where each unit's index vector is not zero, and the signs."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, DIMS, (size, NONZERO)), rng.choice([-1, 1], (size, NONZERO))


def _contexts(batches: Iterator[pd.DataFrame]) -> np.ndarray:
    """Context vectors of all words and shapes, summed over a task's texts."""
    units = Units()
    sums = [np.zeros(size * DIMS) for size in (WORDS, SHAPES)]
    index = [_index_vectors(size, seed) for seed, size in enumerate((WORDS, SHAPES))]
    for batch in batches:
        for row, *numbers in units.of(batch["text"]):
            for away in range(1, REACH + 1):
                near = row[away:] == row[:-away]
                for total, (places, signs), unit in zip(sums, index, numbers):
                    a, b = unit[away:][near], unit[:-away][near]
                    for x, y in ((a, b), (b, a)):
                        for k in range(NONZERO):
                            total += np.bincount(x * DIMS + places[y, k], signs[y, k], len(total))
    return np.rint(np.concatenate(sums))


@dataclass
class Network:
    """A two-layer network over scaled features, with a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        # Matrix products round a row by its place among the others; equal
        # texts must get equal scores.
        w1, b1, w2, b2 = self.layers
        hidden = np.tanh(np.einsum("nd,dh->nh", (x - self.mean) / self.scale, w1) + b1)
        return np.einsum("nh,h->n", hidden, w2) + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 40, seed: int = 5) -> Network:
    """Fit the network by Adam on four fifths of the rows and its temperature
    on the rest.  Without both labels it returns their share for every row."""
    if len(np.unique(y)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        width = x.shape[1]
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))])])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    apart, fit = order[: len(x) // 5], order[len(x) // 5:]
    net = Network(x[fit].mean(0), x[fit].std(0) + 1e-6, [rng.normal(size=(x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden), rng.normal(size=hidden) / np.sqrt(hidden), np.zeros(1)])
    z, t = (x - net.mean) / net.scale, y.astype(float)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.layers]
    step = 0
    for _ in range(epochs):
        mixed = rng.permutation(fit)
        for k in range(0, len(fit), 128):
            rows = mixed[k:k + 128]
            w1, b1, w2, b2 = net.layers
            h = np.tanh(z[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2[0], -30, 30))) - t[rows]) / len(rows)
            inner = error[:, None] * w2 * (1 - h * h)
            slopes = [z[rows].T @ inner + 1e-4 * w1, inner.sum(0), h.T @ error + 1e-4 * w2, np.array([error.sum()])]
            step += 1
            for w, g, (m, v) in zip(net.layers, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(apart):
        margin = net.margin(x[apart])
        loss = lambda heat: np.logaddexp(0, np.where(t[apart] > 0, -margin, margin) / heat).mean()
        net.temperature = min(np.geomspace(0.25, 8, 41), key=loss)
    return net


def _pool(texts: pd.Series, units: Units, vectors: list[np.ndarray]) -> np.ndarray:
    """Per text, the mean vectors of its words and shapes, the share of
    repeats and the logarithm of its length."""
    sums, count = np.zeros((len(texts), 2 * DIMS + 1)), np.zeros(len(texts))
    for row, word, shape in units.of(texts):
        starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        here = row[starts]
        for k, (unit, table) in enumerate(zip((word, shape), vectors)):
            sums[here, k * DIMS:(k + 1) * DIMS] += np.add.reduceat(table[unit], starts, axis=0)
        sums[here, -1] += np.add.reduceat((shape == 0).astype(float), starts)
        count[here] += np.diff(np.r_[starts, len(row)])
    return np.c_[sums / np.maximum(count, 1)[:, None], np.log1p(count)]


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  most_labelled: int = 20_000) -> DataFrame:
    """docs with the column quality_score: the chance, 0 to 1, of label 1.

    labels: (id, label 0 or 1); rows with a null are left out and an id given
    several times counts with its smallest label.  The network is fitted on
    at most `most_labelled` of them, word vectors on all texts.  Only the
    text is scored: an empty or null one gets the score of no words.
    Repeated rows get the same score.
    """
    text = F.col(text_col).cast("string")
    sums = summed_over_tasks(spread(docs.select(text.alias("text"))), _contexts)
    tables = []
    for part, size in ((sums[: WORDS * DIMS], WORDS), (sums[WORDS * DIMS:], SHAPES)):
        table = part.reshape(size, DIMS).astype(np.float32)
        tables.append(table / np.maximum(np.sqrt((table * table).sum(1, keepdims=True)), 1))
    vectors = shared(docs, tables)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units, tables = Units(), vectors()
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": list(_pool(batch["text"], units, tables))})

    sample = labelled_sample(docs.select(F.col(id_col), text.alias("text")), labels, label_col, most_labelled, id_col)
    rows = sample.select("text", "label").mapInPandas(features, "label int, x array<double>").toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, 2 * DIMS + 2))
    order = np.lexsort((rows["label"], *x.T))  # the same network whatever order the rows arrive in
    trained = shared(docs, train(x[order], rows["label"].to_numpy()[order]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        units, tables, model = Units(), vectors(), trained()
        for texts in batches:
            yield pd.Series(model.probability(_pool(texts, units, tables)))

    return spread(docs).withColumn("quality_score", score(text))
