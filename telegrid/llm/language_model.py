"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word's number from the two words before and
the two after it.  Words that share a number divide its probability by how
often the corpus has each, so every word has a probability of its own.  A
document's score is the sum of the log probabilities that its words get from
both sides.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegrid.session import materialize

from .common import shared, spread, summed_over_tasks

#: Words are numbered by a hash into GROUPS * GROUPS, so that a word is
#: predicted in two steps, its group and then its place in the group.
GROUPS = 64
VOCABULARY = GROUPS * GROUPS
#: The number that stands for the places before and after a text.
EDGE = VOCABULARY
WIDTH, REACH = 24, (-2, -1, 1, 2)
BLOCK = 1024  # words scored at once
REMEMBERED = 500_000
#: Words that make up at least one in so many of the corpus are known to every
#: task; there are at most this many.  The others are looked up by a join.
COMMON = 500_000
CHUNK = 1 << 16
TEXTS = 256  # texts split at once
#: Weights are summed as whole multiples of this, in any order alike.
GRAIN = 2.0**-40
#: The same for the logarithms of words' shares.
FINE = 2.0**-32


def number_of(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % VOCABULARY


def split_words(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
    """(text's row, place in the list, distinct words) of every word, some
    texts at a time."""
    for start in range(0, len(texts), TEXTS):
        parts = pc.utf8_split_whitespace(pa.array(texts.iloc[start:start + TEXTS], pa.string()))
        row, word = pc.list_parent_indices(parts).to_numpy(), pc.list_flatten(parts)
        real = pc.not_equal(word, "").to_numpy(zero_copy_only=False)
        coded = word.filter(pa.array(real)).dictionary_encode()
        yield row[real] + start, coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()


def neighbours(row: np.ndarray, number: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """(which words, their four neighbours' numbers) of up to CHUNK words at a
    time.  Edges stand between the words of different texts."""
    if not len(row):
        return
    at = np.arange(len(row)) + 2 * (row - row[0] + 1)
    line = np.full(at[-1] + 3, EDGE)
    line[at] = number
    for k in range(0, len(row), CHUNK):
        yield slice(k, k + CHUNK), line[at[k:k + CHUNK, None] + np.array(REACH)]


def numbers_of(words: list[str]) -> np.ndarray:
    return np.fromiter(map(number_of, words), np.int64, len(words))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's words with their numbers and counts, in tables of bounded length."""
    def table() -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series(list(seen), dtype=object), "number": numbers_of(list(seen)), "n": list(seen.values())})

    seen: Counter[str] = Counter()
    for batch in batches:
        for _, code, words in split_words(batch["text"]):
            seen.update(dict(zip(words, np.bincount(code, minlength=len(words)).tolist())))
            if len(seen) >= REMEMBERED:
                yield table()
                seen.clear()
    yield table()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, number, n) for every distinct word of docs (column text)."""
    parts = docs.mapInPandas(_count, "word string, number int, n long")
    return materialize(parts.groupBy("word", "number").agg(F.sum("n").alias("n")), "word_counts")


class Model:
    """The network; its biases are the corpus's word frequencies."""

    SHAPES = {"words": (VOCABULARY + 1, WIDTH), "places": (len(REACH), WIDTH), "group_out": (WIDTH, GROUPS), "group_in": (GROUPS, WIDTH), "word_out": (WIDTH, GROUPS)}

    def __init__(self, counts: np.ndarray, flat: np.ndarray | None = None):
        share = (counts + 0.5).reshape(GROUPS, GROUPS)
        self.group_bias = np.log(share.sum(1) / share.sum()).astype(np.float32)
        self.word_bias = np.log(share / share.sum(1, keepdims=True)).astype(np.float32).T.copy()
        rng, at = np.random.default_rng(2), 0
        self.weights = {}
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            start = np.ones(shape) if name == "places" else rng.normal(size=shape) * (0.1 if name != "group_in" else 0.01)
            self.weights[name] = (start if flat is None else flat[at:at + size].reshape(shape)).astype(np.float32)
            at += size

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()]).astype(np.float64)

    def predict(self, near: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
        """Logarithms of the weights of all groups, and of all places in the
        given group, one word per column, with the layers that they come
        from.  The largest is 0."""
        w = self.weights
        around = w["words"].take(near, axis=0)
        h = np.tanh(np.einsum("nkd,kd->nd", around, w["places"]))
        inside = h + w["group_in"].take(group, axis=0)
        by_group = w["group_out"].T @ h.T + self.group_bias[:, None]
        by_place = w["word_out"].T @ inside.T + self.word_bias.take(group, axis=1)
        for x in (by_group, by_place):
            x -= x.max(axis=0)
        return by_group, by_place, around, h, inside

    def score(self, word: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The log probability of each word's number given its neighbours."""
        out = np.empty(len(word))
        for k in range(0, len(word), BLOCK):
            group, place = np.divmod(word[k:k + BLOCK], GROUPS)
            rows = np.arange(len(group))
            by_group, by_place, *_ = self.predict(near[k:k + BLOCK], group)
            out[k:k + BLOCK] = sum(x[own, rows] - np.log(np.exp(x).sum(axis=0)) for x, own in ((by_group, group), (by_place, place)))
        return out

    def step(self, word: np.ndarray, near: np.ndarray, squares: dict[str, np.ndarray], rate: float = 0.1) -> None:
        """One step of gradient descent with a rate of its own per weight."""
        w, rows = self.weights, np.arange(len(word))
        group, place = np.divmod(word, GROUPS)
        by_group, by_place, around, h, inside = self.predict(near, group)
        for x, own in ((by_group, group), (by_place, place)):
            np.exp(x, out=x)
            x *= 1 / (x.sum(axis=0) * len(word))
            x[own, rows] -= 1 / len(word)
        back = by_place.T @ w["word_out"].T
        inner = (back + by_group.T @ w["group_out"].T) * (1 - h * h)
        slopes = {"group_out": (by_group @ h).T, "word_out": (by_place @ inside).T,
                  "group_in": np.eye(GROUPS, dtype=np.float32).take(group, axis=0).T @ back,
                  "places": np.einsum("nkd,nd->kd", around, inner)}
        # Numbers fit 16 bits, which sort much faster.
        near = near.astype(np.uint16)
        order = np.argsort(near, axis=None, kind="stable")
        met = near.ravel().take(order)
        starts = np.flatnonzero(np.r_[True, met[1:] != met[:-1]])
        touched = met[starts]
        slope = np.add.reduceat((inner[:, None] * w["places"]).reshape(-1, WIDTH).take(order, axis=0), starts)
        total = squares["words"].take(touched, axis=0) + slope * slope
        squares["words"][touched] = total
        w["words"][touched] -= rate * slope / (np.sqrt(total) + 1e-6)
        for name, slope in slopes.items():
            squares[name] += slope * slope
            w[name] -= rate * slope / (np.sqrt(squares[name]) + 1e-6)


def portion(weights: np.ndarray, seen: int, everything: int) -> np.ndarray:
    """Weights learnt from `seen` of all words, as their part of the mean.

    The parts of all tasks add up to the mean, however many words there are.
    """
    return np.rint(weights * (seen / max(everything, 1)) / GRAIN).astype(np.int64)


def train(docs: DataFrame, counts: np.ndarray, least: int = 256, most: int = 2048) -> Model:
    """The network trained on all texts of docs (column text).

    counts: how often docs has each number.  Every task trains a copy that
    predicts each word of its own texts once, in random order, and the
    copies' weights are averaged by the number of words each has seen.  Steps
    take `least` words at first and `most` once many have been seen.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        model, seen = Model(counts), 0
        squares = {k: np.full_like(w, 1e-8) for k, w in model.weights.items()}
        rng = np.random.default_rng(4)
        for rows in batches:
            for row, code, words in split_words(rows["text"]):
                number = numbers_of(words)[code]
                for some, near in neighbours(row, number):
                    word, order = number[some], rng.permutation(len(near))
                    batch = min(most, max(least, seen // 64))
                    for k in range(0, len(order), batch):
                        model.step(word[order[k:k + batch]], near[order[k:k + batch]], squares)
                    seen += len(near)
        return portion(model.flat(), seen, everything)

    everything = int(counts.sum())
    return Model(counts, summed_over_tasks(docs, fit) * GRAIN if everything else None)


def score_likelihood(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with the columns n_words, log_likelihood and per_word added.

    log_likelihood sums the natural logarithms of the probability that each
    word (what white space separates) has given the words on both sides;
    per_word is their mean.  An empty or null text has no words, the sum 0
    and a null mean.  Repeated rows get the same score.  Existing columns of
    these names are replaced.  The network learns from all texts.
    """
    text = F.col(text_col).cast("string")
    texts = spread(docs.select(text.alias("text")))
    words = count_words(texts)
    totals = words.groupBy("number").agg(F.sum("n").alias("of")).toPandas()
    counts = np.zeros(VOCABULARY, np.int64)
    counts[totals["number"]] = totals["of"]
    trained = shared(docs, train(texts, counts))

    per_number = docs.sparkSession.createDataFrame([(k, int(n)) for k, n in enumerate(counts)], "number int, of long")
    shares = words.join(F.broadcast(per_number), "number").withColumn("share", F.log(F.col("n") / F.col("of")))
    common = shares.where(F.col("n") * COMMON >= int(counts.sum())).select("word", "share").toPandas()
    known = shared(docs, dict(zip(common["word"], common["share"])))

    @F.pandas_udf("n_words long, log_likelihood double, rare array<string>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, share = trained(), known()
        for texts in batches:
            count, total, rare = np.zeros(len(texts), np.int64), np.zeros(len(texts)), [[] for _ in range(len(texts))]
            for row, code, words in split_words(texts):
                number = numbers_of(words)[code]
                own = np.array([share.get(w, np.nan) for w in words])[code] if len(words) else np.zeros(0)
                unknown = np.isnan(own)
                for some, near in neighbours(row, number):
                    total += np.bincount(row[some], model.score(number[some], near) + np.where(unknown[some], 0, own[some]), len(texts))
                count += np.bincount(row, minlength=len(texts))
                for at, k in zip(row[unknown].tolist(), code[unknown].tolist()):
                    rare[at].append(words[k])
            yield pd.DataFrame({"n_words": count, "log_likelihood": total, "rare": rare})

    scored = materialize(spread(docs).withColumn("__score", score(text)).withColumn("__row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("__row", F.explode("__score.rare").alias("word")).join(shares.select("word", F.round(F.col("share") / FINE).cast("long").alias("share")), "word")
    rare = rare.groupBy("__row").agg((F.sum("share") * FINE).alias("__rare"))
    total = F.col("__score.log_likelihood") + F.coalesce("__rare", F.lit(0.0))
    mean = F.when(F.col("__score.n_words") > 0, total / F.col("__score.n_words"))
    return (scored.join(rare, "__row", "left").withColumns({"n_words": F.col("__score.n_words"), "log_likelihood": total, "per_word": mean})
            .drop("__score", "__row", "__rare"))
