"""Toxicity by weak supervision.

Many voters, each a word, a word beginning or a pattern, vote on every
document of a sample.  A generative label model estimates from their
agreement how reliable each is and which of them say the same thing twice.
Its posterior labels then train a linear classifier on words, which scores
all documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegrid.session import materialize

from .common import labelled_sample, shared, spread

#: Common English insults.
INSULTS = ("bastard clown creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron pathetic pig "
           "scum stupid trash ugly useless vermin worthless").split()
_ANY = "|".join(INSULTS)
#: Insults aimed at a person, several at once, and shouted.
PATTERNS = [rf"(?i)\b(?:you|your|he|she|they)\b(?:\W+\w+){{0,3}}?\W+(?:{_ANY})\b", rf"(?i)\b(?:{_ANY})\b(?:\W+\w+){{0,30}}?\W+(?:{_ANY})\b", rf"\b(?:{_ANY.upper()})\b|(?i:\b(?:{_ANY})\b)\s*!"]
FEATURES = 1 << 20
#: Lengths of the word beginnings that are features beside whole words.
STEMS = (5, 7)
REMEMBERED = 500_000
_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> set[str]:
    return set(_WORD.findall(text.lower())) if text else set()


def numbers(word: str) -> list[int]:
    """The features of a word: itself and its beginnings."""
    parts = [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]
    return [zlib.crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts]


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    patterns = [re.compile(p) for p in PATTERNS]
    for batch in batches:
        found = [np.unique(np.array([n for w in words(t) for n in numbers(w)], np.int32)) for t in batch["text"]]
        hits = [[bool(t) and bool(p.search(t)) for p in patterns] for t in batch["text"]]
        yield pd.DataFrame({"label": batch["label"], "features": found, "patterns": hits})


def telling(rows: DataFrame, most: int, precision: float, least_rows: int = 4) -> list[int]:
    """The features most bound to toxic rows, by a z-score of their counts.

    rows: (row, toxic, features).  At least the share `precision` of the rows
    that have a feature are toxic.  Of features found in the same rows, as in
    copies of one text, one is kept.
    """
    n, bad = rows.agg(F.count("*"), F.count_if("toxic")).first()
    share = bad / max(1, n)
    # Rows get random numbers; features whose numbers add up alike are in the same rows.
    found = rows.select("toxic", F.xxhash64("row").alias("key"), F.explode("features").alias("feature"))
    counts = found.groupBy("feature").agg(F.count_if("toxic").alias("inside"), F.count("*").alias("n"), F.bit_xor("key").alias("key"))
    z = (F.col("inside") - share * F.col("n")) / F.sqrt(F.greatest(share * (1 - share) * F.col("n"), F.lit(1e-9)))
    bound = counts.where((F.col("inside") >= least_rows) & (F.col("inside") >= precision * F.col("n")) & (z > 4)).withColumn("z", z)
    best = bound.groupBy("key").agg(F.max(F.struct("z", -F.col("feature"))).alias("best")).orderBy(F.desc("best")).limit(most)
    return sorted(-r[0] for r in best.select("best.col2").collect())


def having(rows: DataFrame, chosen: list[int]) -> pd.DataFrame:
    """The rows in order, each with the places in `chosen` of the features it has."""
    wanted = F.array_intersect("features", F.lit(chosen).cast("array<int>")).alias("features")
    out = rows.select("row", "label", "patterns", wanted).toPandas().sort_values("row", ignore_index=True)
    return out.assign(features=[np.searchsorted(chosen, f) for f in out["features"]])


def label_model(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Each row's chance of being toxic, from the voters' agreement alone.

    Expectation maximisation: given the chances, every voter's rate of
    speaking up on toxic and on clean rows, and the correlations between
    voters that the label does not explain; given those, the chances, where
    voters that echo one another share their weight.  A voter that stays
    silent abstains; only the silence of all is evidence, as one more voter.
    """
    silent = ~votes.any(axis=1)
    votes = np.c_[votes, silent].astype(np.float64)
    chance = np.where(silent, 0.02, 0.9)
    for _ in range(rounds):
        rates, echo = [], 0
        for w in (chance, 1 - chance):
            rates.append((w @ votes + 0.1) / (w.sum() + 0.2))
            rest = (votes - rates[-1]) * np.sqrt(w)[:, None]
            size = np.sqrt((rest * rest).sum(0)) + 1e-9
            echo = np.maximum(echo, (rest.T @ rest) / np.outer(size, size))
        np.fill_diagonal(echo, 0)
        weight = 1 / (1 + np.where(echo > 0.5, echo, 0).sum(axis=1))
        odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(rates[0] / rates[1]))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def linear_classifier(rows: list[np.ndarray], terms: int, chance: np.ndarray, rounds: int = 800, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights of the terms and bias of a logistic regression on posterior
    labels.  rows: which terms each row has."""
    row, term = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows).astype(int)
    w, m, v = np.zeros((3, terms + 1))
    for step in range(1, rounds + 1):
        odds = np.bincount(row, w[term], len(rows)) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - chance
        slope = np.r_[np.bincount(term, error[row], terms) / len(rows) + decay * w[:-1], error.mean()]
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = w - 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def learn(rows: DataFrame, voters: int = 200, terms: int = 2000) -> tuple[dict[int, float], float]:
    """(weight per feature, bias) from a sample: (row, label, features, patterns).

    The labels only choose voters and give the share of toxic rows.  Features
    are counted in Spark; the driver sees which rows have the chosen ones.
    """
    if not rows.where("label = 1").limit(1).count():
        return {}, -5.0
    insults = [numbers(w)[0] for w in INSULTS]
    chosen = sorted({*insults, *telling(rows.withColumn("toxic", F.col("label") == 1), voters, 0.7)})
    found = having(rows, chosen)
    votes = np.zeros((len(found), len(chosen) + len(PATTERNS)), np.float32)
    for vote, has in zip(votes, found["features"]):
        vote[has] = 1
    votes[:, len(chosen):] = found["patterns"].tolist()
    chance = label_model(votes[:, votes.any(axis=0)], float(np.clip(found["label"].mean(), 0.001, 0.999)))
    likely = rows.sparkSession.createDataFrame(pd.DataFrame({"row": found["row"], "toxic": chance > 0.5}))
    known = sorted({*chosen, *telling(rows.join(likely, "row"), terms, 0.7)})
    weights, bias = linear_classifier(having(rows, known)["features"].tolist(), len(known), chance)
    return dict(zip(known, weights.tolist())), bias


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   most_labelled: int = 20_000) -> DataFrame:
    """docs with the column toxicity_score, 0 to 1.

    labels: (id, 1 if toxic, else 0); rows with a null are left out, and an
    id given several times counts with its smallest label.  At most
    `most_labelled` labelled documents are used to fit the models; all texts
    are scored whole.  Only the text is scored: an empty or null text has no
    words and gets the score of none.  Repeated rows get the same score.
    """
    text = F.col(text_col).cast("string")
    sample = labelled_sample(docs.select(F.col(id_col), text.alias("text")), labels, label_col, most_labelled, id_col)
    found = spread(sample.select("text", "label")).mapInPandas(_features, "label int, features array<int>, patterns array<boolean>")
    weights, bias = learn(materialize(found.withColumn("row", F.monotonically_increasing_id()), "labelled_features"))
    model = shared(docs, weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        weight = model()

        def worth(word: str) -> float:
            if len(known) >= REMEMBERED:
                known.clear()
            known[word] = sum(weight.get(n, 0.0) for n in numbers(word))
            return known[word]

        for texts in batches:
            odds = [bias + sum(sorted(known[w] if w in known else worth(w) for w in words(t))) for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return spread(docs).withColumn("toxicity_score", score(text))
