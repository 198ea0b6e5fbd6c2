"""Each corpus operator against a brute-force version or a law it keeps, on
small tables made here.  All texts are invented for the tests."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import xxhash

from telegrid.llm import language_model
from telegrid.llm.components import connected_components
from telegrid.llm.embedding_dedup import embedding_groups
from telegrid.llm.language_model import COMMON, number_of, score_likelihood
from telegrid.llm.line_dedup import dedup_lines
from telegrid.llm.mixing import mix, mix_documents
from telegrid.llm.neighbours import nearest
from telegrid.llm.quality import score_quality
from telegrid.llm.sentencepiece_codec import encode_documents
from telegrid.llm.sharding import assign_shards
from telegrid.llm.simhash import drop_near_duplicates, meet, simhash_groups
from telegrid.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, source string, id long, size string"
WORDS = [a + b for a in "ka lo mi nu pe ra so tu vi wa".split() for b in "ban den fil gor hut".split()]


def make_docs(n=120, seed=3):
    """Random texts with near copies, shared lines, nulls, blanks and one long text."""
    rng = random.Random(seed)
    line = lambda k: " ".join(rng.choice(WORDS) for _ in range(k))
    texts = ["\n".join(line(rng.randint(1, 12)) for _ in range(rng.randint(1, 8))) for _ in range(n)]
    shared = "  Read the LICENSE file first "
    texts[5] += f"\n{shared}"
    texts[9] = f"{shared.upper()}\n{texts[9]}\n{shared}"
    texts[20:24] = [line(300)] * 4
    texts[22] += " end"
    texts[30:35] = [None, "", " \n\t", "É É", line(40_000)]
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return make_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def groups(n, pairs):
    at = list(range(n))
    for a, b in pairs:
        low, high = sorted((at[a], at[b]))
        at = [low if x == high else x for x in at]
    return at


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_connected_components(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 160)] + [(rng.randint(200, 299), rng.randint(200, 299)) for _ in range(60)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(pairs, "a long, b long").repartition(7)).collect()}
    want = groups(300, pairs)
    assert got == {i: want[i] for i in {x for p in pairs if p[0] != p[1] for x in p}}


def test_simhash_equals_all_pairs(docs, rows, none):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    fp = [fingerprint(r[1]) for r in rows]
    want = groups(len(fp), [(i, j) for i in range(len(fp)) for j in range(i) if (fp[i] ^ fp[j]).bit_count() <= 4])
    got = {r.id: (r.fp & (2**64 - 1), r.component_id) for r in simhash_groups(docs).collect()}
    assert got == {i: x for i, x in enumerate(zip(fp, want))}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    assert simhash_groups(none).count() == 0


@pytest.mark.parametrize("radius, bits, n, trials", [(1, 7, 40, 100), (2, 9, 40, 50), (3, 12, 40, 50)])
def test_fingerprints_that_meet_equal_all_pairs(radius, bits, n, trials):
    run = meet(0, (radius + 1) // 2, radius)
    for seed in range(trials):
        fp = sorted(random.Random(seed).sample(range(1 << bits), n))
        links = run(pd.DataFrame({"fp": np.array(fp, np.int64), "prefix": 0, "part": 0, "width": 0}))
        want = groups(n, [(i, j) for i in range(n) for j in range(i) if (fp[i] ^ fp[j]).bit_count() <= radius])
        assert groups(n, [(fp.index(a), fp.index(b)) for a, b in zip(links["a"], links["b"])]) == want


def test_unlike_texts_are_not_grouped_by_their_ids(spark):
    rng = random.Random(12)
    a, b, c = (" ".join(rng.choice(WORDS) for _ in range(80)) for _ in range(3))
    for shared in (None, 7):
        rows = [(5, a), (9, b), (shared, a + " "), (shared, b + " "), (shared, c), (shared, c)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = sorted(((r.id or 0, r.component_id) for r in simhash_groups(docs).collect()), key=str)
        assert got == sorted([(5, 5), (9, shared or 9), *((shared or 0, x) for x in (5, shared or 9, shared, shared))], key=str)
        kept = sorted(r.text.strip() for r in drop_near_duplicates(docs).collect())
        assert kept == sorted([a, b, c])


def vectors(spark, n=300):
    rng = np.random.default_rng(0)
    v = rng.normal(size=(n, 24))
    v[50:80] = v[50] + rng.normal(size=(30, 24)) * 0.08
    v[90:94] = v[90]
    out = [(i * 4, x.tolist()) for i, x in enumerate(v)]
    return v, spark.createDataFrame(out + [(5001, None), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [None] * 24), (None, [1.0] * 24)], "vec_id long, embedding array<double>")


def test_embedding_groups_equal_all_pairs(spark):
    v, table = vectors(spark)
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = u @ u.T >= 0.95
    np.fill_diagonal(near, False)
    want = groups(len(v), zip(*np.nonzero(near)))
    for block in (2048, 8):  # whole buckets, and buckets dealt to several tasks
        got = {r.id: (r.n_links, r.component_id) for r in embedding_groups(table, block=block).collect()}
        assert got == {i * 4: (near[i].sum(), want[i] * 4) for i in range(len(v))} | {i: (0, i) for i in range(5001, 5005)} | {None: (0, None)}
    assert embedding_groups(table.limit(0)).count() == 0


def test_neighbours_recall_and_order(spark):
    v, table = vectors(spark)
    found = defaultdict(list)
    for r in nearest(table.where("vec_id % 20 = 0"), table, k=10, block=100).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.id, r.score))
    hits = 0
    for q, got in found.items():
        score = v @ v[q // 4]
        assert q not in dict(got) and len(got) == 10
        assert got == sorted(got, key=lambda x: (-x[1], x[0])) and all(np.isclose(s, score[i // 4]) for i, s in got)
        nearest_10 = [4 * i for i in np.argsort(-score) if 4 * i != q][:10]
        hits += len({i for i, _ in got} & set(nearest_10))
    assert len(found) == 60 and hits >= 0.9 * 600
    assert nearest(table, table.limit(0)).count() == 0


def test_line_dedup_equals_brute_force(docs, rows, none):
    space, holders = " \t\n\x0b\x0c\r", defaultdict(set)
    key = lambda line: lower(line.strip(space))
    for r in rows:
        for line in (r[1] or "").split("\n"):
            holders[key(line)].add(r[0])
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in dedup_lines(docs).collect()}
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == r[0]]
        assert got[r[0]] == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(x[2] for x in got.values()) == 4
    assert dedup_lines(none).count() == 0


def test_mix_meets_targets(docs, rows, none):
    got = mix(docs).toPandas()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), most=("copies", "max"))
    taken = (got["size"] * got["copies"]).groupby(got["source"], dropna=False).sum()
    assert np.isclose(by.target.sum(), got["size"].sum()) and (by.target <= 3 * by["size"] + 1e-6).all() and by.most.max() <= 3
    largest = got.groupby("source", dropna=False)["size"].max()
    assert ((taken - by.target).abs() <= np.minimum(largest, by.target)).all()
    assert mix(docs.repartition(5)).orderBy("id").toPandas().equals(got.sort_values("id", ignore_index=True))
    copies = mix_documents(docs)
    assert copies.columns == docs.columns and copies.count() == got.copies.sum()
    assert mix(none).count() == 0


def test_documents_are_drawn_by_their_own_odds(spark):
    # Two sources of equal weight: a is to give half of what it has, b more.
    texts = [(i, "w " * (1, 2, 6)[i % 3], "a") for i in range(6000)] + [(6000 + i, "w " * 3, "b") for i in range(2000)]
    got = mix(spark.createDataFrame(texts, "doc_id long, text string, source string"), weights=(1, 1)).toPandas()
    a = got[got.source == "a"]
    part = a["target"].iloc[0] / a["source_size"].iloc[0]
    drawn = a.groupby("size")["copies"].mean()
    # Odds over a common factor: that of the longest two follow the formula.
    odds = {size: (1 - (1 - part) ** (size / 3)) / (1 - part) ** (size / 3) for size in (1, 2, 6)}
    ratio = lambda x, y: drawn[x] / (1 - drawn[x]) / (drawn[y] / (1 - drawn[y]))
    assert 0 < part < 1 and drawn[1] < drawn[2] < drawn[6]
    assert np.isclose(ratio(6, 2), odds[6] / odds[2], rtol=0.35) and np.isclose(ratio(2, 1), odds[2] / odds[1], rtol=0.35)


def test_shards_are_balanced_and_gapless(docs, none):
    got = assign_shards(docs.where("length(text) < 10000 or text is null"), 4).toPandas()
    by = got.groupby("shard").agg(size=("size", "sum"), rows=("slot", "count"), last=("slot", "max"), slots=("slot", "nunique"))
    assert len(got) == 119 and len(by) == 4 and (by.rows == by["last"] + 1).all() and (by.rows == by.slots).all()
    assert by["size"].max() - by["size"].min() <= 2 * got["size"].max()
    assert assign_shards(none, 4).count() == 0


def test_equal_texts_share_a_shard(spark):
    rng = random.Random(9)
    texts = [f"{i} {rng.random()}" for i in range(3000)] + [t for k in range(40) for t in ["x" * k * 7] * rng.randint(2, 90)] + ["long " * 20] * 1500
    got = assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 6).toPandas()
    share, size = got["size"].sum() / 6, got.groupby("print")["size"].sum()
    assert (size > share).sum() == 1
    assert (got.groupby("print")["shard"].nunique()[size <= share] == 1).all()
    by = got.groupby("shard")["size"].sum()
    assert len(by) == 6 and (by / share - 1).abs().max() < 0.02
    assert (got.groupby("shard")["slot"].agg(lambda s: sorted(s) == list(range(len(s))))).all()


def test_pieces_equal_the_library_and_restore_the_text(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in encode_documents(docs, path).collect():
        assert r.text is None and r.ids is None or r.restored and r.ids == library.encode(r.text)
    assert encode_documents(none, path).count() == 0


def test_classifiers_learn_what_labels_mark(spark, none):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        junk, rude = i % 3 == 0, i % 4 == 0
        words = [rng.choice(WORDS) + ("$$$" if junk else "") for _ in range(rng.randint(5, 60))]
        if rude:
            words.insert(3, rng.choice(["idiot", "scum", "moron"]))
        rows.append((i, " ".join(words), "s", 1, "x"))
        labels.append((i, int(not junk), int(rude)))
    docs = spark.createDataFrame([*rows, (600, None, "s", 1, "x"), (601, "", "s", 1, "x")], SCHEMA)
    table = spark.createDataFrame([*labels, (700, None, None)], "doc_id long, quality int, toxic int")
    known = table.where("doc_id % 5 != 0")
    for scored, column, label in ((score_quality(docs, known), "quality_score", 1), (score_toxicity(docs, known), "toxicity_score", 2)):
        score = {r.doc_id: r[column] for r in scored.collect()}
        assert len(score) == 602 and all(0 <= s <= 1 for s in score.values()) and score[600] == score[601]
        held = [x for x in labels if x[0] % 5 == 0]
        assert sum((score[x[0]] >= 0.5) == (x[label] == 1) for x in held) >= 0.95 * len(held)
    assert score_quality(none, known).count() == 0 and score_toxicity(none, known.limit(0)).count() == 0


def test_likelihood_prefers_the_corpus_order_of_words(spark, none):
    rng = random.Random(6)
    cycle = WORDS[:12]
    text = lambda: " ".join(cycle[(k0 + k) % 12] for k0 in [rng.randrange(12)] for k in range(200))
    rows = [(i, text(), "s", 1, "x") for i in range(300)]
    mixed = rows[0][1].split()
    rng.shuffle(mixed)
    docs = spark.createDataFrame([*rows, (300, " ".join(mixed), "s", 1, "x"), (301, None, "s", 1, "x")], SCHEMA)
    got = {r.doc_id: r for r in score_likelihood(docs).collect()}
    assert got[0].n_words == 200 and np.isclose(got[0].per_word * 200, got[0].log_likelihood)
    assert got[0].per_word > got[300].per_word + 0.3
    assert (got[301].n_words, got[301].log_likelihood, got[301].per_word) == (0, 0.0, None)
    assert score_likelihood(none).count() == 0


def test_words_that_share_a_number_have_their_own_likelihood(spark, monkeypatch):
    often = "kaban"
    seldom = next(w for w in (f"x{k}" for k in range(100_000)) if number_of(w) == number_of(often))
    texts = [f"lofil {often} mihut"] * 999 + [f"lofil {seldom} mihut"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for most in (COMMON, 10):  # the seldom word known to all tasks, and looked up
        monkeypatch.setattr(language_model, "COMMON", most)
        got = {r.doc_id: r.log_likelihood for r in score_likelihood(docs).collect()}
        assert len(got) == 1000 and np.isclose(got[0] - got[999], np.log(999), atol=1e-3)


def test_likelihood_learns_from_every_word(spark):
    rng = random.Random(8)
    texts = [" ".join(WORDS[(a + k) % 12] for k in range(20)) for a in (rng.randrange(12) for _ in range(1600))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Neighbours settle every word; an eighth of the words is too few to learn it.
    assert score_likelihood(docs).selectExpr("avg(per_word)").first()[0] > -0.4


def test_repeated_rows_are_kept(docs):
    twice = docs.unionAll(docs)
    assert simhash_groups(twice).count() == 240 and drop_near_duplicates(twice).count() == drop_near_duplicates(docs).count()
    assert dedup_lines(twice).selectExpr("sum(n_dropped)").first()[0] == 2 * dedup_lines(docs).selectExpr("sum(n_dropped)").first()[0]
    assert mix(twice).count() == 240 and assign_shards(twice, 3).count() == 240


def test_learnt_weights_add_up_over_any_number_of_words():
    weights, words = np.array([1.0, -37.5, 0.001]), 10**14
    parts = [words // 2, words // 3, words - words // 2 - words // 3]
    total = sum(language_model.portion(weights, seen, words) for seen in parts)
    assert np.allclose(total * language_model.GRAIN, weights, atol=1e-9)
