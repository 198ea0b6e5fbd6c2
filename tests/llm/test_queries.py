"""What the corpus queries and the pipeline's stages return, value by value,
on small tables made here.  All texts and personal data are invented."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from telegrid.llm import queries

from .test_operators import WORDS, lower
from .test_personal_data import plain

SHARED = "all rights reserved by the makers"
CONTACT = "é write to ann@mail.example.org or +1 (017) 555-7713 from 10.0.0.7 with 4111 1111 1111 1111"


def is_junk(i):
    return i % 3 == 0


@pytest.fixture(scope="module")
def texts():
    """By id: every third text is junk with an insult; 10 and 11 are copies, 13 and 14 share a line."""
    rng = random.Random(8)
    made = {i: " ".join(rng.choice(WORDS) + ("$$$" if is_junk(i) else "") for _ in range(rng.randint(20, 60))) for i in range(400)}
    made = {i: f"{rng.choice(['idiot', 'scum', 'moron'])} {t}" if is_junk(i) else t for i, t in made.items()}
    made[11] = made[10]
    made[13] += f"\n{SHARED}"
    made[14] = f" {SHARED.upper()}\t\n{made[14]}"
    return made | {16: CONTACT, 400: None, 401: ""}


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(not is_junk(i)), int(is_junk(i))) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_fingerprints_are_hex(spark, data_dir, texts):
    def fingerprint(text):
        w = words(lower(text))
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
        return f"{sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)):016x}"

    got = by_id(queries.document_simhash_groups(spark, data_dir))
    assert {i: r.fingerprint for i, r in got.items()} == {i: fingerprint(t) for i, t in texts.items()}
    assert got[11].component_id == 10 and got[401].component_id == 400 and got[12].component_id == 12


def test_kept_lines_are_hashed(spark, data_dir, texts):
    got = by_id(queries.document_line_dedup(spark, data_dir))
    left = texts | {11: "", 14: texts[14].split("\n")[1], 400: ""}
    assert {i: r.kept_sha256 for i, r in got.items()} == {i: sha256(t) for i, t in left.items()}
    assert {i: (r.n_lines, r.n_dropped) for i, r in got.items() if r.n_dropped} == {11: (1, 1), 14: (2, 1)}


def test_personal_data_is_listed_and_hashed(spark, data_dir):
    got = by_id(queries.document_personal_data(spark, data_dir))
    kinds = ("email", "ip", "card", "phone")
    spans = ",".join(f"{k}:{a}:{b}" for k in kinds for a, b in plain(CONTACT, k))
    r = got[16]
    assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == (1, 1, 1, 1) and r.base_sha256 == sha256(spans)
    assert set(spans.split(",")) <= set(r.spans.split(","))
    assert got[400].base_sha256 == got[12].base_sha256 == sha256("") and got[400].spans == ""


def test_shards_and_mix_state_sizes(spark, data_dir, texts):
    shards = by_id(queries.document_shards(spark, data_dir))
    assert {i: r["size"] for i, r in shards.items()} == {i: len((t or "").encode()) + 16 for i, t in texts.items()}
    assert all(shards[i].text_crc32 == zlib.crc32(t.encode()) for i, t in texts.items() if t is not None)
    assert {r.law for r in shards.values()} == {"bytes"} and {r.shard for r in shards.values()} <= set(range(40))
    mix = by_id(queries.source_mix(spark, data_dir))
    assert {i: r["size"] for i, r in mix.items()} == {i: len(words(t)) for i, t in texts.items()}
    assert all(r.taken == r.copies * r["size"] <= 3 * r["size"] for r in mix.values())


@pytest.mark.parametrize("query, least, marked", [(queries.document_quality, 0.3, lambda i: not is_junk(i)), (queries.document_toxicity, 0.5, is_junk)])
def test_scores_are_split_at_their_threshold(spark, data_dir, texts, query, least, marked):
    got = by_id(query(spark, data_dir))
    assert set(got) == set(texts)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= least) for i, r in got.items())
    held = [i for i, r in got.items() if r.held_out and i < 400]
    assert sum(got[i].predicted == marked(i) for i in held) >= 0.95 * len(held)


def test_stages_of_the_pipeline(spark, data_dir, texts):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    run = lambda name, docs: stages[name](spark, docs, data_dir)
    kept = run("quality classifier", docs)
    ids = {r.doc_id for r in kept.collect()} - {16, 400, 401}
    assert kept.columns == docs.columns and len(ids ^ {i for i in range(400) if i != 16 and not is_junk(i)}) <= 8
    lines = by_id(run("line dedup", docs))
    assert lines[11].text == "" and lines[14].text == texts[14].split("\n")[1] and lines[13].text == texts[13]
    groups = by_id(run("simhash near-dedup", docs))
    assert set(texts) - set(groups) == {11, 401}
    mixed = run("source mix", docs)
    copies = Counter(r.doc_id for r in mixed.collect())
    planned = {r.doc_id: r.copies for r in queries.source_mix(spark, data_dir).collect() if r.copies}
    assert mixed.columns == docs.columns and copies == planned
    library = sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())
    coded = by_id(run("sentencepiece encoding", docs))
    assert all(coded[i].ids == library.encode(t) for i, t in texts.items() if t is not None)
