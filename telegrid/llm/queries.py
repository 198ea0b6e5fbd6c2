"""The operators applied to the documents, embeddings and labels tables.

Each function takes (spark, data_dir), where data_dir holds the tables as
<table>.parquet, and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table
from .embedding_dedup import embedding_groups
from .hard_negatives import hard_negatives
from .language_model import score_likelihood
from .line_dedup import dedup_lines
from .mixing import mix
from .neighbours import nearest
from .personal_data import CERTAIN, find_personal_data
from .quality import score_quality
from .sentencepiece_codec import encode_documents
from .sharding import assign_shards
from .simhash import simhash_groups
from .toxicity import score_toxicity
from .whitening import whiten

SHARDS = 40


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(doc_id):
    """Whether a row's labels are kept for measuring: a fifth, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents: fingerprints at most 4 bits apart."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), shingle=4, radius=4)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    groups = embedding_groups(read_table(spark, data_dir, "embeddings"), least_cosine=0.95)
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mix of sources weighted 5, 2, 1 in turn."""
    mixed = mix(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), most_copies=3)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 40 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity_score").alias("score"), (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated lines leaves of every document."""
    kept = dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"), least_chars=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding with an id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they give its text again."""
    coded = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), piece_model())
    return coded.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_ids"), "ids", "restored")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-log-likelihood of every document."""
    scored = score_likelihood(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "n_words", "log_likelihood", "per_word")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    scored = score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document: how many of each kind, and where."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    certain = F.filter("personal_data", lambda s: s["kind"].isin(*CERTAIN))
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, CERTAIN), F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 16 whitened principal components of the table."""
    white = whiten(read_table(spark, data_dir, "embeddings"), components=16, scale=64, offset=1_000_000)
    return white.withColumnRenamed("id", "vec_id")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every embedding with an id divisible by 100.

    Labels of ids divisible by 7 are moved on by one first, so that some near
    neighbours carry another label.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
