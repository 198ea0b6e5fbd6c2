"""From raw documents to token ids: a training corpus in five stages.

Each stage is a function of (spark, docs, data_dir) that returns what it keeps
of docs.  run() writes every stage's result as Parquet under
spark.checkpoint.dir and reads it again for the next one, so a lost executor
costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telegrid.llm.common import read_table
from telegrid.llm.line_dedup import dedup_lines
from telegrid.llm.mixing import mix_documents
from telegrid.llm.quality import score_quality
from telegrid.llm.queries import piece_model
from telegrid.llm.sentencepiece_codec import encode_documents
from telegrid.llm.simhash import drop_near_duplicates
from telegrid.session import materialize

#: Documents scored below this are rejected.
LEAST_QUALITY = 0.3


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on `labels`, accepts."""
    scored = score_quality(docs, read_table(spark, data_dir, "labels"))
    return scored.where(scored["quality_score"] >= LEAST_QUALITY).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that a document before them holds."""
    return dedup_lines(docs).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix_documents(docs, weights=(5, 2, 1), most_copies=3)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("sentencepiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of data_dir after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
