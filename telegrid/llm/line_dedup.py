"""Removing lines that occur in several documents, with Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telegrid.session import materialize

from .common import NO_ID

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z lower-cased.

    lower() is much faster than translate(), and the same for ASCII text.
    """
    bare = F.btrim(line, F.lit(SPACE))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 10, least_docs: int = 2) -> DataFrame:
    """docs with repeated lines removed from their texts, and the columns
    n_lines (before) and n_dropped added.

    Lines are what \\n separates; a null or empty text is one empty line and
    becomes the empty text.  A line whose key (see line_key) has at least
    `least_chars` characters and is found in at least `least_docs` documents
    stays only in the document with the smallest id that holds it, there as
    often as it occurs.  All other lines stay in place.  Rows with the same
    id count as one document; those without an id as one that comes last.

    Only hashes, ids and positions are shuffled to find the lines; each text
    is then read once more and put together from the runs between them.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    own = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    lines = docs.select(own.alias("id"), F.xxhash64(text).alias("print"), F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    keyed = lines.select("id", "print", "pos", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= least_chars)
    # Two hashes with different seeds: 128 bits leave no room for chance.
    hashed = keyed.select("id", "print", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    if least_docs == 2:
        per_key = hashed.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    else:
        per_key = (hashed.groupBy("h1", "h2", "id").agg(F.lit(1).alias("one")).groupBy("h1", "h2")
                   .agg(F.min("id").alias("first"), F.count("*").alias("docs")).where(F.col("docs") >= least_docs))
    repeated = materialize(per_key.select("h1", "h2", "first"), "repeated_lines")
    dropped = hashed.join(repeated, ["h1", "h2"]).where("id != first")
    per_doc = materialize(dropped.groupBy("id", "print").agg(F.sort_array(F.collect_set("pos")).alias("__drop")), "dropped_lines")
    per_doc = per_doc.withColumnsRenamed({"id": "__id", "print": "__print"})
    joined = docs.join(per_doc, (own == F.col("__id")) & (F.xxhash64(text) == F.col("__print")), "left")
    parts = F.split(text, "\n", -1)
    # The kept text is made of the runs of lines between dropped positions.
    ends = F.concat(F.array(F.lit(-1)), F.col("__drop"), F.array(F.size("__lines")))
    runs = F.transform(F.sequence(F.lit(1), F.size("__drop") + 1), lambda i: F.slice(
        "__lines", F.get("__ends", i - 1) + 2, F.get("__ends", i) - F.get("__ends", i - 1) - 1))
    out = joined.withColumn("__lines", parts).withColumn("__ends", F.when(F.col("__drop").isNotNull(), ends))
    kept = F.when(F.col("__drop").isNull(), text).otherwise(F.array_join(F.flatten(runs), "\n"))
    counts = {"n_lines": F.size("__lines").cast("long"), "n_dropped": F.coalesce(F.size("__drop"), F.lit(0)).cast("long")}
    columns = [kept.alias(c) if c == text_col else docs[c] for c in docs.columns if c not in counts]
    return out.select(*columns, *(v.alias(k) for k, v in counts.items()))
