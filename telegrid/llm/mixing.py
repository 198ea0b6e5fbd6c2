"""Mixing sources to target weights by Pareto order sampling.

A source's target over its size says how often each of its documents is
taken on average.  Whole copies are certain; for the remaining fraction,
documents are ranked by random odds divided by inclusion odds and the first
are taken until the source has its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telegrid.session import materialize

from .common import NO_ID, word_count

#: Ranks are first summed in this many bins per source.
BINS = 1 << 16


def targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: float = 3.0) -> DataFrame:
    """`sources` (source, source_size, ...) with the words each is to give: target.

    Sources in code point order, null last, weigh `weights` in turn.  Their
    shares make up the size of all sources.  No target exceeds `most_copies`
    times its source's size; the excess is shared among the others by weight
    until none does.

    With c words per unit of weight, a source gives min(weight * c, limit).
    The sources that reach their limits are those with the lowest limit per
    weight, so running sums in that order give c without iterating.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most_copies))
    by_limit = everything.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    rate = left / F.sum("weight").over(onward)
    # The first source in this order that stays below its limit sets the rate.
    rated = weighed.withColumn("rate", rate).withColumn("limit", limit)
    free = F.min(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.struct((F.col("limit") / F.col("weight")).alias("at"), "rate"))).over(everything)
    return rated.withColumn("free", free["rate"]).select(*sources.columns, F.least("limit", F.coalesce(F.col("free") * F.col("weight"), F.col("limit"))).alias("target"))


def own_chance() -> Column:
    """A document's inclusion chance for the part of a copy that is left to draw.

    A document k times as long as its source's mean counts as k documents, any
    of which would bring it in, so one without words has no chance.
    """
    return 1 - F.pow(1 - F.col("chance"), F.col("size") * F.col("documents") / F.col("source_size"))


def _rank(chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to 0..1 in the same order."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "print"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = draw * (1 - chance)
    return odds / (odds + (1 - draw) * chance)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (5, 2, 1), most_copies: float = 3.0, seed: int = 1) -> DataFrame:
    """(id, print, size, source, source_size, target, copies) per row of docs:
    how often the mix takes each document.

    size is the text's number of words, 0 if null.  Long documents are likelier
    to be drawn than short ones, see own_chance().  Each source's taken words
    come as near to its target as whole documents allow.  A null source is a
    source of its own.  Repeated rows are taken or left together, and the same
    rows give the same mix on every run.  print identifies the text.

    A large source is never sorted: its sizes are summed per bin of the
    random rank, which finds the bin where the target is reached, and only
    that bin is ordered.
    """
    rows = materialize(docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text_col).alias("print"),
                                   word_count(F.col(text_col)).alias("size"), F.col(source_col).cast("string").alias("source")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    goal = materialize(targets(sizes, weights, most_copies).withColumn("whole", F.floor(share)).withColumn("chance", share - F.floor(share)), "targets")
    goal = goal.withColumnRenamed("source", "of")
    drawn = (rows.join(goal, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("rank", F.when(F.col("chance") > 0, _rank(own_chance(), seed)).otherwise(2.0))
             .withColumn("bin", F.least(F.floor(F.col("rank") * BINS), F.lit(BINS)).cast("int"))
             .withColumn("wanted", F.col("chance") * F.col("source_size")))
    bins = drawn.where("chance > 0").groupBy("of", "bin", "wanted").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("of").orderBy("bin"))
    cut = materialize(bins.withColumn("before", upto - F.col("words")).where("before < wanted and before + words >= wanted")
                      .groupBy("of").agg(F.min(F.struct("bin", "before")).alias("cut")), "cut_bins")
    cut = cut.select(F.col("of").alias("cut_of"), F.col("cut.bin").alias("cut_bin"), F.col("cut.before").alias("before"))
    drawn = drawn.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left")
    # In the bin where the target is reached, documents are taken while they
    # fit.  One more, whose size is nearest to what is then missing, follows.
    run = F.sum("size").over(Window.partitionBy("of").orderBy("rank", "id", "print"))
    edge = drawn.where("bin = cut_bin").withColumn("upto", F.col("before") + run)
    edge = edge.withColumn("extra", (F.col("upto") <= F.col("wanted")).cast("long"))
    rest = drawn.where("cut_bin is null or bin != cut_bin").withColumn("extra", F.coalesce(F.col("bin") < F.col("cut_bin"), F.lit(False)).cast("long"))
    edge = materialize(edge, "cut_rows")
    open_ = edge.groupBy("of").agg(F.first("wanted").alias("wanted"), F.coalesce(F.max(F.when(F.col("extra") == 1, F.col("upto"))), F.first("before")).alias("reached"))
    open_ = open_.select(F.col("of").alias("open_of"), (F.col("wanted") - F.col("reached")).alias("missing"))
    drawn = edge.drop("upto").unionByName(rest)
    off = F.abs(F.col("size") - F.col("missing"))
    last = (drawn.where("extra = 0 and chance > 0").join(open_, F.col("of").eqNullSafe(F.col("open_of"))).where(off < F.col("missing"))
            .groupBy("of").agg(F.min(F.struct(off.alias("off"), "rank", "id", "print")).alias("last")))
    last = materialize(last.select(F.col("last.id").alias("id"), F.col("last.print").alias("print"), F.lit(1).alias("one")).distinct(), "last_rows")
    drawn = drawn.join(last, ["id", "print"], "left")
    return drawn.select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("id"), "print", "size", "source", "source_size", "target",
        (F.col("whole") + F.greatest("extra", F.coalesce("one", F.lit(0)))).cast("long").alias("copies"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The rows of docs as often as the mix takes them, with their columns.

    Null ids, texts and sources are values of their own.  Equal rows are taken
    equally often; no other ties occur.  See mix().
    """
    taken = mix(docs, id_col, text_col, source_col, **options).where("copies > 0")
    taken = taken.select(F.coalesce("id", F.lit(NO_ID)).alias("__id"), F.col("print").alias("__print"), F.col("source").alias("__source"), F.col("copies").alias("__copies")).distinct()
    same = ((F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)) == F.col("__id")) & (F.xxhash64(text_col) == F.col("__print"))
            & F.col(source_col).cast("string").eqNullSafe(F.col("__source")))
    return docs.join(taken, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(*(docs[c] for c in docs.columns))
