"""Helpers the corpus operators share."""

from __future__ import annotations

import math
import pickle
import sys
import uuid
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import telegrid

# Functions of this package travel to Python workers with their code, so the
# package need not be installed on the executors.
cloudpickle.register_pickle_by_value(telegrid)

#: The id under which a row without an id is kept inside an operator.
NO_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as <data_dir>/<name>.parquet."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def tasks_for(rows: int, rows_per_task: int, least: int = 1) -> int:
    """How many tasks share `rows` rows at `rows_per_task` each."""
    return max(least, math.ceil(rows / rows_per_task))


def spread(df: DataFrame) -> DataFrame:
    """Rows of a stored table in at least as many tasks as there are cores.

    A small table often is one file; the per-row work of the text operators
    would then run in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def shared(df: DataFrame, value: object) -> Callable[[], object]:
    """A function that gives tasks a copy of `value`, sent once per executor.

    Call it once per task.  The value's class travels with it.  A Python
    worker keeps its copy for the next tasks, with what the value has
    remembered by then, until it needs another one.
    """
    sent = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))
    key, shelf = uuid.uuid4().hex, "telegrid_shared_value"

    def get() -> object:
        kept = sys.modules.setdefault(shelf, ModuleType(shelf))
        if getattr(kept, "key", None) != key:
            kept.key, kept.value = None, None
            kept.value = pickle.loads(sent.value)
            kept.key = key
        return kept.value

    return get


def summed_over_tasks(df: DataFrame, partial: Callable[[Iterator[pd.DataFrame]], np.ndarray], blocks: int = 16) -> np.ndarray:
    """The sum of one array of whole numbers that every task makes of its rows.

    The array's length is fixed, so the result is small whatever the table.
    It is cut into blocks that are added up in different tasks, one arriving
    part at a time.  Whole numbers make the sum the same in any order.
    """
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = np.array_split(partial(batches).astype(np.int64), blocks)
        yield pd.DataFrame({"block": range(blocks), "part": [p.tobytes() for p in pieces]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch["block"], batch["part"]):
                total[block] = total.get(block, 0) + np.frombuffer(part, np.int64)
        yield pd.DataFrame({"block": list(total), "part": [t.tobytes() for t in total.values()]})

    schema = "block int, part binary"
    rows = df.mapInPandas(parts, schema).repartition(blocks, "block").mapInPandas(add, schema).collect()
    return np.concatenate([np.frombuffer(r["part"], np.int64) for r in sorted(rows, key=lambda r: r["block"])])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id") -> DataFrame:
    """At most `most` rows of docs that have the label, with it as `label`.

    The ids with the smallest hashes are taken, so the choice is random with
    regard to the texts and the same on every run.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("__id")).agg(F.min(label).cast("int").alias("label"))
    some = known.orderBy(F.xxhash64(F.lit(3), "__id"), "__id").limit(most)
    return docs.join(F.broadcast(some), F.col(id_col) == F.col("__id")).drop("__id")
