"""Per-bucket source aggregates kept current as rows arrive.

Every micro-batch of a source stream is reduced to partial results per
(craft, bucket), sums and counts for means, and written to a folder of its own.
A replay replaces that folder, so a restart from the saved progress neither
loses nor double-counts rows.  The current table merges the partial results of
each bucket and applies the source's gap rule exactly as the batch jobs do.
Nothing waits in a state store for late rows, so a row counts however late it
arrives.

Batches come in generations of FOLD_EVERY.  When one is full, its results and
the last snapshot are folded into the next snapshot, which a mark declares
complete.  A read takes the last marked snapshot and the batches after it, so
it does not grow with the number of batches.  A stop before the mark leaves the
old state in force, and the replay of the batch folds again.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT, FeatureConfig
from ..plans.features import bucket_column, finish_source, fold_aggregates, merge_aggregates, partial_aggregates, usable_rows
from ..sources.telemetry import TIME_COLUMN

#: Batches between two snapshots.
FOLD_EVERY = 20


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def partial_results(spark: SparkSession, folder: str, generation: int) -> DataFrame:
    """The snapshot that a generation starts from, and its batches so far."""
    batches = _stored(spark, os.path.join(folder, "changes", f"generation={generation}"))
    parts = [batches.drop("batch_id")] if batches is not None else []
    if generation:
        parts.append(spark.read.parquet(os.path.join(folder, "snapshots", f"generation={generation}")))
    if not parts:
        raise ValueError(f"no batch has arrived under {folder}")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def fold_generation(spark: SparkSession, name: str, folder: str, generation: int, cfg: FeatureConfig = DEFAULT) -> None:
    """Make the snapshot that the next generation starts from, then mark it."""
    parts = partial_results(spark, folder, generation)
    values = [c for c in parts.columns if c not in (*cfg.keys, "bucket_ms")]
    folded = parts.groupBy(*cfg.keys, "bucket_ms").agg(*fold_aggregates(name, values))
    folded.write.mode("overwrite").parquet(os.path.join(folder, "snapshots", f"generation={generation + 1}"))
    mark_snapshot(spark, folder, generation + 1)


def mark_snapshot(spark: SparkSession, folder: str, generation: int) -> None:
    mark = spark.createDataFrame([(generation,)], "number long").coalesce(1)
    mark.write.mode("overwrite").parquet(os.path.join(folder, "marks", f"generation={generation}"))


def start_bucket_stream(spark: SparkSession, name: str, source_path: str, folder: str,
                        cfg: FeatureConfig = DEFAULT, max_files_per_trigger: int | None = None,
                        before_ms: int | None = None, available_now: bool = True, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Stream one source's files from `source_path` (a folder or glob) into
    per-bucket aggregates under `folder`; progress lives in folder/_progress.

    With `before_ms`, only rows before that time take part (training period).
    A folder keeps the `fold_every` it was started with.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = usable_rows(name, reader.parquet(source_path))
    if before_ms is not None:
        rows = rows.where(F.col(TIME_COLUMN[name]) < F.lit(before_ms))
    rows = rows.withColumn("bucket_ms", bucket_column(name, cfg))
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy(*cfg.keys, "bucket_ms").agg(*partial_aggregates(name, cfg))
        generation = batch_id // fold_every
        parts.write.mode("overwrite").parquet(os.path.join(folder, "changes", f"generation={generation}", f"batch_id={batch_id}"))
        if (batch_id + 1) % fold_every == 0:
            fold_generation(batch.sparkSession, name, folder, generation, cfg)

    writer = (rows.writeStream.foreachBatch(write_changes)
                 .option("checkpointLocation", os.path.join(folder, "_progress")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(f"{name}_buckets_{os.path.basename(folder.rstrip('/'))}").start()


def current_buckets(spark: SparkSession, name: str, folder: str, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Every bucket's aggregates over all rows that have arrived."""
    marks = _stored(spark, os.path.join(folder, "marks"))
    parts = partial_results(spark, folder, marks.agg(F.max("number")).first()[0] if marks is not None else 0)
    values = [c for c in parts.columns if c not in (*cfg.keys, "bucket_ms")]
    return parts.groupBy(*cfg.keys, "bucket_ms").agg(*merge_aggregates(name, values))


def current_frame(spark: SparkSession, name: str, folder: str, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """The source's finished 15-minute frame from the current buckets."""
    return finish_source(name, current_buckets(spark, name, folder, cfg), cfg, write_first=True)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to process everything present."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
