"""Session helpers: where jobs keep what they write, and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Jobs write intermediate and output tables under it, so that they
    survive the loss of an executor and cut long lineages.  There is no
    local fallback: a cluster must name a shared folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # The context keeps a per-application subfolder; write beside it.
        return os.path.dirname(root.rstrip("/"))
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session with no folder named: use a scratch one.
        root = tempfile.mkdtemp(prefix="telegrid-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() use the folder named by spark.checkpoint.dir."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "telegrid", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write a (small, aggregated) DataFrame as Parquet under the checkpoint
    root and read it back.

    Later branches then read it once instead of recomputing or rescanning
    its sources, and a lost executor does not replay them.  Unlike an eager
    checkpoint(), the input is computed only once.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Jobs that run Python inside tasks (the per-window fits, scoring) need
    the package on every worker.  When it is not installed there, zip it
    once per application into the checkpoint folder and add it with
    addPyFile, so Spark distributes it.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    target = run_folder(spark, "package")
    if target.startswith("file:"):
        target = target[len("file:"):]
    elif "://" in target:
        # A remote shared filesystem: install the package on the cluster.
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(target, exist_ok=True)
    path = os.path.join(target, "telegrid.zip")
    with zipfile.ZipFile(path, "w") as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(path)
    _SHIPPED.add(app)


def materialize_all(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """materialize() several independent DataFrames as concurrent Spark jobs.

    Each is a small aggregate that alone would leave most cores idle; jobs
    submitted from separate threads share the cluster instead.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not frames:
        return {}
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {k: pool.submit(materialize, df, f"agg_{k}") for k, df in frames.items()}
        return {k: f.result() for k, f in futures.items()}
