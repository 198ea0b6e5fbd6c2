"""Tables published under names in the session's catalog."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_tables(spark: SparkSession, frames: Mapping[str, DataFrame]) -> None:
    """Store each frame whole as the table of its name in the current database.

    Every load writes to folders of its own beside the database's tables.  The
    names move to them only after all writes have succeeded, so a failed load
    leaves all old contents readable.  Folders of earlier loads stay, for
    queries that still read them, until the operator of the warehouse removes
    them.  A name held by a view or by a table that manages its own files is
    refused, since replacing it would delete data that was not published here.
    """
    catalog = spark.catalog
    known = {name: catalog.getTable(name) for name in frames if catalog.tableExists(name)}
    foreign = [name for name, table in known.items() if table.tableType != "EXTERNAL"]
    if foreign:
        raise ValueError(f"not published by this function: {', '.join(foreign)}")
    root, load = catalog.getDatabase(catalog.currentDatabase()).locationUri.rstrip("/"), uuid.uuid4().hex[:12]
    paths = {name: f"{root}/{name}-{load}" for name in frames}
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(lambda name: frames[name].write.parquet(paths[name]), frames))
    for name, path in paths.items():
        if name in known and spark.table(name).dtypes == frames[name].dtypes:
            spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
            catalog.refreshTable(name)
        else:
            spark.sql(f"DROP TABLE IF EXISTS `{name}`")
            catalog.createTable(name, path, "parquet")


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """(table_name, column_name, position, data_type, n_rows, n_nulls): one row
    per column of the named tables, each of which is read once.  NaN is a value."""
    parts = []
    for name in names:
        table = spark.table(name)
        columns = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.lit(kind).alias("data_type"),
                            F.count("*").alias("n_rows"), F.count_if(F.col(f"`{c}`").isNull()).alias("n_nulls"))
                   for i, (c, kind) in enumerate(table.dtypes, 1)]
        parts.append(table.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)
