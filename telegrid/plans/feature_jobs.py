"""Feature jobs over a data folder: one function per published result.

Each function takes (spark, data_dir), reads the raw tables it needs from
<data_dir>/<table>.parquet and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, SOURCES
from ..functions.time import from_epoch_ms
from ..operators.resample import densify, resample_agg
from ..session import materialize_all
from ..sources.telemetry import TIME_COLUMN, read_sources, read_table, split_period, training_cut
from . import features as fx
from .features import to_output

K = list(DEFAULT.keys)


def angle_means_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean solar aspect angles per craft and bucket over each craft's span."""
    saaf = read_table(spark, data_dir, "saaf", [*K, "ut_ms", *DEFAULT.angles])
    return to_output(fx.angle_means(saaf))


def angle_cosines_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of each bucket's mean solar aspect angle."""
    saaf = read_table(spark, data_dir, "saaf", [*K, "ut_ms", *DEFAULT.angles])
    return to_output(fx.angle_cosines(fx.angle_means(saaf)))


def command_group_counts_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands per subsystem group for buckets that hold commands."""
    dmop = read_table(spark, data_dir, "dmop", [*K, "ut_ms", "subsystem"])
    return to_output(fx.command_counts(dmop))


def command_pair_flags_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags of the five fixed command-group pairs per occupied bucket."""
    dmop = read_table(spark, data_dir, "dmop", [*K, "ut_ms", "subsystem"])
    flagged = fx.with_pair_flags(fx.command_counts(dmop))
    return to_output(flagged.select(*K, "bucket_ms", *DEFAULT.pair_columns))


def pointing_start_counts_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pointing intervals per mode counted in their start bucket."""
    ftl = read_table(spark, data_dir, "ftl", [*K, "utb_ms", "type"])
    return to_output(fx.pointing_counts(ftl))


def event_keyword_counts_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-log rows per keyword and bucket by substring match."""
    evtf = read_table(spark, data_dir, "evtf", [*K, "ut_ms", "description"])
    return to_output(fx.event_counts(evtf))


def context_asof_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow context carried onto the grid as of each bucket start."""
    ltdata = read_table(spark, data_dir, "ltdata", [*K, "ut_ms", *DEFAULT.context_columns])
    return to_output(fx.context_asof(ltdata))


def received_energy_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received solar energy per angle on the angle grid."""
    saaf = read_table(spark, data_dir, "saaf", [*K, "ut_ms", *DEFAULT.angles])
    ltdata = read_table(spark, data_dir, "ltdata", [*K, "ut_ms", *DEFAULT.context_columns])
    return to_output(fx.energy(fx.angle_means(saaf), fx.context_asof(ltdata)))


def power_target_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free, interpolated 15-minute mean of the target channel."""
    power = read_table(spark, data_dir, "power", [*K, "ut_ms", DEFAULT.target])
    return to_output(fx.power_target(power))


def time_grid_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bucket each source spans per craft, with its row count."""
    counts = {}
    for name in SOURCES:
        ts = TIME_COLUMN[name]
        df = read_table(spark, data_dir, name, [*K, ts])
        counts[name] = resample_agg(df, K, ts, [F.count(F.lit(1)).alias("n_rows")])
    written = materialize_all(counts)
    parts = [densify(written[name], K, {"n_rows": 0}, write_first=False)
             .select(*K, F.lit(name).alias("source"), "bucket_ms", "n_rows") for name in SOURCES]
    out = reduce(DataFrame.unionByName, parts)
    return to_output(out, keys=(*K, "source"))


def count_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time that ends the training period, and every source's rows on
    either side of it."""
    cut = training_cut(read_table(spark, data_dir, "power", ["ut_ms"]))
    parts = []
    for name in SOURCES:
        t = F.col(TIME_COLUMN[name])
        sides = F.array(F.struct(F.lit("training").alias("period"), F.count_if(t < cut).alias("n_rows")),
                        F.struct(F.lit("test").alias("period"), F.count_if(t >= cut).alias("n_rows")))
        rows = read_table(spark, data_dir, name, [TIME_COLUMN[name]]).agg(sides.alias("sides"))
        parts.append(rows.select(F.lit(name).alias("source"), F.inline("sides")))
    counts = reduce(DataFrame.unionByName, parts)
    return counts.select("source", "period", from_epoch_ms(F.lit(cut)).alias("cut_time"), "n_rows")


def build_training_features(spark: SparkSession, data_dir: str, cut_ms: int | None = None,
                            columns: Sequence[str] | None = None) -> DataFrame:
    """The labelled feature table of the training period (before the cut), or
    only the given columns of it."""
    sources = read_sources(spark, data_dir)
    cut = training_cut(sources["power"]) if cut_ms is None else cut_ms
    return fx.build_features(split_period(sources, cut, "train"), DEFAULT, with_target=True, columns=columns)


def build_test_features(spark: SparkSession, data_dir: str, cut_ms: int | None = None) -> DataFrame:
    """The unlabelled feature table of the test period (at and after the cut)."""
    sources = read_sources(spark, data_dir)
    cut = training_cut(sources["power"]) if cut_ms is None else cut_ms
    test = split_period({k: v for k, v in sources.items() if k != "power"}, cut, "test")
    return fx.build_features(test, DEFAULT, with_target=False)
