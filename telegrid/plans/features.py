"""The feature build: six irregular sources to one gap-free 15-minute table.

Each source is reduced on its own grid with its own gap rule, then all are
aligned on (craft, bucket) with a single shuffle and filled forward:

* angles: mean per bucket over the angle span, null when empty;
* commands: counts per subsystem group, only for buckets holding commands
  (so the final fill repeats the previous bucket's counts in command-free
  buckets), plus five pair flags;
* pointing: interval starts per mode, 0 when empty;
* events: rows per keyword, 0 when empty;
* context: the latest sample at or before each bucket start;
* target: mean per bucket, linearly interpolated between known buckets.

Received energy is computed on aligned rows before the fill, so a filled
bucket repeats an earlier energy value rather than recomputing it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, FeatureConfig
from ..functions.encode import cooccurrence_flags, cos_degrees, group_prefix, nan_to_null, received_energy
from ..functions.time import ceil_ms, floor_ms, from_epoch_ms
from ..operators.align import align
from ..operators.asof import asof_candidates, asof_finish
from ..operators.fill import CHUNK, forward_fill, interpolate
from ..operators.resample import densify
from ..session import materialize, materialize_all
from ..sources.telemetry import TIME_COLUMN


# ---------------------------------------------------------------------------
# Each source is reduced in two halves: mergeable aggregates per (craft,
# bucket), which batch jobs and streams share, and a finishing step that
# applies the source's gap rule to the per-bucket rows.


def bucket_column(name: str, cfg: FeatureConfig = DEFAULT):
    """The bucket a source row belongs to (the context source rounds up:
    a sample serves the buckets starting at or after it)."""
    ts = TIME_COLUMN[name]
    return ceil_ms(ts, cfg.bucket_ms) if name == "ltdata" else floor_ms(ts, cfg.bucket_ms)


def usable_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows that take part in a source's aggregates."""
    return df.where(F.col("subsystem").isNotNull()) if name == "dmop" else df


def bucket_aggregates(name: str, cfg: FeatureConfig = DEFAULT) -> list:
    """Aggregate expressions per (craft, bucket) of one source."""
    if name == "saaf":
        return [F.avg(nan_to_null(a)).alias(a) for a in cfg.angles]
    if name == "dmop":
        grp = group_prefix("subsystem", cfg.group_width)
        return [F.count_if(grp == F.lit(g)).alias(g) for g in cfg.command_groups]
    if name == "ftl":
        return [F.count_if(F.col("type") == F.lit(m)).alias(n) for m, n in zip(cfg.pointing_types, cfg.pointing_columns)]
    if name == "evtf":
        return [F.count_if(F.col("description").contains(F.lit(k))).alias(k) for k in cfg.event_keywords]
    if name == "ltdata":
        d = F.col(cfg.context_columns[0])
        return asof_candidates(cfg.keys, "ut_ms", cfg.context_columns, [d.isNotNull(), d])
    if name == "power":
        return [F.avg(nan_to_null(cfg.target)).alias(cfg.target)]
    raise ValueError(f"unknown source {name}")


def partial_aggregates(name: str, cfg: FeatureConfig = DEFAULT) -> list:
    """Aggregates of some of a bucket's rows that merge_aggregates() combines."""
    if name in ("saaf", "power"):
        columns = cfg.angles if name == "saaf" else [cfg.target]
        return [F.struct(F.sum(nan_to_null(c)).alias("total"), F.count(nan_to_null(c)).alias("n")).alias(c) for c in columns]
    if name == "ltdata":
        d = F.col(cfg.context_columns[0])
        order, row = F.struct("ut_ms", d.isNotNull(), d), F.struct(*cfg.context_columns)
        return [F.max(F.struct(order.alias("order"), row.alias("row"))).alias("_latest"),
                F.min("ut_ms").alias("_first"), F.max("ut_ms").alias("_last")]
    return bucket_aggregates(name, cfg)


def merge_aggregates(name: str, columns: list[str]) -> list:
    """Aggregates over a bucket's partial results, equal to bucket_aggregates()
    over all its rows."""
    if name in ("saaf", "power"):
        return [F.try_divide(F.sum(F.col(c)["total"]), F.sum(F.col(c)["n"])).alias(c) for c in columns]
    if name == "ltdata":
        return [F.max("_latest")["row"].alias("_row"), F.min("_first").alias("_first"), F.max("_last").alias("_last")]
    return [F.sum(c).alias(c) for c in columns]


def fold_aggregates(name: str, columns: list[str]) -> list:
    """Aggregates that make one partial result of several, to be merged again."""
    if name in ("saaf", "power"):
        return [F.struct(F.sum(F.col(c)["total"]).alias("total"), F.sum(F.col(c)["n"]).alias("n")).alias(c) for c in columns]
    if name == "ltdata":
        return [F.max("_latest").alias("_latest"), F.min("_first").alias("_first"), F.max("_last").alias("_last")]
    return [F.sum(c).alias(c) for c in columns]


def aggregate_source(name: str, df: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """(keys, bucket_ms, aggregates) over the occupied buckets of a source."""
    rows = usable_rows(name, df).withColumn("bucket_ms", bucket_column(name, cfg))
    return rows.groupBy(*cfg.keys, "bucket_ms").agg(*bucket_aggregates(name, cfg))


def finish_source(name: str, agg: DataFrame, cfg: FeatureConfig = DEFAULT, write_first: bool = True) -> DataFrame:
    """Apply a source's gap rule to its per-bucket aggregates."""
    keys = list(cfg.keys)
    if name == "saaf":
        return densify(agg, keys, None, cfg.bucket_ms, cfg.chunk_ms, write_first)
    if name == "dmop":
        return agg
    if name in ("ftl", "evtf"):
        cols = [c for c in agg.columns if c not in (*keys, "bucket_ms")]
        return densify(agg, keys, {c: 0 for c in cols}, cfg.bucket_ms, cfg.chunk_ms, write_first)
    if name == "ltdata":
        latest = materialize(agg, "asof_candidates") if write_first else agg
        return asof_finish(latest, keys, cfg.context_columns, cfg.bucket_ms, cfg.chunk_ms)
    if name == "power":
        means = densify(agg, keys, None, cfg.bucket_ms, cfg.chunk_ms, write_first)
        return interpolate(means, cfg.target, keys, "bucket_ms", cfg.chunk_ms).drop(CHUNK)
    raise ValueError(f"unknown source {name}")


def source_frame(name: str, df: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    return finish_source(name, aggregate_source(name, df, cfg), cfg)


def angle_means(saaf: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """(keys, bucket_ms, angles...): mean angle per bucket over the span."""
    return source_frame("saaf", saaf, cfg)


def angle_cosines(angles: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Cosine of each bucket's mean angle (the mean is taken first)."""
    return angles.select(*cfg.keys, "bucket_ms", *[cos_degrees(a).alias(f"cos_{a}") for a in cfg.angles])


def command_counts(dmop: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """(keys, bucket_ms, groups...): commands per group in occupied buckets."""
    return source_frame("dmop", dmop, cfg)


def with_pair_flags(counts: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Add the fixed pair flags to per-bucket command counts."""
    return counts.select("*", *cooccurrence_flags(cfg.command_pairs, cfg.pair_columns))


def pointing_counts(ftl: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Interval starts per pointing mode in the start bucket; 0 when empty."""
    return source_frame("ftl", ftl, cfg)


def event_counts(evtf: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Rows per keyword (case-sensitive substring) and bucket; 0 when empty."""
    return source_frame("evtf", evtf, cfg)


def context_asof(ltdata: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Context columns as of each bucket start; ties on time go to the
    greatest distance, nulls lowest."""
    return source_frame("ltdata", ltdata, cfg)


def energy(angles: DataFrame, context: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Received energy per angle on the angle grid (context joined by bucket)."""
    dist = cfg.context_columns[0]
    joined = angles.join(context.select(*cfg.keys, "bucket_ms", dist), [*cfg.keys, "bucket_ms"], "left")
    return joined.select(*cfg.keys, "bucket_ms",
                         *[received_energy(a, dist, cfg.p_max).alias(e) for a, e in zip(cfg.angles, cfg.energy_columns)])


def power_target(power: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Target mean per bucket, linearly interpolated over the target's span."""
    return source_frame("power", power, cfg)


def build_features(sources: dict[str, DataFrame], cfg: FeatureConfig = DEFAULT,
                   with_target: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """The wide, gap-free feature table: keys, bucket_start, then the layout.

    `sources` maps table names to raw DataFrames (already cut to a period).
    Without the target (test period) the power table is not read.  With
    `columns`, only those of the layout are filled and returned; the buckets
    stay the same.
    """
    names = ["saaf", "dmop", "evtf", "ftl", "ltdata"] + (["power"] if with_target else [])
    return assemble_features(source_frames(sources, names, cfg), cfg, with_target, columns)


def source_frames(sources: dict[str, DataFrame], names, cfg: FeatureConfig = DEFAULT) -> dict[str, DataFrame]:
    """Finished frames of several sources.  The per-bucket aggregates are
    written first, as concurrent jobs, so every source is scanned once."""
    aggs = {n: aggregate_source(n, sources[n], cfg) for n in names}
    return {n: finish_source(n, a, cfg, write_first=False) for n, a in materialize_all(aggs).items()}


def assemble_features(frames: dict[str, DataFrame], cfg: FeatureConfig = DEFAULT,
                      with_target: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Align finished per-source frames, derive energy and fill forward."""
    keys = list(cfg.keys)
    wanted = cfg.feature_columns(with_target) if columns is None else list(columns)
    frames = dict(frames)
    frames["dmop"] = with_pair_flags(frames["dmop"], cfg)
    order = ["saaf", "dmop", "evtf", "ftl", "ltdata"] + (["power"] if with_target else [])
    frames = [frames[n] for n in order]
    frames = [f.withColumn(CHUNK, floor_ms("bucket_ms", cfg.chunk_ms)) for f in frames]
    aligned = align(frames, keys, "bucket_ms", partition_by=[*keys, CHUNK])

    dist = cfg.context_columns[0]
    aligned = aligned.select(
        "*", *[received_energy(a, dist, cfg.p_max).alias(e) for a, e in zip(cfg.angles, cfg.energy_columns)]
    )
    # Command, event and pointing columns are present or absent together in
    # a bucket, so each group is filled as one struct: 18 window functions
    # instead of one per column.
    groups = {
        "_cmd": [*cfg.command_groups, *cfg.pair_columns],
        "_evt": list(cfg.event_keywords),
        "_pt": list(cfg.pointing_columns),
    }
    groups = {g: kept for g, cols in groups.items() if (kept := [c for c in cols if c in wanted])}
    singles = [c for c in (*cfg.angles, *cfg.energy_columns, *cfg.context_columns, cfg.target) if c in wanted]
    packed = aligned.select(
        *keys, "bucket_ms", CHUNK,
        *singles,
        *[F.when(F.col(cols[0]).isNotNull(), F.struct(*cols)).alias(g) for g, cols in groups.items()],
    )
    filled = packed
    if wanted:
        # The fill reads its input twice: for the rows and for the day summaries.
        filled = forward_fill(materialize(packed, "aligned"), [*singles, *groups], keys, "bucket_ms", cfg.chunk_ms)
    where = {c: F.col(c) for c in singles}
    for g, cols in groups.items():
        where.update({c: F.col(g)[c] for c in cols})
    return filled.select(
        *keys,
        from_epoch_ms("bucket_ms").alias("bucket_start"),
        *[F.coalesce(where[c], F.lit(0)).alias(c) for c in wanted],
    )


def to_output(df: DataFrame, keys=("craft_id",)) -> DataFrame:
    """Replace the internal bucket_ms with the bucket_start timestamp."""
    rest = [c for c in df.columns if c not in (*keys, "bucket_ms", CHUNK)]
    return df.select(*keys, from_epoch_ms("bucket_ms").alias("bucket_start"), *rest)
