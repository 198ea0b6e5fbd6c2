"""SimHash near-duplicates by meet-in-the-middle ball hashing.

A document's fingerprint is the bitwise majority of its shingle hashes.  Two
fingerprints at most `radius` bits apart have a common variant at most half
that many bits away from each, so every fingerprint emits all its variants
within half the radius and documents that share a variant are compared.

The variants themselves are many (2,081 for radius 4), but a variant's
partition depends only on its first bits.  So each fingerprint is sent once
to every partition that some variant of it falls into, and the variants are
made there, where they meet.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telegrid.session import materialize

from .common import NO_ID, spread
from .components import connected_components, forest

BITS = 64
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int, chunk: int = 1 << 16) -> int:
    """The 64-bit SimHash of one text, hashing `chunk` shingles at a time."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle, len(words))
    starts, ends = starts[: len(words) - span + 1].tolist(), ends[span - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    hashed = xxhash.xxh64_intdigest
    for k in range(0, len(starts), chunk):
        pairs = zip(starts[k:k + chunk], ends[k:k + chunk])
        h = np.array([hashed(joined[i:j], 42) for i, j in pairs], ">u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(id, print, fp) per row of docs; fp holds the fingerprint's 64 bits as a
    long, print identifies the text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "print": batch["print"], "fp": fp.view(np.int64)})

    own, text = _keys(id_col, text_col)
    rows = docs.select(own.alias("id"), text.alias("print"), F.col(text_col).cast("string").alias("text"))
    return spread(rows).mapInPandas(run, "id long, print long, fp long")


def _keys(id_col: str, text_col: str) -> tuple[Column, Column]:
    """What tells rows apart: the id, and a hash of the text."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), F.xxhash64(F.col(text_col).cast("string"))


def flips(bits: int, most: int) -> np.ndarray:
    """All masks that flip at most `most` of the lowest `bits` bits."""
    return np.array([sum(1 << i for i in c) for r in range(most + 1) for c in itertools.combinations(range(bits), r)], np.uint64)


def _parity_code(x: np.ndarray, width: int) -> np.ndarray:
    """A linear hash: the code of x ^ y is the code of x xor that of y."""
    columns = np.random.default_rng(7).integers(0, 1 << width, BITS, dtype=np.int64)
    out = np.zeros(len(x), np.int64)
    for i in range(BITS):
        out ^= columns[i] * ((x >> np.uint64(i)) & np.uint64(1)).astype(np.int64)
    return out


def meet(prefix_bits: int, half: int, radius: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The task that makes one partition's variants and links those that meet."""
    low = BITS - prefix_bits

    def run(group: pd.DataFrame) -> pd.DataFrame:
        prefix, part, width = (int(group[c].iloc[0]) for c in ("prefix", "part", "width"))
        own = group["fp"].to_numpy()
        fp = own.view(np.uint64)
        away = (fp >> np.uint64(low)) ^ np.uint64(prefix) if prefix_bits else np.zeros(len(fp), np.uint64)
        base, spent = fp ^ (away << np.uint64(low) if prefix_bits else away), np.bitwise_count(away)
        variants, owners = [], []
        for used in range(half + 1):
            masks, rows = flips(low, half - used), np.flatnonzero(spent == used)
            row_code, mask_code = _parity_code(base[rows], width), _parity_code(masks, width)
            for code in np.unique(row_code):
                mine, fit = rows[row_code == code], masks[mask_code == (code ^ part)]
                variants.append((base[mine, None] ^ fit).ravel())
                owners.append(np.repeat(mine.astype(np.int32), len(fit)))
        variant, owner = np.concatenate(variants), np.concatenate(owners)
        # For an odd radius two owners of a variant can be a bit too far apart,
        # but none is from an owner nearer to the variant: all are compared with
        # the nearest.  For an even radius any chain of owners will do.
        odd = radius % 2 == 1
        order = np.lexsort((np.bitwise_count(fp[owner] ^ variant), variant)) if odd else np.argsort(variant)
        variant, owner = variant[order], owner[order]
        same = np.flatnonzero(variant[1:] == variant[:-1])
        first = same
        if odd:
            starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
            first = starts[np.searchsorted(starts, same, side="right") - 1]
        pairs = np.unique(owner[first].astype(np.int64) * len(fp) + owner[same + 1])
        a, b = pairs // len(fp), pairs % len(fp)
        near = np.bitwise_count(fp[a] ^ fp[b]) <= radius
        a, b = forest(own[a[near]], own[b[near]])
        return pd.DataFrame({"a": a, "b": b})

    return run


def link_fingerprints(distinct: DataFrame, radius: int = 4, variants_per_task: int = 4_000_000) -> DataFrame:
    """Links (a, b) between fingerprints that join all of `distinct` (fp) at most
    `radius` bits apart into the same groups.

    Every fp must occur once.  At most a few thousand fingerprints then share
    a variant, whatever the data.  A first-bits partition that holds far more
    fingerprints than others (a family of near copies) is divided by a linear
    hash of the variants, so that each task makes a bounded number of them.
    """
    half = (radius + 1) // 2
    ball = sum(math.comb(BITS, r) for r in range(half + 1))
    rows = distinct.count()
    bits = min(24, max(0, math.ceil(math.log2(max(1, rows * ball / variants_per_task)))))
    prefix = F.shiftrightunsigned("fp", BITS - bits) if bits else F.lit(0).cast("long")
    load = distinct.groupBy(prefix.alias("prefix")).count()
    parts = F.ceil(F.log2(F.greatest(F.lit(1.0), F.col("count") * ball / variants_per_task)))
    width = materialize(load.select("prefix", F.least(F.lit(11), parts).cast("int").alias("width")), "loads")
    near = F.explode(F.array(*(F.lit(int(m)).cast("long") for m in flips(bits, half)))).alias("away")
    sent = (distinct.select("fp", prefix.alias("own"), near)
            .select("fp", F.col("own").bitwiseXOR(F.col("away")).alias("prefix"))
            .join(width, "prefix", "left").fillna(0, "width")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.pow(F.lit(2), "width").cast("int") - 1))))
    divided = width.where("width > 0").agg(F.sum(F.pow(F.lit(2), "width").cast("int"))).first()[0] or 0
    return (sent.repartition((1 << bits) + divided, "prefix", "part").groupBy("prefix", "part")
            .applyInPandas(meet(bits, half, radius), "a long, b long"))


def _group(prints: DataFrame, radius: int) -> DataFrame:
    """(fp, group, first) per distinct fingerprint of `prints`.

    group is the smallest fingerprint reachable by links, first the smallest
    (id, print) of the group's rows.  Fingerprints are linked, not ids, so
    unlike texts stay apart if they have the same id or none.
    """
    distinct = materialize(prints.groupBy("fp").agg(F.min(F.struct("id", "print")).alias("first")), "distinct_fingerprints")
    groups = connected_components(link_fingerprints(distinct, radius)).withColumnRenamed("id", "fp")
    whole = materialize(distinct.join(groups, "fp", "left").select("fp", F.coalesce("component_id", "fp").alias("group"), "first"), "groups")
    return whole.drop("first").join(whole.groupBy("group").agg(F.min("first").alias("first")), "group")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """(id, fp, component_id) per row of docs.

    Documents whose fingerprints differ in at most `radius` bits are linked;
    component_id is the smallest id reachable by links, itself included.
    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text with fewer than `shingle` words is one shingle; a null, empty or
    blank text has fingerprint 0 and is linked like any other.  Repeated rows
    stay, each with the same result.  A row without an id counts as the
    largest id and returns null as its id; component_id is null if no row of
    the group has an id.  Unlike texts with the same id are not linked by it,
    but their groups have the same component_id if it is the smallest in both.
    Other columns are not read.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    whole = materialize(_group(prints, radius).select("fp", F.col("first.id").alias("component_id")), "group_ids")
    given = lambda c: F.when(F.col(c) != NO_ID, F.col(c)).alias(c)
    return prints.join(whole, "fp").select(given("id"), "fp", given("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of docs for every SimHash group: one with its smallest id.

    Rows without an id come last.  Among different texts with that id the
    choice is arbitrary, but the same on every run.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    firsts = _group(prints, radius).select("first.*").distinct()
    keep = materialize(firsts.select(F.col("id").alias("__id"), F.col("print").alias("__print")), "kept_rows")
    own, text = _keys(id_col, text_col)
    same = lambda a, b: (a == F.col("__id")) & (b == F.col("__print"))
    kept = docs.join(keep, same(own, text), "left_semi")
    if prints.join(keep, same(F.col("id"), F.col("print")), "left_semi").count() == keep.count():
        return kept
    return kept.withColumns({"__id": own, "__print": text}).dropDuplicates(["__id", "__print"]).drop("__id", "__print")
