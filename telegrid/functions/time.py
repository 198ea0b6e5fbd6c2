"""Time column functions.

Raw telemetry times are epoch milliseconds in BIGINT columns.  Bucket
arithmetic stays on those longs (cheap, codegen-friendly); conversion to a
zone-less timestamp happens only at the output edge and does not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(c) -> Column:
    """Epoch milliseconds (BIGINT) to a zone-less timestamp, UTC wall time."""
    return F.timestamp_add("MILLISECOND", _col(c), F.expr(_EPOCH_NTZ))


def to_epoch_ms(c) -> Column:
    """Zone-less timestamp to epoch milliseconds, reading it as UTC."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), _col(c))


def floor_ms(c, every_ms: int) -> Column:
    """Round epoch milliseconds down to the start of their bucket.

    Uses pmod so times before 1970 also round down.
    """
    c = _col(c)
    return c - F.pmod(c, F.lit(every_ms))


def ceil_ms(c, every_ms: int) -> Column:
    """Round epoch milliseconds up to the next bucket start (or keep a start)."""
    c = _col(c)
    return floor_ms(c + F.lit(every_ms - 1), every_ms)


def bucket_start(c, every_ms: int) -> Column:
    """Bucket start timestamp of an epoch-millisecond column."""
    return from_epoch_ms(floor_ms(c, every_ms))


def parse_time(c, fmt: str | None = None) -> Column:
    """Text or date to a zone-less timestamp; an optional pattern for text."""
    c = _col(c)
    if fmt is None:
        return c.cast("timestamp_ntz")
    return F.to_timestamp_ntz(c, F.lit(fmt))


def format_time(c) -> Column:
    """Render a timestamp as 'yyyy-MM-dd HH:mm:ss' text."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def normalize_year(c, year: int = 2000) -> Column:
    """Replace the year of a timestamp, keeping month, day, time and fractions.

    The default year 2000 is a leap year, so 29 February stays valid.
    """
    c = _col(c)
    return F.make_timestamp_ntz(
        F.lit(year), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.extract(F.lit("SECOND"), c),
    )


def date_floor(c) -> Column:
    """Midnight at the start of a timestamp's day, as a zone-less timestamp."""
    return F.to_date(_col(c)).cast("timestamp_ntz")
