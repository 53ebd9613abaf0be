"""Time expressions that do not depend on the session time zone.

The ledger stores times as ISO text in two spellings: UTC with milliseconds and
a trailing ``Z``, and zoneless UTC with six fractional digits. Both are read
as UTC instants. Days and hours are cut in UTC from the epoch count, so the
result is the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, an optional fraction of one to six digits, an optional Z.
ISO_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text) -> Column:
    """ISO text (with ``Z`` or zoneless) as a UTC timestamp; anything else is null."""
    t = _c(text)
    zoned = F.concat(F.regexp_replace(t, "Z$", ""), F.lit("Z"))
    return F.when(t.rlike(ISO_TEXT), F.try_to_timestamp(zoned, F.lit(_PARSE_FORMAT)))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def _truncate(ts, unit_micros: int) -> Column:
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(F.floor(us / F.lit(unit_micros)) * F.lit(unit_micros))


def utc_hour(ts) -> Column:
    """An instant truncated to the start of its UTC hour."""
    return _truncate(ts, MICROS_PER_HOUR)


def utc_minute(ts) -> Column:
    """An instant truncated to the start of its minute."""
    return _truncate(ts, MICROS_PER_MINUTE)


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds, as a long."""
    return F.unix_micros(_c(end)) - F.unix_micros(_c(start))
