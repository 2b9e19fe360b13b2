"""Parsing and formatting of ``code,epoch-ms`` event lines and epoch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators: every run of characters other than ASCII letters, digits
# and underscore.
FIELD_SEPARATOR = "[^A-Za-z0-9_]+"
# The run of separators at a line's end; it is tried only where a run starts.
TRAILING_SEPARATOR = "(?<![^A-Za-z0-9_])[^A-Za-z0-9_]++\\z"
# The largest epoch millisecond a Spark timestamp can hold and print with a
# four-digit year: 9999-12-31 23:59:59.999 UTC.
MAX_TIMESTAMP_MS = 253402300799999
MIN_TIMESTAMP_MS = -62135596800000  # 0001-01-01 00:00:00 UTC
# Layout of rendered event times.
MILLIS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_fields(line) -> Column:
    """Fields of a line: leading empty fields kept, trailing ones dropped."""
    stripped = F.regexp_replace(_col(line), F.lit(TRAILING_SEPARATOR), F.lit(""))
    return F.split(stripped, FIELD_SEPARATOR, -1)


def parse_event_line(line) -> Column:
    """A struct ``<code string, ts_ms bigint>``; ``ts_ms`` is null when the line fails.

    Field 1 is the code, case kept.  Field 2 must be digits only and fit a
    signed 64-bit value.  Later fields are ignored.  Since separators are
    dropped, ``k,-5`` gives 5 and ``k,7.9`` gives 7.
    """
    fields = event_fields(line)
    second = F.get(fields, 1)
    ts_ms = F.when(second.rlike("^[0-9]+$"), second.try_cast("bigint"))
    return F.struct(F.get(fields, 0).alias("code"), ts_ms.alias("ts_ms"))


def millis_to_timestamp(ms) -> Column:
    """Epoch milliseconds as a timestamp; null outside years 1..9999."""
    c = _col(ms)
    return F.when(c.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(c))


def utc_text(ts) -> Column:
    """A timestamp rendered in UTC as ``yyyy-MM-dd HH:mm:ss.SSS``, whatever the session zone."""
    return millis_text(F.unix_millis(_col(ts)))


def millis_text(ms) -> Column:
    """Epoch milliseconds rendered in UTC as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    c = _col(ms)
    seconds = (c.cast("decimal(20,0)") / 1000).cast("decimal(18,6)")
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.when(
        c.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), seconds))
    return F.date_format(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since, MILLIS_FORMAT)
