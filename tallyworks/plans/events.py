"""Jobs over ``timed_lines``: parsing, rejects, watermarks, lateness, window summaries."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.events import millis_text, millis_to_timestamp
from tallyworks.operators import watermarks as wm
from tallyworks.operators.custom import window_apply
from tallyworks.operators.prefix import order_splits
from tallyworks.session import run_dir
from tallyworks.sources.tables import read_table, table_path
from tallyworks.streaming import feeds
from tallyworks.streaming.runner import run_available
from tallyworks.streaming.sources import read_stream

DELAY_MS = 10_000
WINDOW_MS = 3_000


def _parsed(spark: SparkSession, tables: str) -> DataFrame:
    return wm.parse_lines(read_table(spark, tables, "timed_lines", "line_seq", "value"))


def _splits(spark: SparkSession, tables: str):
    return order_splits(read_table(spark, tables, "timed_lines", "line_seq"), "line_seq")


def parse_event_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted lines as ``line_seq, code, ts_ms, event_time``."""
    return wm.with_event_time(wm.accepted(_parsed(spark, tables))).select(
        "line_seq", "code", "ts_ms", "event_time")


def timed_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that do not parse into a code and an epoch-ms time, unchanged."""
    return wm.rejected(_parsed(spark, tables)).select("line_seq", "value")


def format_epoch_millis(spark: SparkSession, tables: str) -> DataFrame:
    """Each accepted time rendered in UTC as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    return wm.accepted(_parsed(spark, tables)).select("line_seq", "ts_ms",
                                                      millis_text("ts_ms").alias("text"))


def watermark_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Each accepted line with the running maximum time and the watermark."""
    rows = wm.accepted(_parsed(spark, tables)).select("line_seq", "code", "ts_ms")
    return wm.with_watermark_audit(rows, DELAY_MS, splits=_splits(spark, tables)).select(
        "line_seq", "code", "ts_ms", "max_ts_ms", "watermark_ms")


def _classified(spark: SparkSession, tables: str) -> DataFrame:
    rows = wm.accepted(_parsed(spark, tables)).select("line_seq", "code", "ts_ms")
    return wm.with_lateness(rows, WINDOW_MS, DELAY_MS, splits=_splits(spark, tables))


def late_event_report(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted lines whose 3 s window had closed under the 10 s bound."""
    return _classified(spark, tables).where("late").select(
        "line_seq", "code", "ts_ms", "window_start_ms", "watermark_ms")


def late_rate_per_code(spark: SparkSession, tables: str) -> DataFrame:
    """Per code: accepted rows, late rows and the late share."""
    counts = wm.late_counts(_classified(spark, tables))
    return counts.withColumn("late_share", F.col("late_rows") / F.col("total_rows"))


def event_window_summary(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per code and 3 s window of the rows kept under the 10 s bound: count and times.

    Runs as a checkpointed stream over the timed lines: rejected lines are
    set aside, late rows are dropped by the per-record watermark rule with
    the running maximum carried across micro-batches, and partial window
    summaries are appended to ``output``; the result merges them, so every
    window with a kept row appears, including the last ones.
    """
    base = output or run_dir(spark, "event_windows")
    lines = read_stream(spark, table_path(tables, "timed_lines")).select("line_seq", "value")
    run_available(feeds.start_exact_event_windows(lines, base, os.path.join(base, "checkpoint"),
                                                  DELAY_MS, WINDOW_MS, parts=("rejects", "partials")))
    return feeds.read_exact_event_windows(spark, base, WINDOW_MS)


def late_rate_per_code_stream(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per code: accepted rows, late rows and late share, kept by the exact checkpointed stream."""
    base = output or run_dir(spark, "late_rates")
    lines = read_stream(spark, table_path(tables, "timed_lines")).select("line_seq", "value")
    run_available(feeds.start_exact_event_windows(lines, base, os.path.join(base, "checkpoint"),
                                                  DELAY_MS, WINDOW_MS, parts=("code_counts",)))
    return feeds.read_exact_late_rates(spark, base)


def event_window_summary_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The same summary computed in one batch job over the table."""
    return wm.window_summary(_classified(spark, tables).where(~F.col("late")), WINDOW_MS)


# -- reference SQL ----------------------------------------------------------

_PARSED_SQL = """
(SELECT line_seq, value, f[1] AS code,
        CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts_ms
 FROM (SELECT line_seq, value,
              regexp_split_to_array(regexp_replace(value, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') AS f
       FROM timed_lines))
"""
_ACCEPTED_SQL = f"(SELECT * FROM {_PARSED_SQL} WHERE ts_ms IS NOT NULL)"

PARSE_EVENT_LINES_SQL = f"SELECT line_seq, code, ts_ms, make_timestamptz(ts_ms * 1000) AS event_time FROM {_ACCEPTED_SQL}"
TIMED_LINE_REJECTS_SQL = f"SELECT line_seq, value FROM {_PARSED_SQL} WHERE ts_ms IS NULL"
FORMAT_EPOCH_MILLIS_SQL = f"""
SELECT line_seq, ts_ms, strftime(make_timestamptz(ts_ms * 1000) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS text
FROM {_ACCEPTED_SQL}
"""
WATERMARK_AUDIT_SQL = f"""
SELECT line_seq, code, ts_ms, greatest(0, max(ts_ms) OVER (ORDER BY line_seq)) AS max_ts_ms,
       greatest(0, max(ts_ms) OVER (ORDER BY line_seq)) - 10000 AS watermark_ms
FROM {_ACCEPTED_SQL}
"""
_CLASSIFIED_SQL = f"""
(SELECT line_seq, code, ts_ms, ts_ms // 3000 * 3000 AS window_start_ms,
        greatest(0, coalesce(max(ts_ms) OVER (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000 AS watermark_ms
 FROM {_ACCEPTED_SQL})
"""
LATE_EVENT_REPORT_SQL = f"SELECT * FROM {_CLASSIFIED_SQL} WHERE window_start_ms + 2999 <= watermark_ms"
LATE_RATE_PER_CODE_SQL = f"""
SELECT code, count(*) AS total_rows, count(*) FILTER (WHERE window_start_ms + 2999 <= watermark_ms) AS late_rows,
       count(*) FILTER (WHERE window_start_ms + 2999 <= watermark_ms) / count(*) AS late_share
FROM {_CLASSIFIED_SQL} GROUP BY code
"""
EVENT_WINDOW_SUMMARY_SQL = f"""
SELECT code, count(*) AS count,
       strftime(make_timestamptz(min(ts_ms) * 1000) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS first_time,
       strftime(make_timestamptz(max(ts_ms) * 1000) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS last_time,
       strftime(make_timestamptz(window_start_ms * 1000) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS window_start,
       strftime(make_timestamptz((window_start_ms + 3000) * 1000) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS window_end
FROM {_CLASSIFIED_SQL} WHERE NOT (window_start_ms + 2999 <= watermark_ms)
GROUP BY code, window_start_ms
"""


_SUMMARY_SCHEMA = ("code string, count bigint, first_time string, last_time string, "
                   "window_start string, window_end string")


def _utc_millis_text(ms: list[int]) -> list[str]:
    stamps = pd.to_datetime(pd.Series(ms, dtype="int64"), unit="ms", utc=True)
    return list(stamps.dt.strftime("%Y-%m-%d %H:%M:%S.%f").str[:-3])


def _summarize_window(rows):
    """All kept rows of one code and one window: sort by time, take size, first and last."""
    ordered = rows.sort_values("ts_ms")
    first, last = int(ordered["ts_ms"].iloc[0]), int(ordered["ts_ms"].iloc[-1])
    start = first - first % WINDOW_MS
    texts = _utc_millis_text([first, last, start, start + WINDOW_MS])
    return pd.DataFrame({"code": [ordered["code"].iloc[0]], "count": [len(ordered)],
                         "first_time": [texts[0]], "last_time": [texts[1]],
                         "window_start": [texts[2]], "window_end": [texts[3]]})


def event_window_apply(spark: SparkSession, tables: str) -> DataFrame:
    """The event window summary computed by a window function that sees every row of its window.

    Late rows are dropped by the table rule first; each (code, 3 s window)
    group is then handed whole to a Python function.  Equal to
    ``event_window_summary``.
    """
    kept = _classified(spark, tables).where(~F.col("late")).select(
        "code", "ts_ms", millis_to_timestamp("ts_ms").alias("event_time"))
    return window_apply(kept, ["code"], "event_time", "3 seconds", _summarize_window, _SUMMARY_SCHEMA)
