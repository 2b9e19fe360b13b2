"""Event-time parsing, watermarks and lateness on tables of timed lines.

On a table, lateness is defined as if the watermark advanced after every
record: a row's watermark is ``max(0, largest ts_ms of earlier rows) - delay``
and the row is late when its window has closed, ``window_end - 1 <= watermark``.
The maximum is shared by all codes, so it is a prefix maximum over the whole
table; ``running_aggregate`` computes it over ranges of the arrival order so
no task holds the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.events import millis_text, millis_to_timestamp, parse_event_line
from tallyworks.operators.prefix import running_aggregate


def parse_lines(lines: DataFrame, seq_col: str = "line_seq", text_col: str = "value") -> DataFrame:
    """``seq, value, code, ts_ms``; ``ts_ms`` is null for lines that do not parse."""
    return (lines.select(seq_col, text_col, parse_event_line(text_col).alias("p"))
            .select(seq_col, text_col, F.col("p.code").alias("code"), F.col("p.ts_ms").alias("ts_ms")))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ts_ms").isNotNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ts_ms").isNull())


def with_event_time(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_time", millis_to_timestamp("ts_ms"))


def with_watermark_audit(rows: DataFrame, delay_ms: int = 10_000, seq_col: str = "line_seq",
                         splits=None) -> DataFrame:
    """Add ``max_ts_ms`` (including the row) and ``watermark_ms = max_ts_ms - delay``."""
    out = running_aggregate(rows, "ts_ms", order=[seq_col], how="max", inclusive=True,
                            out="__max", splits=splits)
    max_ts = F.greatest(F.lit(0).cast("long"), F.coalesce(F.col("__max"), F.lit(0).cast("long")))
    return (out.withColumn("max_ts_ms", max_ts)
            .withColumn("watermark_ms", F.col("max_ts_ms") - F.lit(delay_ms)).drop("__max"))


def with_lateness(rows: DataFrame, window_ms: int = 3_000, delay_ms: int = 10_000,
                  seq_col: str = "line_seq", splits=None, carried_max: int | None = None) -> DataFrame:
    """Add ``window_start_ms``, ``watermark_ms`` (from earlier rows only) and ``late``.

    ``carried_max`` is the largest time of rows before ``rows`` (earlier
    micro-batches of a stream).
    """
    out = running_aggregate(rows, "ts_ms", order=[seq_col], how="max", inclusive=False,
                            out="__before", splits=splits)
    before = F.coalesce(F.col("__before"), F.lit(0).cast("long"))
    if carried_max is not None:
        before = F.greatest(before, F.lit(int(carried_max)).cast("long"))
    wm = F.greatest(F.lit(0).cast("long"), before) - F.lit(delay_ms)
    start = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(window_ms).cast("long"))
    return (out.withColumn("window_start_ms", start)
            .withColumn("watermark_ms", wm)
            .withColumn("late", F.col("window_start_ms") + F.lit(window_ms - 1) <= F.col("watermark_ms"))
            .drop("__before"))


def window_partials(rows: DataFrame) -> DataFrame:
    """Per code and window: ``count, first_ms, last_ms``; partials of disjoint rows merge exactly."""
    return (rows.groupBy("code", "window_start_ms")
            .agg(F.count(F.lit(1)).alias("count"), F.min("ts_ms").alias("first_ms"),
                 F.max("ts_ms").alias("last_ms")))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine window partials of the same code and window."""
    return (partials.groupBy("code", "window_start_ms")
            .agg(F.sum("count").alias("count"), F.min("first_ms").alias("first_ms"),
                 F.max("last_ms").alias("last_ms")))


def render_summary(agg: DataFrame, window_ms: int = 3_000) -> DataFrame:
    """Window partials as ``code, count, first_time, last_time, window_start, window_end`` in UTC text."""
    return agg.select(
        "code", F.col("count").cast("long").alias("count"),
        millis_text("first_ms").alias("first_time"),
        millis_text("last_ms").alias("last_time"),
        millis_text("window_start_ms").alias("window_start"),
        millis_text(F.col("window_start_ms") + F.lit(window_ms)).alias("window_end"))


def window_summary(rows: DataFrame, window_ms: int = 3_000) -> DataFrame:
    """Per code and window: count, first and last time, bounds; times as UTC text."""
    agg = window_partials(rows)
    return agg.select("code", "count",
                      millis_text("first_ms").alias("first_time"),
                      millis_text("last_ms").alias("last_time"),
                      millis_text("window_start_ms").alias("window_start"),
                      millis_text(F.col("window_start_ms") + F.lit(window_ms)).alias("window_end"))


def late_counts(classified: DataFrame) -> DataFrame:
    """Per code: ``total_rows`` and ``late_rows``; counts of disjoint rows add up."""
    return classified.groupBy("code").agg(F.count(F.lit(1)).alias("total_rows"),
                                          F.count(F.when(F.col("late"), 1)).alias("late_rows"))


def late_rates(counts: DataFrame) -> DataFrame:
    """Merge per-code counts and add ``late_share = late_rows / total_rows``."""
    merged = counts.groupBy("code").agg(F.sum("total_rows").cast("long").alias("total_rows"),
                                        F.sum("late_rows").cast("long").alias("late_rows"))
    return merged.withColumn("late_share", F.col("late_rows") / F.col("total_rows"))


def silences(rows: DataFrame, window_ms: int = 3_600_000) -> DataFrame:
    """Each code's longest time without an event in every window that has one.

    Events at one millisecond are counted together first, so the rows to be put
    in order for a code and window are at most its milliseconds.
    """
    start = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(window_ms).cast("long"))
    times = (rows.groupBy("code", "ts_ms").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("window_start_ms", start))
    ordered = Window.partitionBy("code", "window_start_ms").orderBy("ts_ms")
    since = F.coalesce(F.lag("ts_ms").over(ordered), F.col("window_start_ms"))

    def silence(length, since) -> F.Column:  # the longest is the greatest, of equally long ones the earliest
        return F.struct(length.alias("length"), (-since).alias("order"))

    found = (times.withColumn("since", since).groupBy("code", "window_start_ms")
             .agg(F.sum("n").alias("events"), F.max("ts_ms").alias("last"),
                  F.max(silence(F.col("ts_ms") - F.col("since"), F.col("since"))).alias("inner")))
    to_end = F.lit(window_ms) - (F.col("last") - F.col("window_start_ms"))
    return (found.withColumn("longest", F.greatest("inner", silence(to_end, F.col("last"))))
            .select("code", "window_start_ms", "events", F.col("longest.length").alias("longest_silence_ms"),
                    (-F.col("longest.order")).alias("silence_start_ms")))
