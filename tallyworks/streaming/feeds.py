"""Streams of edit events and timed event lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.events import millis_text, millis_to_timestamp, utc_text
from tallyworks.operators import watermarks as wm
from tallyworks.operators.prefix import order_splits
from tallyworks.streaming.running import start_running_sums
from tallyworks.streaming.runner import (read_batches, stamp_processing_time, start_query, write_batch,
                                         written_batches)
from tallyworks.streaming.state import first_copies, latest_before, rocksdb_state, start_with_facts


def start_edit_ingest(edits: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                      name: str | None = None) -> StreamingQuery:
    """Append every edit once to a Parquet table, dropping redelivered copies.

    Copies are recognized by ``edit_id`` across micro-batches; nothing is
    dropped for being late.  A replayed micro-batch overwrites its own rows.
    """
    def process(new: DataFrame, facts: dict[str, DataFrame], batch_id: int) -> None:
        write_batch(new, output, batch_id)

    return start_with_facts(edits, {"new": first_copies(edits.select("edit_id"), "edit_id")}, process, checkpoint,
                            available_now, name, key="edit_id", one_per_key=True)


def _counted_edits(edits: DataFrame) -> DataFrame:
    """(edit_id, user, byte_diff) of each edit that changes bytes, once however late its copies arrive."""
    return first_copies(edits.select("edit_id", "user", "byte_diff").where(F.col("byte_diff").isNotNull()), "edit_id")


def start_running_user_bytes(edits: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                             name: str | None = None) -> StreamingQuery:
    """Emit every counted edit with its editor's running byte total, across micro-batches.

    Edits without a byte change do not count.  Edits must arrive in
    ``edit_id`` order across micro-batches.
    """
    return start_running_sums(_counted_edits(edits), "user", ["edit_id"], "byte_diff", "running_bytes", output,
                              checkpoint, available_now, name)


def start_user_bytes(edits: DataFrame, changes: str, checkpoint: str, duration: str = "5 seconds",
                     available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Byte change per editor per processing-time window; write changed sums per batch.

    Redelivered copies are dropped by ``edit_id`` first, so an edit counts once
    however late its copy arrives.  Closed windows leave the state.
    """
    stamped = stamp_processing_time(_counted_edits(edits))
    sums = (stamped.groupBy(F.window("processed_at", duration).alias("w"), "user")
            .agg(F.sum(F.col("byte_diff").cast("long")).alias("bytes"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user", "bytes"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    with rocksdb_state(edits.sparkSession):
        return start_query(sums.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now, name)


def start_event_window_summary(lines: DataFrame, output: str, checkpoint: str, delay_ms: int = 10_000,
                               window: str = "3 seconds", available_now: bool = True,
                               name: str | None = None) -> StreamingQuery:
    """Per code and event-time window: count, first and last time, in append mode.

    The watermark trails the largest event time by ``delay_ms`` less 1 ms, so
    a window closes when ``watermark >= end - 1``, as in the table rule.
    Rejected lines are written aside per micro-batch (``output/rejects``)
    and closed windows are appended to ``output/summaries``.
    """
    parsed = wm.parse_lines(lines)
    good = parsed.where(F.col("ts_ms").isNotNull()).select(
        "code", "ts_ms", millis_to_timestamp("ts_ms").alias("event_time"))
    summary = (good.withWatermark("event_time", f"{delay_ms - 1} milliseconds")
               .groupBy("code", F.window("event_time", window).alias("w"))
               .agg(F.count(F.lit(1)).alias("count"), F.min("ts_ms").alias("first_ms"),
                    F.max("ts_ms").alias("last_ms")))
    rendered = summary.select(
        "code", "count", millis_text("first_ms").alias("first_time"), millis_text("last_ms").alias("last_time"),
        utc_text("w.start").alias("window_start"),
        utc_text("w.end").alias("window_end"))
    writer = rendered.writeStream.format("parquet").outputMode("append").option(
        "path", os.path.join(output, "summaries"))
    return start_query(writer, checkpoint, available_now, name)


def start_line_rejects(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                       name: str | None = None) -> StreamingQuery:
    """Append timed lines that do not parse to ``output/rejects``."""
    bad = wm.rejected(wm.parse_lines(lines)).select("line_seq", "value")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(output, "rejects"), batch_id)

    return start_query(bad.writeStream.foreachBatch(sink), checkpoint, available_now, name)


def start_exact_event_windows(lines: DataFrame, output: str, checkpoint: str, delay_ms: int = 10_000,
                              window_ms: int = 3_000, available_now: bool = True, name: str | None = None,
                              parts: tuple[str, ...] = ("rejects", "partials", "code_counts")) -> StreamingQuery:
    """Event-time window summaries with the per-record watermark rule, on a stream.

    Each micro-batch writes its rejected lines to ``output/rejects``, checks
    its accepted rows in ``line_seq`` order against the largest time of all
    earlier rows, which the state keeps, and appends partial summaries of
    the kept rows to ``output/partials`` and per-code row and late counts to
    ``output/code_counts``; of these three only ``parts`` are written.  ``read_exact_event_windows``
    merges the partials, so a window that spans batches is complete and the
    last windows are emitted too.  Replayed batches overwrite their own
    outputs, so a restart neither loses nor repeats rows.
    """
    rejects_dir = os.path.join(output, "rejects")
    partials_dir = os.path.join(output, "partials")
    counts_dir = os.path.join(output, "code_counts")

    def process(parsed: DataFrame, facts: dict[str, DataFrame], batch_id: int) -> None:
        if "rejects" in parts:
            write_batch(wm.rejected(parsed).select("line_seq", "value"), rejects_dir, batch_id)
        carried = facts["latest"].first()
        if carried is None:  # no line of the batch has a time
            return
        rows = wm.accepted(parsed).select("line_seq", "code", "ts_ms")
        classified = wm.with_lateness(rows, window_ms, delay_ms, splits=order_splits(rows, "line_seq"),
                                      carried_max=carried["value"]).persist()
        if "partials" in parts:
            write_batch(wm.window_partials(classified.where(~F.col("late"))), partials_dir, batch_id)
        if "code_counts" in parts:
            write_batch(wm.late_counts(classified), counts_dir, batch_id)
        classified.unpersist()

    parsed = wm.parse_lines(lines.select("line_seq", "value"))
    return start_with_facts(parsed, {"latest": latest_before(wm.accepted(parsed), "ts_ms")}, process, checkpoint,
                            available_now, name)


def read_exact_event_windows(spark, output: str, window_ms: int = 3_000) -> DataFrame:
    """The merged summaries written by ``start_exact_event_windows``."""
    partials_dir = os.path.join(output, "partials")
    if not written_batches(spark, partials_dir):
        return spark.createDataFrame([], "code string, count bigint, first_time string, last_time string, "
                                         "window_start string, window_end string")
    partials = read_batches(spark, partials_dir).drop("batch_id")
    return wm.render_summary(wm.merge_partials(partials), window_ms)


def read_exact_late_rates(spark, output: str) -> DataFrame:
    """Per code: accepted rows, late rows and late share, merged from ``start_exact_event_windows``."""
    counts_dir = os.path.join(output, "code_counts")
    if not written_batches(spark, counts_dir):
        return spark.createDataFrame([], "code string, total_rows bigint, late_rows bigint, late_share double")
    return wm.late_rates(read_batches(spark, counts_dir).drop("batch_id"))
