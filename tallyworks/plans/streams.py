"""Streaming jobs run to completion over the stored tables.

Each job reads a table's files as a stream (``availableNow``: everything
present, then stop), writes through a checkpointed sink under a fresh folder
of the shared checkpoint root, and returns the sink's table read back.  The
``start_*`` functions of ``tallyworks.streaming`` run the same logic on an
unbounded landing folder.  ``max_files`` bounds the files of one micro-batch;
running totals and reservations then need files that arrive in order.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import reservations as rv
from tallyworks.session import run_dir
from tallyworks.sources.tables import read_table, table_path
from tallyworks.streaming import feeds, stateful, words
from tallyworks.streaming.runner import read_batches, run_available
from tallyworks.streaming.sources import read_stream


def _stream(spark: SparkSession, tables: str, max_files: int | None, name: str, *columns: str) -> DataFrame:
    df = read_stream(spark, table_path(tables, name), max_files_per_trigger=max_files)
    return df.select(*columns) if columns else df


def file_stream_word_count(spark: SparkSession, tables: str, max_files: int | None = None) -> DataFrame:
    """Word counts kept by a stream over the text lines until the input is used up."""
    base = run_dir(spark, "file_stream_word_count")
    changes = os.path.join(base, "changes")
    run_available(words.start_word_count(_stream(spark, tables, max_files, "text_lines", "value"), changes,
                                         os.path.join(base, "checkpoint")))
    return words.latest_counts(spark, changes)


def landing_stream_word_count(spark: SparkSession, tables: str, max_files: int | None = None) -> DataFrame:
    """Every word occurrence of the streamed text lines with the word's running total."""
    base = run_dir(spark, "landing_stream_word_count")
    output = os.path.join(base, "occurrences")
    run_available(words.start_running_word_totals(
        _stream(spark, tables, max_files, "text_lines", "line_id", "value"), output, os.path.join(base, "checkpoint")))
    return read_batches(spark, output).select("line_id", "position", "word", "running_count")


def tumbling_word_count_stream(spark: SparkSession, tables: str, max_files: int | None = None) -> DataFrame:
    """Space-separated tokens per 5 s processing-time window of the streamed lines."""
    base = run_dir(spark, "tumbling_word_count_stream")
    changes = os.path.join(base, "changes")
    run_available(words.start_processing_time_token_count(
        _stream(spark, tables, max_files, "text_lines", "value"), changes, os.path.join(base, "checkpoint")))
    return (read_batches(spark, changes).groupBy("window_start", "window_end", "token")
            .agg(F.max_by("count", "batch_id").alias("count")))


def edit_stream_ingest(spark: SparkSession, tables: str, max_files: int | None = None) -> DataFrame:
    """The edit feed appended once per edit_id to a Parquet table by a stream."""
    base = run_dir(spark, "edit_stream_ingest")
    output = os.path.join(base, "edits")
    run_available(feeds.start_edit_ingest(_stream(spark, tables, max_files, "edits"), output,
                                          os.path.join(base, "checkpoint")))
    return read_batches(spark, output).drop("batch_id")


def running_user_bytes_stream(spark: SparkSession, tables: str, max_files: int | None = None) -> DataFrame:
    """Each counted edit of the streamed feed with its editor's running byte total."""
    base = run_dir(spark, "running_user_bytes_stream")
    output = os.path.join(base, "edits")
    run_available(feeds.start_running_user_bytes(_stream(spark, tables, max_files, "edits"), output,
                                                 os.path.join(base, "checkpoint")))
    return read_batches(spark, output).drop("batch_id")


def user_bytes_stream(spark: SparkSession, tables: str, max_files: int | None = None) -> DataFrame:
    """Byte change per editor per 5 s processing-time window of the streamed feed."""
    base = run_dir(spark, "user_bytes_stream")
    changes = os.path.join(base, "changes")
    run_available(feeds.start_user_bytes(_stream(spark, tables, max_files, "edits", "edit_id", "user", "byte_diff"), changes,
                                         os.path.join(base, "checkpoint")))
    return (read_batches(spark, changes).groupBy("window_start", "window_end", "user")
            .agg(F.max_by("bytes", "batch_id").alias("bytes")))


def stream_event_window_summary(spark: SparkSession, tables: str, max_files: int | None = None) -> DataFrame:
    """The 3 s event-time window summary with a 10 s watermark over the streamed timed lines.

    Windows still open when the input runs out are not emitted, as on a
    live stream; rejected lines go to ``rejects``.
    """
    base = run_dir(spark, "stream_event_window_summary")
    lines = _stream(spark, tables, max_files, "timed_lines", "line_seq", "value")
    run_available(feeds.start_line_rejects(lines, base, os.path.join(base, "checkpoint_rejects")))
    run_available(feeds.start_event_window_summary(lines, base, os.path.join(base, "checkpoint")))
    return spark.read.parquet(os.path.join(base, "summaries"))


def countdown_stream(spark: SparkSession, tables: str, max_files: int | None = None) -> DataFrame:
    """The countdown loop run on each micro-batch of streamed start values."""
    base = run_dir(spark, "countdown_stream")
    run_available(stateful.start_countdown(_stream(spark, tables, max_files, "countdown_starts", "start_id", "value"),
                                           base, os.path.join(base, "checkpoint")))
    exits = read_batches(spark, os.path.join(base, "exits"))
    feedback = read_batches(spark, os.path.join(base, "feedback"))
    return exits.unionByName(feedback).select("start_id", "round", "value", "exits")


def halve_or_triple(value: Column) -> Column:
    """Half of an even value, 3 v + 1 of an odd one, null beyond 64 bits."""
    return F.when(value % 2 == 0, F.shiftright(value, 1)).otherwise(F.try_add(F.try_multiply(value, F.lit(3)), F.lit(1)))


def feedback_loop_stream(spark: SparkSession, tables: str, step: Callable[[Column], Column] = halve_or_triple,
                         feeds_back: Callable[[Column], Column] = lambda value: value > 1,
                         max_files: int | None = None) -> DataFrame:
    """A caller's step and test run as a feedback loop on streamed start values."""
    base = run_dir(spark, "feedback_loop_stream")
    output = os.path.join(base, "rounds")
    run_available(stateful.start_feedback_loop(_stream(spark, tables, max_files, "countdown_starts", "start_id", "value"),
                                               step, feeds_back, output, os.path.join(base, "checkpoint")))
    return read_batches(spark, output).select("start_id", "round", "value", "exits")


def reservation_stream(spark: SparkSession, tables: str, max_files: int | None = None) -> DataFrame:
    """Reservation requests decided batch by batch as they stream in."""
    base = run_dir(spark, "reservation_stream")
    books = read_table(spark, tables, "books", "book_id", "name", "number")
    appointments = read_table(spark, tables, "appointments", "book_id", "student_id", "appoint_time")
    requests = _stream(spark, tables, max_files, "appoint_requests", "seq", "book_id", "student_id", "request_time")
    run_available(stateful.start_reservations(requests, books, appointments, base,
                                              os.path.join(base, "checkpoint")))
    return read_batches(spark, os.path.join(base, "outcomes")).select(*rv.OUTCOME_COLUMNS)


EDIT_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM edits"

FEEDBACK_LOOP_STREAM_SQL = """
WITH RECURSIVE rounds AS (
  SELECT start_id, 0 AS round, value FROM countdown_starts
  UNION ALL
  SELECT start_id, round + 1, CASE WHEN value % 2 = 0 THEN value // 2 ELSE 3 * value + 1 END
  FROM rounds WHERE round = 0 OR value > 1)
SELECT start_id, round, value, coalesce(value <= 1, true) AS exits FROM rounds WHERE round > 0
"""
