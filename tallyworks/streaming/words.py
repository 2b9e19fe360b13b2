"""Word counts on streams of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.text import space_tokens, words
from tallyworks.operators.words import word_occurrences
from tallyworks.streaming.running import start_running_sums
from tallyworks.streaming.runner import read_batches, stamp_processing_time, start_query, write_batch


def start_word_count(lines: DataFrame, changes: str, checkpoint: str, available_now: bool = True,
                     name: str | None = None) -> StreamingQuery:
    """Keep a count per word; each micro-batch writes the counts it changed.

    The aggregate runs in update mode with its state in the checkpoint, so a
    restart resumes from the last committed batch without counting a line twice.
    """
    counts = (lines.select(F.explode(words("value")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    return start_query(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now, name)


def latest_counts(spark: SparkSession, changes: str, key: str = "word") -> DataFrame:
    """The newest count of every key from the written changes."""
    return (read_batches(spark, changes).groupBy(key)
            .agg(F.max_by("count", "batch_id").alias("count")))


def start_running_word_totals(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                              name: str | None = None) -> StreamingQuery:
    """Emit every word occurrence with that word's running total, in (line_id, position) order."""
    occurrences = word_occurrences(lines.select("line_id", "value")).select(
        "line_id", F.col("position").cast("int").alias("position"), "word", F.lit(1).cast("long").alias("one"))
    return start_running_sums(occurrences, "word", ["line_id", "position"], "one", "running_count", output, checkpoint,
                              available_now, name)


def start_processing_time_token_count(lines: DataFrame, changes: str, checkpoint: str,
                                      duration: str = "5 seconds", available_now: bool = True,
                                      name: str | None = None) -> StreamingQuery:
    """Count space-separated tokens per processing-time window; write changed counts per batch.

    Rows are stamped with the micro-batch's processing time, so the window
    of a line is the window of the batch that read it.  Closed windows leave
    the state.
    """
    stamped = stamp_processing_time(lines.select(space_tokens("value").alias("tokens")))
    counts = (stamped.select("processed_at", F.explode("tokens").alias("token"))
              .groupBy(F.window("processed_at", duration).alias("w"), "token")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "token", "count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    return start_query(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now, name)
