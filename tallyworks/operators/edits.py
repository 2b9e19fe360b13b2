"""Operators over the edit-event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.prefix import running_aggregate


def counted_edits(edits: DataFrame) -> DataFrame:
    """Edits that count: one row per ``edit_id`` with a non-null ``byte_diff``.

    Redelivered rows are exact copies, so filtering before removing copies
    is safe and lets the filter reach the scan.
    """
    return edits.where(F.col("byte_diff").isNotNull()).dropDuplicates(["edit_id"])


def bytes_per_window(edits: DataFrame, duration: str = "5 seconds", time_col: str = "ts") -> DataFrame:
    """``window_start, window_end, user, bytes`` per epoch-aligned tumbling window."""
    return (edits.groupBy(F.window(time_col, duration).alias("w"), "user")
            .agg(F.sum(F.col("byte_diff").cast("long")).alias("bytes"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "user", "bytes"))


def bytes_per_user(edits: DataFrame) -> DataFrame:
    """``user, edits, bytes`` over the whole feed; partial aggregation absorbs a hot user."""
    return edits.groupBy("user").agg(F.count(F.lit(1)).alias("edits"),
                                     F.sum(F.col("byte_diff").cast("long")).alias("bytes"))


def summary_line(user, total) -> F.Column:
    """``user:NAME, bytes:N`` with the name unchanged and N in plain decimal."""
    return F.concat(F.lit("user:"), user, F.lit(", bytes:"), total.cast("string"))


def running_bytes(edits: DataFrame, splits=None) -> DataFrame:
    """Each edit with the editor's running byte total in ``edit_id`` order."""
    out = running_aggregate(edits.select("edit_id", "user", "byte_diff"),
                            F.col("byte_diff").cast("long"), order=["edit_id"], keys=["user"],
                            how="sum", out="running_bytes", splits=splits)
    return out.select("edit_id", "user", "byte_diff", F.col("running_bytes").cast("long"))


def byte_quantiles(edits: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000,
                   names=("p50", "p90", "p99")) -> DataFrame:
    """Per channel: exact edit count and approximate byte-change quantiles.

    ``percentile_approx`` keeps a bounded sketch per channel and task, merged
    after one shuffle; its rank error is at most ``1 / accuracy`` of the count,
    and every result is a value present in the channel.
    """
    q = F.percentile_approx("byte_diff", list(probabilities), accuracy)
    agg = edits.groupBy("channel").agg(F.count(F.lit(1)).alias("edits"), q.alias("q"))
    return agg.select("channel", "edits",
                      *[F.get("q", i).cast("int").alias(n) for i, n in enumerate(names)])


def trending_pages(edits: DataFrame, top: int = 10) -> DataFrame:
    """Per channel and hour the ``top`` pages with most edits, with their editors and bytes."""
    rows = edits.select("edit_id", "ts", "channel", "title", "user", "byte_diff").distinct()
    per_editor = (rows.groupBy("channel", F.window("ts", "1 hour").start.alias("window_start"), "title", "user")
                  .agg(F.count(F.lit(1)).alias("edits"),
                       F.sum(F.coalesce(F.col("byte_diff").cast("long"), F.lit(0))).alias("bytes")))
    pages = per_editor.groupBy("channel", "window_start", "title").agg(
        F.sum("edits").alias("edits"), F.count(F.lit(1)).alias("editors"), F.sum("bytes").alias("bytes"))
    best = Window.partitionBy("channel", "window_start").orderBy(F.desc("edits"), "title")
    return (pages.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("channel", "window_start", "rank", "title", "edits", "editors", "bytes"))
