"""Word occurrences, word counts, top-k and running word totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.text import words
from tallyworks.operators.prefix import running_aggregate


def word_occurrences(lines: DataFrame, id_col: str = "line_id", text_col: str = "value",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word: ``id_col``, ``position`` (0-based within the line), ``word``."""
    return lines.select(id_col, *keep, F.posexplode(words(text_col)).alias("position", "word"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``word, count`` over all lines: a partial then final hash aggregate."""
    return (lines.select(F.explode(words(text_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order, with a 1-based rank.

    The sort is a ``TakeOrderedAndProject`` that keeps ``k`` rows per task;
    the rank is computed over those ``k`` rows only.
    """
    best = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return best.select(rank.cast("int").alias("rank"), "word", "count")


def running_word_total(lines: DataFrame, id_col: str = "line_id", text_col: str = "value",
                       splits=None) -> DataFrame:
    """For each word occurrence, that word's count so far in (line, position) order.

    A hot word is split over ranges of ``id_col`` (see ``running_aggregate``).
    """
    occ = word_occurrences(lines, id_col, text_col)
    out = running_aggregate(occ, F.lit(1).cast("long"), order=[id_col, "position"], keys=["word"],
                            how="sum", out="running_count", splits=splits)
    return out.select(id_col, F.col("position").cast("int"), "word",
                      F.col("running_count").cast("long"))


def windowed_token_count(lines: DataFrame, tokens, time_col: str = "arrival_ts",
                         duration: str = "5 seconds", slide: str | None = None,
                         token_name: str = "token", pane: str | None = None,
                         partitions: int | None = None) -> DataFrame:
    """``window_start, window_end, <token_name>, count`` of tokens per time window.

    Works on a batch or a streaming DataFrame.  Windows are epoch-aligned and
    half-open; a sliding window counts each line in every window it falls in.
    On a batch, ``pane`` (a length that divides ``duration`` and ``slide``)
    counts tokens per pane first, so that counts and not tokens are copied
    into the windows, and ``partitions`` deals the counting out to that many
    tasks, so that a task's memory need not grow with the text.
    """
    def spread(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.repartition(partitions, *keys) if partitions else rows

    win = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    counted = lines.select(F.col(time_col), F.explode(tokens).alias(token_name)).withColumn("n", F.lit(1).cast("long"))
    if pane:
        panes = counted.select(F.window(time_col, pane)["start"].alias(time_col), token_name, "n")
        counted = spread(panes, time_col, token_name).groupBy(time_col, token_name).agg(F.sum("n").alias("n"))
    return (spread(counted.select(win.alias("w"), token_name, "n"), "w", token_name)
            .groupBy("w", token_name).agg(F.sum("n").alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    token_name, "count"))
