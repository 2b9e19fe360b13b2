"""Jobs over the ``text_lines`` table: tokenizing, counting and exporting words.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
views named like the tables; tests compare the jobs with them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import space_tokens, whitespace_run_tokens, whitespace_tokens, words
from tallyworks.operators.prefix import order_splits
from tallyworks.operators.words import (running_word_total as running_words, top_words,
                                        windowed_token_count, word_count, word_occurrences)
from tallyworks.session import run_dir
from tallyworks.sinks.text import (parts_for, read_gzip_export, read_numbered_lines, write_delimited, write_lines,
                                   write_lines_compacted, write_single_file)
from tallyworks.sources.tables import read_table

WINDOW_TEXT_BYTES = 4 * 1024 * 1024  # text whose sliding windows one task counts


def _lines(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return read_table(spark, tables, "text_lines", *columns)


# -- tokenizers -------------------------------------------------------------

def tokenize_words(spark: SparkSession, tables: str) -> DataFrame:
    """One row per lower-case word of every line, with its 0-based position."""
    occ = word_occurrences(_lines(spark, tables, "line_id", "value"))
    return occ.select("line_id", F.col("position").cast("int"), "word")


def tokenize_space(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every line split at single spaces."""
    return _lines(spark, tables, "line_id", "value").select(
        "line_id", space_tokens("value").alias("tokens"))


def tokenize_whitespace(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every line split at each whitespace character."""
    return _lines(spark, tables, "line_id", "value").select(
        "line_id", whitespace_tokens("value").alias("tokens"))


def tokenize_whitespace_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every line split at whitespace runs."""
    return _lines(spark, tables, "line_id", "value").select(
        "line_id", whitespace_run_tokens("value").alias("tokens"))


def lines_with_prefix(spark: SparkSession, tables: str, prefix: str = "Th") -> DataFrame:
    """Lines whose text starts with ``prefix`` (literal, case-sensitive).

    ``startswith`` is pushed to the Parquet scan as a ``StringStartsWith`` filter.
    """
    return _lines(spark, tables, "line_id", "value").where(F.col("value").startswith(prefix))


# -- counts -----------------------------------------------------------------

def word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``word, count`` over every line."""
    return word_count(_lines(spark, tables, "value"))


def batch_word_count_export(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Count every word and export ``word count`` lines, replacing ``output``.

    The result is read back from the export, so the counts are computed once.
    """
    target = output or os.path.join(run_dir(spark, "word_counts"), "counts")
    write_delimited(word_count(_lines(spark, tables, "value")), target, sep=" ")
    exported = spark.read.option("lineSep", "\n").text(target)
    parts = F.split(F.col("value"), " ", 2)
    return exported.select(F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("count"))


def word_count_top_k(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with rank and count."""
    return top_words(word_count(_lines(spark, tables, "value")), k)


def approx_top_words(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts come from a hash aggregate with map-side combining, which is exact
    and needs only one shuffle of distinct words per task; exact counts meet
    any error bound.
    """
    return top_words(word_count(_lines(spark, tables, "value")), k).select("word", "count")


def running_word_total(spark: SparkSession, tables: str) -> DataFrame:
    """For every word occurrence, that word's total so far in (line_id, position) order."""
    lines = _lines(spark, tables, "line_id", "value")
    splits = order_splits(_lines(spark, tables, "line_id"), "line_id")
    return running_words(lines, splits=splits)


# -- windows ----------------------------------------------------------------

def tumbling_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Space-separated tokens per 5 s tumbling window of arrival time."""
    return windowed_token_count(_lines(spark, tables, "value", "arrival_ts"),
                                space_tokens("value"), "arrival_ts", "5 seconds")


def tumbling_word_count_lower(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-case words per 5 s tumbling window of arrival time."""
    return windowed_token_count(_lines(spark, tables, "value", "arrival_ts"),
                                words("value"), "arrival_ts", "5 seconds", token_name="word")


def _sliding_count(spark: SparkSession, tables: str, tokens) -> DataFrame:
    lines = _lines(spark, tables, "value", "arrival_ts")
    return windowed_token_count(lines, tokens, "arrival_ts", "5 seconds", "1 second", pane="1 second",
                                partitions=parts_for(lines, WINDOW_TEXT_BYTES))


def sliding_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Whitespace-separated tokens in 5 s windows sliding by 1 s."""
    return _sliding_count(spark, tables, whitespace_tokens("value"))


def sliding_word_count_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens split at whitespace runs in 5 s windows sliding by 1 s."""
    return _sliding_count(spark, tables, whitespace_run_tokens("value"))


def approx_distinct_words_per_window(spark: SparkSession, tables: str,
                                     method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Distinct words per 5 s tumbling window of arrival time.

    ``exact`` removes duplicate (window, word) pairs with a map-side combined
    aggregate and counts them per window; ``hll`` uses HyperLogLog++ with
    relative error ``rsd`` and one shuffle of sketches.
    """
    lines = _lines(spark, tables, "value", "arrival_ts")
    occ = lines.select(F.window("arrival_ts", "5 seconds").alias("w"), F.explode(words("value")).alias("word"))
    if method == "hll":
        per_window = occ.groupBy("w").agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))
    else:
        per_window = (occ.groupBy("w", "word").agg(F.count(F.lit(1)).alias("n"))
                      .groupBy("w").agg(F.count(F.lit(1)).alias("distinct_words")))
    return per_window.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                             F.col("distinct_words").cast("bigint"))


# -- exports ----------------------------------------------------------------

def text_export(spark: SparkSession, tables: str, output: str | None = None,
                compacted_parts: int | None = None) -> DataFrame:
    """Export the lines three ways; return the single file read back.

    ``output/parts`` is replaced on every run, ``output/compacted`` holds
    ``compacted_parts`` ordered parts (by default one per 64 MB of text) and must
    not exist yet, and ``output/lines.txt`` is one file in ``line_id`` order.
    """
    base = output or run_dir(spark, "text_export")
    lines = _lines(spark, tables, "line_id", "value")
    write_lines(lines.select("value"), os.path.join(base, "parts"))
    write_lines_compacted(lines, os.path.join(base, "compacted"), compacted_parts, order_by="line_id")
    single = write_single_file(lines, os.path.join(base, "lines.txt"), order_by="line_id")
    return read_numbered_lines(spark, single.path)


def export_single_file_gzip(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Export the lines as one gzip file in ``line_id`` order; return it read back."""
    base = output or run_dir(spark, "text_export_gzip")
    lines = _lines(spark, tables, "line_id", "value")
    single = write_single_file(lines, os.path.join(base, "lines.txt.gz"), order_by="line_id",
                               compression="gzip")
    return read_gzip_export(spark, single)


# -- reference SQL ----------------------------------------------------------

WORDS_OF_LINES_SQL = """
SELECT line_id, CAST(pos - 1 AS INTEGER) AS position, word
FROM (SELECT line_id,
             unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word,
             unnest(generate_series(1, len(regexp_extract_all(lower(value), '[a-z0-9_]+')))) AS pos
      FROM text_lines)
"""

WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 100
"""

RUNNING_WORD_TOTAL_SQL = f"""
SELECT line_id, position, word,
       CAST(count(*) OVER (PARTITION BY word ORDER BY line_id, position
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_count
FROM ({WORDS_OF_LINES_SQL})
"""

# Java-style split: an empty line gives [''], trailing delimiters are dropped,
# a line of only delimiters gives [], leading and inner empty tokens stay.
_SPLIT_SQL = """CASE WHEN value = '' THEN ['']
     WHEN regexp_replace(value, '({d})+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(value, '({d})+$', ''), '{d}') END"""
_WS = "[ \\t\\n\\x0B\\f\\r]"

SPACE_TOKENS_SQL = "SELECT line_id, " + _SPLIT_SQL.format(d=" ") + " AS tokens FROM text_lines"
WHITESPACE_TOKENS_SQL = "SELECT line_id, " + _SPLIT_SQL.format(d=_WS) + " AS tokens FROM text_lines"
WHITESPACE_RUN_TOKENS_SQL = ("SELECT line_id, " + _SPLIT_SQL.format(d=_WS + "+")
                             + " AS tokens FROM text_lines")

LINES_WITH_PREFIX_SQL = "SELECT line_id, value FROM text_lines WHERE starts_with(value, 'Th')"


def _window_count_sql(tokens_sql: str, size_s: int, slide_s: int, name: str) -> str:
    """Tokens per window; a line lands in every window [s, s + size) holding its time."""
    return f"""
WITH t AS (SELECT arrival_ts, unnest({tokens_sql}) AS {name} FROM text_lines),
     w AS (SELECT epoch_us(arrival_ts) AS us, {name} FROM t),
     k AS (SELECT us, {name},
                  unnest(generate_series(0, {size_s // slide_s} - 1)) AS back FROM w)
SELECT make_timestamptz((us // ({slide_s} * 1000000) - back) * {slide_s} * 1000000) AS window_start,
       make_timestamptz((us // ({slide_s} * 1000000) - back) * {slide_s} * 1000000 + {size_s} * 1000000) AS window_end,
       {name}, CAST(count(*) AS BIGINT) AS count
FROM k GROUP BY ALL
"""


TUMBLING_WORD_COUNT_SQL = _window_count_sql(_SPLIT_SQL.format(d=" "), 5, 5, "token")
TUMBLING_WORD_COUNT_LOWER_SQL = _window_count_sql(
    "regexp_extract_all(lower(value), '[a-z0-9_]+')", 5, 5, "word")
SLIDING_WORD_COUNT_SQL = _window_count_sql(_SPLIT_SQL.format(d=_WS), 5, 1, "token")
SLIDING_WORD_COUNT_RUNS_SQL = _window_count_sql(_SPLIT_SQL.format(d=_WS + "+"), 5, 1, "token")

DISTINCT_WORDS_PER_WINDOW_SQL = """
SELECT make_timestamptz(epoch_us(arrival_ts) // 5000000 * 5000000) AS window_start,
       make_timestamptz(epoch_us(arrival_ts) // 5000000 * 5000000 + 5000000) AS window_end,
       CAST(count(DISTINCT word) AS BIGINT) AS distinct_words
FROM (SELECT arrival_ts, unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM text_lines)
GROUP BY ALL
"""

TEXT_EXPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_id) AS BIGINT) AS line_number, value FROM text_lines
"""
