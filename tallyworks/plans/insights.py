"""Reports for people who run the service: recommendations, sessions, trends, silences, a search index."""

from __future__ import annotations

import os
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import edits as ed
from tallyworks.operators import postal, readers, search_index, sessions
from tallyworks.operators import watermarks as wm
from tallyworks.operators.custom import window_apply
from tallyworks.plans.events import PARSE_EVENT_LINES_SQL
from tallyworks.plans.records import POSTAL_AREAS_SQL
from tallyworks.session import run_dir
from tallyworks.sources.tables import read_table


def also_reserved_books(spark: SparkSession, tables: str) -> DataFrame:
    """For every book the ten others whose readers overlap most with its own."""
    pair = ["book_id", "student_id"]
    found = readers.readers(read_table(spark, tables, "books", "book_id"), read_table(spark, tables, "appointments", *pair),
                            read_table(spark, tables, "appoint_requests", *pair))
    return readers.similar_books(found)


def editor_sessions(spark: SparkSession, tables: str, accumulator: sessions.Accumulator | None = None,
                    result_type: str = "double") -> DataFrame:
    """Each editor's sessions with their edits, pages and bytes, or with the total of a caller's accumulator."""
    edits = read_table(spark, tables, "edits")
    if accumulator is not None:
        return sessions.session_totals(edits, accumulator, result_type)
    return sessions.sessions(edits)


def trending_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most edited pages of every channel and hour."""
    return ed.trending_pages(read_table(spark, tables, "edits"))


def text_search_index(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the search index of the text files; ``search_index.look_up`` finds a word in it."""
    path = os.path.join(output or run_dir(spark, "text_search_index"), "index")
    search_index.write_index(search_index.weighted_words(read_table(spark, tables, "text_lines", "file", "value")), path)
    return spark.read.parquet(path)


def state_population_report(spark: SparkSession, tables: str) -> DataFrame:
    """Population, number of cities, largest and smallest city of every state."""
    return postal.state_populations(read_table(spark, tables, "zip_lines", "value"))


def hourly_silences(spark: SparkSession, tables: str, report: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                    schema: str = "") -> DataFrame:
    """Each code's longest silence in every hour with an event.

    ``report`` replaces it by a caller's own function, which gets all events of
    one code and hour with ``window_start`` and ``window_end``, in milliseconds
    like ``ts_ms``, and returns rows of ``schema``.
    """
    events = wm.accepted(wm.parse_lines(read_table(spark, tables, "timed_lines", "line_seq", "value")))
    if report is not None:
        return window_apply(events, ["code"], "ts_ms", 3_600_000, report, schema)
    return wm.silences(events)


ALSO_RESERVED_BOOKS_SQL = """
WITH readers AS (
  SELECT book_id, student_id FROM appointments UNION SELECT book_id, student_id FROM appoint_requests),
known AS (SELECT * FROM readers WHERE student_id IS NOT NULL AND book_id IN (SELECT book_id FROM books)),
sizes AS (SELECT book_id, count(*) AS n FROM known GROUP BY book_id),
shared AS (SELECT a.book_id, b.book_id AS other_book_id, count(*) AS shared_readers
           FROM known a JOIN known b ON a.student_id = b.student_id AND a.book_id <> b.book_id GROUP BY ALL),
rated AS (SELECT s.*, shared_readers / (x.n + y.n - shared_readers) AS similarity
          FROM shared s JOIN sizes x ON s.book_id = x.book_id JOIN sizes y ON s.other_book_id = y.book_id)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, other_book_id) AS rank,
       other_book_id, shared_readers, similarity FROM rated QUALIFY rank <= 10
"""

_EDITS_ONCE = "(SELECT DISTINCT edit_id, ts, channel, title, \"user\", byte_diff FROM edits)"

EDITOR_SESSIONS_SQL = f"""
WITH opened AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts, edit_id) > INTERVAL 30 MINUTE, true) AS opens
  FROM {_EDITS_ONCE}),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY "user" ORDER BY ts, edit_id) AS session FROM opened)
SELECT "user", min(ts) AS session_start, max(ts) AS session_end, count(*) AS edits,
       count(DISTINCT (channel, title)) AS pages, CAST(sum(coalesce(byte_diff, 0)) AS BIGINT) AS bytes
FROM numbered GROUP BY "user", session
"""

TRENDING_PAGES_SQL = f"""
SELECT channel, make_timestamptz(epoch_us(ts) // 3600000000 * 3600000000) AS window_start,
       row_number() OVER (PARTITION BY channel, window_start ORDER BY count(*) DESC, title) AS rank, title,
       count(*) AS edits, count(DISTINCT "user") AS editors, CAST(sum(coalesce(byte_diff, 0)) AS BIGINT) AS bytes
FROM {_EDITS_ONCE} GROUP BY channel, window_start, title QUALIFY rank <= 10
"""

TEXT_SEARCH_INDEX_SQL = """
WITH counts AS (
  SELECT file, word, count(*) AS count
  FROM (SELECT file, unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM text_lines) GROUP BY ALL)
SELECT file, word, count, count(*) OVER (PARTITION BY word) AS files_with_word,
       count * ln((SELECT count(DISTINCT file) FROM text_lines) / files_with_word) AS weight FROM counts
"""

STATE_POPULATION_REPORT_SQL = f"""
WITH cities AS (
  SELECT state, upper(trim(city, ' ')) AS city, count(*) AS areas, sum(pop) AS pop
  FROM ({POSTAL_AREAS_SQL}) WHERE line_id IN (SELECT min(line_id) FROM zip_lines GROUP BY value)
    AND city IS NOT NULL AND state IS NOT NULL AND pop IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY pop DESC, city) AS down,
                  row_number() OVER (PARTITION BY state ORDER BY pop, city) AS up FROM cities)
SELECT state, CAST(sum(areas) AS BIGINT) AS areas, count(*) AS cities, CAST(sum(pop) AS BIGINT) AS population,
       sum(pop) / count(*) AS mean_city_population,
       max(city) FILTER (WHERE down = 1) AS largest_city, CAST(max(pop) AS BIGINT) AS largest_population,
       max(city) FILTER (WHERE up = 1) AS smallest_city, CAST(min(pop) AS BIGINT) AS smallest_population
FROM ranked GROUP BY state
"""

HOURLY_SILENCES_SQL = f"""
WITH events AS (SELECT code, ts_ms, ts_ms - ts_ms % 3600000 AS window_start_ms FROM ({PARSE_EVENT_LINES_SQL})),
bounds AS (
  SELECT code, window_start_ms, ts_ms AS until,
         coalesce(lag(ts_ms) OVER (PARTITION BY code, window_start_ms ORDER BY ts_ms), window_start_ms) AS since FROM events
  UNION ALL SELECT code, window_start_ms, window_start_ms + 3600000, max(ts_ms) FROM events GROUP BY ALL)
SELECT code, window_start_ms, count(*) - 1 AS events, max(until - since) AS longest_silence_ms,
       arg_min(since, (-(until - since), since)) AS silence_start_ms
FROM bounds GROUP BY ALL
"""
