"""Reservation jobs over ``books``, ``appointments`` and ``appoint_requests``.

Input snapshots are never written; every job that changes a table writes a
new version under a fresh folder and returns what it wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import reservations as rv
from tallyworks.operators.prefix import order_splits
from tallyworks.session import run_dir
from tallyworks.sources.tables import read_table


def _inputs(spark: SparkSession, tables: str):
    books = read_table(spark, tables, "books", "book_id", "name", "number")
    appointments = read_table(spark, tables, "appointments", "book_id", "student_id", "appoint_time")
    requests = read_table(spark, tables, "appoint_requests", "seq", "book_id", "student_id", "request_time")
    return books, appointments, requests


def _decided(spark: SparkSession, tables: str) -> DataFrame:
    books, appointments, requests = _inputs(spark, tables)
    splits = order_splits(read_table(spark, tables, "appoint_requests", "seq"), "seq")
    return rv.decide(books, appointments, requests, seq_splits=splits)


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reservation_batch(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Decide every request; write outcomes, their JSON envelopes and both next snapshots.

    Outcomes are computed once and written; the envelopes and snapshots are
    derived from the written outcomes.  Requests without a student are also
    written aside.  Returns the outcomes.
    """
    base = output or run_dir(spark, "reservations")
    books, appointments, _ = _inputs(spark, tables)
    outcomes = _materialize(spark, _decided(spark, tables), os.path.join(base, "outcomes"))
    outcomes.where("NOT success").select("seq", "book_id", "request_time").write.mode(
        "overwrite").parquet(os.path.join(base, "rejected"))
    rv.result_envelopes(outcomes).select("json").write.mode("overwrite").option(
        "lineSep", "\n").text(os.path.join(base, "results_json"))
    rv.next_books(books, outcomes).write.mode("overwrite").parquet(os.path.join(base, "books_next"))
    rv.next_appointments(appointments, outcomes).write.mode("overwrite").parquet(
        os.path.join(base, "appointments_next"))
    return outcomes.select(*rv.OUTCOME_COLUMNS)


def reservation_results_json(spark: SparkSession, tables: str) -> DataFrame:
    """One JSON result envelope per distinct request."""
    return rv.result_envelopes(_decided(spark, tables))


def reservation_outcome_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per requested book: requests split into reserved, no stock, repeats and rejected."""
    return rv.outcome_summary(_decided(spark, tables))


def next_book_snapshot(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The books table after the batch, written as a new version."""
    books, _, _ = _inputs(spark, tables)
    path = output or os.path.join(run_dir(spark, "books_next"), "books")
    return _materialize(spark, rv.next_books(books, _decided(spark, tables)), path)


def next_appointment_snapshot(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The appointments table after the batch, written as a new version."""
    _, appointments, _ = _inputs(spark, tables)
    path = output or os.path.join(run_dir(spark, "appointments_next"), "appointments")
    return _materialize(spark, rv.next_appointments(appointments, _decided(spark, tables)), path)


def insert_if_absent(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per request with a student: 1 when its pair is inserted, else 0.

    The next appointments snapshot (held pairs plus inserted ones, timed at
    their request) is written under ``output``.
    """
    _, appointments, requests = _inputs(spark, tables)
    base = output or run_dir(spark, "insert_if_absent")
    flagged = _materialize(spark, rv.insert_if_absent(appointments, requests), os.path.join(base, "requests"))
    held = rv.held_pairs(appointments)
    new = flagged.where("inserted = 1").selectExpr("book_id", "student_id", "request_time AS appoint_time")
    held.unionByName(new).write.mode("overwrite").parquet(os.path.join(base, "appointments_next"))
    return flagged.select("seq", "book_id", "student_id", "inserted")


def guarded_decrement(spark: SparkSession, tables: str) -> DataFrame:
    """Per book: one decrement per distinct request, never below zero."""
    books, _, requests = _inputs(spark, tables)
    return rv.guarded_decrement(books, requests)


# -- reference SQL ----------------------------------------------------------

_DECIDED_SQL = """
WITH req AS (SELECT DISTINCT seq, book_id, student_id FROM appoint_requests),
held AS (SELECT DISTINCT book_id, student_id FROM appointments),
valid AS (
  SELECT r.seq, r.book_id, r.student_id,
         (h.book_id IS NULL AND r.seq = min(r.seq) OVER (PARTITION BY r.book_id, r.student_id)) AS fresh
  FROM req r LEFT JOIN held h ON r.book_id = h.book_id AND r.student_id = h.student_id
  WHERE r.student_id IS NOT NULL),
counted AS (
  SELECT v.*, coalesce(b.number, 0) AS stock,
         coalesce(sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY v.book_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken
  FROM valid v LEFT JOIN books b ON v.book_id = b.book_id),
states AS (
  SELECT *, CASE WHEN taken >= stock THEN 0 WHEN NOT fresh THEN -1 ELSE 1 END AS state FROM counted)
SELECT seq, book_id, student_id, true AS success, state,
       CASE state WHEN 1 THEN '预约成功' WHEN 0 THEN '库存不足' WHEN -1 THEN '重复预约' END AS state_info,
       CAST(CASE WHEN state = 1 THEN stock - taken - 1 END AS INTEGER) AS number_after
FROM states
UNION ALL
SELECT seq, book_id, student_id, false, NULL, NULL, NULL FROM req WHERE student_id IS NULL
"""

RESERVATION_BATCH_SQL = _DECIDED_SQL

RESERVATION_OUTCOME_SUMMARY_SQL = f"""
SELECT book_id, count(*) AS requests, count(*) FILTER (WHERE state = 1) AS reserved,
       count(*) FILTER (WHERE state = 0) AS no_stock, count(*) FILTER (WHERE state = -1) AS repeats,
       count(*) FILTER (WHERE NOT success) AS rejected
FROM ({_DECIDED_SQL}) GROUP BY book_id
"""

NEXT_BOOK_SNAPSHOT_SQL = f"""
SELECT b.book_id, b.name, CAST(b.number - coalesce(t.n, 0) AS INTEGER) AS number
FROM books b LEFT JOIN (SELECT book_id, count(*) AS n FROM ({_DECIDED_SQL}) WHERE state = 1 GROUP BY book_id) t
  ON b.book_id = t.book_id
"""

NEXT_APPOINTMENT_SNAPSHOT_SQL = f"""
SELECT DISTINCT book_id, student_id, appoint_time FROM appointments
UNION ALL
SELECT d.book_id, d.student_id, r.request_time
FROM ({_DECIDED_SQL}) d JOIN (SELECT DISTINCT seq, request_time FROM appoint_requests) r ON d.seq = r.seq
WHERE d.state = 1
"""

INSERT_IF_ABSENT_SQL = """
WITH req AS (SELECT DISTINCT seq, book_id, student_id FROM appoint_requests WHERE student_id IS NOT NULL),
held AS (SELECT DISTINCT book_id, student_id FROM appointments)
SELECT r.seq, r.book_id, r.student_id,
       CAST(h.book_id IS NULL AND r.seq = min(r.seq) OVER (PARTITION BY r.book_id, r.student_id) AS INTEGER) AS inserted
FROM req r LEFT JOIN held h ON r.book_id = h.book_id AND r.student_id = h.student_id
"""

GUARDED_DECREMENT_SQL = """
SELECT b.book_id, coalesce(r.n, 0) AS requests,
       least(coalesce(r.n, 0), greatest(b.number, 0)) AS applied,
       CAST(b.number - least(coalesce(r.n, 0), greatest(b.number, 0)) AS INTEGER) AS number_after
FROM books b LEFT JOIN (SELECT book_id, count(DISTINCT seq) AS n FROM appoint_requests GROUP BY book_id) r
  ON b.book_id = r.book_id
"""


def waiting_list(spark: SparkSession, tables: str) -> DataFrame:
    """The students waiting for each book that ran out, in the order they will be served."""
    splits = order_splits(read_table(spark, tables, "appoint_requests", "seq"), "seq")
    return rv.waiting_list(*_inputs(spark, tables), seq_splits=splits)


WAITING_LIST_SQL = """
WITH line AS (
  SELECT book_id, student_id, min(seq) AS first_seq, arg_min(request_time, seq) AS waiting_since
  FROM appoint_requests r WHERE student_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM appointments a WHERE a.book_id = r.book_id AND a.student_id = r.student_id)
  GROUP BY ALL)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY first_seq) - greatest(number, 0) AS position,
       student_id, first_seq, waiting_since
FROM line JOIN books USING (book_id) QUALIFY position > 0
"""
