"""Catalog jobs: lookup, paging, sorting, the appointment join, renames, rule checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import catalog as cat
from tallyworks.session import run_dir
from tallyworks.sinks.tables import ensure_database, replace_table
from tallyworks.sources.tables import read_table


def _books(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "books", "book_id", "name", "number")


def book_page(spark: SparkSession, tables: str, offset: int = 0, limit: int = 1000) -> DataFrame:
    """One page of the catalog in book_id order."""
    return cat.page(_books(spark, tables), "book_id", offset, limit)


def book_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog rows of every book id asked for in the requests."""
    asked = read_table(spark, tables, "appoint_requests", "book_id")
    return cat.lookup(_books(spark, tables), asked)


def appointment_with_book(spark: SparkSession, tables: str) -> DataFrame:
    """Each held pair with its book nested inside."""
    appointments = read_table(spark, tables, "appointments", "book_id", "student_id", "appoint_time")
    return cat.appointment_with_book(appointments, _books(spark, tables))


def camel_case_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The appointments table with camel-case column names."""
    return cat.camel_case_columns(read_table(spark, tables, "appointments", "book_id", "student_id",
                                             "appoint_time"))


def sort_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The whole catalog by stock ascending (book_id breaks ties)."""
    return cat.sort_rows(_books(spark, tables), "number", "book_id")


def check_constraints(spark: SparkSession, tables: str) -> DataFrame:
    """Rows breaking the key, not-null and length rules of the relational schema."""
    return cat.constraint_violations(
        _books(spark, tables),
        read_table(spark, tables, "appointments", "book_id", "student_id"),
        read_table(spark, tables, "appoint_requests", "seq", "student_id"))


BOOK_PAGE_SQL = "SELECT book_id, name, number FROM books ORDER BY book_id LIMIT 1000 OFFSET 0"
BOOK_LOOKUP_SQL = """
SELECT book_id, name, number FROM books WHERE book_id IN (SELECT book_id FROM appoint_requests)
"""
APPOINTMENT_WITH_BOOK_SQL = """
SELECT a.book_id, a.student_id, a.appoint_time,
       {'book_id': b.book_id, 'name': b.name, 'number': b.number} AS book
FROM (SELECT DISTINCT book_id, student_id, appoint_time FROM appointments) a
JOIN books b ON a.book_id = b.book_id
"""
CAMEL_CASE_COLUMNS_SQL = """
SELECT book_id AS bookId, student_id AS studentId, appoint_time AS appointTime FROM appointments
"""
SORT_ROWS_SQL = "SELECT book_id, name, number FROM books ORDER BY number, book_id"
CHECK_CONSTRAINTS_SQL = """
SELECT 'books' AS table_name, 'duplicate_key' AS rule, CAST(book_id AS VARCHAR) AS key_text, count(*) AS rows
FROM books GROUP BY book_id HAVING count(*) > 1
UNION ALL
SELECT 'books', 'name_null', CAST(book_id AS VARCHAR), count(*) FROM books WHERE name IS NULL GROUP BY book_id
UNION ALL
SELECT 'books', 'name_too_long', CAST(book_id AS VARCHAR), count(*) FROM books WHERE length(name) > 100 GROUP BY book_id
UNION ALL
SELECT 'appointments', 'duplicate_key', CAST(book_id AS VARCHAR) || ',' || CAST(student_id AS VARCHAR), count(*)
FROM appointments GROUP BY book_id, student_id HAVING count(*) > 1
UNION ALL
SELECT 'appoint_requests', 'student_missing', CAST(seq AS VARCHAR), count(*)
FROM appoint_requests WHERE student_id IS NULL GROUP BY seq
"""


class RefusedSnapshot(ValueError):
    """A snapshot has rows that break the schema of its target."""


# Typed targets of a catalog load: table name, its columns and its key.
TARGETS = {
    "book": ("book_id BIGINT, name STRING, number INT", ["book_id"]),
    "appointment": ("book_id BIGINT, student_id BIGINT, appoint_time TIMESTAMP", ["book_id", "student_id"]),
}


def load_snapshots(snapshots: dict[str, DataFrame], database: str, output: str, fail: bool = False) -> DataFrame:
    """Replace each target table by its snapshot, unless a row of the snapshot breaks the schema.

    ``snapshots`` maps the names in ``TARGETS`` to their new rows.  Bad rows are
    set aside in ``output/broken/<table>`` with the rules they break; a refused
    table keeps what it held.  With ``fail``, a refusal raises
    ``RefusedSnapshot`` after every table was judged.
    """
    spark = next(iter(snapshots.values())).sparkSession
    ensure_database(spark, database)
    report = []
    for table, rows in snapshots.items():
        columns, key = TARGETS[table]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}) USING parquet")
        typed = rows.select(*(F.col(c).cast(kind).alias(c) for c, kind in map(str.split, columns.split(", "))))
        rules = {f"{c}_null": F.col(c).isNull() for c in typed.columns}
        if table == "book":
            rules["name_too_long"] = F.char_length("name") > cat.NAME_MAX_CHARS
        aside = os.path.join(output, "broken", table)
        cat.broken_rows(typed, key, rules).write.parquet(aside)
        broken = spark.read.parquet(aside).count()
        if not broken:
            replace_table(typed, f"{database}.{table}")
        report.append((table, typed.count(), broken, not broken))
    refused = [table for table, _, _, loaded in report if not loaded]
    if fail and refused:
        raise RefusedSnapshot(f"not loaded: {', '.join(refused)}; see {output}/broken")
    return spark.createDataFrame(report, "table_name string, input_rows bigint, violating_rows bigint, loaded boolean")


def strict_catalog_load(spark: SparkSession, tables: str, database: str = "library", output: str | None = None,
                        fail: bool = False) -> DataFrame:
    """Load the book and appointment snapshots, each only if all of its rows keep the schema."""
    appointments = read_table(spark, tables, "appointments", "book_id", "student_id", "appoint_time")
    return load_snapshots({"book": _books(spark, tables), "appointment": appointments}, database,
                          output or run_dir(spark, "strict_catalog_load"), fail)


STRICT_CATALOG_LOAD_SQL = """
WITH b AS (SELECT name IS NULL OR length(name) > 100 OR number IS NULL OR count(*) OVER (PARTITION BY book_id) > 1 AS bad
           FROM books),
a AS (SELECT count(*) OVER (PARTITION BY book_id, student_id) > 1 OR appoint_time IS NULL AS bad FROM appointments)
SELECT 'book' AS table_name, count(*) AS input_rows, count(*) FILTER (WHERE bad) AS violating_rows,
       violating_rows = 0 AS loaded FROM b
UNION ALL SELECT 'appointment', count(*), count(*) FILTER (WHERE bad), count(*) FILTER (WHERE bad) = 0 FROM a
"""
