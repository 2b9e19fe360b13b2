"""Countdown jobs over ``countdown_starts``: the feedback loop, its totals, and a split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import iterate
from tallyworks.sources.tables import read_table

MAX_ROUNDS = 10_000


def _starts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "countdown_starts", "start_id", "value")


def countdown_iteration(spark: SparkSession, tables: str, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Every round of the countdown loop for every start row, fed-back and exiting rows alike."""
    return iterate.countdown_rounds(_starts(spark, tables), max_rounds=max_rounds)


def countdown_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Exits, fed-back rows and the sum of fed-back values of the countdown loop."""
    return iterate.countdown_totals(_starts(spark, tables))


def split_by_predicate(spark: SparkSession, tables: str) -> DataFrame:
    """Each start row labelled ``positive`` (value > 0) or ``other``."""
    return iterate.split_by_predicate(_starts(spark, tables), F.col("value") > 0)


COUNTDOWN_ITERATION_SQL = """
SELECT start_id, CAST(r AS INTEGER) AS round, value - r AS value, r = greatest(coalesce(value, 1), 1) AS exits
FROM (SELECT start_id, value, unnest(generate_series(1, greatest(coalesce(value, 1), 1))) AS r FROM countdown_starts)
"""
COUNTDOWN_TOTALS_SQL = f"""
SELECT count(*) FILTER (WHERE exits) AS exits, count(*) FILTER (WHERE NOT exits) AS feedback_rows,
       CAST(coalesce(sum(value) FILTER (WHERE NOT exits), 0) AS BIGINT) AS feedback_sum
FROM ({COUNTDOWN_ITERATION_SQL})
"""
SPLIT_BY_PREDICATE_SQL = """
SELECT start_id, value, CASE WHEN value > 0 THEN 'positive' ELSE 'other' END AS branch FROM countdown_starts
"""
