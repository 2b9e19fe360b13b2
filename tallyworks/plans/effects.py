"""A caller's side effect for each of the text lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession

from tallyworks.operators.side_effects import foreach_row
from tallyworks.sources.tables import read_table


def measure(row: Row) -> tuple[int, int]:
    """One line and its characters."""
    return 1, len(row.value or "")


def foreach_row_side_effect(spark: SparkSession, tables: str, effect: Callable[[Row], tuple] = measure,
                            sums: str = "lines long, chars long") -> DataFrame:
    """Run ``effect`` for every text line (line_id, value) on the executors; return the sums of what it reports."""
    return foreach_row(read_table(spark, tables, "text_lines", "line_id", "value"), effect, sums)


FOREACH_ROW_SIDE_EFFECT_SQL = "SELECT count(*) AS lines, sum(length(value)) AS chars FROM text_lines"
