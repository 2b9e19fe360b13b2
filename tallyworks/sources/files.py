"""Readers for text and JSON-lines files, generated ranges and literal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row per line (``value``), split only at ``line_sep`` so carriage returns stay."""
    return spark.read.option("lineSep", line_sep).text(path)


def read_json_lines(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON lines; with ``schema`` no inference pass runs and malformed lines give nulls."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def generate_range(spark: SparkSession, start: int, end: int, step: int = 1, inclusive: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """Integers ``id`` from ``start`` up to ``end`` (included when ``inclusive``), generated on the executors."""
    stop = end + (1 if step > 0 else -1) if inclusive else end
    return spark.range(start, stop, step, partitions)


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table from literal rows and a DDL schema string."""
    return spark.createDataFrame(rows, schema)
