"""Column statistics as numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def describe_column(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """One row: ``column_name, count, mean, stddev, min, max`` of a numeric column.

    ``stddev`` is the sample deviation (null below two values); nulls are ignored.
    Unlike ``DataFrame.describe`` the statistics stay numeric.
    """
    c = F.col(column).cast("double")
    return df.agg(F.lit(name or column).alias("column_name"),
                  F.count(c).alias("count"), F.avg(c).alias("mean"),
                  F.stddev_samp(c).alias("stddev"), F.min(c).alias("min"), F.max(c).alias("max"))


def describe_columns(*parts: tuple[DataFrame, str]) -> DataFrame:
    """Statistics of several (DataFrame, column) pairs, one row each."""
    return reduce(DataFrame.unionByName, [describe_column(df, c) for df, c in parts])
