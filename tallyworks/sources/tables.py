"""Readers for stored tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a base
folder.  Readers return lazy DataFrames; callers select the columns they need
so that Parquet reads only those and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """Read a view or a table of the catalog, e.g. ``db.table``."""
    return spark.table(name)
