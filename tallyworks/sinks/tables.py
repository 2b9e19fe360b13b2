"""Catalog tables whose content is replaced while others read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` if missing, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in df.schema]


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Make ``df`` the content of managed table ``name``, and return that version of it.

    Every version is written to a new folder beside the table, in the folder of
    its database, and the table is switched to it once it is complete.  Versions
    read earlier stay readable, and a write that fails changes nothing.  A table
    with other columns is dropped and created anew.  Old versions are kept until
    someone removes their folders.
    """
    spark = df.sparkSession
    database, table = name.split(".") if "." in name else (spark.catalog.currentDatabase(), name)
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    folder = f"{root}/{table}.versions/{uuid.uuid4().hex}"
    df.write.format(fmt).save(folder)
    version = spark.read.format(fmt).load(folder)
    if spark.catalog.tableExists(name) and _columns(spark.table(name)) != _columns(version):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}.dropped'")  # dropping a managed table deletes its folder
        spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, source=fmt, schema=version.schema)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return version
