"""Streaming reads of landed files with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, fmt: str = "parquet", schema=None,
                max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """A stream over the files of folder ``path``, or over the single file ``path``.

    The schema is fixed up front (taken from the files already there when not
    given), so no inference runs per micro-batch.  A single file is watched
    through its folder with a name filter, since file streams list folders.
    """
    if schema is None:
        schema = spark.read.format(fmt).options(**options).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_directory(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
