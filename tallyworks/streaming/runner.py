"""Running streaming queries to completion and writing micro-batch outputs idempotently.

``foreachBatch`` may replay a micro-batch after a failure, so every output a
batch writes goes to a folder named after its batch id and is overwritten on
replay.  What is carried from batch to batch stays in Spark's state store.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

CLOCK_SLACK = "10 seconds"  # how far a driver's clock may be set back without losing rows

_BATCH_DIR = re.compile(r"^batch_id=(\d+)$")


def batch_path(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch_id={batch_id}")


def write_batch(df: DataFrame, base: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").format(fmt).save(batch_path(base, batch_id))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def written_batches(spark: SparkSession, base: str) -> list[int]:
    """Batch ids with a completed output under ``base``."""
    root, fs = _hadoop_fs(spark, base)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        m = _BATCH_DIR.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            ids.append(int(m.group(1)))
    return sorted(ids)


def read_batches(spark: SparkSession, base: str, schema: str | None = None) -> DataFrame:
    """All batch outputs under ``base`` as one table (with a ``batch_id`` column)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(base)


def stamp_processing_time(rows: DataFrame) -> DataFrame:
    """Add ``processed_at``, the time of the micro-batch, as a watermark that lets closed windows leave the state."""
    return rows.withColumn("processed_at", F.current_timestamp()).withWatermark("processed_at", CLOCK_SLACK)


def start_query(writer, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a configured ``writeStream`` with its checkpoint.

    ``available_now`` processes everything present and stops; otherwise the
    query runs every 5 seconds until stopped.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def run_available(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, without a limit unless one is given; re-raise its failure."""
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
