"""Batch size of the Python operators over whole texts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
DEFAULT_ROWS = "10000"
TEXT_ROWS = "500"


def hold_texts_in_small_batches(spark: SparkSession) -> None:
    """Send whole texts to Python some hundred at a time, unless the session has its own batch size.

    Spark's default of 10,000 rows suits numbers; as many long texts would fill
    an executor's memory beside its heap.
    """
    if spark.conf.get(ROWS_KEY, DEFAULT_ROWS) == DEFAULT_ROWS:
        spark.conf.set(ROWS_KEY, TEXT_ROWS)


def map_texts(docs: DataFrame, columns: Callable[[list[str]], dict], schema: str, *carried: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, the ``carried`` columns, and what ``columns`` makes of the texts.

    ``columns`` gets some hundred whole texts (null: empty) and returns a list
    or array for each field of ``schema``.
    """
    hold_texts_in_small_batches(docs.sparkSession)
    kept = docs.select("doc_id", *carried, F.col("text").cast("string").alias("text"))
    head = "".join(f"`{name}` {kind}, " for name, kind in kept.dtypes if name != "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text if isinstance(text, str) else "" for text in batch.pop("text")]
            yield batch.assign(**columns(texts)) if texts else batch.reindex(columns=[])

    return kept.mapInPandas(run, head + schema)


def shared(spark: SparkSession, model: object) -> Callable[[], object]:
    """A function that gives ``model`` inside tasks, sent once to each executor, its class included."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    loaded: list = []

    def get() -> object:
        if not loaded:
            loaded.append(pickle.loads(sent.value))
        return loaded[0]

    return get
