"""Per-row side effects run on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyworks.session import run_dir, ship_functions_by_value

ship_functions_by_value()


def foreach_row(df: DataFrame, effect: Callable[[Row], tuple], sums: str) -> DataFrame:
    """Call ``effect`` for every row, inside the tasks that hold the rows, and add up what it returns.

    ``effect`` returns a number for each column of the schema ``sums``; the
    result is one row of their totals.  Each task writes its own totals, and
    Spark keeps those of one successful attempt, so every row counts once even
    if a lost task ran it before.  Such a row has its effect again: an effect on
    another system should recognize repeats.
    """
    names = [part.split()[0] for part in sums.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0] * len(names)
        for batch in batches:
            for row in batch.to_pylist():
                totals = [total + own for total, own in zip(totals, effect(Row(**row)))]
        yield pa.RecordBatch.from_pydict({name: [total] for name, total in zip(names, totals)})

    path = f"{run_dir(df.sparkSession, 'side-effects')}/totals"
    df.mapInArrow(run, sums).write.parquet(path)
    return df.sparkSession.read.parquet(path).agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names))
