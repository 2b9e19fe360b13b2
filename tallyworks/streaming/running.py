"""Running per-key sums on a stream, one output row per input record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.prefix import order_splits, running_aggregate
from tallyworks.streaming.runner import write_batch
from tallyworks.streaming.state import start_with_facts


def start_running_sums(records: DataFrame, key: str, order: list[str], value: str, out: str, output: str,
                       checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Emit every record with its key's running sum of ``value``, across micro-batches.

    A streaming aggregate keeps one total per key.  A micro-batch gets the
    totals after it, which hold its own rows too, and runs on from where they
    began; a hot key is split over ranges of the first order column.  Records must arrive in
    ``order`` across micro-batches (files landing in order).
    """
    totals = records.groupBy(key).agg(F.sum(value).alias("total"))

    def process(rows: DataFrame, facts: dict[str, DataFrame], batch_id: int) -> None:
        running = running_aggregate(rows, value, order=order, keys=[key], out=out,
                                    start=facts["totals"].withColumnRenamed("total", "start"), start_has_rows=True,
                                    splits=order_splits(rows, order[0]))
        write_batch(running.withColumn(out, F.col(out).cast("long")), output, batch_id)

    return start_with_facts(records, {"totals": totals}, process, checkpoint, available_now, name)
