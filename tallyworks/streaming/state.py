"""State that streams keep in Spark's state store: ids seen, stock handed out, the latest time.

A micro-batch often needs more than its own rows: the totals before it, or
which of its rows are copies.  ``start_with_facts`` runs such facts and the rows
through one query, so Spark restores, replays and commits them together.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tallyworks.session import LOCAL_SETTINGS, ship_functions_by_value
from tallyworks.streaming.runner import start_query

ship_functions_by_value()

# RocksDB, and commits that write only what changed.
STATE_SETTINGS = {key: LOCAL_SETTINGS[key] for key in (
    "spark.sql.streaming.stateStore.providerClass",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled")}
RANGE_BITS = 16  # ids of one state row: 65,536, so one bit each makes 8 KB before compression
RANGE = 1 << RANGE_BITS
SPREAD = 8  # tasks for the rows of one input split, when a key deals them out


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which the processors below need."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_with_facts(rows: DataFrame, facts: dict[str, DataFrame],
                     process: Callable[[DataFrame, dict[str, DataFrame], int], None], checkpoint: str,
                     available_now: bool = True, name: str | None = None, key: str | None = None,
                     one_per_key: bool = False) -> StreamingQuery:
    """Call ``process(rows, facts, batch_id)`` for each micro-batch that has rows.

    ``facts`` are streams derived from the same source, stateful ones included;
    each micro-batch gets those of its own rows.  A replayed batch gets the same
    ones again, since its state goes back to the version before it.

    ``key`` is for wide rows: a column that rows and facts share.  It deals them
    out to SPREAD tasks for each input split, and they get it as ``shared_key``
    too, by which they join without another shuffle.  With ``one_per_key``,
    ``process`` gets one row of each key that all facts name, and no facts.
    That takes a single pass, so the micro-batch is not kept for more; one
    without such rows is passed on too.
    """
    parts = {"rows": rows, **facts}
    tagged = None
    for part, stream in parts.items():
        one = stream.select(F.struct(*stream.columns).alias(part))
        tagged = one if tagged is None else tagged.unionByName(one, allowMissingColumns=True)

    def run(batch: DataFrame, batch_id: int) -> None:
        if key:
            tasks = SPREAD * batch.rdd.getNumPartitions()
            batch = batch.withColumn("shared_key", F.coalesce(*(F.col(part)[key] for part in parts))).repartition(
                tasks, "shared_key")
        if one_per_key:
            merged = batch.groupBy("shared_key").agg(*(F.first(part, ignorenulls=True).alias(part) for part in parts))
            process(merged.dropna(subset=list(parts)).select("rows.*"), {}, batch_id)
            return
        batch = batch.persist()
        try:
            split = {part: batch.where(F.col(part).isNotNull()).select(f"{part}.*", *(["shared_key"] if key else []))
                     for part in parts}
            if not split["rows"].isEmpty():
                process(split.pop("rows"), split, batch_id)
        finally:
            batch.unpersist()

    with rocksdb_state(rows.sparkSession):
        return start_query(tagged.writeStream.outputMode("update").foreachBatch(run), checkpoint, available_now, name)


class FirstCopies(StatefulProcessor):
    """Passes on the first row of each id, with one bit of state for an id."""

    def __init__(self, column: str, columns: list[str]):
        self.column, self.columns = column, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key, rows, timer_values) -> Iterator[pd.DataFrame]:
        stored = self.seen.get()
        packed = np.frombuffer(zlib.decompress(stored[0]), np.uint8) if stored else np.zeros(RANGE // 8, np.uint8)
        seen = np.unpackbits(packed).astype(bool)
        for batch in rows:
            places = batch[self.column].to_numpy().astype(np.int64) & RANGE - 1
            first = np.zeros(len(batch), bool)
            first[np.unique(places, return_index=True)[1]] = True
            first &= ~seen[places]
            seen[places] = True
            yield batch.loc[first, self.columns]
        self.seen.update((zlib.compress(np.packbits(seen).tobytes()),))

    def close(self) -> None:
        pass


def first_copies(rows: DataFrame, column: str) -> DataFrame:
    """The first row of each id in ``column``, however late its copies arrive.

    ``rows`` should be narrow, as they pass through Python.  State is one
    compressed bitmap for 65,536 neighbouring ids: a bit for an id where there
    are no gaps, and less than two bytes for one in a hundred.  Rows without an
    id cannot be told from copies and are left out.
    """
    ranged = rows.where(F.col(column).isNotNull()).withColumn("id_range", F.shiftright(column, RANGE_BITS))
    return ranged.groupBy("id_range").transformWithStateInPandas(
        FirstCopies(column, rows.columns), rows.schema, "Append", "None")


class LatestBefore(StatefulProcessor):
    """Tells the largest value that earlier micro-batches had."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "value long")

    def handleInputRows(self, key, rows, timer_values) -> Iterator[pd.DataFrame]:
        stored = self.latest.get()
        largest = max(int(batch["value"].max()) for batch in rows)
        self.latest.update((max(largest, stored[0]) if stored else largest,))
        yield pd.DataFrame({"value": pd.array([stored[0] if stored else None], "Int64")})

    def close(self) -> None:
        pass


def latest_before(rows: DataFrame, column: str) -> DataFrame:
    """One row (value) for each micro-batch with values: the largest ``column`` before it, null at first."""
    def largest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.agg(["max"])

    return rows.where(F.col(column).isNotNull()).select(F.col(column).cast("long").alias("value")).mapInPandas(
        largest, "value long").withColumn("all", F.lit(0)).groupBy("all").transformWithStateInPandas(
        LatestBefore(), "value long", "Append", "None")


class Counter(StatefulProcessor):
    """Hands out a book's copies in the order of the requests, one for each student."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.given = handle.getValueState("given", "students array<long>")

    def handleInputRows(self, key, rows, timer_values) -> Iterator[pd.DataFrame]:
        asked = pd.concat(list(rows))
        stored = self.given.get()
        given, stock = list(stored[0]) if stored else [], int(asked["stock"].iloc[0])
        left = max(stock - len(given), 0)
        new = asked[asked["student_id"].notna() & ~asked["student_id"].isin(given)]
        served = new.sort_values("seq").drop_duplicates("student_id").head(left)
        if len(served):
            self.given.update((given + served["student_id"].astype("int64").tolist(),))
        sold_out = None
        if len(served) == left:
            sold_out = int(served["seq"].iloc[-1]) if left else np.iinfo(np.int64).min
        after = [left - 1 - place for place in range(len(served))]
        yield pd.DataFrame({"book_id": key[0], "seq": pd.array([*served["seq"].astype("int64"), None], "Int64"),
                            "number_after": pd.array([*after, None], "Int32"),
                            "sold_out": pd.array([None] * len(served) + [sold_out], "Int64")})

    def close(self) -> None:
        pass


def _front_of_line(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per book, as many students as could still get a copy, and one row without a student.

    At most ``stock`` students have a copy by now, so the first two times
    ``stock`` students hold all that can get one of the rest.
    """
    for batch in batches:
        line = batch[batch["student_id"].notna()].sort_values("seq").drop_duplicates(["book_id", "student_id"])
        places = line.groupby("book_id").cumcount()
        yield pd.concat([line[places < 2 * line["stock"]],
                         batch.drop_duplicates("book_id").assign(student_id=None)]).astype({"student_id": "Int64"})


def copies_handed_out(requests: DataFrame, books: DataFrame, held: DataFrame) -> DataFrame:
    """Which ``requests`` (seq, book_id, student_id) of a stream get a copy of their book.

    One row (book_id, seq, number_after) for each of them, and one for each book
    asked for, whose ``sold_out`` is the request that took the last copy: the
    smallest long if an earlier micro-batch had it, null while copies are left.
    State is the students who got a copy, so the stock bounds it.  Students in
    ``held`` have the book already.  Requests must arrive in ``seq`` order across
    micro-batches; copies of a request change nothing.
    """
    stock = books.select("book_id", F.col("number").cast("long").alias("stock"))
    pairs = held.select("book_id", "student_id").distinct().withColumn("held", F.lit(True))
    asked = (requests.where(F.col("student_id").isNotNull()).join(stock, "book_id", "left")
             .join(pairs, ["book_id", "student_id"], "left")
             .select("book_id", F.when(F.col("held").isNull(), F.col("student_id")).alias("student_id"), "seq",
                     F.coalesce("stock", F.lit(0)).alias("stock")))
    return asked.mapInPandas(_front_of_line, asked.schema).groupBy("book_id").transformWithStateInPandas(
        Counter(), "book_id long, seq long, number_after int, sold_out long", "Append", "None")
