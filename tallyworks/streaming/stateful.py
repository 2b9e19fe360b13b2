"""Streams whose micro-batches run a whole batch job: the countdown loop and reservations."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators import iterate
from tallyworks.operators import reservations as rv
from tallyworks.streaming.runner import start_query, write_batch, written_batches
from tallyworks.streaming.state import copies_handed_out, first_copies, start_with_facts


def start_countdown(starts: DataFrame, output: str, checkpoint: str, max_rounds: int = 10_000,
                    available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Run the countdown loop to the end on each micro-batch of start rows.

    Fed-back and exiting rows are written per batch to ``output/feedback``
    and ``output/exits``; a replayed batch overwrites its own rows, and the
    source offsets in the checkpoint keep a start row from being read twice.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("start_id", "value").persist()
        try:
            rounds = iterate.countdown_rounds(batch, max_rounds=max_rounds).persist()
            write_batch(rounds.where("exits"), os.path.join(output, "exits"), batch_id)
            write_batch(rounds.where("NOT exits"), os.path.join(output, "feedback"), batch_id)
            rounds.unpersist()
        finally:
            batch.unpersist()

    return start_query(starts.writeStream.foreachBatch(process), checkpoint, available_now, name)


def start_reservations(requests: DataFrame, books: DataFrame, appointments: DataFrame, output: str,
                       checkpoint: str, available_now: bool = True,
                       name: str | None = None) -> StreamingQuery:
    """Decide reservation requests batch by batch and append their outcomes to ``output/outcomes``.

    The state keeps who got a copy of which book and which requests were seen,
    so a batch reads nothing that earlier ones wrote, and a request's copies are
    not decided again.  Requests must arrive in ``seq`` order across
    micro-batches; the outcomes then equal those of one batch over all of them.
    ``read_reservation_snapshots`` gives the current books and appointments.
    """
    requests = requests.select("seq", "book_id", "student_id", "request_time")

    def process(rows: DataFrame, facts: dict[str, DataFrame], batch_id: int) -> None:
        served = facts["copies"].where(F.col("seq").isNotNull()).select("seq", "number_after")
        sold_out = facts["copies"].where(F.col("seq").isNull()).select("book_id", "sold_out")
        state = (F.when(F.col("student_id").isNull(), F.lit(None))
                 .when(F.col("number_after").isNotNull(), F.lit(1))
                 .when(F.col("seq") > F.col("sold_out"), F.lit(0)).otherwise(F.lit(-1)))
        decided = (rows.join(facts["new"], "seq").dropDuplicates(["seq"]).join(served, "seq", "left")
                   .join(sold_out, "book_id", "left").withColumn("state", state.cast("int")))
        write_batch(decided.select("seq", "book_id", "student_id", F.col("student_id").isNotNull().alias("success"), "state",
                                   rv.state_label("state").alias("state_info"), "number_after", "request_time"),
                    os.path.join(output, "outcomes"), batch_id)

    facts = {"new": first_copies(requests.select("seq"), "seq"),
             "copies": copies_handed_out(requests, books, appointments)}
    return start_with_facts(requests, facts, process, checkpoint, available_now, name)


def read_outcomes(spark, output: str) -> DataFrame:
    """All outcomes written by ``start_reservations``."""
    return spark.read.parquet(os.path.join(output, "outcomes")).select(*rv.OUTCOME_COLUMNS)


def read_reservation_snapshots(spark, books: DataFrame, appointments: DataFrame, output: str):
    """The books and appointments after every batch decided so far."""
    books, held = books.select("book_id", "name", "number"), appointments.select("book_id", "student_id", "appoint_time")
    outcomes = os.path.join(output, "outcomes")
    if not written_batches(spark, outcomes):
        return books, rv.held_pairs(held)
    decided = spark.read.parquet(outcomes)
    return rv.next_books(books, decided), rv.next_appointments(held, decided)


def start_feedback_loop(starts: DataFrame, step: Callable[[Column], Column], feeds_back: Callable[[Column], Column],
                        output: str, checkpoint: str, max_rounds: int = 10_000, available_now: bool = True,
                        name: str | None = None) -> StreamingQuery:
    """Run a caller's feedback loop to the end on the ``value`` of each micro-batch's rows.

    All rounds' rows, fed back and exiting, are written to the batch's own
    folder under ``output``, which a replay overwrites.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(iterate.loop_values(batch, step, feeds_back, max_rounds), output, batch_id)

    return start_query(starts.writeStream.foreachBatch(process), checkpoint, available_now, name)
