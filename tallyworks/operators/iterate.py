"""Feedback loops over DataFrames, and the countdown loop in closed form.

A feedback loop applies a step to every row, emits rows that fail a test
and feeds the others back into the next round, until nothing is fed back.
Spark plans are acyclic, so ``iterate_until`` runs one job per round and
writes each round to the shared checkpoint folder; reading the round back
cuts the lineage so the plan does not grow with the depth.

When the step is "subtract one" and the test "still positive", the rounds
of a start value ``v`` are known in advance: ``v - 1, ..., 1`` are fed
back and 0 exits in round ``v``.  ``countdown_rounds`` emits them directly
with ``sequence``/``explode`` in one pass, and ``countdown_totals`` sums the
series without emitting a row per round.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.session import run_dir


class TooManyRounds(RuntimeError):
    """The loop still fed rows back after the allowed number of rounds."""


def iterate_until(seed: DataFrame, step: Callable[[DataFrame], DataFrame],
                  feeds_back: Callable[[DataFrame], Column], max_rounds: int,
                  folder: str | None = None) -> DataFrame:
    """Run a feedback loop; return every round's rows with ``round`` and ``exits``.

    ``step`` maps the rows of one round to the next; ``feeds_back`` says which
    stepped rows go round again (null counts as false).  Raises
    ``TooManyRounds`` when rows are still fed back after ``max_rounds``.  Each run
    writes to a new folder, under ``folder`` if one is given.
    """
    spark = seed.sparkSession
    base = os.path.join(folder, f"run-{uuid.uuid4().hex[:12]}") if folder else run_dir(spark, "iterate")
    current = seed
    r = 1
    while True:
        if r > max_rounds:
            raise TooManyRounds(f"rows were still fed back after {max_rounds} rounds")
        stepped = step(current)
        marked = stepped.select("*", F.lit(r).cast("int").alias("round"),
                                (~F.coalesce(feeds_back(stepped), F.lit(False))).alias("exits"))
        path = os.path.join(base, f"round={r}")
        marked.write.mode("overwrite").parquet(path)
        fed_back = spark.read.parquet(path).where(~F.col("exits")).drop("round", "exits")
        if fed_back.isEmpty():
            break
        current = fed_back
        r += 1
    return spark.read.parquet(base)


def countdown_step(df: DataFrame, value: str = "value") -> DataFrame:
    return df.withColumn(value, F.col(value) - F.lit(1))


def countdown_feeds_back(df: DataFrame, value: str = "value") -> Column:
    return F.col(value) > 0


def countdown_depth(starts: DataFrame, value: str = "value") -> int:
    """Rounds the countdown needs: the largest start value, at least 1 (one small job)."""
    top = starts.agg(F.max(value)).first()[0]
    return max(1, int(top)) if top is not None else 1


def countdown_rounds(starts: DataFrame, id_col: str = "start_id", value: str = "value",
                     max_rounds: int = 10_000) -> DataFrame:
    """``id, round, value, exits`` of the countdown loop, without running it round by round.

    Start value ``v >= 1`` gives rounds ``1..v`` holding ``v - round``, the last
    one exiting; ``v <= 0`` exits in round 1 with ``v - 1``; null exits as null.
    Raises ``TooManyRounds`` when a start value needs more than ``max_rounds``.
    """
    depth = countdown_depth(starts, value)
    if depth > max_rounds:
        raise TooManyRounds(f"a start value needs {depth} rounds; the limit is {max_rounds}")
    v = F.col(value)
    last_round = F.when(v >= 1, v).otherwise(F.lit(1)).cast("int")
    rounds = starts.select(id_col, value, F.explode(F.sequence(F.lit(1), last_round)).alias("round"))
    after = F.when(v.isNull(), F.lit(None).cast("long")).otherwise(v - F.col("round"))
    return rounds.select(id_col, F.col("round").cast("int"), after.cast("long").alias(value),
                         (F.col("round") == last_round).alias("exits"))


def countdown_totals(starts: DataFrame, value: str = "value") -> DataFrame:
    """``exits, feedback_rows, feedback_sum`` of the countdown loop, from arithmetic series.

    A start value ``v >= 1`` feeds back ``v - 1`` rows summing to ``v (v - 1) / 2``.
    """
    positive = F.expr(f"CASE WHEN `{value}` >= 1 THEN CAST(`{value}` AS BIGINT) END")
    series = F.expr(f"CASE WHEN `{value}` >= 1 THEN CAST(`{value}` AS BIGINT) * (`{value}` - 1) div 2 END")
    return starts.agg(F.count(F.lit(1)).alias("exits"),
                      F.coalesce(F.sum(positive - 1), F.lit(0)).cast("long").alias("feedback_rows"),
                      F.coalesce(F.sum(series), F.lit(0)).cast("long").alias("feedback_sum"))


def split_by_predicate(df: DataFrame, predicate: Column, yes: str = "positive",
                       no: str = "other") -> DataFrame:
    """Label each row with the branch it goes down; a null predicate goes to ``no``."""
    return df.withColumn("branch", F.when(F.coalesce(predicate, F.lit(False)), F.lit(yes)).otherwise(F.lit(no)))


def loop_values(rows: DataFrame, step: Callable[[Column], Column], feeds_back: Callable[[Column], Column],
                max_rounds: int, value: str = "value", rounds_per_job: int = 64) -> DataFrame:
    """A feedback loop on one bigint column: every round's rows with ``round``, ``value`` and ``exits``.

    ``step`` and ``feeds_back`` are column expressions, so one job can take each
    row through many rounds; rows that are still fed back after
    ``rounds_per_job`` go on in the next job.  Raises ``TooManyRounds`` like
    ``iterate_until``.
    """
    spark = rows.sparkSession
    base = run_dir(spark, "loop")
    others = [c for c in rows.columns if c != value]
    current, done, job = rows.select(*others, F.col(value).cast("long").alias(value)), 0, 0
    while True:
        count = min(rounds_per_job, max_rounds - done)
        if count <= 0:
            raise TooManyRounds(f"rows were still fed back after {max_rounds} rounds")

        def one_round(state: Column, _: Column) -> Column:
            after = step(state["value"]).cast("long")
            return F.when(state["live"], F.struct(
                after.alias("value"), F.coalesce(feeds_back(after), F.lit(False)).alias("live"),
                F.array_append(state["path"], after).alias("path"))).otherwise(state)

        begin = F.struct(F.col(value).alias("value"), F.lit(True).alias("live"),
                         F.array().cast("array<bigint>").alias("path"))
        run = F.aggregate(F.sequence(F.lit(1), F.lit(count)), begin, one_round)
        path = os.path.join(base, f"job={job}")
        current.select(*others, run.alias("run"), F.lit(done).alias("before")).write.parquet(path)
        fed_back = spark.read.parquet(path).where("run.live")
        done, job = done + count, job + 1
        if fed_back.isEmpty():
            break
        current = fed_back.select(*others, F.col("run.value").alias(value))
    written = spark.read.parquet(base).select(*others, "before", "run", F.posexplode("run.path").alias("at", "after"))
    last = F.col("at") == F.size("run.path") - 1
    return written.select(*others, (F.col("before") + F.col("at") + 1).cast("int").alias("round"),
                          F.col("after").alias(value), (last & ~F.col("run.live")).alias("exits"))
