"""Sessions of an editor: runs of edits without a long pause.

Time is cut into slots as long as the allowed pause.  Edits in one slot always
belong together, so a session is a run of neighbouring slots, and only one row
per editor and slot has to be put in order, however many edits an editor makes.
"""

from __future__ import annotations

import pickle
from functools import reduce
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.custom import accumulate_by_key

PAUSE_MINUTES = 30


class Accumulator(Protocol):
    """A caller's own total of a session; states must be picklable."""

    def start(self) -> Any: ...
    def add(self, state: Any, edit: Any) -> Any: ...
    def merge(self, state: Any, other: Any) -> Any: ...
    def result(self, state: Any) -> Any: ...


def _slotted(edits: DataFrame, pause_minutes: int) -> DataFrame:
    """Edits without copies, with their time in microseconds and its slot."""
    rows = edits.select("edit_id", "ts", "user", "channel", "title", "byte_diff").distinct()
    rows = rows.withColumn("us", F.unix_micros("ts"))
    return rows.withColumn("slot", F.col("us") - F.pmod("us", F.lit(pause_minutes * 60_000_000)))


def _session_of_slot(slots: DataFrame, pause_minutes: int) -> DataFrame:
    """``user, slot, session_start`` from each slot's first and last edit."""
    spans = slots.groupBy("user", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    ordered = Window.partitionBy("user").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(ordered)
    opens = F.when(F.coalesce(pause > pause_minutes * 60_000_000, F.lit(True)), F.col("first"))
    return (spans.withColumn("opens", opens)
            .select("user", "slot", F.timestamp_micros(F.max("opens").over(ordered)).alias("session_start")))


def sessions(edits: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``user, session_start, session_end, edits, pages, bytes``; a longer pause opens a new session."""
    pages = _slotted(edits, pause_minutes).groupBy("user", "slot", "channel", "title").agg(
        F.min("us").alias("first"), F.max("us").alias("last"), F.count(F.lit(1)).alias("edits"),
        F.sum(F.coalesce(F.col("byte_diff").cast("long"), F.lit(0))).alias("bytes"))
    per_page = (pages.join(_session_of_slot(pages, pause_minutes), ["user", "slot"])
                .groupBy("user", "session_start", "channel", "title")
                .agg(F.max("last").alias("last"), F.sum("edits").alias("edits"), F.sum("bytes").alias("bytes")))
    return per_page.groupBy("user", "session_start").agg(
        F.timestamp_micros(F.max("last")).alias("session_end"), F.sum("edits").alias("edits"),
        F.count(F.lit(1)).alias("pages"), F.sum("bytes").alias("bytes"))


def session_totals(edits: DataFrame, accumulator: Accumulator, result_type: str,
                   pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``user, session_start, total``, where the caller's accumulator makes the total.

    Every batch of edits gives one state per session it touches; only states
    are shuffled and merged.
    """
    rows = _slotted(edits, pause_minutes)
    spans = rows.select("user", "slot", F.col("us").alias("first"), F.col("us").alias("last"))
    labelled = rows.join(_session_of_slot(spans, pause_minutes), ["user", "slot"]).drop("slot", "us")
    keys = ["user", "session_start"]

    def fold(frame: pd.DataFrame) -> pd.DataFrame:
        states = [(*key, pickle.dumps(reduce(accumulator.add, group.itertuples(index=False), accumulator.start())))
                  for key, group in frame.groupby(keys, sort=False)]
        return pd.DataFrame(states, columns=[*keys, "state"])

    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        totals = [(*key, accumulator.result(reduce(accumulator.merge, map(pickle.loads, group["state"]))))
                  for key, group in frame.groupby(keys, sort=False)]
        return pd.DataFrame(totals, columns=[*keys, "total"])

    head = "user string, session_start timestamp, "
    return accumulate_by_key(labelled, keys, fold, head + "state binary", finish, head + f"total {result_type}")
