"""Caller-supplied logic: per-row maps and filters, flat maps, keys, reductions, window functions.

Every job of this library uses built-in column expressions; these operators
are for a caller's own Python logic.  They run vectorized over Arrow batches
(pandas UDFs and ``mapInPandas``), never row by row through pickled Python
objects, and grouped steps hand Python whole batches of complete groups
rather than making one call per group.

Aggregations follow the combiner pattern: ``accumulate_by_key`` builds one
partial accumulator per key in every input batch (map side), shuffles only
those partials, and merges them per key, so a key holding a third of the
rows never sends its rows to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyworks.session import ship_functions_by_value

ship_functions_by_value()


def map_column(df: DataFrame, fn: Callable[..., pd.Series], return_type: DataType | str,
               inputs: list[str], out: str) -> DataFrame:
    """Add ``out = fn(*inputs)``, where ``fn`` maps pandas Series to a Series of equal length."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in inputs]))


def filter_with(df: DataFrame, fn: Callable[..., pd.Series], inputs: list[str]) -> DataFrame:
    """Keep rows where ``fn(*inputs)`` (a boolean Series) is true; null counts as false."""
    udf = F.pandas_udf(fn, "boolean")
    return df.where(F.coalesce(udf(*[F.col(c) for c in inputs]), F.lit(False)))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Map each batch of rows to zero or more output rows (``fn`` keeps no state across rows)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def key_by(df: DataFrame, key) -> Column:
    """A grouping key given as a column name, a 0-based position, a Column or a function of the DataFrame."""
    if isinstance(key, Column):
        return key
    if isinstance(key, int):
        return F.col(df.columns[key])
    if isinstance(key, str):
        return F.col(key)
    if callable(key):
        return key(df)
    raise TypeError(f"cannot key by {key!r}")


def _complete_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: str) -> DataFrame:
    """Call ``fn`` on frames that hold whole groups of ``keys``, many groups per call.

    Rows are hash-partitioned by the keys and sorted within partitions, so a
    group is contiguous; each Arrow batch is passed on without its last group,
    which is carried into the next batch until it is complete.  One Python
    call handles a whole batch instead of one call per group.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            if not len(frame):
                continue
            tail = pd.Series(True, index=frame.index)
            for k in keys:
                last = frame[k].iloc[-1]
                same = frame[k].isna() if pd.isna(last) else (frame[k] == last).fillna(False)
                tail &= same
            carry = frame[tail]
            done = frame[~tail]
            if len(done):
                yield fn(done)
        if carry is not None and len(carry):
            yield fn(carry)

    laid_out = df.repartition(*keys).sortWithinPartitions(*keys)
    return laid_out.mapInPandas(run, schema)


def accumulate_by_key(df: DataFrame, keys: list[str], partial: Callable[[pd.DataFrame], pd.DataFrame],
                      partial_schema: str, merge: Callable[[pd.DataFrame], pd.DataFrame],
                      result_schema: str) -> DataFrame:
    """Aggregate with a mergeable accumulator.

    ``partial(rows)`` turns a batch of rows into one accumulator row per key
    (the key columns plus accumulator columns, ``partial_schema``);
    ``merge(accumulators)`` gets the accumulator rows of one or more keys,
    every accumulator of each key included, and returns one result row per
    key (``result_schema``).  Partials are built per input batch, so what is
    shuffled is at most one row per key and batch.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield partial(batch)

    partials = df.mapInPandas(run, partial_schema)
    return _complete_groups(partials, keys, merge, result_schema)


def reduce_by_key(df: DataFrame, keys: list[str], value: str, fn: Callable[[pd.Series], object],
                  result_type: str) -> DataFrame:
    """Reduce ``value`` per key with an associative function of a Series (e.g. ``Series.sum``).

    Each batch is reduced per key first, then the per-batch results are
    reduced per key, so ``fn`` must be associative.
    """
    schema = ", ".join([f"`{k}` {t.simpleString()}" for k, t in
                        ((f.name, f.dataType) for f in df.schema.fields if f.name in keys)]
                       + [f"`{value}` {result_type}"])

    def per_key(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.groupby(keys, dropna=False, sort=False)[value].agg(fn).reset_index()

    return accumulate_by_key(df.select(*keys, value), keys, per_key, schema, per_key, schema)


def window_apply(df: DataFrame, keys: list[str], time_col: str, duration: str | int,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Call ``fn`` with all rows of one key and one tumbling window of ``time_col``.

    The rows carry ``window_start`` and ``window_end``; ``fn`` returns the
    result rows for that window.  A whole number as ``duration`` means that
    ``time_col`` counts in the same unit, and so do the bounds; pandas has no
    timestamps for far years.  A group holds one key's rows of one
    window, so its size is bounded by the key's rate times the window length.
    """
    if isinstance(duration, int):
        start = F.col(time_col) - F.pmod(time_col, F.lit(duration).cast("long"))
        end = start + duration
    else:
        start, end = F.window(time_col, duration).start, F.window(time_col, duration).end
    framed = df.withColumn("window_start", start).withColumn("window_end", end)
    group_cols = [*keys, "window_start", "window_end"]

    def per_window(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [fn(g) for _, g in frame.groupby(group_cols, dropna=False, sort=False)]
        return pd.concat(parts, ignore_index=True)

    return _complete_groups(framed, group_cols, per_window, schema)
