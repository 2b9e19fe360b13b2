"""Running (prefix) aggregates that stay balanced when one key is hot.

``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, and an unpartitioned window sends the whole table to one task.  Here
the order column is cut into ranges: each task handles one key within one
range, a small table of per-(key, range) totals gets an exclusive prefix
over ranges, and that offset is joined back.  A key holding a third of the
rows is spread over all ranges.

Ranges hold about equal numbers of rows: their edges are approximate
quantiles of the order column (``order_splits``), so gaps or outliers in
the order values do not pile rows into one range.

The big input is shuffled once, on (key, range).  The per-range totals are
a partial aggregate of the same rows, and the totals and offsets hold at
most one row per key and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_GROUPS = 256
SKETCH_SIZE = 2000  # rank error about 0.1 %
_BUCKET = "__range"
_INCL = "__incl"
_EXCL = "__excl"
_TOTAL = "__total"
_OFFSET = "__offset"
_KEY = "__key"


def order_bounds(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    """Smallest and largest value of an integral order column (one small job)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def default_ranges(df: DataFrame) -> int:
    """Ranges per key: four per shuffle partition, at least 16."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, 4 * parts)


def edges_to_splits(edges) -> list[float]:
    return sorted({float(e) for e in edges or []})


def order_splits(df: DataFrame, column: str, ranges: int | None = None) -> list[float]:
    """Inner edges of about ``ranges`` equal-count ranges of ``column`` (one pass).

    Every row's task adds to one of ``SKETCH_GROUPS`` quantile sketches of a
    fixed size, and only those merge in one task.  The driver receives only the
    edges.
    """
    n = ranges or default_ranges(df)
    if n <= 1:
        return []
    group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS))
    sketches = df.select(F.col(column).cast("bigint").alias("v"), group.alias("g")).where("v is not null").groupBy(
        "g").agg(F.kll_sketch_agg_bigint("v", F.lit(SKETCH_SIZE)).alias("s"))
    merged = sketches.agg(F.kll_merge_agg_bigint("s", F.lit(SKETCH_SIZE)).alias("s"), F.count("*").alias("n")).where("n > 0")
    probs = F.array(*(F.lit(i / n) for i in range(1, n)))
    row = merged.select(F.kll_sketch_get_quantile_bigint("s", probs).alias("e")).first()
    return edges_to_splits(row["e"] if row else None)


def with_range_index(df: DataFrame, column: str, splits: list[float]) -> DataFrame:
    """Add ``__range``, the range index of ``column`` under ``splits`` (binary search in the JVM)."""
    if not splits:
        return df.withColumn(_BUCKET, F.lit(0).cast("long"))
    from pyspark.ml.feature import Bucketizer

    edges = [float("-inf"), *splits, float("inf")]
    staged = df.withColumn("__order_value", F.col(column).cast("double"))
    bucketed = Bucketizer(splits=edges, inputCol="__order_value", outputCol=_BUCKET,
                          handleInvalid="keep").transform(staged)
    return bucketed.withColumn(_BUCKET, F.col(_BUCKET).cast("long")).drop("__order_value")


def _value(v) -> Column:
    return F.col(v) if isinstance(v, str) else v


def running_aggregate(df: DataFrame, value, order: Sequence[str], keys: Sequence[str] = (),
                      how: str = "sum", inclusive: bool = True, out: str = "running",
                      bounds: tuple[int | None, int | None] | None = None,
                      ranges: int | None = None, start: DataFrame | None = None,
                      splits: list[float] | None = None, start_has_rows: bool = False) -> DataFrame:
    """Add column ``out``: the running ``how`` ("sum" or "max") of ``value``.

    Rows are ordered by ``order`` within each combination of ``keys``; the
    first order column must be integral and the order must be unique within
    a key.  ``inclusive`` includes the current row, otherwise only earlier
    rows count (null for a key's first row under "max", 0 under "sum").
    Ranges come from ``splits`` (see ``order_splits``; computed from ``df``
    when neither ``splits`` nor ``bounds`` is given, taking them from the
    unfiltered source saves a pass over ``df``).  ``bounds`` = (min, max)
    instead cuts equal-width ranges, for order values known to be dense.  ``start``
    (the key columns plus ``start``) carries totals from earlier input into a
    running sum; it is joined to the small per-range table, not to ``df``.  With
    ``start_has_rows`` those totals hold the rows of ``df`` too, which are taken off.
    """
    if how not in ("sum", "max"):
        raise ValueError(f"unsupported running aggregate {how!r}")
    order = list(order)
    keys = list(keys)
    first = order[0]
    value_col = _value(value)
    agg = F.sum if how == "sum" else F.max

    if bounds is not None:
        lo, hi = bounds
        if lo is None:
            staged = df.withColumn(_BUCKET, F.lit(0).cast("long"))
        else:
            n = ranges or default_ranges(df)
            width = max(1, -(-(int(hi) - int(lo) + 1) // n))
            staged = df.withColumn(_BUCKET, F.expr(f"(`{first}` - {int(lo)}) div {width}").cast("long"))
    else:
        staged = with_range_index(df, first, splits if splits is not None else order_splits(df, first, ranges))
    # One struct column holds the keys: struct equality treats null fields as
    # equal, and the window, the totals and the join all partition on it, so
    # the big side is shuffled once even when the offsets are not broadcast.
    part = [_KEY, _BUCKET] if keys else [_BUCKET]
    if keys:
        staged = staged.withColumn(_KEY, F.struct(*keys))

    # Per-range totals come from a partial (map-side) aggregate of the rows
    # before the window, so only small partial results are shuffled for them.
    totals = staged.groupBy(*part).agg(agg(value_col).alias(_TOTAL))

    within = Window.partitionBy(*part).orderBy(*order)
    staged = staged.withColumn(
        _INCL, agg(value_col).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if how == "max" and not inclusive:
        staged = staged.withColumn(
            _EXCL, agg(value_col).over(within.rowsBetween(Window.unboundedPreceding, -1)))

    across = Window.partitionBy(*part[:-1]).orderBy(_BUCKET)
    if start_has_rows:
        offset = -F.sum(_TOTAL).over(across.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    else:
        offset = agg(_TOTAL).over(across.rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*([F.col(_KEY).alias("__kk")] if keys else []), F.col(_BUCKET).alias("__kb"),
                            offset.alias(_OFFSET))
    if start is not None:
        if how != "sum" or not keys:
            raise ValueError("carried start values need a keyed running sum")
        carried = start.select(F.struct(*keys).alias("__kk"), F.col("start").alias("__start"))
        offsets = (offsets.join(carried, "__kk", "left")
                   .withColumn(_OFFSET, F.coalesce(_OFFSET, F.lit(0)) + F.coalesce("__start", F.lit(0)))
                   .drop("__start"))
    if not keys:
        # One row per range: the size is bounded by ``n``.
        offsets = F.broadcast(offsets)

    cond = staged[_BUCKET] == offsets["__kb"]
    if keys:
        cond = cond & (staged[_KEY] == offsets["__kk"])
    joined = staged.join(offsets, cond, "left")

    if how == "sum":
        running = F.coalesce(F.col(_OFFSET), F.lit(0)) + F.coalesce(F.col(_INCL), F.lit(0))
        if not inclusive:
            running = running - F.coalesce(value_col, F.lit(0))
    else:
        running = F.greatest(F.col(_OFFSET), F.col(_INCL if inclusive else _EXCL))
    drop = [_BUCKET, _INCL, _EXCL, _OFFSET, _KEY, "__kb", "__kk"]
    return joined.withColumn(out, running).drop(*drop)
