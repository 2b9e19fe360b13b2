"""Jobs over the ``edits`` feed: per-editor sums, windows, running totals, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import edits as ops
from tallyworks.operators.custom import accumulate_by_key
from tallyworks.operators.describe import describe_columns as describe
from tallyworks.operators.prefix import order_splits
from tallyworks.sources.tables import read_table


def _edits(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return read_table(spark, tables, "edits", *columns)


def user_bytes_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Signed byte change per editor per 5 s tumbling window of edit time."""
    counted = ops.counted_edits(_edits(spark, tables, "edit_id", "ts", "user", "byte_diff"))
    return ops.bytes_per_window(counted)


def edit_summary_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each editor's 5 s byte total rendered as ``user:NAME, bytes:N``."""
    per_window = user_bytes_per_window(spark, tables)
    return per_window.select("window_start", "user",
                             ops.summary_line(F.col("user"), F.col("bytes")).alias("line"))


def grouped_byte_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Edits and total byte change per editor over the whole feed."""
    counted = ops.counted_edits(_edits(spark, tables, "edit_id", "user", "byte_diff"))
    return ops.bytes_per_user(counted)


def running_user_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Each edit with its editor's running byte total in arrival (edit_id) order."""
    counted = ops.counted_edits(_edits(spark, tables, "edit_id", "user", "byte_diff"))
    splits = order_splits(_edits(spark, tables, "edit_id"), "edit_id")
    return ops.running_bytes(counted, splits=splits)


def limit_rows(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the feed; the scan stops once ``n`` rows are found."""
    return _edits(spark, tables).limit(n)


def approx_byte_diff_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 90th and 99th percentile of byte change per channel."""
    counted = ops.counted_edits(_edits(spark, tables, "edit_id", "channel", "byte_diff"))
    return ops.byte_quantiles(counted)


def describe_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric statistics of ``books.number`` and ``edits.byte_diff`` over all stored rows."""
    return describe((read_table(spark, tables, "books", "number"), "number"),
                    (_edits(spark, tables, "byte_diff"), "byte_diff"))


_COUNTED_EDITS_SQL = "(SELECT DISTINCT edit_id, ts, channel, \"user\", byte_diff FROM edits WHERE byte_diff IS NOT NULL)"

USER_BYTES_PER_WINDOW_SQL = f"""
SELECT make_timestamptz(epoch_us(ts) // 5000000 * 5000000) AS window_start,
       make_timestamptz(epoch_us(ts) // 5000000 * 5000000 + 5000000) AS window_end,
       "user", CAST(sum(byte_diff) AS BIGINT) AS bytes
FROM {_COUNTED_EDITS_SQL} GROUP BY ALL
"""

EDIT_SUMMARY_LINES_SQL = f"""
SELECT window_start, "user", 'user:' || "user" || ', bytes:' || CAST(bytes AS VARCHAR) AS line
FROM ({USER_BYTES_PER_WINDOW_SQL})
"""

GROUPED_BYTE_SUM_SQL = f"""
SELECT "user", CAST(count(*) AS BIGINT) AS edits, CAST(sum(byte_diff) AS BIGINT) AS bytes
FROM {_COUNTED_EDITS_SQL} GROUP BY "user"
"""

RUNNING_USER_BYTES_SQL = f"""
SELECT edit_id, "user", byte_diff,
       CAST(sum(byte_diff) OVER (PARTITION BY "user" ORDER BY edit_id) AS BIGINT) AS running_bytes
FROM {_COUNTED_EDITS_SQL}
"""

DESCRIBE_COLUMNS_SQL = """
SELECT 'number' AS column_name, count(number) AS count, avg(number) AS mean, stddev_samp(number) AS stddev,
       CAST(min(number) AS DOUBLE) AS min, CAST(max(number) AS DOUBLE) AS max FROM books
UNION ALL
SELECT 'byte_diff', count(byte_diff), avg(byte_diff), stddev_samp(byte_diff),
       CAST(min(byte_diff) AS DOUBLE), CAST(max(byte_diff) AS DOUBLE) FROM edits
"""


def _per_user_partial(batch):
    grouped = batch.groupby("user", sort=False)["byte_diff"]
    out = grouped.agg(["count", "sum"]).reset_index()
    return out.rename(columns={"count": "edits", "sum": "bytes"})


def _per_user_merge(partials):
    return partials.groupby("user", sort=False)[["edits", "bytes"]].sum().reset_index()


def accumulated_byte_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Edits and byte total per editor through a mergeable Python accumulator.

    The same result as ``grouped_byte_sum``, computed the way a caller's own
    accumulator runs: a partial per editor in every input batch, then one
    merge per editor.
    """
    counted = ops.counted_edits(_edits(spark, tables, "edit_id", "user", "byte_diff"))
    schema = "user string, edits bigint, bytes bigint"
    return accumulate_by_key(counted.select("user", F.col("byte_diff").cast("long").alias("byte_diff")),
                             ["user"], _per_user_partial, schema, _per_user_merge, schema)
