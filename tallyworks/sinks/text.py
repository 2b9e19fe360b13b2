"""Plain-text exports: a replaced folder of parts, a compacted folder, one file.

Each line is one string column followed by a line feed, bytes unchanged, with
no header and no quoting.  Encoding (and compression) runs in parallel on the
executors.  Parts become one file at an exact path by a metadata-only ``concat``
on HDFS, and by tasks that each write their own range of it on a shared file
system.  Only on stores that can do neither is it a serial copy in part order.
"""

from __future__ import annotations

import gzip
import io
import math
import re
import shutil
import uuid
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.session import ship_functions_by_value

ship_functions_by_value()

_PART = re.compile(r"^part-(\d+)")
# Target size of one written part; part counts follow the size of the text itself.
PART_BYTES = 64 * 1024 * 1024
ROW_BYTES = 32  # what a row takes in memory beside its text


def parts_for(df: DataFrame, part_bytes: int = PART_BYTES) -> int:
    """How many parts of about ``part_bytes`` in memory the rows of ``df`` need (at least 1).

    The strings are measured in one pass: files that compress well would
    pass for small ones, and a task would have to sort all they hold.
    """
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    size = df.agg(F.sum(sum(texts, F.lit(ROW_BYTES)).cast("long"))).first()[0]
    return max(1, math.ceil((size or 0) / part_bytes))


@dataclass(frozen=True)
class SingleFile:
    """A single-file export: its path and the (offset, length) of each part inside it."""

    path: str
    members: tuple[tuple[int, int], ...]


def _one_string_column(df: DataFrame) -> DataFrame:
    if len(df.columns) != 1:
        raise ValueError("a text export takes exactly one string column")
    return df.select(F.col(df.columns[0]).cast("string").alias("value"))


def write_lines(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Replace folder ``path`` with text parts, so a rerun is safe."""
    writer = _one_string_column(df).write.mode("overwrite").option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_delimited(df: DataFrame, path: str, sep: str = " ") -> None:
    """Replace folder ``path`` with lines of the columns joined by ``sep``, unquoted."""
    write_lines(df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns])), path)


def write_lines_compacted(df: DataFrame, path: str, parts: int | None = None,
                          order_by: str | None = None) -> None:
    """Write ``parts`` text parts into a new folder; fails if ``path`` exists.

    ``parts`` defaults to one per ``PART_BYTES`` of data.  The data is
    shuffled into ``parts`` partitions (range-partitioned and sorted when
    ``order_by`` is given), so upstream work keeps its parallelism.
    """
    parts = parts or parts_for(df)
    if order_by:
        laid_out = df.repartitionByRange(parts, order_by).sortWithinPartitions(order_by)
        laid_out = laid_out.drop(order_by) if len(laid_out.columns) > 1 else laid_out
    else:
        laid_out = df.repartition(parts)
    _one_string_column(laid_out).write.mode("errorifexists").option("lineSep", "\n").text(path)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def _part_paths(fs, folder):
    found = []
    for status in fs.listStatus(folder):
        m = _PART.match(status.getPath().getName())
        if m and status.isFile():
            found.append((int(m.group(1)), status.getPath().getName(), status.getPath()))
    return [p for _, _, p in sorted(found)]


def write_single_file(df: DataFrame, path: str, order_by: str, compression: str | None = None,
                      parts: int | None = None) -> SingleFile:
    """Export ``df`` (an order column and one string column) as one file at ``path``.

    Lines follow ``order_by``.  Executors encode range-partitioned, sorted
    parts (one per ``PART_BYTES`` of data unless ``parts`` is given) into a
    staging folder next to the target; the parts are joined into a temporary
    file that replaces ``path`` only once it is complete.  With
    ``compression="gzip"`` each part is a gzip member and the joined file is
    a valid multi-member gzip stream; the returned member offsets let
    ``read_gzip_members`` read it back in parallel.
    """
    spark = df.sparkSession
    n = parts or parts_for(df)
    token = uuid.uuid4().hex[:12]
    staging = f"{path}.staging-{token}"
    partial = f"{path}.partial-{token}"
    value_cols = [c for c in df.columns if c != order_by]
    laid_out = (df.repartitionByRange(n, order_by).sortWithinPartitions(order_by)
                .select(*value_cols))
    writer = _one_string_column(laid_out).write.mode("errorifexists").option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(staging)

    jvm, conf, target, fs = _hadoop(spark, path)
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    partial_path = jvm.org.apache.hadoop.fs.Path(partial)
    pieces = _part_paths(fs, staging_path)
    members, filled = [], []
    offset = 0
    for piece in pieces:
        length = fs.getFileStatus(piece).getLen()
        if length:
            members.append((offset, length))
            filled.append(piece)
        offset += length
    if pieces and fs.getScheme() == "hdfs":  # joins the parts' blocks without copying them
        first, rest = pieces[0], pieces[1:]
        if rest:
            fs.concat(first, _java_path_array(jvm, rest))
        if not fs.rename(first, partial_path):
            raise IOError(f"could not move the joined parts to {partial}; {path} is unchanged")
    elif fs.getScheme() == "file":
        _join_in_place(spark, [(_local(piece.toString()), offset) for piece, (offset, _) in zip(filled, members)],
                       _local(partial))
    else:
        out = fs.create(partial_path, True)
        try:
            for piece in pieces:
                stream = fs.open(piece)
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
                finally:
                    stream.close()
        finally:
            out.close()
    _replace(spark, partial_path, target)
    fs.delete(staging_path, True)
    return SingleFile(path, tuple(members))


def _local(path: str) -> str:
    return path.removeprefix("file:").replace("//", "/")


def _join_in_place(spark: SparkSession, parts: list[tuple[str, int]], path: str) -> None:
    """Let every task copy its own parts to their places in the new file ``path`` on a shared file system."""
    def copy(batches):
        for batch in batches:
            for part, offset in zip(batch["part"], batch["offset"]):
                with open(part, "rb") as source, open(path, "r+b") as out:
                    out.seek(offset)
                    shutil.copyfileobj(source, out, 1 << 20)
            yield batch[["offset"]]

    with open(path, "xb"):
        pass
    if parts:
        spark.createDataFrame(parts, "part string, offset long").repartition(len(parts), "offset").mapInPandas(
            copy, "offset long").write.format("noop").mode("overwrite").save()


def _replace(spark: SparkSession, new, target) -> None:
    """Move the finished file ``new`` over ``target``; if that fails, ``target`` keeps what it held."""
    jvm = spark.sparkContext._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(context.makeQualified(new), context.makeQualified(target), options)


def _java_path_array(jvm, paths):
    arr = jvm.java.lang.reflect.Array.newInstance(jvm.org.apache.hadoop.fs.Path, len(paths))
    for i, p in enumerate(paths):
        arr[i] = p
    return arr


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file split only at line feeds: ``line_number`` (1-based), ``value``.

    Splits of the file are read in parallel.  Each split's rows are numbered
    from the split's row count prefix, taken from a table with one row per
    split, so no task or driver sees the whole file.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select("value", F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("mid")))
    blocks = raw.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("first_mid"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("block", "first_mid",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # One row per file split: bounded by file size / split size.
    numbered = raw.join(F.broadcast(offsets), "block")
    return numbered.select(
        (F.col("offset") + F.col("mid") - F.col("first_mid") + 1).alias("line_number"), "value")


def _open_path(path: str):
    """Open ``path`` for reading inside a task (local files or any pyarrow file system)."""
    if path.startswith("file:"):
        path = path[len("file:"):]
    if "://" not in path:
        return open(path, "rb")
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


class _Window(io.RawIOBase):
    """``length`` bytes of an open file from its current position."""

    def __init__(self, raw, length: int):
        self.raw = raw
        self.left = length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if self.left <= 0:
            return 0
        data = self.raw.read(min(len(buffer), self.left))
        buffer[:len(data)] = data
        self.left -= len(data)
        return len(data)


def read_gzip_export(spark: SparkSession, export: SingleFile, batch_lines: int = 10_000) -> DataFrame:
    """Read a multi-member gzip export back in parallel: ``line_number`` (1-based), ``value``.

    A gzip file cannot be split at arbitrary bytes, but each member starts a
    new gzip stream, so every task decompresses one member from its offset,
    streaming, and emits its lines in batches of ``batch_lines``; line
    numbers come from a prefix over the per-member line counts (one row per
    member).
    """
    path = export.path
    members = spark.createDataFrame([(i, o, n) for i, (o, n) in enumerate(export.members)],
                                    "member int, offset long, length long")

    def frame(member, start, values):
        return pd.DataFrame({"member": member, "index": range(start, start + len(values)), "value": values})

    def decompress(batches):
        for batch in batches:
            for member, offset, length in zip(batch["member"], batch["offset"], batch["length"]):
                with _open_path(path) as raw:
                    raw.seek(int(offset))
                    stream = gzip.GzipFile(fileobj=io.BufferedReader(_Window(raw, int(length))))
                    index, pending = 0, []
                    for line in stream:
                        pending.append((line[:-1] if line.endswith(b"\n") else line).decode("utf-8"))
                        if len(pending) >= batch_lines:
                            yield frame(member, index, pending)
                            index, pending = index + len(pending), []
                    if pending:
                        yield frame(member, index, pending)

    spread = members.repartition(max(1, len(export.members)), "member")
    lines = spread.mapInPandas(decompress, "member int, index long, value string")
    counts = lines.groupBy("member").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("member").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("member", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # One row per member: bounded by the number of parts written.
    return lines.join(F.broadcast(offsets), "member").select(
        (F.col("offset") + F.col("index") + 1).alias("line_number"), "value")
