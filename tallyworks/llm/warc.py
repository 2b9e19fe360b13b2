"""WARC archives, written and read by a Python data source.

Each task writes one archive, each record as a gzip member of its own, so tools
can open an archive at any record.  Archives appear in the folder once all tasks
are done; those of lost or repeated tasks never do.  The reader plans one partition
for each file and parses headers first; records that a filter on record type or
header excludes, and payloads that nobody asks for, are passed over undecoded.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, InputPartition,
                                    WriterCommitMessage)

from tallyworks.session import run_dir
from tallyworks.sources.tables import read_table

BREAK = "\r\n"
LEAST_PAYLOAD = 100  # bytes from which on an equal payload is stored once
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PUSHDOWN_KEY = "spark.sql.python.filterPushdown.enabled"
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "WARC-Payload-Length",
}


def qualified(spark: SparkSession, path: str) -> str:
    """The full URI of ``path``, on the session's default file system if it names none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def write_warc(pages: DataFrame, path: str) -> None:
    """Add archives to the folder ``path``, with one record for each row of ``pages`` (page_id, url, html).

    Of equal payloads of LEAST_PAYLOAD bytes or more, the one with the smallest
    page_id is a response and the others are revisits that refer to it.  The date
    is that of the timestamp column ``fetched_at``, or the time of writing where it
    is null or missing.  A null page is empty, a null url gives no header, line
    breaks in urls are escaped.  Rows with a null page_id get a random record id and
    are always responses.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    fetched = F.col("fetched_at").cast("timestamp") if "fetched_at" in pages.columns else F.lit(None)
    date = F.date_format(F.to_utc_timestamp(F.coalesce(fetched, F.current_timestamp()), F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss'Z'")
    pages = pages.select("page_id", "url", payload.alias("html"), date.alias("date")).withColumn(
        "digest", F.sha2(F.col("html").cast("binary"), 256)).withColumn("size", F.octet_length("html"))
    first = pages.where(F.col("size") >= LEAST_PAYLOAD).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first")
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit(""))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    values = {
        "record_type": F.when(revisit, "revisit").otherwise("response"),
        "record_id": F.coalesce(urn("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        "date": F.col("date"),
        "refers_to": F.when(revisit, urn("first")),
        "target_uri": F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        "payload_digest": F.concat(F.lit("sha256:"), "digest"),
        "payload_length": F.col("size").cast("string"),
    }
    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}"), *(line(HEADERS[name], value) for name, value in values.items()),
        line("WARC-Profile", F.when(revisit, SAME_PAYLOAD)), line("Content-Length", F.octet_length(body).cast("string")),
        F.lit(BREAK), body, F.lit(BREAK * 2))
    spark.dataSource.register(WarcSource)
    pages.join(first, "digest", "left").select(record.cast("binary").alias("record")).write.format("warc").mode(
        "append").save(qualified(spark, path))


@dataclass
class _Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes whole records (column ``record``) to an archive for each task, moved into the folder at the end."""

    def __init__(self, path: str):
        self.path, self.run = path, f"_writing-{uuid.uuid4().hex}"

    def _folders(self) -> tuple[fs.FileSystem, str, str]:
        system, root = fs.FileSystem.from_uri(self.path)
        return system, root, f"{root}/{self.run}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, _, folder = self._folders()
        system.create_dir(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{folder}/{name}", compression=None, buffer_size=1 << 20) as out:
            for batch in iterator:
                for record in batch.column("record"):
                    out.write(gzip.compress(record.as_py(), 6, mtime=0))
        return _Written(name)

    def commit(self, messages: list) -> None:
        system, root, folder = self._folders()
        system.create_dir(folder)
        for message in messages:
            if message is not None:
                system.move(f"{folder}/{message.name}", f"{root}/{message.name}")
        system.delete_dir(folder)

    def abort(self, messages: list) -> None:
        system, _, folder = self._folders()
        system.create_dir(folder)
        system.delete_dir(folder)


class _File(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    """Reads records of the files in a folder that any pyarrow file system opens."""

    def __init__(self, path: str, names: list[str]):
        self.path, self.names = path, names
        self.wanted: dict[str, str] = {}

    def pushFilters(self, filters: list) -> Iterator:
        for each in filters:
            if isinstance(each, EqualTo) and len(each.attribute) == 1 and each.attribute[0] in HEADERS:
                self.wanted[each.attribute[0]] = each.value
            else:
                yield each

    def partitions(self) -> list[_File]:
        system, root = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(root))
        return [_File(info.path) for info in found if info.is_file and not info.base_name.startswith(("_", "."))]

    def read(self, partition: _File) -> Iterator[tuple]:
        if partition is None:
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        raw = io.BufferedReader(system.open_input_stream(partition.path, compression=None), 1 << 20)
        stream = gzip.open(raw) if partition.path.endswith(".gz") else raw
        with stream:
            while line := stream.readline():
                if not line.startswith(b"WARC/"):
                    continue
                headers = {}
                while (line := stream.readline()).strip():
                    name, _, value = line.decode().rstrip(BREAK).partition(": ")
                    headers[name] = value
                row = {column: headers.get(name) for column, name in HEADERS.items()}
                size = int(headers["Content-Length"])
                wanted = all(row[column] == value for column, value in self.wanted.items())
                if wanted and "payload" in self.names:
                    row["payload"] = stream.read(size)
                else:
                    stream.seek(size, 1)
                if wanted:
                    yield tuple(row[name] for name in self.names)
                stream.read(len(BREAK * 2))


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; a schema of fewer columns leaves out the rest.

    Writing takes whole records in a binary column ``record`` and adds to the folder.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in HEADERS) + ", payload binary"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are added to a folder, not replaced: write to a new folder")
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The records of the archives in the folder ``path``; equality filters on headers reach the reader."""
    spark.dataSource.register(WarcSource)
    spark.conf.set(PUSHDOWN_KEY, "true")
    reader = spark.read.format("warc")
    return (reader.schema(schema) if schema else reader).load(qualified(spark, path))


def archived_pages(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """All pages written to WARC archives and read back, one row for each record.

    A response's size and digest are taken from the payload that was read, a
    revisit's from its headers.
    """
    path = output or f"{run_dir(spark, 'warc')}/pages"
    write_warc(read_table(spark, tables, "pages", "page_id", "url", "html"), path)
    records = read_warc(spark, path)
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return records.select(
        number("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
