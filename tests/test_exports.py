import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyworks.plans import text
from tallyworks.sinks.text import (parts_for, read_gzip_export, read_numbered_lines, write_lines, write_lines_compacted,
                                   write_single_file)


def _lines(spark):
    # Made-up lines with a carriage return, a tab, an empty line and non-ASCII text.
    rows = [(i, v) for i, v in enumerate(["b", "a\r", "", "  x\ty ", "数据", "last"] * 50)]
    return spark.createDataFrame(rows, "line_id long, value string").repartition(7)


def test_single_file_keeps_order_and_bytes(spark, scratch):
    df = _lines(spark)
    path = write_single_file(df, os.path.join(scratch, "out.txt"), order_by="line_id", parts=5).path
    expected = [r.value for r in df.orderBy("line_id").collect()]
    with open(path, "rb") as fh:
        assert fh.read() == "".join(v + "\n" for v in expected).encode("utf-8")
    back = read_numbered_lines(spark, path).orderBy("line_number").collect()
    assert [r.line_number for r in back] == list(range(1, len(expected) + 1))
    assert [r.value for r in back] == expected


def test_single_gzip_file_is_multi_member(spark, scratch):
    df = _lines(spark)
    export = write_single_file(df, os.path.join(scratch, "out.txt.gz"), order_by="line_id",
                               compression="gzip", parts=4)
    expected = [r.value for r in df.orderBy("line_id").collect()]
    with gzip.open(export.path, "rb") as fh:
        assert fh.read() == "".join(v + "\n" for v in expected).encode("utf-8")
    assert len(export.members) == 4
    for reader in (lambda: read_numbered_lines(spark, export.path), lambda: read_gzip_export(spark, export, 7)):
        back = reader().orderBy("line_number").collect()
        assert [r.line_number for r in back] == list(range(1, len(expected) + 1))
        assert [r.value for r in back] == expected


def test_single_file_replaces_target(spark, scratch):
    target = os.path.join(scratch, "same.txt")
    with open(target, "w") as fh:
        fh.write("old\n")
    write_single_file(_lines(spark), target, order_by="line_id", parts=3)
    assert not open(target).read().startswith("old")
    assert [p for p in os.listdir(scratch) if p != "same.txt" and not p.startswith(".")] == []


def test_overwrite_and_compacted_folders(spark, scratch):
    df = _lines(spark)
    parts = os.path.join(scratch, "parts")
    write_lines(df.select("value"), parts)
    write_lines(df.select("value"), parts)
    assert spark.read.option("lineSep", "\n").text(parts).count() == df.count()
    compacted = os.path.join(scratch, "compacted")
    write_lines_compacted(df, compacted, parts=2, order_by="line_id")
    assert len([p for p in os.listdir(compacted) if p.startswith("part-")]) == 2
    with pytest.raises(AnalysisException):
        write_lines_compacted(df, compacted, parts=2, order_by="line_id")


def test_word_count_export_lines(spark, sf001, scratch):
    out = os.path.join(scratch, "counts")
    counts = text.batch_word_count_export(spark, sf001, output=out)
    counts = text.batch_word_count_export(spark, sf001, output=out)
    lines = spark.read.text(out)
    assert lines.where(~F.col("value").rlike("^[a-z0-9_]+ [0-9]+$")).count() == 0
    assert lines.count() == counts.count() == text.word_counts(spark, sf001).count()


def test_parts_follow_the_text_and_not_its_compressed_size(spark, scratch):
    spark.range(1000).select("id", F.repeat(F.lit("x"), 1000).alias("value")).write.parquet(scratch + "/lines")
    lines = spark.read.parquet(scratch + "/lines")
    assert parts_for(lines, 100_000) == 11  # a million characters, and the rows themselves
    assert parts_for(lines.where("id < 0"), 100_000) == 1
