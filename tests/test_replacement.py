"""What is replaced stays whole: tables, relational rows, files; and effects of retried tasks count once."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyworks.operators.side_effects import foreach_row
from tallyworks.plans import records
from tallyworks.sinks import text
from tallyworks.sinks.tables import ensure_database, replace_table


def test_earlier_versions_of_a_table_stay_readable(spark, sf001, odd_dir):
    first = records.postal_area_table(spark, sf001)
    rows = first.count()
    second = records.postal_area_table(spark, odd_dir)
    assert first.count() == rows
    assert sorted(spark.table("postal.areas").select("line_id").collect()) == sorted(second.select("line_id").collect())


def test_failed_or_changed_replacement(spark):
    ensure_database(spark, "replacement")
    old = replace_table(spark.range(3), "replacement.numbers")
    with pytest.raises(PySparkException):
        replace_table(spark.range(9).select(F.raise_error(F.lit("no")).cast("long").alias("id")), "replacement.numbers")
    assert spark.table("replacement.numbers").count() == 3
    replace_table(spark.range(4).selectExpr("id", "'x' AS name"), "replacement.numbers")
    assert spark.table("replacement.numbers").columns == ["id", "name"]
    assert old.count() == 3


def test_failed_rename_keeps_the_old_file(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "out.txt")
    text.write_single_file(spark.range(5).selectExpr("id", "'old' AS value"), path, order_by="id")

    def fail(*args):
        raise OSError("no rename")

    monkeypatch.setattr(text, "_replace", fail)
    with pytest.raises(OSError):
        text.write_single_file(spark.range(5).selectExpr("id", "'new' AS value"), path, order_by="id")
    with open(path) as file:
        assert file.read() == "old\n" * 5


def test_effects_of_a_retried_task_count_once(spark, scratch):
    def effect(row):
        if row.id == 70:  # fails at the first attempt, after other rows of its task
            try:
                os.mkdir(os.path.join(scratch, "tried"))
            except FileExistsError:
                return 1, row.id
            raise RuntimeError("made-up failure")
        return 1, row.id

    assert tuple(foreach_row(spark.range(0, 100, 1, 4), effect, "n long, total long").first()) == (100, 4950)
    assert tuple(foreach_row(spark.range(0), effect, "n long, total long").first()) == (0, 0)
