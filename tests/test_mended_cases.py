"""Lines, times and loops at the edges of what the operators accept.  All input is made up for the tests."""

import inspect
import time

from pyspark.sql import functions as F

from tallyworks.functions.events import event_fields, millis_text, utc_text
from tallyworks.functions.text import TOKENIZERS
from tallyworks.operators.config_records import java_trim
from tallyworks.operators.iterate import countdown_feeds_back, countdown_step, iterate_until
from tallyworks.operators.postal import areas, rejects
from tallyworks.streaming.runner import run_available


def test_exactly_one_json_object_per_line(spark):
    lines = ['{"_id":"a","pop":5}', '{"_id":"b","pop":5}{"_id":"c"}', '{"_id":"d"} x}', '{"_id":"e","pop":1,"pop":2}',
             '["f"]', '{"_id":"g"', '{"_id":"h"},{"_id":"i"}', '{"_id":"j"},"~end~"', '  {"_id":"k"}\r', "  ", "7"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    assert sorted(row["_id"] for row in areas(df).collect()) == ["a", "e", "k"]
    assert sorted(row["line_id"] for row in rejects(df).collect()) == [1, 2, 4, 5, 6, 7, 10]


def test_long_inner_blanks_take_linear_time(spark):
    df = spark.createDataFrame([("a" + " " * 100_000 + "b",)], "value string")
    columns = [tokenize("value") for name, tokenize in TOKENIZERS.items()]
    columns += [event_fields("value"), F.array(java_trim(F.col("value")))]
    df.select(F.size(columns[0])).collect()
    for column in columns:
        start = time.perf_counter()
        assert df.select(F.size(column)).first()[0] >= 1
        assert time.perf_counter() - start < 5


def test_utc_text_does_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1699160400000,), (1699165800000,), (-1,)], "ms long")
        for column in (millis_text("ms"), utc_text(F.timestamp_millis("ms"))):
            assert [row[0] for row in df.select(column).collect()] == [
                "2023-11-05 05:00:00.000", "2023-11-05 06:30:00.000", "1969-12-31 23:59:59.999"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_two_loops_in_one_folder_keep_apart(spark, scratch):
    def run(start):
        return iterate_until(spark.createDataFrame([(start,)], "value long"), countdown_step, countdown_feeds_back, 10,
                             scratch).count()
    assert (run(5), run(2)) == (5, 2)


def test_streams_are_awaited_without_a_limit():
    assert inspect.signature(run_available).parameters["timeout_s"].default is None
