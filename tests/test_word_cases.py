"""Word-count cases on a few literal lines."""

import datetime as dt

from pyspark.sql import functions as F

from tallyworks.functions.text import whitespace_run_tokens
from tallyworks.operators.words import running_word_total, windowed_token_count, word_count
from tallyworks.plans import text
from tests.oracle import assert_same_rows, spark_rows

HAMLET = [
    "To be, or not to be,--that is the question:--",
    "Whether 'tis nobler in the mind to suffer",
    "The slings and arrows of outrageous fortune",
    "Or to take arms against a sea of troubles,",
]


def test_batch_word_count(spark):
    lines = spark.createDataFrame([(v,) for v in HAMLET], "value string")
    counts = {r.word: r["count"] for r in word_count(lines).collect()}
    assert sum(counts.values()) == 34 and len(counts) == 26
    assert (counts["to"], counts["the"], counts["be"], counts["or"], counts["of"]) == (4, 3, 2, 2, 2)
    assert all(n == 1 for w, n in counts.items() if w not in {"to", "the", "be", "or", "of"})


def test_running_count_of_a_repeated_word(spark):
    lines = spark.createDataFrame([(1, "hello"), (2, "hello")], "line_id long, value string")
    got = [r.running_count for r in running_word_total(lines).orderBy("line_id").collect()]
    assert got == [1, 2]


def test_one_window_over_a_feed(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([(t, "lorem ipsum"), (t, "ipsum ipsum ipsum"), (t, "bye")],
                                  "arrival_ts timestamp, value string")
    counts = windowed_token_count(lines, whitespace_run_tokens("value"), duration="5 seconds")
    got = {r.token: r["count"] for r in counts.collect()}
    assert got == {"lorem": 1, "ipsum": 4, "bye": 1}
    sliding = windowed_token_count(lines, whitespace_run_tokens("value"), duration="5 seconds", slide="1 second")
    assert sliding.select("window_start").distinct().count() == 5
    assert sliding.where(F.col("token") == "ipsum").agg(F.sum("count")).first()[0] == 20


def test_sliding_counts_are_dealt_out_by_the_size_of_the_text(spark, tmp_path, monkeypatch):
    lines = spark.range(300).select(F.concat_ws(" ", F.lit("a"), F.col("id")).alias("value"),
                                    F.timestamp_seconds(F.col("id") % 3).alias("arrival_ts"))
    lines.write.parquet(str(tmp_path / "text_lines.parquet"))
    whole = text.sliding_word_count(spark, str(tmp_path))
    monkeypatch.setattr(text, "WINDOW_TEXT_BYTES", 1000)
    dealt = text.sliding_word_count(spark, str(tmp_path))
    assert dealt.rdd.getNumPartitions() > 10
    assert_same_rows(spark_rows(dealt), spark_rows(whole))
    assert dealt.where("token = 'a'").agg(F.sum("count")).first()[0] == 1500
