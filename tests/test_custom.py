import os

import pandas as pd
from pyspark.sql import functions as F

from tallyworks.operators import custom
from tallyworks.plans import edits, events
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows


def test_accumulator_matches_builtin(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_dir, folder)
        assert_same_rows(spark_rows(edits.accumulated_byte_sum(spark, tables)),
                         spark_rows(edits.grouped_byte_sum(spark, tables)))


def test_window_apply_matches_builtin(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_dir, folder)
        assert_same_rows(spark_rows(events.event_window_apply(spark, tables)),
                         duck_rows(duck(tables), events.EVENT_WINDOW_SUMMARY_SQL))


def test_map_filter_flat_map_key_by(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c"), (4, None)], "id long, text string")
    mapped = custom.map_column(df, lambda s: s.str.len(), "long", ["text"], "n")
    assert {r.id: r.n for r in mapped.collect()} == {1: 3, 2: 0, 3: 1, 4: None}
    kept = custom.filter_with(df, lambda s: s.str.len() > 0, ["text"])
    assert sorted(r.id for r in kept.collect()) == [1, 3]

    def explode_words(batch: pd.DataFrame) -> pd.DataFrame:
        rows = [(i, w) for i, t in zip(batch["id"], batch["text"]) if t for w in t.split(" ")]
        return pd.DataFrame(rows, columns=["id", "word"])

    flat = custom.flat_map(df, explode_words, "id long, word string")
    assert sorted((r.id, r.word) for r in flat.collect()) == [(1, "a"), (1, "b"), (3, "c")]
    for key in ("text", 1, F.col("text"), lambda d: d["text"]):
        assert df.groupBy(custom.key_by(df, key)).count().count() == 4


def test_reduce_by_key_with_a_hot_key(spark):
    # Key 0 holds half the rows.
    rows = [(0 if i % 2 else i % 7, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(5)
    got = {r.k: r.v for r in custom.reduce_by_key(df, ["k"], "v", lambda s: s.sum(), "bigint").collect()}
    expected = {r.k: r["sum(v)"] for r in df.groupBy("k").sum("v").collect()}
    assert got == expected
