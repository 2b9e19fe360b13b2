import os
import random
import re

import pandas as pd
import pytest

from tallyworks.operators import readers
from tallyworks.operators.search_index import look_up
from tallyworks.plans import catalog, insights, reservations, streams
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (insights.also_reserved_books, insights.ALSO_RESERVED_BOOKS_SQL),
    (insights.editor_sessions, insights.EDITOR_SESSIONS_SQL),
    (insights.trending_pages, insights.TRENDING_PAGES_SQL),
    (insights.text_search_index, insights.TEXT_SEARCH_INDEX_SQL),
    (insights.state_population_report, insights.STATE_POPULATION_REPORT_SQL),
    (insights.hourly_silences, insights.HOURLY_SILENCES_SQL),
    (reservations.waiting_list, reservations.WAITING_LIST_SQL),
    (catalog.strict_catalog_load, catalog.STRICT_CATALOG_LOAD_SQL),
    (streams.feedback_loop_stream, streams.FEEDBACK_LOOP_STREAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(duck(tables), sql))


def test_busy_readers_do_not_pair_all_their_books(spark, monkeypatch):
    chance = random.Random(4)
    rows = [(book, student) for student in range(30) for book in range(60) if chance.random() < (0.7 if student < 4 else 0.05)]
    pairs = spark.createDataFrame(rows, "book_id long, student_id long")
    results = []
    for busiest in (1, 3, 8):
        monkeypatch.setattr(readers, "BUSIEST", busiest)
        results.append(spark_rows(readers.similar_books(pairs, 3)))
    held = {book: {student for other, student in rows if other == book} for book, _ in rows}
    expected = []
    for book, own in held.items():
        near = sorted((-len(own & its) / len(own | its), other, len(own & its)) for other, its in held.items()
                      if other != book and own & its)
        expected += [(book, at + 1, other, common, round(-share, 6)) for at, (share, other, common) in enumerate(near[:3])]
    for result in results:
        assert_same_rows(result, expected)


def test_a_reader_of_every_book_makes_no_quadratic_join(spark):
    pairs = spark.range(200_000).selectExpr("id AS book_id", "7L AS student_id")
    best = readers.similar_books(pairs, 2).where("book_id IN (0, 199999)")
    assert sorted(tuple(row)[:4] for row in best.collect()) == [(0, 1, 1, 1), (0, 2, 2, 1), (199999, 1, 0, 1), (199999, 2, 1, 1)]


def test_own_accumulator_totals_sessions(spark, data_dir):
    class ByteSum:
        def start(self):
            return 0

        def add(self, state, edit):
            return state + (0 if pd.isna(edit.byte_diff) else int(edit.byte_diff))

        def merge(self, state, other):
            return state + other

        def result(self, state):
            return state

    tables = os.path.join(data_dir, "sf0.001")
    own = insights.editor_sessions(spark, tables, ByteSum(), "bigint")
    assert_same_rows(spark_rows(own), spark_rows(
        insights.editor_sessions(spark, tables).select("user", "session_start", "bytes")))


def test_own_function_sees_each_code_and_hour(spark, data_dir):
    def count(events):
        return pd.DataFrame({"code": events["code"].iloc[:1].tolist(), "start": [events["window_start"].iloc[0]],
                             "events": [len(events)]})

    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_dir, folder)
        own = insights.hourly_silences(spark, tables, count, "code string, start bigint, events bigint")
        assert_same_rows(spark_rows(own), spark_rows(
            insights.hourly_silences(spark, tables).select("code", "window_start_ms", "events")))


def test_own_function_sees_far_years(spark, tmp_path):
    times = [-1, 0, 3_599_999, 253_402_300_800_000, 253_402_300_800_001]
    spark.createDataFrame([(at, f"a,{time}") for at, time in enumerate(times)], "line_seq long, value string").write.parquet(
        str(tmp_path / "timed_lines.parquet"))
    own = insights.hourly_silences(spark, str(tmp_path), lambda events: pd.DataFrame(
        {"start": [events["window_start"].iloc[0]], "end": [events["window_end"].iloc[0]], "events": [len(events)]}),
        "start bigint, end bigint, events bigint")
    kept = spark_rows(insights.hourly_silences(spark, str(tmp_path)).selectExpr(
        "window_start_ms", "window_start_ms + 3600000", "events"))
    assert (253_402_300_800_000, 253_402_304_400_000, 2) in kept
    assert_same_rows(spark_rows(own), kept)


def test_index_is_looked_up_by_word(spark, data_dir, tmp_path):
    index = insights.text_search_index(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path))
    word = index.first()["word"]
    assert_same_rows(spark_rows(look_up(spark, str(tmp_path / "index"), word.upper())),
                     spark_rows(index.where(index["word"] == word)))


def test_a_refused_snapshot_keeps_the_earlier_rows(spark, tmp_path):
    def books(*rows):
        return {"book": spark.createDataFrame(rows, "book_id long, name string, number int")}

    load = lambda rows, run, **how: catalog.load_snapshots(rows, "strict_test", str(tmp_path / run), **how).collect()
    assert load(books((1, "a", 2), (2, "b", 0)), "one")[0]["loaded"]
    bad = books((3, None, 1), (4, "x" * 101, 1), (5, "c", 1), (5, "c", 1))
    assert tuple(load(bad, "two")[0]) == ("book", 4, 4, False)
    with pytest.raises(catalog.RefusedSnapshot):
        load(bad, "three", fail=True)
    assert {r["book_id"] for r in spark.table("strict_test.book").collect()} == {1, 2}
    assert load(books(), "four")[0]["loaded"] and spark.table("strict_test.book").isEmpty()


def test_pairs_of_books_are_dealt_out_to_more_tasks(spark):
    rows = [(book, student) for student in range(40) for book in range(student % 7 + 1)]  # made-up readers
    found = readers.similar_books(spark.createDataFrame(rows, "book_id long, student_id long"), 3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    tasks = readers.SPREAD * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # By student before pairs are made, and by each of their books to join its number of readers.
    for key in ("student_id", "a", "b"):
        assert re.search(rf"hashpartitioning\({key}#\d+L?, {tasks}\), REPARTITION_BY_NUM", plan)
