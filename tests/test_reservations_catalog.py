import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import reservations as rv
from tallyworks.plans import catalog, reservations
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (reservations.reservation_batch, reservations.RESERVATION_BATCH_SQL),
    (reservations.reservation_outcome_summary, reservations.RESERVATION_OUTCOME_SUMMARY_SQL),
    (reservations.next_book_snapshot, reservations.NEXT_BOOK_SNAPSHOT_SQL),
    (reservations.next_appointment_snapshot, reservations.NEXT_APPOINTMENT_SNAPSHOT_SQL),
    (reservations.insert_if_absent, reservations.INSERT_IF_ABSENT_SQL),
    (reservations.guarded_decrement, reservations.GUARDED_DECREMENT_SQL),
    (catalog.book_lookup, catalog.BOOK_LOOKUP_SQL),
    (catalog.appointment_with_book, catalog.APPOINTMENT_WITH_BOOK_SQL),
    (catalog.camel_case_columns, catalog.CAMEL_CASE_COLUMNS_SQL),
    (catalog.check_constraints, catalog.CHECK_CONSTRAINTS_SQL),
]
ORDERED = [
    (catalog.book_page, catalog.BOOK_PAGE_SQL),
    (catalog.sort_rows, catalog.SORT_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(duck(tables), sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_order_matches_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(duck(tables), sql), ordered=True)


def _sequential(books, held, requests):
    """A direct model of the reservation transaction, one request at a time."""
    stock = dict(books)
    held = set(held)
    out = {}
    for seq, book, student in sorted(requests, key=lambda r: r[0]):
        if seq in out:
            continue
        if student is None:
            out[seq] = (False, None, None)
            continue
        if stock.get(book, 0) <= 0:
            out[seq] = (True, 0, None)
            continue
        if (book, student) in held:
            out[seq] = (True, -1, None)
            continue
        stock[book] -= 1
        held.add((book, student))
        out[seq] = (True, 1, stock[book])
    return out


def _run(spark, books, held, requests):
    b = spark.createDataFrame([(k, f"title {k}", v) for k, v in books], "book_id long, name string, number int")
    a = spark.createDataFrame([(k, s) for k, s in held], "book_id long, student_id long").withColumn(
        "appoint_time", F.current_timestamp())
    r = spark.createDataFrame(requests, "seq long, book_id long, student_id long").withColumn(
        "request_time", F.current_timestamp())
    got = rv.decide(b, a, r).select("seq", "success", "state", "number_after").collect()
    return {row.seq: (row.success, row.state, row.number_after) for row in got}


def test_documented_order_case(spark):
    # Book 1 has two copies, student 9 already holds it, book 7 does not exist.
    books = [(1, 2)]
    held = [(1, 9)]
    requests = [(1, 1, 9), (2, 1, 5), (3, 1, 5), (4, 1, 6), (5, 1, 5), (6, 7, 5), (7, 1, None)]
    got = _run(spark, books, held, requests)
    assert [got[s][1] for s in range(1, 8)] == [-1, 1, -1, 1, 0, 0, None]
    assert got[2][2] == 1 and got[4][2] == 0
    assert got[7][0] is False


def test_matches_sequential_model(spark):
    rng = random.Random(7)
    books = [(b, rng.choice([-2, 0, 1, 2, 3, 5])) for b in range(1, 8)]
    held = list({(rng.randint(1, 9), rng.randint(1, 6)) for _ in range(8)})
    requests = []
    for seq in range(1, 400):
        student = None if rng.random() < 0.03 else rng.randint(1, 6)
        # Book 1 is hot: it gets half of all requests.
        book = 1 if rng.random() < 0.5 else rng.randint(0, 9)
        requests.append((seq, book, student))
        if rng.random() < 0.05:
            requests.append((seq, book, student))  # a redelivered copy
    assert _run(spark, books, held, requests) == _sequential(books, held, requests)


def test_result_envelopes(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = reservations.reservation_results_json(spark, tables).collect()
    seen = {1: 0, 0: 0, -1: 0, None: 0}
    for r in rows:
        doc = json.loads(r.json)
        assert set(doc) == {"success", "data", "error"}
        if not doc["success"]:
            assert doc["data"] is None and doc["error"] == rv.MISSING_STUDENT_ERROR
            seen[None] += 1
            continue
        data = doc["data"]
        assert doc["error"] is None and set(data) == {"bookId", "state", "stateInfo", "appointment"}
        assert data["stateInfo"] == rv.STATE_LABELS[data["state"]]
        seen[data["state"]] += 1
        if data["state"] == 1:
            assert set(data["appointment"]["book"]) == {"bookId", "name", "number"}
        else:
            assert data["appointment"] is None
    assert all(seen.values())


def test_pages_cover_the_catalog_once(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    ids = []
    offset = 0
    while True:
        page = [r.book_id for r in catalog.book_page(spark, tables, offset=offset, limit=7).collect()]
        if not page:
            break
        ids.extend(page)
        offset += 7
    expected = [r[0] for r in duck(tables).execute("SELECT book_id FROM books ORDER BY book_id").fetchall()]
    assert ids == expected
