"""The catalog service's own cases on a seeded four-book catalog."""

import datetime as dt
import json

import pytest
from tallyworks.operators import reservations as rv

STUDENT = 12345678910


@pytest.fixture
def books(spark):
    # A made-up seed: four books with non-ASCII titles and ten copies each.
    rows = [(1000, "Höhlen am Südhang", 10), (1001, "山里的灯塔", 10), (1002, "Ein Sommer in Łódź", 10), (1003, "雨と手紙", 10)]
    return spark.createDataFrame(rows, "book_id long, name string, number int")


@pytest.fixture
def no_appointments(spark):
    return spark.createDataFrame([], "book_id long, student_id long, appoint_time timestamp")


def _requests(spark, rows):
    now = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(s, b, st, now) for s, b, st in rows],
                                 "seq long, book_id long, student_id long, request_time timestamp")


def test_decrement(spark, books):
    out = {r.book_id: r for r in rv.guarded_decrement(books, _requests(spark, [(1, 1000, STUDENT)])).collect()}
    assert (out[1000].applied, out[1000].number_after) == (1, 9)
    assert out[1001].number_after == 10


def test_reserve_and_envelope(spark, books, no_appointments):
    decided = rv.decide(books, no_appointments, _requests(spark, [(1, 1001, STUDENT), (2, 1000, 1)]))
    rows = {r.seq: r for r in decided.collect()}
    assert (rows[1].state, rows[1].number_after) == (1, 9)
    envelopes = {r.seq: json.loads(r.json) for r in rv.result_envelopes(decided).collect()}
    doc = envelopes[2]
    assert doc["success"] is True and doc["error"] is None and doc["data"]["state"] == 1
    assert doc["data"]["stateInfo"] == rv.STATE_LABELS[1]
