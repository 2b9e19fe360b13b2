import os

import pytest
from pyspark.sql import functions as F

from tallyworks.plans import countdown, edits, events, reservations, streams, text
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (streams.file_stream_word_count, text.WORD_COUNT_SQL),
    (streams.landing_stream_word_count, text.RUNNING_WORD_TOTAL_SQL),
    (streams.countdown_stream, countdown.COUNTDOWN_ITERATION_SQL),
    (streams.reservation_stream, reservations.RESERVATION_BATCH_SQL),
    (streams.edit_stream_ingest, streams.EDIT_STREAM_INGEST_SQL),
    (streams.running_user_bytes_stream, edits.RUNNING_USER_BYTES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(duck(tables), sql))


@pytest.mark.parametrize("job,key,value,sql", [
    (streams.tumbling_word_count_stream, "token", "count",
     f"SELECT token, CAST(sum(count) AS BIGINT) FROM ({text.TUMBLING_WORD_COUNT_SQL}) GROUP BY token"),
    (streams.user_bytes_stream, "user", "bytes", f'SELECT "user", bytes FROM ({edits.GROUPED_BYTE_SUM_SQL})'),
], ids=["tokens", "bytes"])
def test_processing_time_windows_add_up(spark, sf01, job, key, value, sql):
    windows = job(spark, sf01).cache()
    assert windows.where("window_end != window_start + INTERVAL 5 SECONDS").count() == 0
    assert_same_rows(spark_rows(windows.groupBy(key).agg(F.sum(value))), duck_rows(duck(sf01), sql))


def test_closed_event_windows_are_whole(spark, sf01):
    found = streams.stream_event_window_summary(spark, sf01).select(
        "code", "count", "window_start", "first_time", "last_time")
    clock = "strftime(make_timestamp({} * 1000), '%Y-%m-%d %H:%M:%S.%g')"
    sql = f"""
    SELECT code, count(*), {clock.format("ts_ms // 3000 * 3000")}, {clock.format("min(ts_ms)")}, {clock.format("max(ts_ms)")}
    FROM ({events.PARSE_EVENT_LINES_SQL}) GROUP BY code, ts_ms // 3000
    HAVING ts_ms // 3000 * 3000 + 3000 <= (SELECT max(ts_ms) FROM ({events.PARSE_EVENT_LINES_SQL})) - 9999
    """
    assert_same_rows(spark_rows(found), duck_rows(duck(sf01), sql))
