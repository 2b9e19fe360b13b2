"""Streams over landing folders: several micro-batches, copies across batches, restarts."""

import os
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyworks.operators import reservations as rv
from tallyworks.operators.iterate import countdown_rounds
from tallyworks.operators.words import running_word_total, word_count
from tallyworks.streaming import feeds, runner, running, stateful, words
from tallyworks.streaming.runner import read_batches, run_available
from tallyworks.streaming.sources import read_stream
from tests.oracle import assert_same_rows, spark_rows


def _land(folder, name, frame: pd.DataFrame, schema: pa.Schema, stamp: int):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)
    os.utime(path, (stamp, stamp))


LINE_SCHEMA = pa.schema([("line_id", pa.int64()), ("value", pa.string())])
# Made-up lines: mixed case, punctuation, a hot word and a blank line.
LINES = ["The cat and THE dog", "the end", "", "Café the crème", "the the the", "dog_1 cat 2cat",
         "x y the", "tail end"]


def _line_batches():
    return [pd.DataFrame({"line_id": [i * 10 + k for k in range(2)],
                          "value": LINES[i * 2:(i + 1) * 2]}) for i in range(4)]


def _stream_lines(spark, landing):
    return read_stream(spark, landing, schema="line_id long, value string", max_files_per_trigger=1)


def test_word_count_survives_restart(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    batches = _line_batches()
    for i, b in enumerate(batches[:2]):
        _land(landing, f"f{i}", b, LINE_SCHEMA, 1_700_000_000 + i)
    run_available(words.start_word_count(_stream_lines(spark, landing), out, ckpt))
    for i, b in enumerate(batches[2:], start=2):
        _land(landing, f"f{i}", b, LINE_SCHEMA, 1_700_000_000 + i)
    run_available(words.start_word_count(_stream_lines(spark, landing), out, ckpt))
    everything = spark.createDataFrame(pd.concat(batches))
    assert_same_rows(spark_rows(words.latest_counts(spark, out)), spark_rows(word_count(everything)))


def test_running_totals_survive_restart(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    batches = _line_batches()
    for i, b in enumerate(batches[:3]):
        _land(landing, f"f{i}", b, LINE_SCHEMA, 1_700_000_000 + i)
    run_available(words.start_running_word_totals(_stream_lines(spark, landing), out, ckpt))
    _land(landing, "f3", batches[3], LINE_SCHEMA, 1_700_000_003)
    run_available(words.start_running_word_totals(_stream_lines(spark, landing), out, ckpt))
    got = read_batches(spark, out).select("line_id", "position", "word", "running_count")
    expected = running_word_total(spark.createDataFrame(pd.concat(batches)))
    assert_same_rows(spark_rows(got), spark_rows(expected))
    assert read_batches(spark, out).select("batch_id").distinct().count() == 4


def test_running_totals_read_a_micro_batch_no_more_than_needed(spark, scratch, monkeypatch):
    plans = []
    monkeypatch.setattr(running, "write_batch", lambda rows, *place: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()))
    _land(os.path.join(scratch, "in"), "f0", _line_batches()[0], LINE_SCHEMA, 1)
    run_available(words.start_running_word_totals(_stream_lines(spark, os.path.join(scratch, "in")),
                                                  os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")))
    # The rows themselves, their sums per range, and the totals of the state.
    assert [plan.count("InMemoryTableScan") for plan in plans] == [3]


EDIT_SCHEMA = pa.schema([("edit_id", pa.int64()), ("user", pa.string()), ("byte_diff", pa.int32())])


def test_edit_ingest_drops_copies_across_batches(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    _land(landing, "a", pd.DataFrame({"edit_id": [1, 2], "user": ["u", "v"], "byte_diff": [5, -3]}), EDIT_SCHEMA, 1)
    _land(landing, "b", pd.DataFrame({"edit_id": [2, 3], "user": ["v", "w "], "byte_diff": [-3, None]}),
          EDIT_SCHEMA, 2)
    stream = lambda: read_stream(spark, landing, schema="edit_id long, user string, byte_diff int",
                                 max_files_per_trigger=1)
    run_available(feeds.start_edit_ingest(stream(), out, ckpt))
    _land(landing, "c", pd.DataFrame({"edit_id": [1, 4], "user": ["u", "x"], "byte_diff": [5, 0]}), EDIT_SCHEMA, 3)
    run_available(feeds.start_edit_ingest(stream(), out, ckpt))
    got = sorted(r.edit_id for r in spark.read.parquet(out).collect())
    assert got == [1, 2, 3, 4]


START_SCHEMA = pa.schema([("start_id", pa.int64()), ("value", pa.int64())])


def test_countdown_stream_restart_neither_repeats_nor_loses(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    frames = [pd.DataFrame({"start_id": [1, 2], "value": [3, 0]}),
              pd.DataFrame({"start_id": [3, 4], "value": [None, -2]}),
              pd.DataFrame({"start_id": [5], "value": [6]})]
    stream = lambda: read_stream(spark, landing, schema="start_id long, value long", max_files_per_trigger=1)
    for i, f in enumerate(frames[:2]):
        _land(landing, f"s{i}", f, START_SCHEMA, 10 + i)
    run_available(stateful.start_countdown(stream(), out, ckpt))
    _land(landing, "s2", frames[2], START_SCHEMA, 20)
    run_available(stateful.start_countdown(stream(), out, ckpt))
    got = read_batches(spark, os.path.join(out, "exits")).unionByName(
        read_batches(spark, os.path.join(out, "feedback"))).select("start_id", "round", "value", "exits")
    expected = countdown_rounds(spark.createDataFrame(pd.concat(frames), "start_id long, value long"))
    assert_same_rows(spark_rows(got), spark_rows(expected))


REQUEST_SCHEMA = pa.schema([("seq", pa.int64()), ("book_id", pa.int64()), ("student_id", pa.int64()),
                            ("request_time", pa.timestamp("us", tz="UTC"))])


def test_reservation_stream_equals_batch_decision(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    books = spark.createDataFrame([(1, "one", 2), (2, "two", 1), (3, "three", 0)],
                                  "book_id long, name string, number int")
    held = spark.createDataFrame([(1, 9, pd.Timestamp("2023-12-01", tz="UTC").to_pydatetime())],
                                 "book_id long, student_id long, appoint_time timestamp")
    ts = pd.Timestamp("2024-01-08", tz="UTC")
    reqs = [(1, 1, 9), (2, 1, 5), (3, 1, 5), (4, 2, 6), (5, 1, 6), (6, 1, 7), (7, 2, 6), (8, 7, 5),
            (9, 1, None), (10, 3, 4), (11, 2, 8)]
    chunks = [reqs[0:3], reqs[2:6], reqs[6:9], reqs[9:]]  # seq 3 is redelivered in the next file
    for i, chunk in enumerate(chunks):
        frame = pd.DataFrame(chunk, columns=["seq", "book_id", "student_id"]).assign(request_time=ts)
        frame["student_id"] = frame["student_id"].astype("Int64")
        _land(landing, f"r{i}", frame, REQUEST_SCHEMA, 100 + i)
        if i == 1:
            stream = read_stream(spark, landing, schema="seq long, book_id long, student_id long, "
                                 "request_time timestamp", max_files_per_trigger=1)
            run_available(stateful.start_reservations(stream, books, held, out, ckpt))
    stream = read_stream(spark, landing, schema="seq long, book_id long, student_id long, request_time timestamp",
                         max_files_per_trigger=1)
    run_available(stateful.start_reservations(stream, books, held, out, ckpt))
    got = read_batches(spark, os.path.join(out, "outcomes")).select(*rv.OUTCOME_COLUMNS)
    all_requests = spark.createDataFrame(
        [(s, b, st, ts.to_pydatetime()) for s, b, st in reqs], "seq long, book_id long, student_id long, "
        "request_time timestamp")
    expected = rv.decide(books, held, all_requests)
    assert_same_rows(spark_rows(got), spark_rows(expected.select(*rv.OUTCOME_COLUMNS)))
    stock, pairs = stateful.read_reservation_snapshots(spark, books, held, out)
    assert_same_rows(spark_rows(stock), spark_rows(rv.next_books(books, expected)))
    assert_same_rows(spark_rows(pairs), spark_rows(rv.next_appointments(held, expected)))


TIMED_SCHEMA = pa.schema([("line_seq", pa.int64()), ("value", pa.string())])


def test_event_windows_close_with_the_watermark(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    batches = [[1000, 4000, 14500], [14600], [2000, 3500], [30000]]
    seq = 0
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            rows.append((seq, f"k,{t}"))
            seq += 1
        _land(landing, f"t{i}", pd.DataFrame(rows, columns=["line_seq", "value"]), TIMED_SCHEMA, 200 + i)
    stream = read_stream(spark, landing, schema="line_seq long, value string", max_files_per_trigger=1)
    run_available(feeds.start_event_window_summary(stream, out, ckpt))
    got = {(r.window_start, r["count"]) for r in spark.read.parquet(os.path.join(out, "summaries")).collect()}
    assert got == {("1970-01-01 00:00:00.000", 1), ("1970-01-01 00:00:03.000", 2),
                   ("1970-01-01 00:00:12.000", 2)}


def test_exact_event_windows_follow_the_record_rule_across_batches(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    batches = [[1000, 4000, 14500], [14600], [2000, 3500], [30000]]
    seq = 0
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            rows.append((seq, f"k,{t}"))
            seq += 1
        if i == 2:
            rows.append((seq, "not a line"))  # made-up reject
            seq += 1
        _land(landing, f"t{i}", pd.DataFrame(rows, columns=["line_seq", "value"]), TIMED_SCHEMA, 300 + i)
        if i == 1:
            stream = read_stream(spark, landing, schema="line_seq long, value string", max_files_per_trigger=1)
            run_available(feeds.start_exact_event_windows(stream, out, ckpt))
    stream = read_stream(spark, landing, schema="line_seq long, value string", max_files_per_trigger=1)
    run_available(feeds.start_exact_event_windows(stream, out, ckpt))
    got = {(r.window_start, r["count"]) for r in feeds.read_exact_event_windows(spark, out).collect()}
    # 2000 arrives after its window closed (watermark 4600); 3500 is behind it but its window is open.
    assert got == {("1970-01-01 00:00:00.000", 1), ("1970-01-01 00:00:03.000", 2),
                   ("1970-01-01 00:00:12.000", 2), ("1970-01-01 00:00:30.000", 1)}
    rejects = read_batches(spark, os.path.join(out, "rejects")).collect()
    assert [r.value for r in rejects] == ["not a line"]
    rates = feeds.read_exact_late_rates(spark, out).collect()
    assert [(r.code, r.total_rows, r.late_rows) for r in rates] == [("k", 7, 1)]


def test_running_user_bytes_across_batches(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    frames = [pd.DataFrame({"edit_id": [1, 2, 3], "user": ["hot", "a", "hot"], "byte_diff": [5, -3, 7]}),
              pd.DataFrame({"edit_id": [3, 4, 5], "user": ["hot", "hot", "a"], "byte_diff": [7, None, 2]}),
              pd.DataFrame({"edit_id": [6, 7], "user": ["hot", "a "], "byte_diff": [-10, 1]})]
    for i, f in enumerate(frames):
        _land(landing, f"e{i}", f, EDIT_SCHEMA, 400 + i)
        if i == 1:
            stream = read_stream(spark, landing, schema="edit_id long, user string, byte_diff int",
                                 max_files_per_trigger=1)
            run_available(feeds.start_running_user_bytes(stream, out, ckpt))
    stream = read_stream(spark, landing, schema="edit_id long, user string, byte_diff int", max_files_per_trigger=1)
    run_available(feeds.start_running_user_bytes(stream, out, ckpt))
    got = {r.edit_id: r.running_bytes for r in read_batches(spark, out).collect()}
    assert got == {1: 5, 2: -3, 3: 12, 5: -1, 6: 2, 7: 1}


def test_processing_time_user_bytes_count_copies_once(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    _land(landing, "a", pd.DataFrame({"edit_id": [1, 2], "user": ["u", "u"], "byte_diff": [5, 7]}), EDIT_SCHEMA, 1)
    _land(landing, "b", pd.DataFrame({"edit_id": [2, 3], "user": ["u", "v"], "byte_diff": [7, None]}), EDIT_SCHEMA, 2)
    stream = read_stream(spark, landing, schema="edit_id long, user string, byte_diff int", max_files_per_trigger=1)
    run_available(feeds.start_user_bytes(stream, out, ckpt))
    per_user = {}
    for r in read_batches(spark, out).collect():
        per_user[(r.user, r.window_start)] = r.bytes
    totals = {}
    for (user, _), b in per_user.items():
        totals[user] = totals.get(user, 0) + b
    assert totals == {"u": 12}


def _stored(spark, checkpoint, operator=0, **options):
    """Rows of a stopped query's state."""
    return spark.read.format("statestore").option("operatorId", operator).options(**options).load(checkpoint)


def test_closed_processing_time_windows_leave_the_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(runner, "CLOCK_SLACK", "0 seconds")
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    for i in range(3):  # made-up lines whose tokens differ, one file for each run
        _land(landing, f"f{i}", pd.DataFrame({"line_id": [i], "value": [f"a{i} b{i}"]}), LINE_SCHEMA, 1_700_000_000 + i)
        run_available(words.start_processing_time_token_count(_stream_lines(spark, landing), out, ckpt, duration="1 second"))
        kept = {row.key.token for row in _stored(spark, ckpt).select("key").collect()}
        assert not kept - {f"a{i}", f"b{i}"}
    tokens = read_batches(spark, out).groupBy("token").agg(F.max("count").alias("n")).collect()
    assert {row.token: row.n for row in tokens} == {f"{letter}{i}": 1 for letter in "ab" for i in range(3)}


def test_a_million_seen_ids_fit_the_stated_state(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    # A tenth of the ids, at random: gaps compress worst.
    ids = pd.DataFrame({"edit_id": random.Random(1).sample(range(10_000_000), 1_000_000), "user": "u", "byte_diff": 1})
    _land(landing, "a", ids, EDIT_SCHEMA, 1)
    _land(landing, "b", ids.tail(3), EDIT_SCHEMA, 2)
    stream = read_stream(spark, landing, schema="edit_id long, user string, byte_diff int", max_files_per_trigger=1)
    run_available(feeds.start_edit_ingest(stream, out, ckpt))
    assert read_batches(spark, out).count() == len(ids)
    state = _stored(spark, ckpt, stateVarName="seen").select(F.sum(F.octet_length("value.bits")), F.count("*")).first()
    assert state[0] < 1_000_000 and state[1] == -(-10_000_000 // 65_536)


def test_reservations_equal_one_request_at_a_time(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    pick = random.Random(4)
    stock = {1: 25, 2: 3, 3: 0, 4: -2, 5: 400}
    held = {(1, student) for student in range(10)} | {(2, 7)}
    # Made-up requests: book 1 is asked for most, few students ask again and again, some books and students are unknown.
    requests = [(seq, pick.choice([1, 1, 1, 1, 2, 3, 4, 5, 9]), pick.choice([*range(60), None])) for seq in range(900)]
    left, have, expected = dict(stock), set(held), {}
    for seq, book, student in requests:
        if student is None:
            expected[seq] = None, None
        elif left.get(book, 0) <= 0:
            expected[seq] = 0, None
        elif (book, student) in have:
            expected[seq] = -1, None
        else:
            have.add((book, student))
            left[book] -= 1
            expected[seq] = 1, left[book]
    ts = pd.Timestamp("2024-01-08", tz="UTC")
    for i, start in enumerate(range(0, 900, 300)):  # each file repeats some requests of the file before it
        chunk = requests[max(0, start - 40): start + 300]
        frame = pd.DataFrame(chunk, columns=["seq", "book_id", "student_id"]).assign(request_time=ts)
        _land(landing, f"r{i}", frame.astype({"student_id": "Int64"}), REQUEST_SCHEMA, 100 + i)
    books = spark.createDataFrame([(book, "", n) for book, n in stock.items()], "book_id long, name string, number int")
    pairs = spark.createDataFrame([(*pair, ts.to_pydatetime()) for pair in held],
                                  "book_id long, student_id long, appoint_time timestamp")
    stream = read_stream(spark, landing, schema="seq long, book_id long, student_id long, request_time timestamp",
                         max_files_per_trigger=1)
    run_available(stateful.start_reservations(stream, books, pairs, out, ckpt))
    rows = stateful.read_outcomes(spark, out).collect()
    assert len(rows) == 900
    assert {row.seq: (row.state, row.number_after) for row in rows} == expected


def test_keyed_rows_of_one_file_are_dealt_out_to_many_tasks(spark, tmp_path):
    from tallyworks.streaming.runner import run_available
    from tallyworks.streaming.sources import read_stream
    from tallyworks.streaming.state import first_copies, start_with_facts

    spark.range(1000).selectExpr("id % 900 AS id", "repeat('x', 50) AS wide").coalesce(1).write.parquet(str(tmp_path / "in"))
    rows, seen = read_stream(spark, str(tmp_path / "in")), []

    def process(batch, facts, batch_id):
        joined = batch.join(facts["new"].select("shared_key"), "shared_key")
        seen.append((batch.rdd.getNumPartitions() >= 8, joined.count(), facts["new"].count()))

    run_available(start_with_facts(rows, {"new": first_copies(rows.select("id"), "id")}, process,
                                   str(tmp_path / "checkpoint"), key="id"))
    assert seen == [(True, 1000, 900)]


def test_edit_ingest_takes_each_micro_batch_in_one_pass(spark, scratch, monkeypatch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    plans = []

    def write(rows, *place):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        runner.write_batch(rows, *place)

    monkeypatch.setattr(feeds, "write_batch", write)
    # Made-up edits: a copy in the same file and in the next one, edits without an id, one without values, a file without rows.
    files = [[(1, "u", 5), (1, "u", 5), (None, "v", 2), (2, None, None)], [], [(2, None, None), (3, "w", 1), (None, "v", 2)]]
    for i, edits in enumerate(files):
        frame = pd.DataFrame(edits, columns=["edit_id", "user", "byte_diff"]).astype({"edit_id": "Int64", "byte_diff": "Int32"})
        _land(landing, f"e{i}", frame, EDIT_SCHEMA, 1 + i)
    run_available(feeds.start_edit_ingest(read_stream(
        spark, landing, schema="edit_id long, user string, byte_diff int", max_files_per_trigger=1), out, ckpt))
    got = read_batches(spark, out).select("edit_id", "user", "byte_diff").orderBy("edit_id").collect()
    assert [tuple(row) for row in got] == [(1, "u", 5), (2, None, None), (3, "w", 1)]
    assert plans and not any(again in plan for plan in plans for again in ("Join", "InMemoryTableScan"))
