"""Bounds for approximate answers, the limit law, and checks on physical plans."""

import io
import math
import os
from contextlib import redirect_stdout

import pytest

from tallyworks.plans import catalog, edits, events, text
from tests.oracle import duck


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    values = duck(tables).execute(
        "SELECT channel, list(byte_diff ORDER BY byte_diff) FROM "
        "(SELECT DISTINCT edit_id, channel, byte_diff FROM edits WHERE byte_diff IS NOT NULL) GROUP BY channel"
    ).fetchall()
    by_channel = dict(values)
    got = edits.approx_byte_diff_quantiles(spark, tables).collect()
    assert {r.channel for r in got} == set(by_channel)
    for r in got:
        vals = by_channel[r.channel]
        n = len(vals)
        assert r.edits == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, f"{v} is not a value of {r.channel}"
            assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_top_words_within_bounds(spark, sf01):
    con = duck(sf01)
    exact = dict(con.execute(text.WORD_COUNT_SQL).fetchall())
    total = sum(exact.values())
    c = sorted(exact.values(), reverse=True)[99]
    got = {r.word: r["count"] for r in text.approx_top_words(spark, sf01).collect()}
    assert len(got) <= 100
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.001 * total
        assert exact[w] >= c - 0.002 * total
    for w, n in exact.items():
        if n >= c + 0.002 * total:
            assert w in got


def test_limit_rows_law(spark, sf01):
    got = edits.limit_rows(spark, sf01)
    assert got.count() == 20
    stored = spark.read.parquet(os.path.join(sf01, "edits.parquet")).select(got.columns)
    assert got.exceptAll(stored).count() == 0


@pytest.mark.parametrize("job", [text.tokenize_words, text.word_count_top_k, text.running_word_total,
                                 edits.running_user_bytes, events.watermark_audit, catalog.book_lookup,
                                 text.sliding_word_count, edits.approx_byte_diff_quantiles])
def test_no_python_in_builtin_plans(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_prefix_filter_reaches_the_scan(spark, sf01):
    plan = _plan(text.lines_with_prefix(spark, sf01))
    assert "StringStartsWith(value,Th)" in plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(text.tokenize_words(spark, sf01))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan
    plan = _plan(edits.grouped_byte_sum(spark, sf01))
    assert "ReadSchema: struct<edit_id:bigint,user:string,byte_diff:int>" in plan
    assert "PushedFilters: [IsNotNull(byte_diff)]" in plan


def test_running_totals_split_hot_keys_over_ranges(spark, sf01):
    plan = _plan(text.running_word_total(spark, sf01))
    # The per-row running window is partitioned by word and range; only the
    # small per-range totals table is windowed by word alone.
    row_windows = [line for line in plan.splitlines()
                   if "windowspecdefinition(" in line and "currentrow$()" in line]
    assert row_windows and all("__range" in w.split("windowspecdefinition(", 1)[1].split("ASC")[0]
                               for w in row_windows)


def test_reservation_windows_never_partition_by_book_alone(spark, sf01):
    from tallyworks.plans import reservations

    plan = _plan(reservations.reservation_outcome_summary(spark, sf01))
    specs = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    assert specs
    for spec in specs:
        partition = spec.split("windowspecdefinition(", 1)[1].split(",")[0]
        assert not partition.startswith("book_id#"), spec
