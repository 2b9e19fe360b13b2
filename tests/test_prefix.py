"""Range-split running aggregates against a direct sequential computation."""

import random

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.prefix import running_aggregate


def _rows(seed, n=600):
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(10_000), n):
        # Key "hot" holds about a third of the rows; some keys are null.
        key = "hot" if rng.random() < 0.35 else rng.choice(["a", "b", "c", None])
        value = None if rng.random() < 0.05 else rng.randint(-50, 50)
        rows.append((seq, key, value))
    return rows


def _expected(rows, how, inclusive):
    out = {}
    state = {}
    for seq, key, value in sorted(rows):
        before = state.get(key)
        if value is not None:
            now = value if before is None else (before + value if how == "sum" else max(before, value))
        else:
            now = before
        seen = now if inclusive else before
        if how == "sum":
            seen = seen or 0
        out[seq] = seen
        state[key] = now
    return out


@pytest.mark.parametrize("how", ["sum", "max"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("ranges", [1, 7, 64])
def test_keyed_running_aggregate(spark, how, inclusive, ranges):
    rows = _rows(ranges)
    df = spark.createDataFrame(rows, "seq long, key string, value long")
    got = running_aggregate(df, "value", order=["seq"], keys=["key"], how=how, inclusive=inclusive,
                            ranges=ranges, out="r").collect()
    assert {r.seq: r.r for r in got} == _expected(rows, how, inclusive)


@pytest.mark.parametrize("inclusive", [True, False])
def test_global_running_max(spark, inclusive):
    rows = [(seq, None, v) for seq, _, v in _rows(3)]
    df = spark.createDataFrame(rows, "seq long, key string, value long").drop("key")
    got = running_aggregate(df, "value", order=["seq"], how="max", inclusive=inclusive, ranges=13,
                            out="r").collect()
    assert {r.seq: r.r for r in got} == _expected(rows, "max", inclusive)


def test_carried_start_values(spark):
    rows = _rows(5, 200)
    df = spark.createDataFrame(rows, "seq long, key string, value long")
    start = spark.createDataFrame([("hot", 1000), ("a", -5)], "key string, start long")
    got = {r.seq: r.r for r in running_aggregate(df, F.col("value"), order=["seq"], keys=["key"],
                                                   start=start, ranges=9, out="r").collect()}
    expected = _expected(rows, "sum", True)
    offsets = {"hot": 1000, "a": -5}
    assert got == {seq: expected[seq] + offsets.get(key, 0) for seq, key, _ in rows}


def test_start_values_that_hold_the_rows_themselves(spark):
    rows = _rows(5, 200) + [(1000, None, 4), (1001, None, None), (1002, None, 3), (1003, "late", None)]
    df = spark.createDataFrame(rows, "seq long, key string, value long")
    before = {"hot": 1000, "a": -5, None: 70, "late": 9}
    after = {key: before.get(key, 0) + sum(v or 0 for _, k, v in rows if k == key) for key in {key for _, key, _ in rows}}
    start = spark.createDataFrame([*after.items()], "key string, start long")
    got = {r.seq: r.r for r in running_aggregate(df, "value", order=["seq"], keys=["key"], start=start,
                                                 start_has_rows=True, ranges=9, out="r").collect()}
    expected = {}
    for seq, key, value in sorted(rows, key=lambda row: row[0]):
        before[key] = expected[seq] = before.get(key, 0) + (value or 0)
    assert got == expected


def test_ranges_hold_equal_counts_despite_outliers(spark):
    from tallyworks.operators.prefix import order_splits

    # Dense ids 0..9999 plus one far outlier: equal-width ranges would put every
    # dense id in the first range.
    df = spark.range(0, 10_000).union(spark.createDataFrame([(10**15,)], "id long"))
    splits = order_splits(df, "id", ranges=10)
    assert len(splits) == 9 and all(0 < s < 10_000 for s in splits)
    rows = [(i, "hot", 1) for i in range(0, 3000)] + [(10**15, "hot", 1)]
    hot = spark.createDataFrame(rows, "seq long, key string, value long")
    got = running_aggregate(hot, "value", order=["seq"], keys=["key"], ranges=10, out="r").collect()
    assert sorted(r.r for r in got) == list(range(1, 3002))
