import os

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import config_records as conf
from tallyworks.operators import iterate
from tallyworks.plans import countdown, records
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (records.conf_key_values, records.CONF_KEY_VALUES_SQL),
    (records.conf_invalid_records, records.CONF_INVALID_RECORDS_SQL),
    (records.postal_json_rejects, records.POSTAL_JSON_REJECTS_SQL),
    (records.postal_areas_over_40000, records.POSTAL_AREAS_OVER_40000_SQL),
    (records.postal_area_table, records.POSTAL_AREAS_SQL),
    (countdown.countdown_iteration, countdown.COUNTDOWN_ITERATION_SQL),
    (countdown.countdown_totals, countdown.COUNTDOWN_TOTALS_SQL),
    (countdown.split_by_predicate, countdown.SPLIT_BY_PREDICATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(duck(tables), sql))


def test_conf_examples(spark):
    rows = [(1, "-s", 'a=1;b = "x";a=2'), (2, "-s", "a=b=c"), (3, "-s", "a=b="), (4, "-s", "x=0; #a=1"),
            (5, "-s", '#a=1;=1;abc;""=1'), (6, "file", "k=v\r\n# c\n\nk2 = w ")]
    texts = spark.createDataFrame(rows, "conf_id long, conf_type string, content string")
    got = {(r.conf_id, r.key): r.value for r in conf.key_values(texts).collect()}
    assert got == {(1, "a"): "2", (1, "b"): "x", (2, "a"): "", (3, "a"): "b", (4, "x"): "0",
                   (4, "#a"): "1", (6, "k"): "v", (6, "k2"): "w"}
    bad = {(r.conf_id, r.position) for r in conf.invalid_records(texts).collect()}
    assert bad == {(5, 1), (5, 2), (5, 3)}


def test_countdown_closed_form_matches_loop(spark, scratch):
    starts = spark.createDataFrame([(1, 0), (2, 1), (3, 5), (4, -3), (5, None), (6, 7)],
                                   "start_id long, value long")
    looped = iterate.iterate_until(starts, iterate.countdown_step, iterate.countdown_feeds_back,
                                   max_rounds=20, folder=os.path.join(scratch, "loop"))
    closed = iterate.countdown_rounds(starts)
    cols = ["start_id", "round", "value", "exits"]
    assert_same_rows(spark_rows(looped.select(*cols)), spark_rows(closed.select(*cols)))


def test_loop_stops_at_max_rounds(spark, scratch):
    starts = spark.createDataFrame([(1, 9)], "start_id long, value long")
    with pytest.raises(iterate.TooManyRounds):
        iterate.iterate_until(starts, iterate.countdown_step, iterate.countdown_feeds_back,
                              max_rounds=3, folder=os.path.join(scratch, "loop"))
    with pytest.raises(iterate.TooManyRounds):
        iterate.countdown_rounds(starts, max_rounds=3)


def test_countdown_totals_for_0_to_1000(spark):
    starts = spark.range(0, 1001).select(F.col("id").alias("start_id"), F.col("id").alias("value"))
    row = iterate.countdown_totals(starts).first()
    assert (row.exits, row.feedback_rows, row.feedback_sum) == (1001, 499500, 166666500)


def test_loop_result_is_a_scan_of_the_written_rounds(spark, scratch):
    starts = spark.createDataFrame([(1, 12)], "start_id long, value long")
    looped = iterate.iterate_until(starts, iterate.countdown_step, iterate.countdown_feeds_back,
                                   max_rounds=20, folder=os.path.join(scratch, "loop"))
    plan = looped._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and plan.count("Relation") == 1
    assert looped.count() == 12
    run, = os.listdir(os.path.join(scratch, "loop"))
    rounds = [p for p in os.listdir(os.path.join(scratch, "loop", run)) if p.startswith("round=")]
    assert len(rounds) == 12
