import os

from pyspark.sql import functions as F

from tallyworks.sources import files


def test_generate_range_end_rules(spark):
    assert files.generate_range(spark, 0, 1000, inclusive=True).count() == 1001
    stepped = files.generate_range(spark, 5, 500, 5)
    assert stepped.count() == 99 and stepped.agg(F.max("id")).first()[0] == 495
    assert files.generate_range(spark, 1, 10, inclusive=True, partitions=4).rdd.getNumPartitions() == 4


def test_text_and_json_lines(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w", newline="") as fh:
        fh.write("a\r\nb\n\nc")
    assert [r.value for r in files.read_text_lines(spark, path).collect()] == ["a\r", "b", "", "c"]
    jpath = os.path.join(scratch, "areas.json")
    # Made-up postal areas, one of them truncated.
    with open(jpath, "w") as fh:
        fh.write('{"_id": "1", "pop": 40001}\n{"_id": "2", "pop": 40000}\n{"_id": "3"\n')
    df = files.read_json_lines(spark, jpath, schema="_id string, pop long")
    assert df.where("pop > 40000").select("_id").collect()[0]._id == "1"
    literal = files.literal_table(spark, [("go", 15), ("java", 30)], "language string, percent int")
    assert literal.orderBy("percent").first().language == "go"


def test_overwritten_parts_keep_partitions(spark, scratch):
    from tallyworks.sinks.text import write_lines

    rows = files.generate_range(spark, 1, 10, inclusive=True, partitions=4).select(F.col("id").cast("string"))
    out = os.path.join(scratch, "parts")
    write_lines(rows, out)
    assert len([p for p in os.listdir(out) if p.startswith("part-")]) == 4
    assert sorted(int(r.value) for r in files.read_text_lines(spark, out).collect()) == list(range(1, 11))
