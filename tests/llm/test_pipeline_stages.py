"""Stages of the corpus pipeline on documents made up for the tests."""

import random

import corpus_pipeline
from tallyworks.llm import decontamination, language_id, near_copies, personal_data

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, lang="xx"):
    return spark.createDataFrame([(doc_id, text, lang, "s", None if text is None else len(text)) for doc_id, text in rows], SCHEMA)


def sentences(seed, size):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("bdfgklmnprst", k=2)) + pick.choice("aeiou") for _ in range(size))


def test_masking_needs_no_ids(spark):
    rows = [(None, "write a@b.c"), (1, "write a@b.c"), (1, "ask at long.name@example.org today"), (2, None), (3, ""), (4, "é +1 (555) 555-5555")]
    docs = documents(spark, rows).selectExpr("*", "'x' AS found", "1 AS places", "'y' AS doc", "'z' AS digest", "'k' AS masked")
    masked = personal_data.mask_personal_data(spark, docs, "")
    assert masked.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text or "", row.n_chars, row.found, row.doc) for row in masked.collect()) == [
        (0, "write [EMAIL]", 13, "x", "y"), (1, "ask at [EMAIL] today", 20, "x", "y"), (1, "write [EMAIL]", 13, "x", "y"),
        (2, "", None, "x", "y"), (3, "", 0, "x", "y"), (4, "é [PHONE]", 9, "x", "y")]


def test_a_passage_quoted_twice_counts_once(spark, docs):
    words = [f"word{at}" for at in range(40)]
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, "Yes")], "item_id long, text string")
    once, rest = " ".join(words[:12]), " ".join(words[12:24])
    rows = docs([(1, f"{once} and {once} again {once}"), (2, f"{once} and {rest}"), (3, "yes we can"), (4, " ".join(words))])
    found = {(row.doc_id, row.item_id): round(row.share, 2) for row in decontamination.find_leaks(rows, benchmark).collect()}
    assert found == {(2, 1): 0.6, (3, 2): 1.0, (4, 1): 1.0}


def test_only_passages_drop_documents(spark, scratch):
    passage = sentences(1, 30)
    spark.createDataFrame([(1, passage), (2, "Yes"), (None, "x"), (3, None)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(1, "yes we can"), (2, f"so {passage}"), (None, passage), (3, None), (4, ""), (4, "")])
    kept = decontamination.drop_leaks(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1, 3, 4, 4]


def test_languages_of_many_characters_stay(spark):
    pick = random.Random(5)
    chinese = [(at, "".join(chr(0x4E00 + int(3000 * pick.random() ** 2)) for _ in range(200))) for at in range(400)]
    latin = [(1000 + at, sentences(at, 60)) for at in range(100)]
    docs = documents(spark, chinese, "zh").union(documents(spark, latin, "xx")).union(
        documents(spark, [(1, None), (2, "12 !"), (None, latin[0][1])], None))
    kept = language_id.keep_known_languages(spark, docs, "")
    assert {row.lang: row["count"] for row in kept.groupBy("lang").count().collect()} == {"zh": 400, "xx": 101}


def test_one_document_of_each_group_stays(spark):
    text = sentences(3, 200)
    docs = documents(spark, [(5, text), (3, text + " more"), (9, sentences(4, 50)), (7, None), (8, "")])
    kept = near_copies.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [3, 7, 8, 9]


def test_the_whole_pipeline(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001).toPandas()
    ids = {row.doc_id for row in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect()}
    assert 0 < pieces.doc_id.nunique() < len(ids) and set(pieces.doc_id) < ids
    assert pieces.groupby("doc_id").length.sum().eq(pieces.groupby("doc_id").doc_tokens.first()).all()
