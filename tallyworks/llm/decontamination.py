"""Benchmark decontamination by spaced seeds.

A seed is the hash of some of the words in a short span, at the places of a
fixed mask; words at the other places may differ.  Documents and benchmark items
are joined on their seeds.  A hit fixes how the item would lie in the document,
and there the words are compared one by one, so changed words do not hide a copy.

The masks leave no gap: whichever half of an item's words is kept, if it has SPAN
words or more, some mask finds three of them.  Shorter items must be held whole.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyworks.sources.tables import read_table

MASKS = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 1, 5), (0, 2, 5), (0, 6, 7))
SPAN = 1 + max(map(max, MASKS))
LEAST_SHARE = 0.5  # of an item's words that a document must hold; the masks find every copy from one half on
PIECES = ((0, 1, 2, 4, 7), (0, 2, 3, 5, 6))  # equal words that tell a piece of a copy from a chance hit
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def word_hashes(text: str | Column) -> Column:
    """A hash for each word of lower-cased text; all but letters and digits part words.

    In scripts without blanks between words each character is a word.
    """
    text = F.lower(text)
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    words = F.split(spaced, r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def _seed(number: int, words: list[Column]) -> Column:
    """One number from the hashes of a mask's words, shifted apart; null if one is missing."""
    return reduce(Column.bitwiseXOR, (F.shiftleft(word, 3 * at) for at, word in enumerate(words)), F.lit(number).cast("long"))


def _seeds(rows: DataFrame, key: str, place: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """``key``, ``place`` and seed of every mask at every place of the words of ``rows``; null where a mask does not fit."""
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
    masked = F.array(*(_seed(number, [F.get("words", F.col(place) + at) for at in mask]) for number, mask in enumerate(masks)))
    return rows.select(key, "words", F.explode(starts).alias(place)).select(key, place, F.explode(masked).alias("seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, item_id, words, share, first_word) of every benchmark item that a document holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  share is the
    part of the item's words that stand at their places in the document, at the
    best place or over all places where PIECES tell a piece of the item; a word
    that is quoted twice counts once.
    first_word is where the item would begin (negative if its start is missing).
    Items shorter than SPAN words count only if all their words are there.  Rows
    with a null id or text, and items without words, match nothing.  Repeated
    rows count once.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    items = benchmark.where("item_id is not null").select("item_id", word_hashes("text").alias("words"))
    tiny = [row.n for row in items.select(F.size("words").alias("n")).where("n in (1, 2)").distinct().orderBy("n").collect()]
    masks = [*MASKS, *(tuple(range(size)) for size in tiny)]  # items too short for three words have masks of their own
    item_seeds = _seeds(items.where(F.size("words") > 2), "item_id", "item_at", list(MASKS))
    for number, size in enumerate(tiny, len(MASKS)):
        item_seeds = item_seeds.union(items.where(F.size("words") == size).select(
            "item_id", F.lit(0), _seed(number, [F.get("words", F.lit(at)) for at in range(size)])))
    hits = _seeds(texts.select("doc_id", word_hashes("text").alias("words")), "doc_id", "at", masks).join(
        item_seeds, "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word")).distinct()
    places = hits.join(items.withColumnRenamed("words", "item"), "item_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "first_word", "item")).alias("places"))
    aligned = texts.join(places, "doc_id").select("doc_id", word_hashes("text").alias("held"), "places").select(
        "doc_id", "held", F.explode("places").alias("place")).select("doc_id", "held", "place.*")
    equal = F.filter(F.sequence(F.lit(0), F.size("item") - 1), lambda at: F.coalesce(
        (F.col("first_word") + at >= 0) & (F.get("item", at) == F.get("held", F.col("first_word") + at)), F.lit(False)))
    piece = F.exists("equal", lambda start: reduce(or_, (reduce(and_, (
        F.array_contains("equal", start + at) for at in mask[1:])) for mask in PIECES)))
    return aligned.select("doc_id", "item_id", "first_word", F.size("item").alias("words"), equal.alias("equal")).select(
        "doc_id", "item_id", "first_word", "words", F.size("equal").alias("same"),
        F.when((F.size("equal") >= len(PIECES[0])) & piece, F.col("equal")).alias("piece")).distinct().groupBy(
        "doc_id", "item_id").agg(
        F.max("words").cast("long").alias("words"),
        F.least(F.lit(1.0), F.greatest(F.max("same"), F.size(F.array_distinct(
            F.flatten(F.collect_set("piece"))))) / F.max("words")).alias("share"),
        F.max_by("first_word", F.struct("same", -F.col("first_word"))).cast("long").alias("first_word")).where(
        F.col("share") >= F.when(F.col("words") < SPAN, 1.0).otherwise(least_share))


def leaked_items(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, tables, "documents", "doc_id", "text"),
                      read_table(spark, tables, "benchmark", "item_id", "text"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str, least_words: int = SPAN) -> DataFrame:
    """The documents that hold no benchmark item of ``least_words`` words or more.

    Shorter items, such as the answer "yes", tell no passage.  Documents without
    an id or a text are kept; of those that share an id all go if one has to.
    """
    leaks = find_leaks(docs, read_table(spark, tables, "benchmark", "item_id", "text")).where(
        F.col("words") >= least_words).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
