"""Quality rules: plain counts of a text, and bands for its perplexity under an n-gram model.

The model is a modified Kneser-Ney model of four characters, whatever their script.  It
grows with the texts, so it stays a table: Spark counts the n-grams, works out
their chances, and joins them to the chunks of texts that use them.  A text's
perplexity is that of its words, each the product of its characters' chances: a
mean over characters would hide odd signs between them, as a run of one sign is
soon foreseen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallyworks.llm.batches import hold_texts_in_small_batches
from tallyworks.session import run_dir
from tallyworks.sources.tables import read_table

ORDER = 4
BITS = 21                  # of a character's code point plus 1; 0 stands before a text's start
CHUNK_BYTES = 24_000_000   # of texts that look up their n-grams together
PIECE_CHARS = 2_000_000    # of texts whose n-grams are in memory at once
SYMBOLS = frozenset("#*$%&|<>")
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of words in repeated five-word windows
BAND = 3.0          # quartile distances between a language's quartiles and its band
NOISE = 12.0        # bits by which a text of one word may leave the band; less with the root of their number
RULES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def distinct_ngrams(text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different n-grams of texts put together in ``text``, and which of them ends at each character.

    An n-gram is the characters before, the nearest in the lowest bits, and the last character.
    """
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64) + 1
    place = np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    before = np.zeros(len(chars), np.int64)
    for back in range(1, ORDER):
        before[back:] |= np.where(place[back:] >= back, chars[:-back], 0) << BITS * (back - 1)
    at, contexts = pd.factorize(before)
    at, grams = pd.factorize(at << BITS | chars)
    return contexts[grams >> BITS], grams & ((1 << BITS) - 1), at


def ngram_chances(counts: DataFrame) -> DataFrame:
    """The chance of each n-gram's last character after the others, from ``counts`` (before, char, n).

    Interpolated modified Kneser-Ney: shorter n-grams count the different characters seen before them.
    """
    tables = [counts]
    for shorter in range(ORDER - 2, -1, -1):
        nearest = F.col("before").bitwiseAND(F.lit((1 << BITS * shorter) - 1))
        tables.append(tables[-1].groupBy(nearest.alias("before"), "char").agg(F.count("*").alias("n")))
    same = Window.partitionBy("before")
    chances = None
    for order, grams in enumerate(reversed(tables), 1):
        times = [max(n, 1) for n in grams.agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).first()]
        rate = times[0] / (times[0] + 2 * times[1])
        cut = [min(max(k - (k + 1) * rate * times[k] / times[k - 1], 0.0), float(k)) for k in (1, 2, 3)]
        taken = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        grams = grams.select("before", "char", ((F.col("n") - taken) / F.sum("n").over(same)).alias("own"),
                             (F.sum(taken).over(same) / F.sum("n").over(same)).alias("rest"),
                             F.count("*").over(same).alias("n_chars"))
        if chances is None:  # single characters share what is left evenly
            lower = 1 / F.col("n_chars")
        else:
            nearest = F.col("before").bitwiseAND(F.lit((1 << BITS * (order - 2)) - 1))
            grams = grams.withColumn("nearest", nearest).join(
                chances.select(F.col("before").alias("nearest"), "char", F.col("chance").alias("lower")), ["nearest", "char"])
            lower = F.col("lower")
        chances = grams.select("before", "char", (F.col("own") + F.col("rest") * lower).alias("chance"))
    return chances


def count_rules(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated five-word windows."""
    words = text.translate(_BLANKS).split(" ")
    words = [word for word in words if word]
    lines = [line for line in text.split("\n") if line.translate(_BLANKS).strip(" ")]
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 5 - max(end, at)
                end = at + 5
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated)


_BLANKS = {code: " " for code in range(9, 14)}


def _runs(lengths: list[int], most: int) -> Iterator[slice]:
    """Neighbours whose lengths add up to ``most`` at most, or one that is longer."""
    start = size = 0
    for at, length in enumerate(lengths):
        if size and size + length > most:
            yield slice(start, at)
            start, size = at, 0
        size += length
    yield slice(start, len(lengths))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about CHUNK_BYTES of text, or of one longer text."""
    held, size = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
        for run in _runs(lengths, CHUNK_BYTES):
            more = sum(lengths[run])
            if size and size + more > CHUNK_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(batch.slice(run.start, run.stop - run.start))
            size += more
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _count_ngrams(texts: list[str]) -> pd.DataFrame:
    """The number of each n-gram in ``texts``."""
    found = []
    lengths = [len(text) for text in texts]
    for run in _runs(lengths, PIECE_CHARS):
        before, chars, at = distinct_ngrams("".join(texts[run]), np.array(lengths[run], np.int64))
        found.append(pd.DataFrame({"before": before, "char": chars, "n": np.bincount(at, minlength=len(chars))}))
    return pd.concat(found).groupby(["before", "char"], as_index=False)["n"].sum()


def chunk_texts(docs: DataFrame) -> DataFrame:
    """Chunks of ``docs``: the rows with their rule counts, their texts packed together, and the n-grams in them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches):
            texts = [text or "" for text in rows["text"].to_pylist()]
            rules = np.array([count_rules(text) for text in texts], np.int64)
            grams = _count_ngrams(texts)
            packed = "".join(texts).encode()
            yield pa.RecordBatch.from_arrays([
                _one_list(pa.StructArray.from_arrays(
                    [rows["doc_id"].combine_chunks(), rows["lang"].combine_chunks(),
                     pa.array([len(text) for text in texts], pa.int64()), *map(pa.array, rules.T)],
                    ["doc_id", "lang", "n_chars", *RULES])),
                pa.array([len(packed)], pa.int64()),
                pa.array([pa.Codec("zstd", 9).compress(packed, asbytes=True)], pa.binary()),
                _one_list(pa.StructArray.from_arrays([pa.array(grams[name], pa.int64()) for name in grams], list(grams))),
            ], ["docs", "n_bytes", "texts", "grams"])

    hold_texts_in_small_batches(docs.sparkSession)
    kept = docs.select("doc_id", "lang", F.col("text").cast("string").alias("text"))
    kinds = dict(kept.dtypes)
    rules = ", ".join(f"{name}: long" for name in RULES)
    return kept.mapInArrow(run, f"docs array<struct<doc_id: {kinds['doc_id']}, lang: {kinds['lang']}, n_chars: long, {rules}>>, "
                                "n_bytes long, texts binary, grams array<struct<before: long, char: long, n: long>>"
                           ).withColumn("chunk", F.monotonically_increasing_id())


def score_chunks(chunks: DataFrame, chances: DataFrame) -> DataFrame:
    """One row per text of ``chunks``: doc_id, lang, rule counts, and the logarithm of its perplexity in bits a word."""
    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        docs = chunk["docs"].combine_chunks().flatten()
        lengths, words = (docs.field(name).to_numpy(zero_copy_only=False) for name in ("n_chars", "n_words"))
        text = pa.decompress(chunk["texts"][0].as_py(), chunk["n_bytes"][0].as_py(), "zstd", asbytes=True).decode()
        known = found.select(["before", "char", "bits"]).to_pandas()
        totals, start = [], 0
        for run in _runs(lengths.tolist(), PIECE_CHARS):
            own = lengths[run]
            before, chars, at = distinct_ngrams(text[start:start + own.sum()], own)
            bits = pd.DataFrame({"before": before, "char": chars}).merge(known, "left")["bits"].to_numpy(float)
            totals.append(np.bincount(np.repeat(np.arange(len(own)), own), bits[at], len(own)))
            start += own.sum()
        return pa.table({name: docs.field(name) for name in ("doc_id", "lang", *RULES)} | {
            "log_perplexity": pa.array(np.concatenate(totals) / np.where(words, words, np.nan), from_pandas=True)})

    bits = chunks.select(F.col("chunk").alias("user"), F.explode("grams").alias("gram")).select(
        "user", "gram.before", "gram.char").join(chances, ["before", "char"]).select(
        "user", "before", "char", (-F.log2("chance")).cast("float").alias("bits"))
    doc = chunks.schema["docs"].dataType.elementType
    return chunks.select("chunk", "docs", "n_bytes", "texts").groupBy("chunk").cogroup(bits.groupBy("user")).applyInArrow(
        score, f"doc_id {doc['doc_id'].dataType.simpleString()}, lang {doc['lang'].dataType.simpleString()}, "
               + ", ".join(f"{name} long" for name in RULES) + ", log_perplexity double")


def judge_quality(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Counts, perplexity and verdict of every row of ``docs`` (doc_id, text, lang), one row each.

    Words are split at spaces and the controls 9 to 13.  base_failed: under
    LEAST_WORDS words, or more than MOST_REPEATED % of them in repeated
    windows.  Others are kept if the logarithm of their perplexity, in bits a word, lies within
    ``band`` quartile distances of their language's quartiles, with some more
    room for short texts, whose mean is less certain.  Rows without a
    language are a language of their own.  Null, empty and blank texts have no words
    and no perplexity, and fail.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "quality-rules")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # In buckets, the texts stay where they are when the chances of their n-grams come to them.
    table = f"quality_rules_{uuid4().hex}"
    chunk_texts(docs).write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "chunk").saveAsTable(
        table, format="parquet", path=f"{folder}/chunks")
    try:
        chunks = spark.table(table)
        counts = stored(chunks.select(F.explode("grams").alias("gram")).groupBy("gram.before", "gram.char").agg(
            F.sum("gram.n").alias("n")), "counts")
        chances = stored(ngram_chances(counts), "chances")
        scores = stored(score_chunks(chunks, chances), "scores")
    finally:
        spark.sql(f"DROP TABLE {table}")
    scores = scores.withColumn("lang", F.coalesce("lang", F.lit(""))).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    quartiles = scores.where("not base_failed").groupBy("lang").agg(
        F.percentile_approx("log_perplexity", [0.25, 0.75], 1000).alias("q"))
    bands = quartiles.select("lang", (F.col("q")[0] - band * (F.col("q")[1] - F.col("q")[0])).alias("low"),
                             (F.col("q")[1] + band * (F.col("q")[1] - F.col("q")[0])).alias("high"))
    room = NOISE / F.sqrt(F.greatest("n_words", F.lit(1)))
    return scores.join(bands, "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(
            F.col("log_perplexity").between(F.col("low") - room, F.col("high") + room), F.lit(False))).alias("kept"),
        "log_perplexity")


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rule counts and verdict of each document."""
    return judge_quality(read_table(spark, tables, "documents", "doc_id", "text", "lang"))
