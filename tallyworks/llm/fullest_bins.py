"""Packing of whole documents into as few training sequences as possible, by minimum bin slack.

Only lengths decide what fits together, and there are at most SEQUENCE of them.
So Spark encodes the documents and counts the pieces of each length; the
combinations that fill sequences best are found on these counts alone; and each
piece looks up its place by its number among the pieces of its length.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from tallyworks.llm.batches import hold_texts_in_small_batches, shared
from tallyworks.llm.token_counts import byte_symbols
from tallyworks.session import run_dir
from tallyworks.sources.tables import read_table

SEQUENCE = 2048
END_ID = 0
KEPT_CHUNKS = 600_000  # encoded chunks that a worker remembers at a time
# Character sets below U+0180: those handled here, the lower-case letters among them, and the numbers.
WESTERN, LETTERS, NUMBERS = "\t-\r -~\xa0-\u017f", "a-zªµºß-öø-ſ", "0-9²³¹¼½¾"


class ChunkIds(dict):
    """Ids, as bytes, of each chunk between two spaces met so far.

    For vocabularies that lower-case, drop white space and mark word ends.  New
    chunks in western European letters are cut into words, and all words are
    merged in one call: a line feed, which no word holds, stands for the end mark
    and joins the last byte first.  A space as a word tells chunks apart.  Other
    chunks, and those with a special token's string, go to the tokenizer itself.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        settings, symbols = json.loads(tokenizer), byte_symbols()
        suffix, codes = settings["model"]["end_of_word_suffix"], {symbol: code for code, symbol in enumerate(symbols)}
        tokens = [symbol + suffix for symbol in symbols] + symbols + [a + b for a, b in settings["model"]["merges"]]
        self.ids = np.array([settings["model"]["vocab"][token] for token in tokens], "<u4")
        ranks = {bytes(map(codes.__getitem__, token.removesuffix(suffix))) + b"\n" * token.endswith(suffix): rank
                 for rank, token in enumerate(tokens)}
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = re.compile(pattern.replace(r"\p{L}", LETTERS).replace(r"\p{N}", NUMBERS) + "| ").findall
        special = [re.escape(token["content"]) for token in settings["added_tokens"]]
        self.other = re.compile("|".join([f"[^{WESTERN}]", *special])).search
        self.whole = Tokenizer.from_str(tokenizer).encode_batch_fast

    def _learn(self, chunks: set[str]) -> None:
        other = list(filter(self.other, chunks))
        western = list(chunks.difference(other))
        if western:
            ranks = np.array(self.merge("\n".join(self.words(" ".join(western).lower())) + "\n"), np.int64)
            ends = np.append(np.flatnonzero(ranks == ord(" ")), len(ranks)).tolist()
            ids = self.ids[ranks].tobytes()
            self.update((chunk, ids[4 * start + 4: 4 * end]) for chunk, start, end in zip(western, [-1, *ends], ends))
        for at in range(0, len(other), 10_000):
            part = other[at: at + 10_000]
            self.update((chunk, np.array(encoded.ids, "<u4").tobytes())
                        for chunk, encoded in zip(part, self.whole(part, add_special_tokens=False)))

    def documents(self, texts: list[str]) -> list[bytes]:
        if len(self) > KEPT_CHUNKS:
            self.clear()
        chunks = " ".join(texts).split(" ")
        found = list(map(self.get, chunks))
        new = [at for at, ids in enumerate(found) if ids is None]
        self._learn({chunks[at] for at in new})
        for at in new:
            found[at] = self[chunks[at]]
        ends = list(itertools.accumulate(text.count(" ") + 1 for text in texts))
        return [b"".join(found[start: end]) for start, end in zip([0, *ends], ends)]


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each at most ``counts`` times, whose sum comes closest to ``room`` without passing it.

    Bit s of a set of sums says that some of the lengths so far add up to s.
    Long lengths come first, so short ones stay for later gaps.
    """
    sums, steps, mask = 1, [], (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = (sums | sums << length) & mask
            if grown == sums:
                break
            steps.append((length, sums))
            sums = grown
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def fill_sequences(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """Combinations of lengths, and how many sequences in a row each one fills, that use up ``counts``.

    Each sequence takes the longest piece left and the combination that leaves
    the least room beside it.  The combination is repeated while its pieces last,
    so the work depends on the number of lengths and not on that of pieces.
    """
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        others = {length: n - (length == longest) for length, n in left.items() if length <= size - longest}
        chosen = [longest, *fullest({length: n for length, n in others.items() if n}, size - longest)]
        needs = Counter(chosen)
        times = min(left[length] // n for length, n in needs.items())
        for length, n in needs.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        plan.append((chosen, times))
    return plan


class Places:
    """Where the pieces of each length go, by their number among the pieces of that length."""

    def __init__(self, plan: list[tuple[list[int], int]]):
        runs: dict[int, list[tuple]] = {}
        used: Counter = Counter()
        sequence = 0
        for chosen, times in plan:
            offset = 0
            for length in chosen:
                runs.setdefault(length, []).append((used[length], sequence, offset))
                used[length] += times
                offset += length
            sequence += times
        self.runs = {length: np.array(rows, np.int64).T for length, rows in runs.items()}

    def find(self, length: int, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequences and offsets of the pieces of one length with these numbers."""
        first, sequence, offset = self.runs[length]
        run = np.searchsorted(first, numbers, side="right") - 1
        return sequence[run] + numbers - first[run], offset[run]


def _encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of every row of ``docs``, numbered within their task and length."""
    hold_texts_in_small_batches(docs.sparkSession)
    end, width = np.array([END_ID], "<u4").tobytes(), 4 * SEQUENCE

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task, chunks, seen = TaskContext.get().partitionId(), ChunkIds(tokenizer), Counter()
        for batch in batches:
            rows = []
            texts = [text if isinstance(text, str) else "" for text in batch["text"]]
            for doc_id, ids in zip(batch["doc_id"], chunks.documents(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at: at + width]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length], part))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number",
                                              "ids"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long, ids binary")


def fill_with_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pieces of every row of ``docs`` (doc_id, text), each with its ids and its place in a sequence.

    ``vocabulary`` is the path, on the driver, of a tokenizer file in JSON that
    lower-cases, drops white space and marks word ends.  A text's ids are followed by END_ID; a null text is
    empty, so that id alone.  Only documents longer than SEQUENCE are cut, into
    full pieces and a last one.  ``ids`` holds unsigned little-endian 32-bit
    numbers and ids_crc32 is over them.  Repeated rows and null ids are packed
    like any others; no rows give no sequences.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        tokenizer = file.read()
    path = f"{run_dir(spark, 'fullest-bins')}/pieces"
    _encoded(docs, tokenizer).write.parquet(path)
    pieces = spark.read.parquet(path)

    counted = pieces.groupBy("length", "task").count()
    counts = {row.length: row.n for row in counted.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = shared(spark, Places(fill_sequences(counts)))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    numbered = pieces.join(counted.select("length", "task", before.alias("before")), ["length", "task"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        found = np.zeros((2, len(length)), np.int64)
        for value, at in length.groupby(length).indices.items():
            found[:, at] = places().find(value, number.to_numpy()[at])
        return pd.DataFrame({"sequence_id": found[0], "offset": found[1]})

    return numbered.withColumn("place", place("length", F.col("number") + F.col("before"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", "ids")


def filled_sequences(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """The places of all documents; the vocabulary defaults to word_bpe_49k.json in the folder TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return fill_with_documents(read_table(spark, tables, "documents", "doc_id", "text"), vocabulary).drop("ids")
