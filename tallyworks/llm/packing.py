"""Packing of documents into training sequences along a space-filling curve.

A document's token ids are hashed to a point in a few dimensions.  Documents are
range-sorted by the point's place on a Hilbert curve, so similar ones come next
to each other, and each range is cut into full sequences from end to end.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tallyworks.llm.batches import map_texts
from tallyworks.llm.token_counts import byte_symbols
from tallyworks.session import run_dir
from tallyworks.sources.tables import read_table

SEQUENCE = 2048
END_ID = 1
DIMENSIONS, BITS = 3, 10
HASHED = 4096
KEPT_CHUNKS = 600_000  # encoded chunks that a worker remembers at a time
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # of byte-level tokenizers
UNSAFE = re.compile(r"\s (?:\s|\Z)")  # blanks that a cut before the space would part


class ChunkIds(dict):
    """Ids, as bytes, of each chunk met so far with the space before it.

    A byte-level pattern never joins a space that has a character other than a
    blank on either side to what stands before it, so a text may be cut there.
    Where a vocabulary's ids follow the order of its merges, chunks are encoded
    by their ranks, which is faster and gives the same ids.
    """

    def __init__(self, tokenizer: str, width: np.dtype):
        super().__init__()
        self.tokenizer, self.width = Tokenizer.from_str(tokenizer), width
        settings = json.loads(tokenizer)
        self.special = [token["content"] for token in settings["added_tokens"]]
        vocabulary, merges = settings["model"]["vocab"], settings["model"]["merges"]
        merged = [vocabulary[a + b] for a, b in merges]
        self.chunk_ids = self._whole
        if merged == sorted(merged) and settings["normalizer"] is None:
            codes = {symbol: code for code, symbol in enumerate(byte_symbols())}
            ranks = {bytes(map(codes.__getitem__, token)): rank for token, rank in vocabulary.items()
                     if token not in self.special}
            self.chunk_ids = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                               special_tokens={}).encode_ordinary

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= KEPT_CHUNKS:
            self.clear()
        self[chunk] = ids = np.array(self.chunk_ids(" " + chunk), self.width).tobytes()
        return ids

    def document(self, text: str) -> bytes:
        if UNSAFE.search(text) or any(special in text for special in self.special):
            return np.array(self._whole(text), self.width).tobytes()
        first, *rest = text.split(" ")
        return np.array(self.chunk_ids(first), self.width).tobytes() + b"".join(map(self.__getitem__, rest))


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, whole numbers below 2**bits."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for axis in x:
            set_ = axis & high != 0
            swap = np.where(set_, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(set_, low, swap)
            axis ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def _encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, the place on the curve and the ids of every row of ``docs``."""
    width = np.dtype("<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4")
    directions = np.random.default_rng(5).standard_normal((HASHED, DIMENSIONS))
    end = np.array([END_ID], width).tobytes()
    state: dict = {}

    def columns(texts: list[str]) -> dict:
        if not state:
            state["ids"] = ChunkIds(tokenizer, width)
        ids = [state["ids"].document(text) + end for text in texts]
        means = np.array([np.bincount(own % HASHED, minlength=HASHED) @ directions / len(own)
                          for own in (np.frombuffer(x, width) for x in ids)])
        points = np.clip((means + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
        return {"place": hilbert_keys(points), "ids": ids}

    return map_texts(docs, columns, "place long, ids binary").withColumn("width", F.lit(width.itemsize))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lay a range's documents end to end in sequences; what is left at its end fills powers of two."""
    from pyspark import TaskContext

    sequence, offset, last = TaskContext.get().partitionId() << 32, 0, []
    for batch in batches:
        out = []
        for doc_id, ids, width in zip(batch["doc_id"], batch["ids"], batch["width"]):
            ids, start = np.frombuffer(ids, f"<u{width}").astype("<u4"), 0
            while start < len(ids):
                piece = ids[start: start + SEQUENCE - offset]
                last.append((doc_id, start, piece, len(ids), sequence, offset))
                start, offset = start + len(piece), offset + len(piece)
                if offset == SEQUENCE:
                    out += last
                    sequence, offset, last = sequence + 1, 0, []
        yield _rows(out)
    out, left, room = [], offset, 0
    for doc_id, start, piece, total, _, _ in last:
        while len(piece):
            if not room:
                size = room = 1 << left.bit_length() - 1
                left, sequence = left - size, sequence + 1
            part = piece[:room]
            out.append((doc_id, start, part, total, sequence, size - room))
            piece, start, room = piece[len(part):], start + len(part), room - len(part)
    yield _rows(out)


def _rows(pieces: list[tuple]) -> pd.DataFrame:
    rows = [(doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset)
            for doc_id, start, ids, total, sequence, offset in pieces]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pieces of every row of ``docs`` (doc_id, text) in sequences of SEQUENCE ids, without padding.

    ``vocabulary`` is the path, on the driver, of a byte-level tokenizer file in
    JSON.  A text's ids are followed by END_ID; a null text is empty, so that id
    alone.  All sequences are full but for those at the end of each range, whose
    lengths are powers of two.  ids_crc32 is over the piece's ids as unsigned
    little-endian 32-bit numbers.  Repeated rows are packed each.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        tokenizer = file.read()
    path = f"{run_dir(spark, 'packing')}/encoded"
    _encoded(docs.select(F.col("doc_id").cast("long"), "text"), tokenizer).write.parquet(path)
    ordered = spark.read.parquet(path).repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return ordered.select("doc_id", "ids", "width").mapInPandas(
        _cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def default_vocabulary() -> str:
    """byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, tables, "documents", "doc_id", "text"), vocabulary or default_vocabulary())
