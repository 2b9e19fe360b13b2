"""Token counts by byte-pair merging, without making any token ids.

A word starts as its symbols, linked in a list; a heap yields the adjacent pair
of lowest rank again and again.  A word's count is its symbols less its merges.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata

import regex
from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.batches import map_texts
from tallyworks.sources.tables import read_table

KEPT_WORDS = 500_000  # word counts that a worker remembers at a time


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordCounts(dict):
    """Tokens of each word met so far."""

    def __init__(self, merges: dict[tuple[str, str], tuple[int, str]], suffix: str):
        super().__init__()
        self.merges, self.suffix, self.symbols = merges, suffix, byte_symbols()

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        parts = [self.symbols[b] for b in word.encode()]
        parts[-1] += self.suffix
        self[word] = count = len(parts) - self._merge(parts)
        return count

    def _merge(self, parts: list[str | None]) -> int:
        """Number of merges; ``parts`` is a list linked by ``after`` and ``before``."""
        merges, size = self.merges, len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(*merges[pair], at) for at, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
        heapq.heapify(heap)
        done = 0
        while heap:
            _, merged, at = heapq.heappop(heap)
            right = after[at]
            if parts[at] is None or right >= size or parts[at] + parts[right] != merged:
                continue
            parts[at], parts[right] = merged, None
            after[at] = after[right]
            if after[at] < size:
                before[after[at]] = at
            done += 1
            for left in (before[at], at):
                if left >= 0 and after[left] < size and (pair := (parts[left], parts[after[left]])) in merges:
                    heapq.heappush(heap, (*merges[pair], left))
        return done


def count_tokens(docs: DataFrame, vocabulary: str, most_tokens: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row of ``docs`` (doc_id, text).

    ``vocabulary`` is the path, on the driver, of a tokenizer file in JSON that
    lower-cases, splits by one pattern and merges bytes.  Strings of its special
    tokens count as one token each.  Null texts are empty: no bytes, no tokens.
    Repeated rows give a row each.
    """
    with open(vocabulary, encoding="utf-8") as file:
        settings = json.load(file)
    pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    merges = {(a, b): (rank, a + b) for rank, (a, b) in enumerate(settings["model"]["merges"])}
    suffix = settings["model"]["end_of_word_suffix"] or ""
    special = re.compile("|".join(re.escape(token["content"]) for token in settings["added_tokens"]) or r"(?!)")
    state: dict = {}

    def columns(texts: list[str]) -> dict:
        if not state:
            state.update(counts=WordCounts(merges, suffix), words=regex.compile(pattern))
        count, words = state["counts"].__getitem__, state["words"].findall

        def tokens(text: str) -> int:
            plain = special.split(text)
            return len(plain) - 1 + sum(
                sum(map(count, words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()))) for part in plain)

        n_tokens = [tokens(text) for text in texts]
        return {"n_bytes": [len(text.encode()) for text in texts], "n_tokens": n_tokens,
                "over_limit": [n > most_tokens for n in n_tokens]}

    return map_texts(docs, columns, "n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document; the vocabulary defaults to word_bpe_49k.json in the folder TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, tables, "documents", "doc_id", "text"), vocabulary)
