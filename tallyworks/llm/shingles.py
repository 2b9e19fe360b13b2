"""Hashing of word shingles: every run of ``width`` words of a text becomes one 64-bit number.

Words are runs of characters other than blanks (space and the five ASCII
controls 9 to 13), with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

_FACTOR = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def shingle_rows(texts: Iterable[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every distinct shingle of every text, ordered by row, then hash.

    A text of fewer than ``width`` words is one shingle, one without words
    (or null) has none.
    """
    words: list[bytes] = []
    counts = []
    for text in texts:
        found = (text or "").encode().lower().split()
        words += found
        counts.append(len(found))
    n = np.array(counts, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    rows = np.repeat(np.arange(len(n), dtype=np.uint32), n)
    left = np.repeat(np.cumsum(n), n) - np.arange(len(words))  # words from here to the text's end
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        term = hashes[k:] * np.uint64(pow(_FACTOR, k + 1, 1 << 64))
        total[: len(term)] += term * (left[: len(term)] > k)
    short = np.repeat(n < width, n)
    first = left == np.repeat(n, n)
    keep = np.where(short, first, left >= width)
    hashes, rows = mix(total[keep]), rows[keep]
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return rows[fresh], hashes[fresh]
