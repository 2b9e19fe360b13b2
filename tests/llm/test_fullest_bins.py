"""Whole documents in few sequences, on small texts made up for the tests."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tallyworks.llm import fullest_bins

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_fullest_matches_all_subsets():
    for seed in range(200):
        pick = random.Random(seed)
        lengths, room = [pick.randint(1, 30) for _ in range(pick.randint(0, 9))], pick.randint(0, 70)
        chosen = fullest_bins.fullest(Counter(lengths), room)
        sums = [sum(some) for k in range(len(lengths) + 1) for some in itertools.combinations(lengths, k)]
        assert sum(chosen) == max(total for total in sums if total <= room)
        assert not Counter(chosen) - Counter(lengths)


def test_sequences_use_every_piece_once():
    counts = Counter(random.Random(1).choices(range(1, 2049), k=5000)) + Counter({700: 10**9, 2048: 7})
    plan = fullest_bins.fill_sequences(counts)
    used = Counter()
    for chosen, times in plan:
        assert sum(chosen) <= fullest_bins.SEQUENCE
        for length in chosen:
            used[length] += times
    assert used == counts
    assert len(plan) < 5000


def test_packed_documents(docs):
    words = ["unbelievable", "I'm", "a", "\n", "é́", "Σσ", "<|endoftext|>", "١½", "中😀", " ", "x" * 50]
    texts = [" ".join(random.Random(seed).choices(words, k=random.Random(seed).randrange(900))) for seed in range(80)]
    texts += [None, "", " \t", "word " * 30_000, texts[0], texts[0]]
    rows = fullest_bins.fill_with_documents(docs(enumerate(texts)), VOCABULARY).toPandas()

    tokenizer, expected = Tokenizer.from_file(VOCABULARY), {}
    for doc_id, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [fullest_bins.END_ID], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start: start + 2048]
            expected[doc_id, piece] = start, len(part), zlib.crc32(part.tobytes()), part.tobytes()
    assert {(row.doc_id, row.piece): (row.start, row.length, row.ids_crc32, bytes(row.ids))
            for row in rows.itertuples()} == expected
    rows = rows.sort_values(["sequence_id", "offset"])
    sequences = rows.groupby("sequence_id").length
    assert (rows.offset == sequences.cumsum() - rows.length).all() and sequences.sum().max() <= 2048
    assert len(sequences) <= rows.length.sum() // 2048 + 2


def test_repeated_ids_and_no_rows(docs):
    rows = fullest_bins.fill_with_documents(docs([(1, "a"), (1, "a"), (None, "b")]), VOCABULARY).collect()
    assert sorted((row.doc_id or 0, row.length, row.offset) for row in rows) in (
        [(0, 2, at), *((1, 2, other) for other in sorted({0, 2, 4} - {at}))] for at in (0, 2, 4))
    assert fullest_bins.fill_with_documents(docs([]), VOCABULARY).count() == 0
