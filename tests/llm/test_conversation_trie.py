"""The prefix trie against a plain dictionary of prefixes, on turns made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tallyworks.llm import conversation_trie

SCHEMA = "digest string, conv_id long, turn long, role string, text string, n_bytes string"  # two names the trie uses itself
HASH = hashlib.sha256


def plain_trie(turns, more=()):
    """(conv_id, depth, parent's conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256) of each prefix."""
    talks = defaultdict(list, {conv_id: [] for conv_id in more})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(talks):
        path = tuple(turn[2:] for turn in sorted(talks[conv_id]))
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children, leaves, saved = defaultdict(list), {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[child] for child in below) if below else 1
        saved[path] = sum(saved[child] for child in below)
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode())
            children[path[:-1]].append(path)
    return sorted(((own[0], len(path), members[path[:-1]][0] if path else -1, len(own), len(children[path]), leaves[path],
                    saved[path], HASH(",".join(map(str, ends[path])).encode()).hexdigest()) for path, own in members.items()))


def trie(spark, turns, more=None):
    frame = spark.createDataFrame([("x", *turn, None) for turn in turns], SCHEMA)
    more = more and spark.createDataFrame([(conv_id,) for conv_id in more], "conv_id long")
    return sorted((row.conv_id, row.depth, -1 if row.parent_conv_id is None else row.parent_conv_id, row.n_convs,
                   row.n_children, row.n_leaves, row.saved_tokens, row.ends_sha256)
                  for row in conversation_trie.prefix_trie(frame, more).collect())


@pytest.mark.parametrize("many", [0, 3, 10**6])
def test_trie_of_random_talks(spark, monkeypatch, many):
    # Few texts, so openings are shared; conversation 7 is repeated by a third of all.
    monkeypatch.setattr(conversation_trie, "SHARED_BY_MANY", many)
    monkeypatch.setattr(conversation_trie, "IDS_IN_A_ROW", 10)
    pick = random.Random(many)
    turns = []
    for conv_id in range(150):
        talk = random.Random(7) if conv_id % 3 else pick
        turns += [(conv_id, turn, talk.choice(["user", "assistant"]), talk.choice(["é", "", "yes", "no"]))
                  for turn in range(talk.randrange(6))]
    pick.shuffle(turns)
    assert trie(spark, turns, range(160)) == plain_trie(turns, range(160))


def test_odd_turns(spark):
    long = "word " * 50_000
    turns = [(1, None, None, None), (1, 0, "user", long), (2, 0, "", ""), (2, 1, "user", long), (2, 1, "user", long),
             (None, 0, "user", "no conversation"), (3, 5, "user", "b"), (3, 5, "user", "a"), (3, 5, "assistant", None),
             (-4, 0, "us", "er1"), (5, 0, "use", "r1")]
    assert trie(spark, turns) == plain_trie(turns)
    assert trie(spark, []) == []
    assert trie(spark, [], [9, 9, None]) == [(9, 0, -1, 1, 0, 1, 0, HASH(b"9").hexdigest())]


def test_slots_are_perfect_and_minimal():
    keys = np.random.default_rng(3).integers(0, 60, (5000, 2)).astype(np.uint64)
    slots = conversation_trie.perfect_slots(keys)
    distinct = np.unique(np.column_stack([keys, slots.astype(np.uint64)]), axis=0)
    assert len(distinct) == len(np.unique(keys, axis=0)) == len(np.unique(slots)) == slots.max() + 1
