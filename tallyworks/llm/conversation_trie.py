"""A prefix trie over conversations: who shares which opening turns, and what a prefix cache would save.

A prefix is known by a digest that chains its turns.  Nodes that few
conversations share are dealt out with their whole subtrees; each shard numbers
its distinct digests by a minimal perfect hash and keeps everything else in flat
arrays.  The few nodes that many conversations share are counted by Spark and
finished last, with the sums of the subtrees below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tallyworks.session import run_dir

ROOT = bytes(16)
SHARED_BY_MANY = 20_000  # conversations; a subtree with more is split at its top
SHARD_ROWS = 100_000
IDS_IN_A_ROW = 50_000  # conversation ids that are joined to one text
NODE = ("digest binary, parent binary, inner boolean, depth long, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long")


def _prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per prefix of each conversation, whose turns come in order; the first is the empty one."""
    conversation, digest, depth = None, ROOT, 0
    for batch in batches:
        rows = []
        for conv_id, turn, n_bytes in zip(batch["conv_id"].tolist(), batch["turn_digest"], batch["n_bytes"].tolist()):
            if conv_id != conversation:
                conversation, digest, depth = conv_id, ROOT, 0
                rows.append((conv_id, 0, ROOT, None, 0))
            if turn is not None:
                parent, depth = digest, depth + 1
                digest = hashlib.blake2b(parent + turn, digest_size=16).digest()
                rows.append((conv_id, depth, digest, parent, int(n_bytes)))
        yield pd.DataFrame(rows, columns=["conv_id", "depth", "digest", "parent", "n_bytes"])


def perfect_slots(keys: np.ndarray) -> np.ndarray:
    """A slot for each row of ``keys`` (two 64-bit halves): equal keys share one, and n distinct keys fill slots 0 to n - 1.

    Every key is hashed into a table twice the size.  Keys that find another key
    in their place go on to the next table; the places of the others are ranked.
    """
    slots, live, first, level = np.empty(len(keys), np.int64), np.arange(len(keys)), 0, 0
    while len(live):
        level += 1
        high, low = keys[live].T
        mixed = (high ^ (low * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
        at = ((mixed ^ mixed >> np.uint64(32)) % np.uint64(2 * len(live))).astype(np.int64)
        holder = np.empty(2 * len(live), np.int64)
        holder[at] = live
        clashing = np.zeros(2 * len(live), bool)
        clashing[at[(keys[holder[at]] != keys[live]).any(1)]] = True
        settled = ~clashing[at]
        taken = np.zeros(2 * len(live), bool)
        taken[at[settled]] = True
        slots[live[settled]] = first + np.cumsum(taken)[at[settled]] - 1
        first, live = first + int(taken.sum()), live[~settled]
    return slots


def _halves(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _accumulated(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one shard from rows that each hold a part of a node's counts.

    ``inner`` says that the parent is in the shard too.  n_children, n_leaves
    and saved_tokens are what subtrees in other shards add.
    """
    inner = rows["inner"].to_numpy()
    slots = perfect_slots(np.vstack([_halves(rows["digest"]), _halves(rows["parent"][inner])]))
    slot, size = slots[:len(rows)], int(slots.max()) + 1
    parent = np.full(size, -1)
    parent[slot[inner]] = slots[len(rows):]
    one = np.empty(size, np.int64)
    one[slot] = np.arange(len(rows))  # any row of each node
    depth, n_bytes = (rows[name].to_numpy()[one] for name in ("depth", "n_bytes"))

    conv_id = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(conv_id, slot, rows["conv_id"].to_numpy())
    n_convs, children, leaves, saved = np.zeros((4, size), np.int64)
    for column, name in ((n_convs, "n_convs"), (children, "n_children"), (leaves, "n_leaves"), (saved, "saved_tokens")):
        np.add.at(column, slot, rows[name].to_numpy())
    np.add.at(children, parent[parent >= 0], 1)
    leaves += children == 0
    saved += (n_convs - 1) * n_bytes
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    own = rows.iloc[one]
    return pd.DataFrame({"digest": own["digest"].array, "parent": own["parent"].array, "inner": parent >= 0, "depth": depth,
                         "conv_id": conv_id, "parent_conv_id": pd.Series(conv_id[parent], dtype="Int64").where(parent >= 0), "n_convs": n_convs,
                         "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def _id_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the ids of each digest, which come in order, to long texts."""
    digest, first, ids = None, 0, []

    def joined() -> list[tuple]:
        return [(digest, first, ",".join(map(str, ids)))] if ids else []

    names = ["digest", "first", "ids"]
    for batch in batches:
        rows = []
        for now, conv_id in zip(batch["digest"], batch["conv_id"].tolist()):
            if now != digest or len(ids) == IDS_IN_A_ROW:
                rows += joined()
                digest, first, ids = now, conv_id, []
            ids.append(conv_id)
        yield pd.DataFrame(rows, columns=names)
    yield pd.DataFrame(joined(), columns=names)


def _hashed_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each digest's texts, which come in order, joined by commas."""
    digest, state = None, None
    names = ["digest", "ends_sha256"]
    for batch in batches:
        rows = []
        for now, ids in zip(batch["digest"], batch["ids"]):
            if now == digest:
                state.update(b"," + ids.encode())
            else:
                if state:
                    rows.append((digest, state.hexdigest()))
                digest, state = now, hashlib.sha256(ids.encode())
        yield pd.DataFrame(rows, columns=names)
    yield pd.DataFrame([(digest, state.hexdigest())] if state else [], columns=names)


def _hashed_ends(prefixes: DataFrame) -> DataFrame:
    """(digest, ends_sha256) of every node at which a conversation ends.  Ranges split what many end at."""
    ends = prefixes.groupBy("conv_id").agg(F.max_by("digest", "depth").alias("digest"))
    lists = ends.repartitionByRange("digest", "conv_id").sortWithinPartitions("digest", "conv_id").select(
        "digest", "conv_id").mapInPandas(_id_lists, "digest binary, first long, ids string")
    return lists.repartition("digest").sortWithinPartitions("digest", "first").select("digest", "ids").mapInPandas(
        _hashed_lists, "digest binary, ends_sha256 string")


def _parts(rows: DataFrame, inner: Column, *more: Column) -> DataFrame:
    return rows.select("digest", "parent", inner.alias("inner"), "depth", "n_bytes", "conv_id", *more)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    Turns are ordered by ``turn``, null first; equal ones by role, by the first 64
    characters and then in a fixed order.  A null role or text is empty.  Repeated
    rows are turns of their own.  Rows without conv_id belong to no conversation
    and are left out.  ``conversations`` (conv_id) may name further ones, which
    have no turns.  No conversations: no rows.

    conv_id is the smallest of the n_convs conversations that start like this,
    parent_conv_id that of the opening one turn shorter.  n_leaves counts the
    openings in the subtree that nothing continues; saved_tokens adds up there
    the bytes of last turns that conversations share with an earlier one;
    ends_sha256 hashes the ids of the conversations that end here, in order and
    joined by commas.  digest and parent identify the opening and the shorter one.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "trie")
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    key = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("start"),
        F.unhex(F.sha2(key, 256)).alias("turn_digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    hashed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "start", "turn_digest").select(
        "conv_id", "turn_digest", "n_bytes").mapInPandas(
        _prefixes, "conv_id long, depth long, digest binary, parent binary, n_bytes long").write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_rows, n_convs = prefixes.agg(F.count("*"), F.count_if(F.col("depth") == 0)).first()
    many = min(SHARED_BY_MANY, n_convs // (4 * partitions))
    prefixes.groupBy("digest", "parent", "depth", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where(F.col("n_convs") > many).write.parquet(
        f"{folder}/shared")
    top = spark.read.parquet(f"{folder}/shared")

    subtree = F.min_by("digest", "depth").over(Window.partitionBy("conv_id"))
    below = prefixes.join(top.select("digest"), "digest", "left_anti").withColumn("subtree", subtree)
    shard = F.pmod(F.xxhash64("subtree"), F.lit(max(partitions, n_rows // SHARD_ROWS)))
    none = [F.lit(0).cast("long").alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
    _parts(below, F.col("digest") != F.col("subtree"), F.lit(1).cast("long").alias("n_convs"), *none, shard.alias("shard")).groupBy(
        "shard").applyInPandas(_accumulated, NODE).write.parquet(f"{folder}/subtrees")
    nodes = spark.read.parquet(f"{folder}/subtrees")

    hanging = nodes.where("NOT inner").groupBy(F.col("parent").alias("digest")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    sums = [F.coalesce(F.col(name), F.lit(0)).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
    finished = _parts(top.join(hanging, "digest", "left"), F.col("depth") > 0, "n_convs", *sums).groupBy().applyInPandas(
        _accumulated, NODE)
    cut = nodes.drop("parent_conv_id").where("NOT inner").join(
        top.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return nodes.where("inner").unionByName(cut).unionByName(finished).drop("inner").join(
        _hashed_ends(prefixes), "digest", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
