"""Near-copies by n-gram Jaccard similarity, as a blocked sparse product of documents and n-grams.

The incidence of documents and word 5-grams is cut into column blocks by the
n-gram's hash.  A block finds the n-grams that more than one text holds; only
those can count towards an overlap.  Texts whose shared n-grams fall below the
bound that their size sets are discarded.  Of the rest, two texts can only link
if they hold one of their rarest shared n-grams in common.  Texts that such
n-grams join form a cluster, whose overlap counts are accumulated together.
Where an n-gram joins few texts but chains of them join many, as in texts put
together from stock sentences, the texts of each n-gram are compared instead, so
the work follows the pairs that can link.  Equal texts are one row of the matrix
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyworks.llm.batches import hold_texts_in_small_batches
from tallyworks.llm.components import components
from tallyworks.llm.shingles import mix, shingle_rows
from tallyworks.session import run_dir
from tallyworks.sources.tables import read_table

BLOCK_CELLS = 500_000   # cells of the incidence in one column block
CHUNK_TEXTS = 2_000       # texts of a cluster whose overlaps one task counts against another such chunk
COMMON_SHARE = 1 / 500    # an n-gram in a larger share of the texts skips the column blocks
TEXTS_AT_ONCE = 400     # texts hashed in one go
COMMON = np.int64(1 << 62)
SIZES = pa.schema([(name, pa.int64()) for name in ("doc_id", "n", "set_key", "gram", "texts")])


def _needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Least overlap of a set of each size with any set it links to."""
    return -(-sizes * percent // 100)


def _pieces(batches: Iterator[pa.RecordBatch], width: int):
    """Of some texts at a time: their ids, set sizes and set keys, then the n-gram and owner of each cell."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            ids, texts = batch.slice(at, TEXTS_AT_ONCE).columns
            rows, grams = shingle_rows(texts.to_pylist(), width)
            sizes = np.bincount(rows, minlength=len(ids))
            ends = np.cumsum(sizes)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(1)))])
            keys = mix((sums[ends] - sums[ends - sizes]) * np.uint64(2) + sizes.astype(np.uint64)).view(np.int64)
            first = np.isin(rows, np.unique(keys, return_index=True)[1])  # equal sets are one row of the matrix
            yield ids, sizes, keys, grams[first].view(np.int64), keys[rows[first]]


def _sizes(width: int, share: float):
    """(doc_id, n, set_key) of documents, and (gram, texts) of n-grams that many texts of a piece hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes, keys, grams, owners in _pieces(batches, width):
            none = pa.nulls(len(ids), pa.int64())
            yield pa.record_batch([ids, pa.array(sizes, pa.int64()), pa.array(keys), none, none], SIZES)
            found, counts = np.unique(grams, return_counts=True)
            often = counts >= max(2, share * len(np.unique(owners)))
            none = pa.nulls(int(often.sum()), pa.int64())
            yield pa.record_batch([none, none, none, pa.array(found[often]), pa.array(counts[often])], SIZES)
    return run


def _deal(width: int, common: np.ndarray, blocks: int):
    """Cells dealt to column blocks; those of common n-grams to blocks below 0, piece by piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, keys, grams, owners in _pieces(batches, width):
            block = ((grams.view(np.uint64) >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)
            if len(common):
                near = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                block[common[near] == grams] = -1 - int(keys[0]) % blocks
            order = np.argsort(block, kind="stable")
            found, starts = np.unique(block[order], return_index=True)
            cut = lambda values: [x.tobytes() for x in np.split(values[order], starts[1:])] if len(found) else []
            yield pa.record_batch([pa.array(found, pa.int32()), pa.array(cut(grams), pa.binary()),
                                   pa.array(cut(owners), pa.binary())], ["block", "grams", "owners"])
    return run


def _by_owner(owners: np.ndarray, grams: np.ndarray, texts: np.ndarray) -> pd.DataFrame:
    order = np.argsort(owners, kind="stable")
    found, starts = np.unique(owners[order], return_index=True)
    cut = lambda values: [x.tobytes() for x in np.split(values[order], starts[1:])] if len(found) else []
    return pd.DataFrame({"set_key": found, "grams": cut(grams), "texts": cut(texts)})


def _shared_in_block(block: tuple, part: pd.DataFrame) -> pd.DataFrame:
    """Of one column block: per text its n-grams that other texts hold too, with how many hold them."""
    grams = np.frombuffer(b"".join(part["grams"]), np.int64)
    owners = np.frombuffer(b"".join(part["owners"]), np.int64)
    if block[0] < 0:
        return _by_owner(owners, grams, np.full(len(grams), COMMON))
    order = np.argsort(grams)
    grams, owners = grams[order], owners[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    held = np.repeat(np.diff(np.append(starts, len(grams))), np.diff(np.append(starts, len(grams))))
    grams, owners = grams[held > 1], owners[held > 1]
    order = np.lexsort((owners, grams))  # a text that several batches hold counts once
    grams, owners = grams[order], owners[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    grams, owners = grams[fresh], owners[fresh]
    _, at, texts = np.unique(grams, return_inverse=True, return_counts=True)
    texts = texts[at].astype(np.int64)
    return _by_owner(owners[texts > 1], grams[texts > 1], texts[texts > 1])


def _rarest_keys(percent: int):
    """Texts with enough shared n-grams, each with those it must share one of with any partner."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, n, docs, grams, texts in batch[["set_key", "n", "docs", "grams", "texts"]].itertuples(index=False):
                grams = np.frombuffer(b"".join(grams), np.int64)
                texts = np.frombuffer(b"".join(texts), np.int64)
                grams, at = np.unique(grams, return_index=True)
                need = int(_needed(np.int64(n), percent))
                if len(grams) >= need:
                    rare = np.lexsort((grams, texts[at]))[: len(grams) - need + 1]
                    out.append((key, n, docs, grams.tobytes(), grams[rare]))
            yield pd.DataFrame(out, columns=["set_key", "n", "docs", "grams", "rare"])
    return run


def _overlaps(cells: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each row of a sparse matrix, given by the columns it holds: how many it has in common with every row."""
    lengths = np.array([len(row) for row in cells])
    _, columns = np.unique(np.concatenate(cells), return_inverse=True)
    rows = np.repeat(np.arange(len(cells)), lengths)[np.argsort(columns, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(columns))])
    ends = np.cumsum(lengths)
    for length, end in zip(lengths, ends):
        held = [rows[starts[c]: starts[c + 1]] for c in columns[end - length: end]]
        yield np.bincount(np.concatenate(held), minlength=len(cells)) if held else np.zeros(len(cells), np.int64)


def _links_of_chunks(percent: int):
    """Overlap counts of pairs of chunks, as links enough to join all texts that are linked.

    A link of a text to itself tells how many documents of the other chunk it links with.
    """
    def compare(this, across, keys, sizes, docs, chunks, grams, lists) -> Iterator[tuple]:
        met = [row[row < this] for row in lists]  # a pair that meets in several groups counts in the first
        before = _overlaps(met) if any(map(len, met)) else None
        joined = np.arange(len(keys))
        for i, overlap in enumerate(_overlaps([np.frombuffer(row, np.int64) for row in grams])):
            linked = 100 * overlap >= percent * (sizes + sizes[i] - overlap)
            linked[i] = False
            if across:
                linked &= chunks != chunks[i]
            if before is not None:
                linked &= next(before) == 0
            if not linked.any():
                continue
            yield keys[i], keys[i], docs[linked].sum()
            for other in np.unique(joined[linked & (joined != joined[i])]):
                yield keys[i], keys[np.flatnonzero(linked & (joined == other))[0]], 0
                joined[joined == other] = joined[i]

    def run(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values(["group", "i", "j"])
        pairs = task[["group", "i", "j"]].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(axis=1)]))
        columns = [task[name].to_numpy() for name in ("set_key", "n", "docs", "chunk", "grams", "lists")]
        across = task["across"].to_numpy()
        links = [link for start, end in zip(starts, [*starts[1:], len(task)]) if end - start > 1
                 for link in compare(pairs[start, 0], across[start], *(column[start:end] for column in columns))]
        return pd.DataFrame(links, columns=["a", "b", "links"])
    return run


def _groups_to_compare(rows: DataFrame, folder: str) -> DataFrame:
    """(set_key, group, lists): which texts of ``rows`` (set_key, rare) to compare with each other.

    A group is a cluster, or, in a large cluster where that means fewer pairs,
    the texts that hold the same rare n-gram.  N-grams with the same texts are one
    group; ``lists`` has all such groups of a text, and is empty for a cluster.
    """
    spark = rows.sparkSession
    rare = rows.select("set_key", F.explode("rare").alias("gram"))
    holders = rare.groupBy("gram").agg(F.count("*").alias("texts"), F.min("set_key").alias("head"),
                                       F.bit_xor(F.xxhash64("set_key")).alias("mark")).where("texts > 1")
    rare.join(holders, "gram").select("set_key", "head", "texts", F.xxhash64("texts", "head", "mark").alias("list")
                                      ).distinct().write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    clusters = components(lists.select(F.col("set_key").alias("a"), F.col("head").alias("b"))).withColumnRenamed("node", "set_key")
    large = clusters.groupBy("component").agg(F.count("*").alias("size")).where(F.col("size") > CHUNK_TEXTS)
    chained = lists.join(clusters, "set_key").join(large, "component").groupBy("component").agg(
        F.sum(F.col("texts").cast("double")).alias("pairs"), F.first("size").cast("double").alias("size")).where(
        "pairs < size * size").select("component")
    apart = lists.join(clusters.join(chained, "component", "left_semi"), "set_key").groupBy("set_key").agg(
        F.sort_array(F.collect_set("list")).alias("lists"))
    clusters.join(chained, "component", "left_anti").select(
        "set_key", F.col("component").alias("group"), F.array().cast("array<long>").alias("lists")).unionByName(
        apart.select("set_key", F.explode("lists").alias("group"), "lists")).write.parquet(f"{folder}/groups")
    return spark.read.parquet(f"{folder}/groups")


def near_copy_groups(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for every row of ``docs`` (doc_id, text).

    Two texts link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` %.  component_id is the smallest doc_id
    that links lead to, n_links the number of other rows that the row links with.
    Texts that are null or without words are alone.  A
    repeated row gives a row each time; rows with a null doc_id are compared
    like others and get the group's smallest id, null if it has none.  Sets are
    told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-copies")
    hold_texts_in_small_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts.mapInArrow(_sizes(width, COMMON_SHARE), "doc_id long, n long, set_key long, gram long, texts long"
                     ).write.parquet(f"{folder}/sizes")
    table = spark.read.parquet(f"{folder}/sizes")
    sets = table.where("n is not null").select("doc_id", "n", "set_key")

    totals = sets.agg(F.coalesce(F.sum("n"), F.lit(0)), F.approx_count_distinct("set_key")).first()
    often = table.where("gram is not null").groupBy("gram").agg(F.sum("texts").alias("texts")).where(
        F.col("texts") >= max(1000, COMMON_SHARE * totals[1])).select("gram")
    common = np.sort(often.toPandas()["gram"].to_numpy(np.int64))  # at most mean size / COMMON_SHARE numbers

    blocks = 12 + int(totals[0] // BLOCK_CELLS)
    shared = texts.mapInArrow(_deal(width, common, blocks), "block int, grams binary, owners binary").groupBy(
        "block").applyInPandas(_shared_in_block, "set_key long, grams binary, texts binary")
    sizes = sets.groupBy("set_key").agg(F.first("n").alias("n"), F.count("*").alias("docs"))
    held = shared.groupBy("set_key").agg(
        F.sum(F.length("grams") / 8).alias("held"), F.collect_list("grams").alias("grams"),
        F.collect_list("texts").alias("texts"))
    held.join(sizes, "set_key").where(F.col("held") * 100 >= F.col("n") * percent).select(
        "set_key", "n", "docs", "grams", "texts").mapInPandas(
        _rarest_keys(percent), "set_key long, n long, docs long, grams binary, rare array<long>").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    groups = _groups_to_compare(rows, folder)
    chunks = groups.groupBy("group").agg(F.ceil(F.count("*") / CHUNK_TEXTS).cast("int").alias("chunks"))
    members = rows.select("set_key", "n", "docs", "grams").join(groups, "set_key").join(
        chunks, "group").withColumn("chunk", F.pmod(F.xxhash64("set_key"), "chunks").cast("int"))
    cells = groups.join(chunks, "group").join(rows.select("set_key", "n"), "set_key").agg(
        F.coalesce(F.sum(F.col("n") * F.col("chunks")), F.lit(0))).first()[0]
    paired = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "group", F.least("chunk", "with").alias("i"), F.greatest("chunk", "with").alias("j"), "chunk", "set_key", "n", "docs",
        "grams", "lists", (F.col("chunk") != F.col("with")).alias("across"))
    paired.groupBy(F.pmod(F.xxhash64("group", "i", "j"), F.lit(12 + cells // BLOCK_CELLS)).alias("task")).applyInPandas(
        _links_of_chunks(percent), "a long, b long, links long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    none = F.lit(None).cast("long")
    known = components(links.select("a", "b")).select(
        F.col("node").alias("set_key"), "component", F.lit(0).alias("links")).unionByName(
        links.where("a = b").select(F.col("a").alias("set_key"), none.alias("component"), "links")).unionByName(
        sizes.where("docs > 1 and n > 0").select("set_key", none.alias("component"), (F.col("docs") - 1).alias("links"))).groupBy(
        "set_key").agg(F.max("component").alias("component"), F.sum("links").alias("n_links"))
    labelled = sets.where("n > 0").join(known, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "set_key").alias("label"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
    least = labelled.where("n_links > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(least, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "n_links").unionByName(
        sets.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"),
                                   F.lit(0).cast("long").alias("n_links")))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_copy_groups(read_table(spark, tables, "documents", "doc_id", "text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without those that near-copy an earlier one: of each group, the smallest doc_id stays."""
    groups = near_copy_groups(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
