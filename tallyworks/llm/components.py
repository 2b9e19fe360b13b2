"""Connected components of a graph given as a table of links, by alternating stars.

Each round hangs every node's larger neighbours on its smallest one, then its
smaller ones; the number of rounds grows with the logarithm of the longest
chain.  Rounds are written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyworks.session import run_dir


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones) to its smallest neighbour."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = edges.join(least, "a")
    moved = joined.where("b > a") if larger else joined.where("b != least").unionByName(
        least.select("a", F.col("a").alias("b"), "least"))
    return moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Null ends and links of a node to itself give no row.  No links: no rows.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    mark, turn = None, 0
    while True:
        path = f"{folder}/{turn}"
        edges.distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark, turn = now, turn + 1
        edges = _hang(_hang(edges, True), False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
