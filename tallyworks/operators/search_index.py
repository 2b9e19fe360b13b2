"""A search index over text files: each word of a file, weighted by its rarity in the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import words


def weighted_words(lines: DataFrame) -> DataFrame:
    """``file, word, count, files_with_word, weight`` with weight = count * ln(files / files_with_word)."""
    files = lines.select("file").distinct().count()
    counts = (lines.select("file", F.explode(words("value")).alias("word"))
              .groupBy("file", "word").agg(F.count(F.lit(1)).alias("count")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files_with_word"))
    return counts.join(spread, "word").select(
        "file", "word", "count", "files_with_word",
        (F.col("count") * F.log(F.lit(float(files)) / F.col("files_with_word"))).alias("weight"))


def write_index(index: DataFrame, path: str) -> None:
    """Store the index in word order, so that a lookup reads only the row groups that can hold its word."""
    index.repartitionByRange("word", "file").sortWithinPartitions("word", "file").write.parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files holding ``word`` (in any case), best first."""
    return spark.read.parquet(path).where(F.col("word") == word.lower()).orderBy(F.desc("weight"), "file")
