"""Books that share readers: "who reserved this also reserved that"."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUSIEST = 8  # students with the most books, whose books are not paired with each other
SPREAD = 4  # tasks for the pairs of books, for each task that a shuffle has otherwise


def readers(books: DataFrame, *reservations: DataFrame) -> DataFrame:
    """Each (book_id, student_id) once, for the books of the catalog."""
    pairs = reservations[0].select("book_id", "student_id")
    for more in reservations[1:]:
        pairs = pairs.unionByName(more.select("book_id", "student_id"))
    return (pairs.where(F.col("student_id").isNotNull()).distinct()
            .join(books.select("book_id"), "book_id", "left_semi"))


def similar_books(readers: DataFrame, top: int = 10) -> DataFrame:
    """For every book the ``top`` others with the largest share of common readers.

    Each pair of books is counted once, smaller id first, and counts are summed
    up before they are shuffled.  The BUSIEST students would make pairs of all
    their books, so they are only marked on each book, one bit for a student.
    Books that share no one else rank by their number of readers, so that
    ``_nearest_by_busiest`` finds the best of them without making pairs.

    A student has several books, so there are many more pairs than readers.
    They are dealt out to SPREAD times as many tasks, which then can sort theirs
    in memory.
    """
    tasks = SPREAD * int(readers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    busiest = readers.groupBy("student_id").count().orderBy(F.desc("count"), "student_id").limit(BUSIEST)
    bits = busiest.select("student_id", F.expr("shiftleft(1, row_number() OVER (ORDER BY count DESC, student_id) - 1)").alias("bit"))
    marked = readers.join(F.broadcast(bits), "student_id", "left")
    sizes = marked.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bit"), F.lit(0)).alias("busy"))

    others = marked.where(F.col("bit").isNull()).repartition(tasks, "student_id")
    left = others.select("student_id", F.col("book_id").alias("a"))
    right = others.select("student_id", F.col("book_id").alias("b"))
    shared = (left.join(right, "student_id").where(F.col("a") < F.col("b"))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    dealt = sizes.repartition(tasks, "book_id")  # both sides of a join, or it would have the usual number of tasks
    counted = (shared.repartition(tasks, "a")
               .join(dealt.select(F.col("book_id").alias("a"), F.col("n").alias("n_a"), F.col("busy").alias("busy_a")), "a")
               .repartition(tasks, "b")
               .join(dealt.select(F.col("book_id").alias("b"), F.col("n").alias("n_b"), F.col("busy").alias("busy_b")), "b")
               .withColumn("shared_readers", F.col("shared") + F.bit_count(F.col("busy_a").bitwiseAND(F.col("busy_b"))))
               .withColumn("readers", F.col("n_a") + F.col("n_b") - F.col("shared_readers")))
    both = F.explode(F.array(F.struct(F.col("a").alias("book_id"), F.col("b").alias("other_book_id")),
                             F.struct(F.col("b").alias("book_id"), F.col("a").alias("other_book_id"))))
    rated = (counted.select(both.alias("pair"), "shared_readers", "readers").select("pair.*", "shared_readers", "readers")
             .unionByName(_nearest_by_busiest(sizes, top))
             .withColumn("similarity", F.col("shared_readers") / F.col("readers")))

    # A pair may come from both sides; the one that counts all its readers is the more similar.
    best = Window.partitionBy("book_id").orderBy(F.desc("similarity"), "other_book_id")
    once = Window.partitionBy("book_id", "other_book_id").orderBy(F.desc("similarity"))
    return (rated.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= 2 * top)
            .withColumn("copy", F.row_number().over(once)).where(F.col("copy") == 1)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("book_id", "rank", "other_book_id", "shared_readers", "similarity"))


def _nearest_by_busiest(sizes: DataFrame, top: int) -> DataFrame:
    """For each book the others that are most similar if only the busiest students count as shared.

    Among books that share equally many of them with a book, those with the
    fewest readers are the nearest.  That holds for all books with the same
    busiest students, so it is worked out once for each set of them.
    """
    def fewest_readers(books: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy("n_other", "other_book_id")
        return books.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top + 1).drop("place")

    books = sizes.where(F.col("busy") > 0)
    nearest = fewest_readers(books.select(F.col("book_id").alias("other_book_id"), F.col("n").alias("n_other"),
                                          F.col("busy").alias("busy_other")), "busy_other")
    common = F.bit_count(F.col("busy").bitwiseAND(F.col("busy_other"))).cast("long")
    matched = fewest_readers(books.select("busy").distinct().crossJoin(F.broadcast(nearest))
                             .withColumn("shared_readers", common).where(F.col("shared_readers") > 0),
                             "busy", "shared_readers")
    # At most 2 ** BUSIEST sets, each with some books for every number of shared students.
    return books.join(F.broadcast(matched), "busy").where(F.col("book_id") != F.col("other_book_id")).select(
        "book_id", "other_book_id", "shared_readers",
        (F.col("n") + F.col("n_other") - F.col("shared_readers")).alias("readers"))
