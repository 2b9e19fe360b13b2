"""Book reservations decided in bulk: first come, first served, one copy per student.

A request is processed as a transaction that (1) takes one copy if stock is
left, (2) inserts the (book, student) pair unless it is already held, and (3)
rolls the copy back when the pair was held.  Because stock never rises, the
sequential outcome has a closed form over a table of requests ordered by
``seq``:

* ``fresh``: the pair is not held and this is its first request;
* ``taken``: the number of earlier fresh requests for the same book;
* ``state`` is 0 (no stock) when ``taken >= stock``, else -1 (repeat) when
  not fresh, else 1 (reserved), and a reservation leaves ``stock - taken - 1``.

``taken`` is a running count per book; a hot book is split over ranges of
``seq`` by ``running_aggregate``.  Requests without a student are rejected
before any of this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.prefix import running_aggregate

# Outcome codes and their labels: reserved, out of stock, repeat request,
# system error.
STATE_LABELS = {1: "预约成功", 0: "库存不足", -1: "重复预约", -2: "系统异常"}
# Error text of a request without a student id ("student id must not be empty").
MISSING_STUDENT_ERROR = "学号不能为空"

PAIR = ["book_id", "student_id"]


def state_label(code) -> Column:
    """The label of an outcome code; unknown codes give null."""
    c = F.col(code) if isinstance(code, str) else code
    pairs = []
    for k, v in STATE_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered requests are exact copies."""
    return requests.dropDuplicates(["seq"])


def held_pairs(appointments: DataFrame) -> DataFrame:
    """Held (book_id, student_id) pairs, each once, with their own time."""
    return appointments.dropDuplicates(PAIR)


def first_requests(valid: DataFrame, held: DataFrame) -> DataFrame:
    """Add ``fresh``: the pair is not held and no smaller ``seq`` asked for it."""
    first = valid.groupBy(*PAIR).agg(F.min("seq").alias("first_seq"))
    flags = held.select(*PAIR).withColumn("held", F.lit(True))
    return (valid.join(first, PAIR).join(flags, PAIR, "left")
            .withColumn("fresh", F.col("held").isNull() & (F.col("seq") == F.col("first_seq")))
            .drop("first_seq", "held"))


def decide(books: DataFrame, appointments: DataFrame, requests: DataFrame,
           seq_splits=None) -> DataFrame:
    """One row per distinct request with its outcome.

    Columns: ``seq, book_id, student_id, request_time, success, state,
    state_info, number_after, name``; ``name`` is the book's title for
    reservations, used by the JSON envelope.
    """
    reqs = distinct_requests(requests.select("seq", "book_id", "student_id", "request_time"))
    valid = reqs.where(F.col("student_id").isNotNull())
    rejected = reqs.where(F.col("student_id").isNull())

    flagged = first_requests(valid, held_pairs(appointments.select(*PAIR)))
    counted = running_aggregate(flagged, F.col("fresh").cast("long"), order=["seq"], keys=["book_id"],
                                how="sum", inclusive=False, out="taken", splits=seq_splits)
    stock = books.select("book_id", F.col("number").alias("stock"), "name")
    stocked = counted.join(stock, "book_id", "left").withColumn("stock", F.coalesce("stock", F.lit(0)))
    state = (F.when(F.col("taken") >= F.col("stock"), F.lit(0))
             .when(~F.col("fresh"), F.lit(-1)).otherwise(F.lit(1)))
    decided = (stocked.withColumn("state", state)
               .select("seq", "book_id", "student_id", "request_time",
                       F.lit(True).alias("success"), "state",
                       state_label("state").alias("state_info"),
                       F.when(F.col("state") == 1,
                              (F.col("stock") - F.col("taken") - 1).cast("int")).alias("number_after"),
                       F.when(F.col("state") == 1, F.col("name")).alias("name")))
    refused = rejected.select("seq", "book_id", "student_id", "request_time",
                              F.lit(False).alias("success"), F.lit(None).cast("int").alias("state"),
                              F.lit(None).cast("string").alias("state_info"),
                              F.lit(None).cast("int").alias("number_after"),
                              F.lit(None).cast("string").alias("name"))
    return decided.unionByName(refused)


OUTCOME_COLUMNS = ["seq", "book_id", "student_id", "success", "state", "state_info", "number_after"]


def next_books(books: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Books after the batch: each stock reduced by its reservations."""
    taken = outcomes.where(F.col("state") == 1).groupBy("book_id").agg(F.count(F.lit(1)).alias("taken"))
    return (books.join(taken, "book_id", "left")
            .select("book_id", "name", (F.col("number") - F.coalesce("taken", F.lit(0))).cast("int").alias("number")))


def next_appointments(appointments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Held pairs with their own time plus the new reservations, timed at their request."""
    held = held_pairs(appointments).select(*PAIR, "appoint_time")
    new = outcomes.where(F.col("state") == 1).select(*PAIR, F.col("request_time").alias("appoint_time"))
    return held.unionByName(new)


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Per requested book: requests and their split by outcome."""
    return outcomes.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("state") == 1, 1)).alias("reserved"),
        F.count(F.when(F.col("state") == 0, 1)).alias("no_stock"),
        F.count(F.when(F.col("state") == -1, 1)).alias("repeats"),
        F.count(F.when(~F.col("success"), 1)).alias("rejected"))


def result_envelopes(outcomes: DataFrame) -> DataFrame:
    """``seq, json``: the service's ``{success, data, error}`` envelope per request.

    Null fields are written, not omitted.
    """
    book = F.struct(F.col("book_id").alias("bookId"), F.col("name").alias("name"),
                    F.col("number_after").alias("number"))
    appointment = F.when(F.col("state") == 1, F.struct(
        F.col("book_id").alias("bookId"), F.col("student_id").alias("studentId"),
        F.date_format("request_time", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("appointTime"),
        book.alias("book")))
    data = F.when(F.col("success"), F.struct(
        F.col("book_id").alias("bookId"), F.col("state").alias("state"),
        F.col("state_info").alias("stateInfo"), appointment.alias("appointment")))
    envelope = F.struct(F.col("success").alias("success"), data.alias("data"),
                        F.when(~F.col("success"), F.lit(MISSING_STUDENT_ERROR)).alias("error"))
    return outcomes.select("seq", F.to_json(envelope, {"ignoreNullFields": "false"}).alias("json"))


def insert_if_absent(appointments: DataFrame, requests: DataFrame) -> DataFrame:
    """Per distinct request with a student: ``inserted`` 1 for the first request of an unheld pair."""
    valid = distinct_requests(requests.select("seq", "book_id", "student_id", "request_time")).where(
        F.col("student_id").isNotNull())
    flagged = first_requests(valid, held_pairs(appointments.select(*PAIR)))
    return flagged.select("seq", "book_id", "student_id", "request_time",
                          F.col("fresh").cast("int").alias("inserted"))


def guarded_decrement(books: DataFrame, requests: DataFrame) -> DataFrame:
    """Per book: distinct requests, copies applied without going below zero, stock after."""
    per_book = (distinct_requests(requests.select("seq", "book_id"))
                .groupBy("book_id").agg(F.count(F.lit(1)).alias("requests")))
    joined = books.select("book_id", "number").join(per_book, "book_id", "left")
    requests_n = F.coalesce(F.col("requests"), F.lit(0)).cast("long")
    applied = F.least(requests_n, F.greatest(F.col("number"), F.lit(0)).cast("long"))
    return joined.select("book_id", requests_n.alias("requests"), applied.alias("applied"),
                         (F.col("number") - applied).cast("int").alias("number_after"))


def waiting_list(books: DataFrame, appointments: DataFrame, requests: DataFrame, seq_splits=None) -> DataFrame:
    """The students still waiting for each book, in the order they will be served.

    A pair that is not held stands in line at its first request; the first
    ``number`` pairs of a book get a copy.  Copies of a request change
    neither its pair's first ``seq`` nor the time of it.
    """
    line = (requests.where(F.col("student_id").isNotNull()).groupBy(*PAIR)
            .agg(F.min("seq").alias("first_seq"), F.min_by("request_time", "seq").alias("waiting_since"))
            .join(appointments.select(*PAIR), PAIR, "left_anti"))
    placed = running_aggregate(line, F.lit(1).cast("long"), order=["first_seq"], keys=["book_id"],
                               out="place", splits=seq_splits)
    stock = books.select("book_id", F.greatest(F.col("number"), F.lit(0)).cast("long").alias("stock"))
    return (placed.join(stock, "book_id").where(F.col("place") > F.col("stock"))
            .select("book_id", (F.col("place") - F.col("stock")).alias("position"), "student_id",
                    "first_seq", "waiting_since"))
