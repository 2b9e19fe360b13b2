"""Personal data in texts: fixed kinds by pattern, further identifiers by the words before them.

The fixed kinds are the seed of a bootstrap.  A context is the two words before
an identifier.  Spark scores the graph of contexts and identifiers in turns: a
context is trusted if most identifiers after it are known, an identifier becomes
known if a trusted context precedes it.  Its shape is a weaker sign: if most
identifiers of that shape are known, a less trusted context is enough.  Turns go
on until nothing changes; then the identifiers that no fixed kind covers are
marked where their context is trusted.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyworks.session import run_dir
from tallyworks.sources.tables import read_table

# Possessive quantifiers, and starts only where a run of the first class starts,
# keep matching linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "id"]
IDENTIFIER = r"(?<![A-Za-z0-9])(?=[A-Za-z-]{0,24}[0-9])[A-Za-z0-9]++(?:[._@-][A-Za-z0-9]++)*+"
LEAST_LENGTH = 6      # letters and digits of an identifier
CONTEXT = 100         # characters that two words may take up, blanks included, to be a context
LEAST_TRUST = 0.8     # share of known identifiers after a trusted context
SHAPED_TRUST = 0.5    # the same before an identifier whose shape is mostly that of known ones
LEAST_SUPPORT = 3     # different known identifiers after a trusted context
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]|)"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double, less 9 above 9."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.length(F.regexp_replace(value, "[^A-Za-z0-9]", "")) >= LEAST_LENGTH if kind == "id" else F.lit(True)


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Valid matches as an array of (start, kind number, end, value); characters count from 0."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    none = "array<struct<start:int,kind:int,end:int,value:string>>"

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda a, b: F.struct(a.alias("between"), b.alias("value")))
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(none).alias("spans")), add)["spans"]
    return F.when(F.size(found) > 0, F.filter(placed, lambda span: _valid(kind, span["value"]))).otherwise(
        F.array().cast(none))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span in order, comma-joined."""
    name = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
    return F.array_join(F.transform(F.array_sort(spans), lambda span: F.concat_ws(
        ":", name(span), span["start"].cast("string"), span["end"].cast("string"))), ",")


def _marked(docs: DataFrame) -> DataFrame:
    """Fixed kinds of every row as ``fixed``; these and all other identifiers with their contexts as ``led``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    for kind, pattern in PATTERNS.items():
        rows = rows.withColumn(kind, matches(F.col("text"), kind, pattern))
    rows = rows.select("*", F.concat(*PATTERNS).alias("fixed"), matches(F.col("text"), "id", IDENTIFIER).alias("others"),
                       F.concat(F.lit(" "), "text").alias("opened"))

    def with_context(known: bool):
        def add(span: Column) -> Column:
            before = F.substring(F.col("opened"), F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1,
                                 F.least(span["start"], F.lit(CONTEXT)) + 1)
            words = F.regexp_extract(F.reverse(F.lower(before)), r"^\s*+(\S++\s++\S++)\s", 1)  # whole words only
            shape = F.regexp_replace(F.regexp_replace(span["value"], "[0-9]+", "9"), "[A-Za-z]+", "a")
            return F.struct(span.alias("span"), F.when(words != "", F.xxhash64(words)).alias("context"),
                            F.xxhash64(span["value"]).alias("value"), F.xxhash64(shape).alias("shape"),
                            F.lit(int(known)).alias("known"))
        return add

    whole = F.filter("fixed", lambda span: ~F.exists("fixed", lambda own: (own["start"] <= span["start"]) & (
        span["end"] <= own["end"]) & (own["end"] - own["start"] > span["end"] - span["start"])))
    free = F.filter("others", lambda span: ~F.exists("fixed", lambda own: (own["start"] < span["end"]) & (
        span["start"] < own["end"])))
    led = F.concat(F.transform(whole, with_context(True)), F.transform(free, with_context(False)))
    return rows.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS), "fixed",
                       F.filter(led, lambda one: one["context"].isNotNull()).alias("led"))


def trusted_identifiers(edges: DataFrame, folder: str) -> DataFrame:
    """(context, value) to trust, from ``edges`` (context, value, shape, known); turns are kept in ``folder``."""
    spark = edges.sparkSession
    edges = edges.groupBy("context", "value").agg(F.min("shape").alias("shape"), F.max("known").alias("known"))
    before = None
    for turn in count():
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        contexts = edges.groupBy("context").agg(F.avg("known").alias("trust"), F.sum("known").alias("support")).where(
            (F.col("trust") >= SHAPED_TRUST) & (F.col("support") >= LEAST_SUPPORT)).select("context", "trust")
        shapes = edges.groupBy("shape").agg(F.avg("known").alias("likeness")).where(F.col("likeness") >= 0.5)
        trusted = edges.join(contexts, "context").join(shapes, "shape", "left").where(
            (F.col("trust") >= LEAST_TRUST) | F.col("likeness").isNotNull()).select("context", "value")
        known = edges.agg(F.sum("known")).first()[0]  # only grows, so an equal sum means that nothing changed
        if known == before:
            return trusted
        before = known
        reached = trusted.select("value").distinct().withColumn("reached", F.lit(1))
        edges = edges.join(reached, "value", "left").select(
            "context", "value", "shape", F.greatest("known", F.coalesce("reached", F.lit(0))).alias("known"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every row of ``docs`` (doc_id, text), one row each.

    n_email, n_ip, n_card and n_phone count the fixed kinds; base_sha256 is the
    digest of their list.  ``spans`` lists these and the identifiers found by
    trusted contexts (kind ``id``) as kind:start:end, in code points, ends
    exclusive.  ``found`` has the same as an array.  Null texts are empty.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "personal-data")
    path = f"{folder}/marked"
    _marked(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    marked = spark.read.parquet(path)
    led = marked.select("row", F.explode("led").alias("one")).select("row", "one.*")
    trusted = trusted_identifiers(led.select("context", "value", "shape", "known"), f"{folder}/turns")
    fresh = led.where("known = 0").join(trusted, ["context", "value"]).groupBy("row").agg(F.collect_list("span").alias("fresh"))
    return marked.join(fresh, "row", "left").withColumn(
        "found", F.concat("fixed", F.coalesce("fresh", F.slice("fixed", 1, 0)))).select(
        "doc_id", *(f"n_{kind}" for kind in PATTERNS), F.sha2(_listed(F.col("fixed")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"), "found")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of all documents."""
    return find_personal_data(read_table(spark, tables, "documents", "doc_id", "text")).drop("found")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind in brackets; n_chars follows the text.

    Places are looked up by the text itself, so rows without an id, or that share
    one, are masked like any others.  Null texts stay null.
    """
    digest = F.unhex(F.sha2(F.col("text"), 256))
    found = find_personal_data(docs.select(digest.alias("doc_id"), "text")).where(F.size("found") > 0).groupBy("doc_id").agg(
        F.first("found").alias("places"))
    text = F.col("doc.text")

    def put(state: Column, span: Column) -> Column:
        name = F.element_at(F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS)), span["kind"] + 1)
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), state["text"].alias("text"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["text"], before, name).alias("text")))

    masked = F.aggregate(F.array_sort("places"), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), put,
                         lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    return docs.select(digest.alias("digest"), F.struct(*(docs[name] for name in docs.columns)).alias("doc")).join(
        found, F.col("digest") == F.col("doc_id"), "left").select(
        "doc", F.when(F.col("places").isNull(), text).otherwise(masked).alias("masked")).select(*(
            {"text": F.col("masked").alias("text"),
             "n_chars": F.length("masked").cast(dict(docs.dtypes).get("n_chars", "long")).alias("n_chars")}.get(
                name, F.col("doc")[name].alias(name)) for name in docs.columns))
