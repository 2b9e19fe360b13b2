"""Postal-area JSON lines: parsing, rejects and the population filter.

Each line is parsed once into a ``VARIANT`` with ``try_parse_json``, which
keeps the JSON type of every value.  That tells an integer ``pop`` apart
from a quoted or fractional one without a second pass or a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON types as reported by schema_of_variant for the accepted field types.
_INTEGER_TYPE = "BIGINT"
_STRING_TYPE = "STRING"
_END = "~end~"  # stands after the line while it is parsed

AREA_COLUMNS = ["line_id", "_id", "city", "loc", "pop", "state"]


def _field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def _typed(doc: Column, name: str, json_type: str, spark_type: str) -> Column:
    v = _field(doc, name)
    return F.when(F.schema_of_variant(v) == json_type, F.try_variant_get(doc, f"$.{name}", spark_type))


def blank(line: Column) -> Column:
    """An empty or all-whitespace line: neither parsed nor rejected."""
    return line.rlike("\\A[ \\t\\n\\x0B\\f\\r]*\\z")


def with_document(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``doc``: the line as a JSON object, null when it is not exactly one object."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # a repeated field is valid JSON
    # As the first of two array elements, a line can hide neither a second value nor trailing text.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(text_col), F.lit(f',"{_END}"]')))
    element = lambda k, kind: F.try_variant_get(parsed, f"$[{k}]", kind)
    alone = (element(1, "string") == _END) & element(2, "variant").isNull()
    is_object = F.schema_of_variant(element(0, "variant")).startswith("OBJECT")
    return lines.withColumn("doc", F.when(alone & is_object, element(0, "variant")))


def areas(lines: DataFrame, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """``line_id, _id, city, loc, pop, state`` of every line holding one JSON object."""
    return parsed(lines, id_col, text_col).where("reject IS NULL").drop("reject")


def parsed(lines: DataFrame, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """The area of every non-blank line, and in ``reject`` the line itself if it is not one JSON object.

    Strings are taken only when the JSON value is a string; ``pop`` only when
    it is an integer (a quoted, fractional or null value gives null); ``loc``
    is the array of numbers as doubles.
    """
    docs = with_document(lines.where(~blank(F.col(text_col))), text_col)
    doc = F.col("doc")
    return docs.select(
        id_col,
        _typed(doc, "_id", _STRING_TYPE, "string").alias("_id"),
        _typed(doc, "city", _STRING_TYPE, "string").alias("city"),
        F.try_variant_get(doc, "$.loc", "array<double>").alias("loc"),
        _typed(doc, "pop", _INTEGER_TYPE, "bigint").alias("pop"),
        _typed(doc, "state", _STRING_TYPE, "string").alias("state"),
        F.when(doc.isNull(), F.col(text_col)).alias("reject"))


def rejects(lines: DataFrame, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, unchanged."""
    docs = with_document(lines.where(~blank(F.col(text_col))), text_col)
    return docs.where(F.col("doc").isNull()).select(id_col, text_col)


def state_populations(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Per state: areas, cities, population, and the largest and smallest city.

    Equal lines count once; an area needs a city, a state and an integer
    population.  Among equally large cities the first by name is shown.
    """
    once = lines.select(text_col).distinct()
    counted = areas(once, text_col, text_col).where("city IS NOT NULL AND state IS NOT NULL AND pop IS NOT NULL")
    cities = (counted.groupBy("state", F.upper(F.trim("city")).alias("city"))
              .agg(F.count(F.lit(1)).alias("areas"), F.sum("pop").alias("pop")))
    largest = F.min(F.struct((-F.col("pop")).alias("order"), "city", "pop"))
    smallest = F.min(F.struct("pop", "city"))
    states = cities.groupBy("state").agg(
        F.sum("areas").alias("areas"), F.count(F.lit(1)).alias("cities"), F.sum("pop").alias("population"),
        largest.alias("l"), smallest.alias("s"))
    return states.select(
        "state", "areas", "cities", "population", (F.col("population") / F.col("cities")).alias("mean_city_population"),
        F.col("l.city").alias("largest_city"), F.col("l.pop").alias("largest_population"),
        F.col("s.city").alias("smallest_city"), F.col("s.pop").alias("smallest_population"))
