"""Jobs over configuration texts (``conf_records``) and postal-area JSON lines (``zip_lines``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import config_records as conf
from tallyworks.operators import postal
from tallyworks.operators.describe import describe_column
from tallyworks.session import run_dir
from tallyworks.sinks.tables import ensure_database, replace_table
from tallyworks.sources.tables import read_table


def conf_key_values(spark: SparkSession, tables: str) -> DataFrame:
    """The effective key/value pairs of every configuration text."""
    return conf.key_values(read_table(spark, tables, "conf_records", "conf_id", "conf_type", "content"))


def conf_invalid_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records that are neither comments nor empty but give no key and value."""
    return conf.invalid_records(read_table(spark, tables, "conf_records", "conf_id", "conf_type", "content"))


def _zip_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "zip_lines", "line_id", "value")


def postal_json_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object."""
    return postal.rejects(_zip_lines(spark, tables))


def postal_areas_over_40000(spark: SparkSession, tables: str, threshold: int = 40000) -> DataFrame:
    """City, population, state and id of the areas with population above ``threshold``."""
    return (postal.areas(_zip_lines(spark, tables)).where(F.col("pop") > threshold)
            .select("line_id", "city", "pop", "state", "_id"))


def postal_area_table(spark: SparkSession, tables: str, table: str = "postal.areas",
                      output: str | None = None) -> DataFrame:
    """Parse the lines, summarize them and replace a managed table holding every area.

    Malformed lines and the population statistics are written under
    ``output``; the parsed rows are registered as a view, the areas above
    40,000 are selected through it, and the managed table is replaced from the
    view.  Returns this version of the table, which later runs leave readable.
    """
    base = output or run_dir(spark, "postal")
    lines = _zip_lines(spark, tables)
    postal.parsed(lines).write.mode("overwrite").parquet(os.path.join(base, "parsed"))  # one parse for all outputs
    rows = spark.read.parquet(os.path.join(base, "parsed"))
    rows.where("reject IS NOT NULL").select("line_id", F.col("reject").alias("value")).write.mode("overwrite").parquet(
        os.path.join(base, "rejects"))
    parsed = rows.where("reject IS NULL").drop("reject")
    describe_column(parsed, "pop").write.mode("overwrite").parquet(os.path.join(base, "pop_statistics"))
    view = table.replace(".", "_") + "_parsed"
    parsed.createOrReplaceTempView(view)
    spark.sql(f"SELECT city, pop, state, _id FROM {view} WHERE pop > :threshold",
              args={"threshold": 40000}).write.mode("overwrite").parquet(os.path.join(base, "over_40000"))
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    return replace_table(spark.table(view), table).select(*postal.AREA_COLUMNS)


# -- reference SQL ----------------------------------------------------------

_RECORDS_SQL = """
(SELECT conf_id, CAST(pos - 1 AS INTEGER) AS position, record, trimmed,
        regexp_replace(regexp_replace(pieces[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '"', '', 'g') AS key,
        CASE WHEN len(pieces) = 2
             THEN regexp_replace(regexp_replace(pieces[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '"', '', 'g')
             ELSE '' END AS value
 FROM (SELECT *, string_split(regexp_replace(trimmed, '=+$', ''), '=') AS pieces
       FROM (SELECT conf_id, pos, record, regexp_replace(record, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS trimmed
             FROM (SELECT conf_id, unnest(recs) AS record, unnest(generate_series(1, len(recs))) AS pos
                   FROM (SELECT conf_id, CASE WHEN conf_type = '-s' THEN string_split(content, ';')
                                              ELSE string_split(content, chr(10)) END AS recs
                         FROM conf_records)))))
"""
_KIND_SQL = """CASE WHEN record = '' OR starts_with(record, '#') THEN 'skip'
     WHEN NOT (length(trimmed) >= 2 AND contains(trimmed, '=') AND NOT starts_with(trimmed, '=')) OR key = '' THEN 'invalid'
     ELSE 'pair' END"""

CONF_KEY_VALUES_SQL = f"""
SELECT conf_id, key, arg_max(value, position) AS value
FROM {_RECORDS_SQL} WHERE {_KIND_SQL} = 'pair' GROUP BY conf_id, key
"""
CONF_INVALID_RECORDS_SQL = f"SELECT conf_id, position, record FROM {_RECORDS_SQL} WHERE {_KIND_SQL} = 'invalid'"

_OBJECT_LINES_SQL = """
(SELECT line_id, value FROM zip_lines
 WHERE NOT regexp_full_match(value, '[ \\t\\n\\x0B\\f\\r]*')
   AND coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false))
"""
POSTAL_AREAS_SQL = f"""
SELECT line_id,
       CASE WHEN json_type(value, '$._id') = 'VARCHAR' THEN json_extract_string(value, '$._id') END AS _id,
       CASE WHEN json_type(value, '$.city') = 'VARCHAR' THEN json_extract_string(value, '$.city') END AS city,
       CAST(json_extract(value, '$.loc') AS DOUBLE[]) AS loc,
       CASE WHEN json_type(value, '$.pop') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.pop') AS BIGINT) END AS pop,
       CASE WHEN json_type(value, '$.state') = 'VARCHAR' THEN json_extract_string(value, '$.state') END AS state
FROM {_OBJECT_LINES_SQL}
"""
POSTAL_AREAS_OVER_40000_SQL = f"SELECT line_id, city, pop, state, _id FROM ({POSTAL_AREAS_SQL}) WHERE pop > 40000"
POSTAL_JSON_REJECTS_SQL = """
SELECT line_id, value FROM zip_lines
WHERE NOT regexp_full_match(value, '[ \\t\\n\\x0B\\f\\r]*')
  AND NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
"""
