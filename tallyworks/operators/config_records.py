"""Job configuration texts parsed into key/value pairs.

A text is cut into records: at ``;`` for type ``-s`` and at line feeds
otherwise.  A record whose first character is ``#`` is a comment and an
empty record is skipped.  The rest is trimmed like Java's ``String.trim``
(every character up to U+0020) and must have two characters, an ``=`` and
no leading ``=``.  It is split at every ``=`` with trailing empty pieces
dropped; the key is the first piece and the value the second when there
are exactly two pieces, else empty.  Both are trimmed and lose every ``"``.
Empty keys are dropped and, per text, the last record of a key wins.

All of it is column expressions over ``posexplode``; the per-key "last
wins" is a ``max_by`` aggregate keyed by (text, key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java's trim: strip leading and trailing characters up to U+0020.
_TRIM = "\\A[\\x00-\\x20]+|(?<![\\x00-\\x20])[\\x00-\\x20]++\\z"


def java_trim(c: Column) -> Column:
    return F.regexp_replace(c, F.lit(_TRIM), F.lit(""))


def _clean(c: Column) -> Column:
    """Trim, then drop every double quote."""
    return F.regexp_replace(java_trim(c), F.lit('"'), F.lit(""))


def records(texts: DataFrame, id_col: str = "conf_id", type_col: str = "conf_type",
            text_col: str = "content") -> DataFrame:
    """``id, position, record``: every record of every text, positions 0-based."""
    cut = F.when(F.col(type_col) == "-s", F.split(text_col, ";", -1)).otherwise(F.split(text_col, "\n", -1))
    return texts.select(id_col, F.posexplode(cut).alias("position", "record"))


def classify(recs: DataFrame) -> DataFrame:
    """Add ``kind`` (``skip``, ``invalid`` or ``pair``), ``key`` and ``value``."""
    raw = F.col("record")
    trimmed = java_trim(raw)
    skipped = (raw == "") | raw.startswith("#")
    shape_ok = (F.char_length(trimmed) >= 2) & trimmed.contains("=") & ~trimmed.startswith("=")
    pieces = F.split(F.rtrim(trimmed, F.lit("=")), "=", -1)
    key = _clean(F.get(pieces, 0))
    value = _clean(F.when(F.size(pieces) == 2, F.get(pieces, 1)).otherwise(F.lit("")))
    kind = (F.when(skipped, F.lit("skip"))
            .when(~shape_ok | (key == ""), F.lit("invalid"))
            .otherwise(F.lit("pair")))
    return recs.select("*", kind.alias("kind"), key.alias("key"), value.alias("value"))


def key_values(texts: DataFrame, id_col: str = "conf_id") -> DataFrame:
    """``id, key, value``: the effective value of every key of every text."""
    pairs = classify(records(texts, id_col)).where(F.col("kind") == "pair")
    return pairs.groupBy(id_col, "key").agg(F.max_by("value", "position").alias("value"))


def invalid_records(texts: DataFrame, id_col: str = "conf_id") -> DataFrame:
    """``id, position, record`` of records that are not skipped yet give no pair."""
    return (classify(records(texts, id_col)).where(F.col("kind") == "invalid")
            .select(id_col, F.col("position").cast("int"), "record"))
