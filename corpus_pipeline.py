"""From raw documents to training sequences: five stages, each on what the one before has kept.

Every stage takes (spark, docs, tables folder) and returns a DataFrame.  ``run``
writes each result as Parquet in the shared folder and reads it again for the
next stage, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.decontamination import drop_leaks
from tallyworks.llm.language_id import keep_known_languages
from tallyworks.llm.near_copies import drop_near_copies
from tallyworks.llm.packing import default_vocabulary, pack_documents
from tallyworks.llm.personal_data import mask_personal_data
from tallyworks.session import run_dir
from tallyworks.sources.tables import read_table


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("personal data masking", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``tables``."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
