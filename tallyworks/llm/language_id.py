"""Language identification with bit-sliced Bloom filters of letter trigrams.

Every slot of the filter has one bit for each language, so one look-up tells all
languages that use a trigram.  In scripts with thousands of characters, where few
trigrams ever come again, each character counts by itself.  A text's trigrams are counted for each language,
the filter's expected false hits are taken off, and the largest share decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallyworks.llm.batches import hold_texts_in_small_batches, map_texts, shared
from tallyworks.llm.shingles import mix
from tallyworks.session import run_dir
from tallyworks.sources.tables import read_table

LEAST_SLOTS, MOST_SLOTS = 1 << 22, 1 << 26  # of the filter, a byte each for eight languages
SLOTS_PER_GRAM = 16
PROBES = 2
AT_HOME = 0.02  # a language's share of a trigram against the largest one's, below which it only quotes others
IDEOGRAPHS = 0x2E80  # from here on stand Chinese characters, kana and Korean syllables
LETTERS = np.array([chr(code).isalpha() for code in range(1 << 16)])
UNKNOWN = "und"


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, trigram) for every letter and its neighbours; all but letters count as blanks.

    Ideographs stand alone, without neighbours.
    """
    lower = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(LETTERS[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF), codes, 32).astype(np.uint64)
    owners = np.repeat(np.arange(len(texts)), [len(text) for text in lower])
    grams = codes[:-2] | codes[1:-1] << np.uint64(21) | codes[2:] << np.uint64(42)
    grams = np.where(codes[1:-1] < IDEOGRAPHS, grams, codes[1:-1])
    keep = (owners[:-2] == owners[2:]) & (codes[1:-1] != 32)
    return owners[:-2][keep], grams[keep]


def _slots(grams: np.ndarray, size: int) -> list[np.ndarray]:
    hashed = mix(grams * np.uint64(0x9E3779B97F4A7C15))
    return [(hashed >> np.uint64(32 * probe) & np.uint64(size - 1)).astype(np.int64) for probe in range(PROBES)]


class LanguageFilter:
    """Bit ``k % 8`` of plane ``k // 8`` belongs to language ``k``."""

    def __init__(self, languages: list[str], grams: list[np.ndarray]):
        self.languages = languages
        wanted = SLOTS_PER_GRAM * max(map(len, grams), default=0)
        self.size = min(max(LEAST_SLOTS, 1 << int(wanted).bit_length()), MOST_SLOTS)
        self.planes = [np.zeros(self.size, np.uint8) for _ in range(0, len(languages), 8)]
        for k, own in enumerate(grams):
            for slots in _slots(own, self.size):
                self.planes[k // 8][slots] |= np.uint8(1 << k % 8)
        self.false_share = [((self.planes[k // 8] >> k % 8 & 1).mean()) ** PROBES for k in range(len(languages))]

    def decide(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The best language and its score for each text."""
        owners, grams = trigrams(texts)
        totals = np.maximum(np.bincount(owners, minlength=len(texts)), 1)
        shares = np.zeros((len(self.languages) + 1, len(texts)))
        slots = _slots(grams, self.size)
        for p, plane in enumerate(self.planes):
            found = np.bitwise_and.reduce([plane[s] for s in slots])
            for k in range(8 * p, min(8 * p + 8, len(self.languages))):
                hits = np.bincount(owners, found >> k % 8 & 1, len(texts)) / totals
                shares[k] = np.clip((hits - self.false_share[k]) / (1 - self.false_share[k]), 0, 1)
        best = shares.argmax(0)
        names = [self.languages[k] if self.languages and any(map(str.isalpha, text)) else UNKNOWN
                 for k, text in zip(np.minimum(best, max(len(self.languages) - 1, 0)), texts)]
        return names, np.where(np.array(names) == UNKNOWN, 0.0, shares.max(0))


def learn_languages(labelled: DataFrame) -> LanguageFilter:
    """A filter from all rows of ``labelled`` (lang, text); rows without either are left out.

    Spark counts the trigrams of all texts.  Each belongs to the language that
    uses it most, for its size, and to those that use it AT_HOME as much or more,
    so no trigram is lost for being rare.
    """
    def counted(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = np.unique(trigrams(list(texts))[1], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts})

    hold_texts_in_small_batches(labelled.sparkSession)
    counts = labelled.select("lang", "text").dropna().mapInPandas(counted, "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n"))
    path = f"{run_dir(labelled.sparkSession, 'language-id')}/trigrams"
    counts.write.parquet(path)
    counts = labelled.sparkSession.read.parquet(path)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("rate"))
    most = F.max("rate").over(Window.partitionBy("gram"))  # a row for each language at most
    kept = rates.withColumn("most", most).where(F.col("rate") >= AT_HOME * F.col("most")).select("lang", "gram").toPandas()
    languages = sorted(kept["lang"].unique())
    return LanguageFilter(languages, [kept["gram"][kept["lang"] == lang].to_numpy(np.uint64) for lang in languages])


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text).

    A text that is null or has no letter, and any text if no language was
    learned, is ``und`` with score 0.  Ties go to the first language in
    alphabetical order.  Repeated rows give a row each.
    """
    languages = shared(docs.sparkSession, model)  # at most MOST_SLOTS bytes for each eight languages

    def columns(texts: list[str]) -> dict:
        names, scores = languages().decide(texts)
        return {"lang_pred": names, "score": scores}

    return map_texts(docs, columns, "lang_pred string, score double")


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of each document, learned from three quarters of them."""
    docs = read_table(spark, tables, "documents", "doc_id", "text", "lang")
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str, least_score: float = 0.3) -> DataFrame:
    """The documents in one of the learned languages; a missing ``lang`` is filled in.

    Texts that are null, have no letter or are in none of them go.  Repeated rows
    and rows without an id are judged like any others.
    """
    model = shared(spark, learn_languages(docs.where(~held_out())))
    hold_texts_in_small_batches(spark)

    def kept(batches):
        for batch in batches:
            names, scores = model().decide([text if isinstance(text, str) else "" for text in batch["text"]])
            good = (np.array(names, object) != UNKNOWN) & (scores >= least_score)
            yield batch.assign(lang=batch["lang"].where(batch["lang"].notna(), names))[good]

    return docs.mapInPandas(kept, docs.schema)
