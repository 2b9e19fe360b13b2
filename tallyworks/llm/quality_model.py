"""A quality classifier on learned subword vectors.

Words and the three- and four-byte runs of a text are hashed to rows of a table
of vectors; a text is the mean of its rows, and a softmax over two classes is
trained on top together with the vectors, by stochastic gradient descent in
numpy.  As mean and softmax input are linear, scoring adds up one number for
each row instead of a vector.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from tallyworks.llm.batches import map_texts
from tallyworks.llm.language_id import held_out
from tallyworks.sources.tables import read_table

ROWS = 1 << 17            # vectors, shared by all words and byte runs
DIMENSIONS = 8
TRAINING_TEXTS = 4_000    # labelled texts that are learned from, picked by a hash of their id
EPOCHS = 6
RATE = 0.5
GOOD = 0.7                # least score of a text that is called good


def subwords(text: str) -> np.ndarray:
    """Rows of the vector table for each word and each run of three and four bytes, repeats included."""
    data = text.encode()
    words = np.fromiter(map(xxh3_64_intdigest, data.split()), np.uint64)
    codes = np.frombuffer(b" " + data + b" ", np.uint8).astype(np.uint32)
    three = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16 if len(codes) > 2 else codes[:0]
    four = three[:-1] | codes[3:] << 24 if len(codes) > 3 else codes[:0]
    runs = np.concatenate([three * np.uint32(0x9E3779B1), (four ^ four >> 15) * np.uint32(0x85EBCA77)])
    return np.concatenate([(words % ROWS).astype(np.uint32), runs >> np.uint32(32 - 17)])


def train(texts: list[str], labels: list[int], seed: int = 1) -> np.ndarray:
    """What each row of the vector table adds to the odds of class 1; the last number is the offset.

    Without texts of both classes every text scores by their share alone.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (ROWS, DIMENSIONS)) / DIMENSIONS
    output, offset = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    bags = []
    for text in texts:
        rows, counts = np.unique(subwords(text), return_counts=True)
        bags.append((rows, counts / max(counts.sum(), 1)))
    steps, step = max(1, EPOCHS * len(texts)), 0
    for _ in range(EPOCHS):
        for at in random.permutation(len(texts)):
            rate, step = RATE * (1 - step / steps), step + 1
            rows, weights = bags[at]
            mean = weights @ vectors[rows]
            scores = mean @ output + offset
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[at]] -= 1
            vectors[rows] -= rate * len(rows) ** 0.5 * np.outer(weights, output @ error)
            output -= rate * np.outer(mean, error)
            offset -= 0.1 * rate * error
    return np.append(vectors @ (output[:, 1] - output[:, 0]), offset[1] - offset[0]).astype(np.float32)


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs`` (doc_id, text); higher scores are likelier good.

    Null and empty texts get the score of a text without subwords.  Repeated
    rows give a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # ROWS + 1 numbers

    def columns(texts: list[str]) -> dict:
        odds = np.array([shared.value[:-1][rows].mean(dtype=float) if len(rows := subwords(text)) else 0.0
                         for text in texts]) + shared.value[-1]
        scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        return {"score": scores, "predicted": (scores >= GOOD).astype(np.int32)}

    return map_texts(docs, columns, "score double, predicted int")


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> np.ndarray:
    """A model from at most ``most`` documents that ``labels`` (doc_id, quality) marks 0 or 1."""
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toPandas().sort_values("doc_id")
    return train([text or "" for text in rows["text"]], rows["quality"].astype(int).tolist())


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of each document, learned from the labelled ones among three quarters of them."""
    docs = read_table(spark, tables, "documents", "doc_id", "text")
    labels = read_table(spark, tables, "labels", "doc_id", "quality").where(~held_out())
    found = score_quality(docs, learn_quality(docs, labels))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
