"""Document quality by logistic regression on hashed word n-grams.

Features are single tokens and pairs of neighbouring tokens, hashed to a fixed
number of slots. A token is a run of letters and digits or a run of other
characters; a token that repeats the one before it counts as a repeat mark, so
that stuttering text looks alike whatever its words are. The weights come from
follow-the-regularised-leader updates (FTRL-proximal), one labelled document at
a time, which leaves most weights at zero. A score is a sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consent_analytics.llm.blocks import add_columns
from consent_analytics.llm.words import BASE, WordFinder, byte_table, mixed

SLOT_BITS = 20
TRAINING_ROWS = 8_192
PASSES = 3
RATE, SMOOTHING, L1, L2 = 0.3, 1.0, 0.05, 0.05


class Features:
    """Slots of the n-grams of blocks of texts; slot 0 is the constant term."""

    def __init__(self):
        table = np.arange(256, dtype=np.uint8)
        table[:33] = 0
        self.finder = WordFinder(table, np.where(byte_table() > 0, 2, table > 0))

    def slots(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The slots of all texts, and where each text's begin; two for each token."""
        words = self.finder.find(texts)
        hashes = words.hashes
        before = np.r_[np.uint64(0), hashes[:-1]]
        starts = words.bounds[:-1][words.counts() > 0]
        before[starts] = 0
        hashes = np.where(hashes == before, np.uint64(1), hashes)
        before = np.r_[np.uint64(0), hashes[:-1]]
        before[starts] = 0
        both = np.column_stack([mixed(hashes + np.uint64(1)), mixed(before * np.uint64(BASE) + hashes)])
        return (both.reshape(-1) >> np.uint64(64 - SLOT_BITS)).astype(np.int32), words.bounds * 2


def _probability(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def follow_the_leader(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights after ``PASSES`` passes over (slots, label) examples."""
    pull, seen = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    prepared = []
    for slots, label in examples:
        used, count = np.unique(slots, return_counts=True)
        prepared.append((np.r_[0, used].astype(np.int32), count.astype(np.int32), np.sqrt(max(len(slots), 1)), label))

    def weights(z, n):
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTHING + np.sqrt(n)) / RATE + L2)

    for _ in range(PASSES):
        for used, count, norm, label in prepared:
            z, n, value = pull[used], seen[used], np.r_[1.0, count / norm]
            now = weights(z, n)
            slope = (_probability(now @ value) - label) * value
            pull[used] = z + slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / RATE * now
            seen[used] = n + slope**2
    return weights(pull, seen).astype(np.float32)


def train(
    docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text"
) -> np.ndarray:
    """Weights learnt from labelled documents, of which at most ``TRAINING_ROWS`` are used.

    The rows used are those with the least hashes of the id, so they are the same
    every time. Null labels, ids and texts take no part; without any labelled
    document all weights are zero and every score is 0.5.
    """
    known = labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{label}`").cast("int").alias("label"))
    chosen = known.dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("body")).dropna()
    rows = rows.join(F.broadcast(chosen), "id")

    def start():
        features = Features()

        def compute(texts: pa.Array) -> list[pa.Array]:
            slots, bounds = features.slots(texts)
            return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(slots))]

        return compute

    made = add_columns(rows, "body", T.StructType().add("slots", T.ArrayType(T.IntegerType())), start)
    examples = made.select("id", "label", "slots").toArrow().sort_by("id")
    return follow_the_leader(
        [(s.values.to_numpy(), y.as_py()) for s, y in zip(examples["slots"], examples["label"], strict=True)]
    )


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 for each whole text.

    Null and empty texts get the score of a text without n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def start():
        features, learnt = Features(), shared.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            slots, bounds = features.slots(texts)
            total = np.r_[0, np.cumsum(learnt[slots], dtype=np.float64)]
            margin = np.diff(total[bounds]) / np.sqrt(np.maximum(np.diff(bounds), 1))
            return [pa.array(_probability(learnt[0] + margin).astype(np.float64))]

        return compute

    return add_columns(docs, text, T.StructType().add(name, T.DoubleType()), start)
