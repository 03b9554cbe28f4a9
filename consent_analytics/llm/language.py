"""Language of a text by Bloom filters that answer for all languages at once.

Each slot of the filter holds one bit for every language, so a lookup of an
n-gram gives the set of all languages whose training texts contain it. A text is
in the language that contains most of its n-grams, after taking off the share
that a filter as full as that language's claims by mistake.

An n-gram is five bytes of lower-cased text in which everything between words
counts as a gap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consent_analytics.llm.blocks import Shared, add_columns, blocks
from consent_analytics.llm.words import byte_table, mixed, text_bytes

NGRAM = 5
SLOT_BITS = 22
HASHES = 3
TEXTS_PER_LANGUAGE = 2_000
LEAST_COUNT = 3
FEW_TEXTS = 20
UNDECIDED = "und"


def ngrams(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams that hold a word byte, as numbers, and where those of each text begin.

    Every text counts as surrounded by gaps, so a text of one letter has n-grams too.
    """
    raw, offsets = text_bytes(texts)
    pad = NGRAM - 1
    spread = np.zeros(len(raw) + pad * (len(texts) + 1), np.uint8)
    moved = offsets + pad * np.arange(1, len(offsets) + 1)
    spread[np.arange(len(raw)) + np.repeat(moved[:-1] - offsets[:-1], np.diff(offsets))] = table[raw]
    grams = np.zeros(len(spread) - pad, np.uint64)
    for i in range(NGRAM):
        grams = grams << np.uint64(8) | spread[i : len(grams) + i]
    keep = np.flatnonzero(grams)
    return grams[keep], np.searchsorted(keep, moved - pad)


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    hashes = mixed(grams)
    for _ in range(HASHES):
        yield (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        hashes = hashes << np.uint64(SLOT_BITS - 1) | hashes >> np.uint64(65 - SLOT_BITS)


@dataclass
class LanguageFilters:
    """One array of language sets for every 64 languages."""

    languages: list[str]
    slots: list[np.ndarray]
    mistakes: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters for the n-grams of each language; languages that come first win ties."""
        languages, slots, mistakes = list(grams), [], []
        for start in range(0, len(languages), 64):
            some = languages[start : start + 64]
            width = np.min_scalar_type((1 << len(some)) - 1)
            sets = np.zeros(1 << SLOT_BITS, width)
            for bit, language in enumerate(some):
                for places in _slots(grams[language]):
                    sets[places] |= width.type(1 << bit)
            slots.append(sets)
            mistakes += [np.mean(sets >> width.type(bit) & width.type(1)) ** HASHES for bit in range(len(some))]
        return cls(languages, slots, np.array(mistakes))

    def shares(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text the share of its n-grams that each language contains."""
        places = list(_slots(grams))
        counts = []
        for sets in self.slots:
            found = sets[places[0]]
            for more in places[1:]:
                found &= sets[more]
            for bit in range(min(64, len(self.languages) - len(counts))):
                total = np.r_[0, np.cumsum(found >> found.dtype.type(bit) & found.dtype.type(1), dtype=np.int64)]
                counts.append(np.diff(total[bounds]))
        share = np.array(counts).T / np.maximum(np.diff(bounds), 1)[:, None]
        return np.clip((share - self.mistakes) / (1 - self.mistakes), 0, 1)


def train(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageFilters:
    """Filters learnt from labelled texts, at most ``TEXTS_PER_LANGUAGE`` different ones of each language.

    The texts used are those of the least hashes, so they are the same every time, and copies count once. An
    n-gram belongs to a language if it occurs ``LEAST_COUNT`` times in its texts, or once where
    there are fewer than ``FEW_TEXTS``.
    Null texts and languages take no part.
    """
    known = docs.select(F.col(f"`{lang}`").cast("string").alias("lang"), F.col(f"`{text}`").alias("body")).dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.build({})
    hashed = known.withColumn("hash", F.xxhash64("body"))
    least = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = hashed.select("lang", "hash").distinct().withColumn("place", least).where(F.col("place") <= TEXTS_PER_LANGUAGE)
    used = {r["lang"]: r["count"] for r in chosen.groupBy("lang").count().collect()}
    sample = hashed.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"]).groupBy("lang", "hash").agg(F.first("body").alias("body"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table()
        for batch in batches:
            for a, b in blocks(batch.column("body")):
                grams, bounds = ngrams(batch.column("body").slice(a, b - a), table)
                names, which = np.unique(batch.column("lang").slice(a, b - a).to_numpy(False), return_inverse=True)
                owner = np.repeat(which, np.diff(bounds))
                for i, name in enumerate(names):
                    gram, n = np.unique(grams[owner == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)],
                        names=["lang", "gram", "n"],
                    )

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rare = [name for name, n in used.items() if n < FEW_TEXTS]
    table = counted.where((F.col("n") >= LEAST_COUNT) | F.col("lang").isin(rare)).select("lang", "gram").toPandas()
    grams = {name: part.to_numpy().astype(np.uint64) for name, part in table.groupby("lang")["gram"]}
    order = sorted(sizes, key=lambda name: (-sizes[name], name))
    return LanguageFilters.build({name: grams.get(name, np.empty(0, np.uint64)) for name in order})


def identify(
    docs: DataFrame, filters: LanguageFilters, text: str = "text", name: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """``docs`` with the language of each whole text and how clearly it leads, from 0 to 1.

    Texts that are null or hold no letter are ``und`` with score 0.
    """
    shared = Shared(docs.sparkSession, filters)
    lettered = F.coalesce(F.col(f"`{text}`").cast("string").rlike(r"\p{L}"), F.lit(False)).alias("_lettered")

    def start():
        table, learnt = byte_table(), shared.value
        names = np.array(learnt.languages or [UNDECIDED], object)

        def compute(texts: pa.Array) -> list[pa.Array]:
            if not learnt.languages:
                return [pa.array([UNDECIDED] * len(texts)), pa.array(np.zeros(len(texts)))]
            shares = learnt.shares(*ngrams(texts, table))
            best = shares.argmax(axis=1)
            total = shares.sum(axis=1)
            lead = np.divide(shares.max(axis=1), total, out=np.zeros(len(texts)), where=total > 0)
            return [pa.array(names[best], pa.string()), pa.array(lead)]

        return compute

    new = T.StructType().add(name, T.StringType()).add(score, T.DoubleType())
    made = add_columns(docs.select("*", lettered), text, new, start)
    return made.withColumns(
        {
            name: F.when(F.col("_lettered"), F.col(name)).otherwise(UNDECIDED),
            score: F.when(F.col("_lettered"), F.col(score)).otherwise(0.0),
        }
    ).drop("_lettered")
