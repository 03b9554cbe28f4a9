"""Near-duplicate documents by consistent weighted sampling.

A text is the weighted set of its five-word shingles: how often a shingle
occurs in it, times how rare the shingle is among the distinct texts, so that a passage
which many of them share counts for less. It still keeps most of its weight, or an edit of
one word would set a text apart from a large group of copies. Improved consistent weighted
sampling picks shingles such that two texts agree in a pick with a probability
equal to their weighted Jaccard similarity. Texts that agree in a whole band of
picks are candidates; the exact weighted similarity of their whole texts decides.

Equal texts are one text from the start. In each bucket of texts that agree in a band,
every text is first compared with one leader: the text whose picks most others share, as
the original of many edited copies does. That joins nearly all copies. At last every text meets
all texts of its bucket that are still in another class. A sketch of further picks tells pairs that are
far from similar, so that only the others have their whole texts compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consent_analytics.llm.blocks import add_columns, blocks
from consent_analytics.llm.words import WordFinder, mixed, shingles
from consent_analytics.operators.graph import connected_components
from consent_analytics.runtime import stored, work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS_PER_BAND = 12, 4
SKETCH_PICKS, PICKS_PER_WORD = 192, 16
SKETCH = [f"sketch_{i}" for i in range(SKETCH_PICKS // PICKS_PER_WORD)]
# Texts at a similarity of 0.8 are seen to differ in 36 of 192 picks on average, in more than this with a probability of 0.02.
DIFFERING_PICKS = 47
SMALL_BUCKET = 3
FREQUENCY_BITS = 19
LEAST_RARITY = 0.75
DRAW_BITS = 16
TEXT_BITS = 16


@dataclass
class Shingled:
    """Distinct shingles of a block of texts, ordered by text and shingle."""

    keys: np.ndarray
    weights: np.ndarray

    def owners(self) -> np.ndarray:
        return (self.keys >> np.uint64(64 - TEXT_BITS)).astype(np.int64)


def _shingled(finder: WordFinder, texts: pa.Array, rarity: np.ndarray | None) -> Shingled:
    hashes, owner = shingles(finder.find(texts), SHINGLE_WORDS)
    keys = np.sort((owner.astype(np.uint64) << np.uint64(64 - TEXT_BITS)) | (hashes >> np.uint64(TEXT_BITS)))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    weights = np.diff(np.r_[first, len(keys)]).astype(np.float64)
    keys = keys[first]
    if rarity is not None:
        weights *= rarity[_slots(keys)]
    return Shingled(keys, weights)


def _slots(keys: np.ndarray) -> np.ndarray:
    return ((keys << np.uint64(TEXT_BITS)) >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def shingle_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by hashed shingle, from ``LEAST_RARITY`` to 1.

    ``texts`` has each distinct text once, as ``body``. The table has a fixed number of slots. Shingles that share a slot add up, so
    a slot counts as frequent only by what it holds above the load that chance
    explains.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, total, texts_seen = WordFinder(), np.zeros(1 << FREQUENCY_BITS, np.int64), 0
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "")
            texts_seen += len(texts)
            for a, b in blocks(texts):
                found = _shingled(finder, texts.slice(a, b - a), None)
                total += np.bincount(_slots(found.keys), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[used, -1].astype(np.int32)), pa.array(np.r_[total[used], texts_seen])], names=["slot", "n"]
        )

    rows = texts.select("body").mapInArrow(count, "slot int, n long")
    counts = rows.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slot, n = counts.column("slot").to_numpy(), counts.column("n").to_numpy()
    total = np.zeros(1 << FREQUENCY_BITS)
    total[slot[slot >= 0]] = n[slot >= 0]
    documents = n[slot < 0].sum()
    load = total.mean()
    frequency = np.maximum(total - load - 5 * np.sqrt(load), 1)
    return np.maximum(np.log1p(documents / frequency) / np.log1p(max(documents, 1)), LEAST_RARITY)


def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The random values r, ln c and beta of the sampling scheme, by hashed shingle."""
    values = np.random.default_rng(20).random((5, 1 << DRAW_BITS))
    return -np.log(values[0] * values[1]), np.log(-np.log(values[2] * values[3])), values[4]


def _picks(found: Shingled, count: int) -> Iterator[np.ndarray]:
    """For each pick, a hash of the chosen shingle of every text that has words."""
    owner = found.owners()
    begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.empty(0, np.int64)
    group = np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(owner)]))
    shingle, log_weight = found.keys << np.uint64(TEXT_BITS), np.log(found.weights)
    rate, scale, shift = _draws()
    for pick in range(count if len(begins) else 0):
        odd = np.uint64(mixed(np.array([pick + 1], np.uint64))[0] | np.uint64(1))
        draw = ((shingle * odd) >> np.uint64(64 - DRAW_BITS)).astype(np.int64)
        r, beta = rate[draw], shift[draw]
        level = np.floor(log_weight / r + beta)
        rank = scale[draw] - r * (level - beta + 1)
        best = np.flatnonzero(rank == np.minimum.reduceat(rank, begins)[group])
        best = best[np.r_[True, group[best][1:] != group[best][:-1]]]
        yield mixed(shingle[best] ^ level[best].astype(np.int64).view(np.uint64))


def _bands(found: Shingled, rows: int) -> pa.Array:
    """Per text one hash for each band of picks; none for texts without words."""
    owners = np.unique(found.owners())
    bands = np.zeros((len(owners), BANDS), np.uint64)
    for pick, chosen in enumerate(_picks(found, BANDS * ROWS_PER_BAND)):
        band = pick // ROWS_PER_BAND
        bands[:, band] = mixed(bands[:, band] + chosen + np.uint64(band))
    size = np.zeros(rows, np.int64)
    size[owners] = BANDS
    places = np.r_[0, np.cumsum(size)].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(places), pa.array(bands.reshape(-1).view(np.int64)))


def _sketches(found: Shingled, rows: int) -> list[pa.Array]:
    """Per text four bits of every pick, in the columns of ``SKETCH``."""
    owners = np.unique(found.owners())
    words = np.zeros((len(SKETCH), rows), np.uint64)
    for pick, chosen in enumerate(_picks(found, SKETCH_PICKS)):
        word, place = divmod(pick, PICKS_PER_WORD)
        words[word, owners] |= (chosen & np.uint64(15)) << np.uint64(4 * place)
    return [pa.array(word.view(np.int64)) for word in words]


def _with_picks(texts: DataFrame, rarity, new: T.StructType, compute) -> DataFrame:
    """``texts`` with the columns ``new`` in place of ``body``."""

    def start():
        finder, weights = WordFinder(), rarity.value
        return lambda texts: compute(_shingled(finder, texts, weights), len(texts))

    return add_columns(texts, "body", new, start).drop("body")


def similarities(one: pa.Array, two: pa.Array, rarity: np.ndarray, finder: WordFinder) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    a, b = _shingled(finder, one, rarity), _shingled(finder, two, rarity)
    _, i, j = np.intersect1d(a.keys, b.keys, assume_unique=True, return_indices=True)
    size = len(one)
    shared = np.bincount(a.owners()[i], np.minimum(a.weights[i], b.weights[j]), size)
    total = np.bincount(a.owners(), a.weights, size) + np.bincount(b.owners(), b.weights, size) - shared
    return np.divide(shared, total, out=np.zeros(size), where=total > 0)


def _linked(pairs: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """Those of ``pairs`` (one, two) whose whole texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, weights = WordFinder(), rarity.value
        for batch in batches:
            one, two = batch.column("body_one"), batch.column("body_two")
            for a, b in blocks(one):
                alike = similarities(one.slice(a, b - a), two.slice(a, b - a), weights, finder) >= SIMILARITY
                yield batch.select(["one", "two"]).slice(a, b - a).filter(pa.array(alike))

    first = texts.select(F.col("text_key").alias("one"), F.col("body").alias("body_one"))
    second = texts.select(F.col("text_key").alias("two"), F.col("body").alias("body_two"))
    return pairs.join(first, "one").join(second, "two").mapInArrow(compare, "one binary, two binary")


def _apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """``members`` of the buckets that hold several components, with their ``component``."""
    labelled = members.join(components, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    spans = labelled.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return labelled.join(spans.where("least < most").select("bucket"), "bucket", "left_semi")


def _pairs_with_leaders(members: DataFrame) -> DataFrame:
    """Each text of a bucket with its leader, the one that shares buckets with the most others."""
    best = members.groupBy("bucket").agg(F.max(F.struct("neighbours", "text_key")).alias("leader"))
    met = members.join(best, "bucket").where("text_key != leader.text_key")
    one, two = F.col("text_key"), F.col("leader.text_key")
    return met.select(F.least(one, two).alias("one"), F.greatest(one, two).alias("two")).distinct()


def _differing_picks() -> Column:
    """In how many picks the sketches of ``a`` and ``b`` differ; one in 16 differing picks goes unseen."""
    total = F.lit(0)
    for name in SKETCH:
        bits = F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}"))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        total = total + F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def _pairs_apart(members: DataFrame, bodies: DataFrame, rarity) -> DataFrame:
    """All pairs of a bucket's texts in different components, unless their sketches are far apart.

    In buckets of up to ``SMALL_BUCKET`` texts the sketches don't matter.
    """
    new = T.StructType([T.StructField(name, T.LongType()) for name in SKETCH])
    asked = bodies.join(members.groupBy("text_key").agg(F.collect_list("bucket").alias("buckets")), "text_key")
    sketches = stored(_with_picks(asked, rarity, new, _sketches), "near-duplicates")
    apart = stored(members.join(sketches, "text_key"), "near-duplicates")
    near = (F.col("a.size") <= SMALL_BUCKET) | (_differing_picks() <= DIFFERING_PICKS)
    # Texts that share several buckets meet in the first of them only.
    first = F.array_min(F.array_intersect("a.buckets", "b.buckets")) == F.col("a.bucket")
    met = apart.alias("a").join(
        apart.alias("b"),
        (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.text_key") < F.col("b.text_key"))
        & (F.col("a.component") != F.col("b.component")) & near & first,
    )
    return met.select(F.col("a.text_key").alias("one"), F.col("b.text_key").alias("two"))


def _rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    body = F.col(f"`{text}`").cast("string")
    return docs.select(F.col(f"`{doc_id}`").alias("id"), F.unhex(F.md5(body)).alias("text_key"), body.alias("body"))


def _text_classes(rows: DataFrame) -> DataFrame:
    """Per distinct text its ``text_key`` and ``first``, the least id of its class with the text it belongs to.

    Ids go before null; ties are settled by the text.
    """
    spark = rows.sparkSession
    whole = stored(
        rows.where("text_key is not null").groupBy("text_key").agg(F.min("id").alias("id"), F.first("body").alias("body")),
        "near-duplicates",
    )
    rarity = spark.sparkContext.broadcast(shingle_rarity(whole))
    bands = T.StructType().add("bands", T.ArrayType(T.LongType()))
    texts = stored(_with_picks(whole, rarity, bands, lambda found, rows: [_bands(found, rows)]), "near-duplicates")
    members = texts.select("text_key", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = members.join(sizes, "bucket").groupBy("text_key").agg(
        F.sum("size").alias("neighbours"), F.collect_list(F.struct("bucket", "size")).alias("buckets")
    )
    members = stored(shared.select("text_key", "neighbours", F.inline("buckets")), "near-duplicates")
    bodies = stored(whole.select("text_key", "body").join(members.select("text_key").distinct(), "text_key", "left_semi"), "near-duplicates")
    links = work_dir(spark, "near-duplicates")

    def joined(pairs: DataFrame) -> DataFrame:
        found = _linked(stored(pairs, "near-duplicates"), bodies, rarity)
        found.write.mode("append").parquet(links)
        components = connected_components(spark.read.schema(found.schema).parquet(links))
        return components.withColumnRenamed("node", "text_key")

    components = joined(_pairs_with_leaders(members))
    apart = stored(_apart(members, components), "near-duplicates")
    components = joined(_pairs_apart(apart, bodies, rarity))
    classes = texts.join(components, "text_key", "left").select(
        "text_key", "id", F.coalesce("component", "text_key").alias("component")
    )
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("first")
    named = classes.groupBy("component").agg(first)
    return classes.join(named, "component").select("text_key", "first")


def duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``keep``.

    Documents joined by links of similar texts are a class, named by its least
    id, and that document is the one to keep. Texts of one to four words are a
    single shingle; texts without words are alike only if equal; a null text is
    like no other. Repeated rows get the same class. Other columns are ignored.
    """
    rows = _rows(docs, doc_id, text)
    named = _text_classes(rows).select("text_key", F.col("first.id").alias("class_id"))
    return (
        rows.select("id", "text_key")
        .join(named, "text_key", "left")
        .select(
            F.col("id").alias(doc_id),
            F.when(F.col("text_key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        )
        .withColumn("keep", F.col(f"`{doc_id}`").eqNullSafe(F.col("class_id")))
    )


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, all its columns kept.

    That is the row with the least id, also where rows or ids are repeated or ids are
    null. Rows with a null text all stay.
    """
    named = _text_classes(_rows(docs, doc_id, text))
    kept = named.where("text_key = first.text_key").select(F.struct("first.id", "first.text_key").alias("key"))
    body = F.col(f"`{text}`").cast("string")
    key = F.struct(F.col(f"`{doc_id}`").alias("id"), F.unhex(F.md5(body)).alias("text_key")).alias("key")
    rows = docs.select(F.struct([F.col(f"`{c}`") for c in docs.columns]).alias("row"), key)
    one_each = rows.join(kept, "key").dropDuplicates(["key"]).select("row")
    return one_each.union(rows.where("key.text_key is null").select("row")).select("row.*")
