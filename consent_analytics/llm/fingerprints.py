"""Near-duplicate documents by 64-bit fingerprints of their word triples.

Each bit of a text's fingerprint is the majority of that bit over the hashes of its
triples, so texts that share most triples differ in few bits. Texts whose fingerprints
differ in at most three bits are linked.

Linked fingerprints are found at anchor points. The anchors are the words of the perfect
31-bit Hamming code: every 31-bit value is at most one bit from exactly one of them, its
home. Of two linked fingerprints, the lower or the upper half differs in at most one bit,
so the second one is at most two bits from the home of the first. Every fingerprint is
therefore sent to all anchors within two bits of each half, sixteen at most, and compared
there with those at home. The top bit of each half takes part in the comparison only.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consent_analytics.llm.blocks import add_columns
from consent_analytics.operators.graph import connected_components
from consent_analytics.runtime import stored

SHINGLE_WORDS = 3
SEED = 42
DIFFERING_BITS = 3
HALF_BITS = 31
LEADER_TURNS = 1
PIECE_BYTES = 1 << 22


def _pieces(raw: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size; each list repeats the last words of the one before."""
    space, start, carried = re.compile(rb"[\x20\x09-\x0D]"), 0, []
    while start < len(raw):
        cut = space.search(raw, start + PIECE_BYTES)
        end = cut.end() if cut else len(raw)
        words = carried + raw[start:end].lower().split()
        yield words
        carried, start = words[-(SHINGLE_WORDS - 1) :], end


def fingerprint(raw: bytes) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned number; 0 for a text without words."""
    total, ones, words = 0, np.zeros(64, np.int64), []
    for words in _pieces(raw):
        count = len(words) - SHINGLE_WORDS + 1
        if count > 0:
            joined = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64, count)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += count
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every whole text as a signed 64-bit number."""

    def start():
        def of_block(texts: pa.Array) -> list[pa.Array]:
            found = np.array([fingerprint(t) for t in texts.cast(pa.binary()).to_pylist()], np.uint64)
            return [pa.array(found.view(np.int64))]

        return of_block

    return add_columns(docs, text, T.StructType().add(name, T.LongType()), start)


def _flips() -> list[list[int]]:
    """For each outcome of the parity checks, the bits to flip to reach the code words at most two bits away.

    Flipping bits i and j, numbered from 1, changes the outcome by i xor j; 0 stands for no bit.
    """
    bit = [0, *(1 << i for i in range(HALF_BITS))]
    pairs = [[bit[i] ^ bit[i ^ found] for i in range(HALF_BITS + 1) if i < i ^ found] for found in range(HALF_BITS + 1)]
    return [[0], *pairs[1:]]


def anchors(half: Column) -> Column:
    """The code words at most two bits from a 31-bit value, its home first."""
    outcome = F.lit(0)
    for k in range(5):
        checked = sum(1 << (i - 1) for i in range(1, HALF_BITS + 1) if i >> k & 1)
        outcome = outcome + F.bit_count(half.bitwiseAND(F.lit(checked))).bitwiseAND(F.lit(1)) * F.lit(1 << k)
    flips = F.from_json(F.lit(json.dumps(_flips())), "array<array<long>>")
    return F.transform(F.get(flips, outcome), lambda flip: half.bitwiseXOR(flip))


def _at_anchors(prints: DataFrame) -> DataFrame:
    """One row for each fingerprint and anchor near one of its halves; ``home`` marks the nearest ones."""
    mask = F.lit((1 << HALF_BITS) - 1)

    def sent(half: Column, side: int) -> Column:
        return F.transform(
            anchors(half.bitwiseAND(mask)), lambda a, i: F.struct((a * 2 + side).alias("anchor"), (i == 0).alias("home"))
        )

    both = F.concat(sent(F.col("fingerprint"), 0), sent(F.shiftrightunsigned("fingerprint", 32), 1))
    return prints.select(*prints.columns, F.inline(both))


def _near(one: str, two: str) -> Column:
    return F.bit_count(F.col(one).bitwiseXOR(F.col(two))) <= DIFFERING_BITS


def _labelled(prints: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    return prints.join(components.hint("merge"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """``fingerprint`` and ``component``, the least fingerprint reachable over links.

    ``prints`` has each ``fingerprint`` once, with the number of ``copies``. In the first
    turns every fingerprint meets one leader at each anchor, which joins most of a large
    group without comparing its members with each other. The last comparison is
    complete: at every anchor that more than one component reaches, each
    fingerprint at home meets all those of other components.
    """
    # Each row becomes up to 32, so the small table is spread first.
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = stored(prints.repartition(partitions, "fingerprint"), "fingerprints")
    labelled = prints.withColumn("component", F.col("fingerprint"))
    links = prints.select(F.col("fingerprint").alias("one"), F.col("fingerprint").alias("two")).limit(0)
    for turn in range(LEADER_TURNS + 1):
        there = _at_anchors(labelled)
        order = F.struct((-F.col("copies")).alias("first"), "fingerprint") if not turn else F.struct(
            F.xxhash64("fingerprint", F.lit(turn)).alias("first"), "fingerprint"
        )
        mixed = there.groupBy("anchor").agg(
            F.min(order)["fingerprint"].alias("leader"), F.min("component").alias("least"),
            F.max("component").alias("most"), F.max("home").alias("has_home"),
        )
        mixed = mixed.where("has_home and least < most").select("anchor", "leader")
        met = there.join(mixed.hint("merge"), "anchor")
        if turn < LEADER_TURNS:
            found = met.where(_near("fingerprint", "leader") & (F.col("fingerprint") != F.col("leader")))
            found = found.select(F.col("fingerprint").alias("one"), F.col("leader").alias("two"))
        else:
            met = stored(met.select("anchor", "home", "fingerprint", "component"), "fingerprints")
            at_home = met.where("home").select("anchor", F.col("fingerprint").alias("one"), F.col("component").alias("own"))
            others = met.select("anchor", F.col("fingerprint").alias("two"), "component")
            found = at_home.join(others.hint("merge"), "anchor").where((F.col("own") != F.col("component")) & _near("one", "two"))
            found = found.select("one", "two")
        links = stored(links.union(found).distinct(), "fingerprints")
        labelled = stored(_labelled(prints, links).repartition(partitions, "fingerprint"), "fingerprints")
    return labelled.select("fingerprint", "component")


def linked_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the least id of all documents reachable over links, the document
    itself included. Letters A-Z are lower-cased; words are parted by ASCII white space. A text of one or two
    words is a single shingle. Texts without words, null ones included, have fingerprint 0
    and are linked with each other. Null ids are passed over when a component is
    named. Other columns are ignored.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("body"))
    marked = stored(with_fingerprints(rows, "body"), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("id"))
    prints = stored(prints, "fingerprints")
    components = linked_fingerprints(prints.select("fingerprint", "copies")).join(prints.hint("merge"), "fingerprint")
    least = components.groupBy("component").agg(F.min("id").alias("component_id"))
    named = components.select("fingerprint", "component").join(least.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(named.hint("merge"), "fingerprint").select(F.col("id").alias(doc_id), "fingerprint", "component_id")
