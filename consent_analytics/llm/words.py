"""Finding and hashing the words of many texts at once with numpy.

A word is a run of word bytes in the UTF-8 text. By default these are digits,
letters a-z after lower-casing A-Z, and every byte of a non-ASCII character.
Words are known by 64-bit hashes, which are the same on every machine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


def byte_table(keep_case: bool = False) -> np.ndarray:
    """What each byte counts as inside a word; 0 outside words."""
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low : high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = np.arange(0x41, 0x5B) if keep_case else np.arange(0x61, 0x7B)
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@dataclass
class Words:
    """Words of a block of texts: text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each text begins."""
    wide = texts.type == pa.large_string()
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


class RangeHasher:
    """Hashes many ranges of a byte array at once; keeps its tables from call to call."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)

    def __call__(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(raw) >= len(self.up):
            self.up = _powers(BASE, len(raw) + 1)
            self.down = _powers(pow(BASE, -1, 1 << 64), len(raw) + 1)
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint64(1)) * self.up[: len(raw)], out=total[1:])
        return mixed((total[ends] - total[starts]) * self.down[starts])


class WordFinder:
    """Finds the words of blocks of texts; keeps its tables from block to block.

    ``table`` is what each byte counts as in a word, 0 outside words. ``kinds``
    gives the kind of each byte where words also end at a change of kind.
    """

    def __init__(self, table: np.ndarray | None = None, kinds: np.ndarray | None = None):
        self.table = byte_table() if table is None else table
        self.kinds = self.table > 0 if kinds is None else kinds
        self.hashed = RangeHasher()

    def find(self, texts: pa.Array) -> Words:
        raw, offsets = text_bytes(texts)
        kinds, raw = self.kinds[raw], self.table[raw]
        inside = raw > 0
        first, last = inside.copy(), inside.copy()
        if len(raw):
            change = kinds[1:] != kinds[:-1]
            first[1:] &= change
            last[:-1] &= change
            edges = offsets[(offsets > 0) & (offsets < len(raw))]
            first[edges] = inside[edges]
            last[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return Words(self.hashed(raw, starts, ends), starts, ends, np.searchsorted(starts, offsets), offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and the text of each.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts = words.counts()
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) - words.bounds[:-1][owner]
    length = np.minimum(counts, size)
    keep = np.flatnonzero(place <= (counts - length)[owner])
    total = np.zeros(len(keep), np.uint64)
    room = length[owner[keep]]
    for step in range(size):
        here = np.minimum(keep + step, len(owner) - 1)
        total = np.where(step < room, total * np.uint64(BASE) + words.hashes[here], total)
    return mixed(total), owner[keep]
