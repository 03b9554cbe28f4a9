"""Periodic runs in texts: phrases repeated back to back, found in compressed form.

A run is a longest stretch of words with a period: words one period apart are equal.
Only runs of at least four periods and six words count.

A run lies where every three words in a row occur more than once in the text, so only such
stretches are searched. They are compressed into a grammar by repeatedly replacing
frequent pairs of neighbouring symbols by a new symbol. A run inside a symbol crosses the
boundary between the two halves of that symbol or of a smaller one inside it. So the runs across each symbol's boundary are
computed once, translated to all places the symbol stands for, and merged with those
across the boundaries of the compressed text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from consent_analytics.llm.blocks import add_columns
from consent_analytics.llm.words import WordFinder, mixed

LEAST_PERIODS, LEAST_WORDS = 4, 6
PHRASE = 3

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _word_bytes() -> np.ndarray:
    """Every byte but ASCII white space belongs to words; byte 0 takes the place of the blank."""
    table = np.arange(256, dtype=np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = 0
    table[0] = 0x20
    return table


def _numbered(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].reshape(-1)


@dataclass
class Grammar:
    """Words compressed to ``symbols``. Symbols from ``n_words`` on stand for the pair ``left``, ``right``."""

    n_words: int
    symbols: np.ndarray
    parts: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray


def compress(words: np.ndarray, parts: np.ndarray) -> Grammar:
    """Replace pairs of neighbouring symbols until none occurs twice.

    ``words`` are numbered from 0; pairs never span two ``parts``. Each turn replaces every
    repeated pair wherever no more frequent pair overlaps it.
    """
    n_words = int(words.max(initial=-1)) + 1
    symbols, left, right = words.astype(np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    sizes = np.ones(n_words, np.int64)
    while len(symbols) > 1:
        pairs = np.where(parts[1:] == parts[:-1], (symbols[:-1] << 32) | symbols[1:], -1)
        known, which = np.unique(pairs, return_inverse=True)
        same = np.r_[False, pairs[1:] == pairs[:-1]]
        place = np.arange(len(pairs))
        free = ((place - np.maximum.accumulate(np.where(same, 0, place))) % 2 == 0) & (pairs >= 0)
        count = np.bincount(which[free], minlength=len(known))[which]
        rank = np.where((count > 1) & (pairs >= 0), count * len(known) + which, -1)
        above_last = np.r_[True, same[1:] | (rank[1:] > rank[:-1])]
        above_next = np.r_[same[1:] | (rank[:-1] > rank[1:]), True]
        chosen = np.flatnonzero(free & (rank >= 0) & above_last & above_next)
        if not len(chosen):
            break
        used, number = np.unique(which[chosen], return_inverse=True)
        left.append(known[used] >> 32)
        right.append(known[used] & 0xFFFFFFFF)
        symbols[chosen] = len(sizes) + number
        sizes = np.r_[sizes, sizes[left[-1]] + sizes[right[-1]]]
        symbols, parts = np.delete(symbols, chosen + 1), np.delete(parts, chosen + 1)
    return Grammar(n_words, symbols, parts, np.concatenate(left), np.concatenate(right), sizes)


def _derived(grammar: Grammar) -> tuple[np.ndarray, np.ndarray]:
    """Every pair symbol the compressed words stand for, at all depths, and where each begins."""
    symbols, begins = grammar.symbols, np.cumsum(grammar.sizes[grammar.symbols]) - grammar.sizes[grammar.symbols]
    found = []
    while len(symbols):
        wide = (symbols >= grammar.n_words) & (grammar.sizes[symbols] >= LEAST_WORDS)
        symbols, begins = symbols[wide], begins[wide]
        found.append((symbols, begins))
        one, two = grammar.left[symbols - grammar.n_words], grammar.right[symbols - grammar.n_words]
        symbols, begins = np.r_[one, two], np.r_[begins, begins + grammar.sizes[one]]
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in zip(*found, strict=True)) if found else (symbols, begins)


class Extender:
    """How far two places of a word sequence stay equal, forwards and backwards."""

    def __init__(self, words: np.ndarray, longest: int):
        self.names = [words]
        while 2 << len(self.names) - 1 <= longest:
            last, step = self.names[-1], 1 << len(self.names) - 1
            self.names.append(_numbered((last[:-step].astype(np.int64) << 32) | last[step:]))

    def forwards(self, one: np.ndarray, two: np.ndarray, end: np.ndarray) -> np.ndarray:
        size = np.zeros(len(one), np.int64)
        for level in reversed(range(len(self.names))):
            for _ in range(1 + (level == len(self.names) - 1)):
                fits = np.flatnonzero(two + size + (1 << level) <= end)
                names, here = self.names[level], size[fits]
                size[fits] += (names[one[fits] + here] == names[two[fits] + here]).astype(np.int64) << level
        return size

    def backwards(self, one: np.ndarray, two: np.ndarray, begin: np.ndarray) -> np.ndarray:
        size = np.zeros(len(one), np.int64)
        for level in reversed(range(len(self.names))):
            for _ in range(1 + (level == len(self.names) - 1)):
                fits = np.flatnonzero(one - size - (1 << level) >= begin)
                names, here = self.names[level], size[fits] + (1 << level)
                size[fits] += (names[one[fits] - here] == names[two[fits] - here]).astype(np.int64) << level
        return size


def _across(words: np.ndarray, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows (query, start, end, period) of the runs across ``middle`` within ``begin`` to ``end``.

    Two periods of such a run lie on one side of the boundary. If they are of three words or
    more, the phrase next to the boundary occurs again one period away.
    """
    extend, found = Extender(words, int((end - begin).max(initial=1))), []

    def check(query: np.ndarray, one: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        start = one - extend.backwards(one, one + period, begin[query])
        stop = one + period + extend.forwards(one, one + period, end[query])
        good = stop - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([query, start, stop, period], axis=1)[good])
        return start, stop, good

    everything = np.arange(len(middle))
    for period in range(1, PHRASE):
        for shift in (0, period):
            fits = everything[(middle - shift >= begin) & (middle - shift + period < end)]
            check(fits, middle[fits] - shift, np.full(len(fits), period))
    if len(words) > PHRASE:
        names, size = words[: 1 - PHRASE].astype(np.int64), len(words)
        for step in range(1, PHRASE):
            names = _numbered((names << 32) | words[step : size - PHRASE + 1 + step])
        keys = np.sort(names * size + np.arange(len(names)))
        for way in (1, -1):
            query = everything[(middle + PHRASE <= end) if way > 0 else (middle - PHRASE >= begin)]
            anchor = middle[query] if way > 0 else middle[query] - PHRASE
            least = np.ones(len(query), np.int64)
            room = end[query] - PHRASE - anchor if way > 0 else anchor - begin[query]
            while len(query):
                wanted = names[anchor] * size + np.clip(anchor + way * least, -1, size)
                place = np.searchsorted(keys, wanted) if way > 0 else np.searchsorted(keys, wanted, side="right") - 1
                key = keys[np.clip(place, 0, len(keys) - 1)]
                period = way * (key % size - anchor)
                on = (place >= 0) & (place < len(keys)) & (key // size == names[anchor]) & (period >= least)
                on &= (period <= room) & (LEAST_PERIODS * period <= end[query] - begin[query])
                query, anchor, room, period = query[on], anchor[on], room[on], period[on]
                start, stop, good = check(query, np.minimum(anchor, anchor + way * period), period)
                # Another run that shares more words with this one would have the same period.
                beside = stop - middle[query] if way > 0 else middle[query] - start
                least = np.where(good, np.maximum(beside - period, period), period) + 1
    return np.concatenate(found) if found else np.empty((0, 4), np.int64)


def _merged(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period): the least period of each interval, without parts of longer runs."""
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else runs
    runs = runs[np.lexsort([-runs[:, 1], runs[:, 0], runs[:, 2]])]
    if len(runs):
        reach = runs[:, 1] + _numbered(runs[:, 2]) * (runs[:, 1].max() + 1)
        runs = runs[np.r_[True, reach[1:] > np.maximum.accumulate(reach)[:-1]]]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def periodic_runs(words: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in numbered words, none of which spans two ``parts``."""
    grammar = compress(words, parts)
    symbols, begins = _derived(grammar)
    order = np.argsort(symbols, kind="stable")
    symbols, begins = symbols[order], begins[order]
    kinds, first, uses = np.unique(symbols, return_index=True, return_counts=True)
    origin, half = begins[first], grammar.sizes[grammar.left[kinds - grammar.n_words]]
    edges = np.cumsum(grammar.sizes[grammar.symbols])[:-1][grammar.parts[1:] == grammar.parts[:-1]]
    part_begin = np.searchsorted(parts, parts[edges]) if len(edges) else edges
    part_end = np.searchsorted(parts, parts[edges], side="right") if len(edges) else edges
    found = _across(
        words, np.r_[origin, part_begin], np.r_[origin + half, edges], np.r_[origin + grammar.sizes[kinds], part_end]
    )
    inside = found[:, 0] < len(kinds)
    once, which = found[inside], found[inside, 0]
    times = uses[which]
    row = np.repeat(np.arange(len(once)), times)
    use = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    moved = (begins[first[which][row] + use] - origin[which][row])[:, None] * np.array([1, 1, 0])
    return _merged(np.concatenate([once[row, 1:] + moved, found[~inside, 1:]]))


def _repeated_stretches(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words in stretches that can hold a run, and the stretch of each."""
    if len(hashes) < LEAST_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    phrase = owner[: 1 - PHRASE].astype(np.uint64)
    for step in range(PHRASE):
        phrase = mixed(phrase + hashes[step : len(hashes) - PHRASE + 1 + step])
    order = np.argsort(phrase)
    equal = phrase[order][1:] == phrase[order][:-1]
    again = np.zeros(len(phrase) + 2, bool)
    again[1:-1][order] = np.r_[equal, False] | np.r_[False, equal]
    again[1:-1] &= owner[PHRASE - 1 :] == owner[: 1 - PHRASE]
    edges = np.flatnonzero(again[1:] != again[:-1])
    begins, ends = edges[::2], edges[1::2] + PHRASE - 1
    wide = ends - begins >= LEAST_WORDS
    begins, sizes = begins[wide], (ends - begins)[wide]
    parts = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(parts)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begins[parts], parts


def find_runs(finder: WordFinder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows (start, length, period) of the runs of a block of texts, by word number, and the text of each."""
    words = finder.find(texts)
    owner = np.repeat(np.arange(len(texts)), words.counts())
    places, parts = _repeated_stretches(words.hashes, owner)
    if not len(places):
        return np.empty((0, 3), np.int64), np.empty(0, np.int64)
    runs = periodic_runs(_numbered(words.hashes[places]), parts)
    text = owner[places[runs[:, 0]]]
    start = places[runs[:, 0]] - words.bounds[text]
    order = np.lexsort([runs[:, 2], start, text])
    return np.stack([start, runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)[order], text[order]


def _collapsed(raw: bytes, runs: np.ndarray) -> bytes:
    words = raw.split()
    if len(runs):
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs.tolist():
            dropped[start + period : start + length] = True
        words = [word for word, out in zip(words, dropped.tolist(), strict=True) if not out]
    return b" ".join(words)


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of each text, and ``collapsed``, the text without repeats.

    ``runs`` lists start (word number from 0), length and smallest period in words, by start, then period.
    ``collapsed`` keeps the first period of every run and joins words by one blank.
    Words are parted by ASCII white space and compared exactly. Null and
    empty texts have no runs and an empty ``collapsed``. Columns of these names are replaced.
    """
    schema = T.StructType().add("runs", RUNS).add("collapsed", T.StringType())

    def start():
        finder = WordFinder(_word_bytes())

        def of_block(texts: pa.Array) -> list[pa.Array]:
            runs, owner = find_runs(finder, texts)
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            columns = [pa.array(np.ascontiguousarray(runs[:, i])) for i in range(3)]
            items = pa.StructArray.from_arrays(columns, names=["start", "length", "period"])
            raw = texts.cast(pa.binary()).to_pylist()
            short = [_collapsed(t, runs[a:b]) for t, a, b in zip(raw, bounds, bounds[1:], strict=False)]
            return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items), pa.array(short, pa.binary()).cast(pa.string())]

        return of_block

    return add_columns(docs, text, schema, start)
