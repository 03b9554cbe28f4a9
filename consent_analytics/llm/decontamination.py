"""Finding benchmark questions and answers inside documents.

Every run of ten consecutive words of a benchmark item is a pattern; an item of
fewer words is one pattern. All patterns form one Aho-Corasick automaton over
word numbers, and each text is read through it once. A match is a range of words,
which the word positions map back to characters of the original text.

The automaton takes about 1 kB for each word of the benchmark, in every task. The
items are therefore read in parts of at most ``PART_WORDS`` words: a usual benchmark
is one part, and a larger one costs one more pass over the texts for each further part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consent_analytics.llm.blocks import add_columns
from consent_analytics.llm.words import WordFinder, Words, text_bytes
from consent_analytics.runtime import stored

WINDOW_WORDS = 10
PART_WORDS = 200_000
SPAN = ("first_word", "end_word", "start", "end")
SPANS = T.ArrayType(T.StructType([T.StructField(name, T.IntegerType()) for name in SPAN]))
COLUMNS = (
    T.StructType()
    .add("n_words", T.LongType())
    .add("n_hit", T.LongType())
    .add("items", T.ArrayType(T.StringType()))
    .add("spans", SPANS)
)


def item_parts(items: Iterable[tuple[str, str]], part_words: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Item ids and word hashes, in lists of at most ``part_words`` words; at least one list.

    A longer item is cut into pieces that overlap, so that each of its windows is whole in one.
    """
    finder, part, room = WordFinder(), [], part_words
    step = max(1, part_words - WINDOW_WORDS + 1)
    for name, text in items:
        words = finder.find(pa.array([text or ""], pa.string())).hashes
        for at in range(0, max(1, len(words) - WINDOW_WORDS + 1) if len(words) else 0, step):
            piece = words[at : at + step + WINDOW_WORDS - 1]
            if part and len(piece) > room:
                yield part
                part, room = [], part_words
            part.append((name, piece))
            room -= len(piece)
    yield part


class Scanner:
    """The automaton over all windows of some items."""

    def __init__(self, items: list[tuple[str, np.ndarray]]):
        self.vocabulary = np.unique(np.concatenate([words for _, words in items] or [np.empty(0, np.uint64)]))
        self.shortest = min((min(len(words), WINDOW_WORDS) for _, words in items), default=WINDOW_WORDS)
        windows: dict[tuple[int, ...], set[str]] = {}
        for name, words in items:
            numbers = tuple(np.searchsorted(self.vocabulary, words).tolist())
            for at in range(max(1, len(numbers) - WINDOW_WORDS + 1)):
                windows.setdefault(numbers[at : at + WINDOW_WORDS], set()).add(name)
        self.owners = list(windows.values())
        self.lengths = [len(window) for window in windows]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for number, window in enumerate(windows):
            self.automaton.add_word(window, number)
        if windows:
            self.automaton.make_automaton()

    def matches(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in a match, and the items found in each text."""
        hit = np.zeros(len(words.hashes) + 1, np.int64)
        items: dict[int, set[str]] = {}
        if not self.owners or not len(words.hashes):
            return hit[:-1] > 0, items
        numbers = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[numbers] == words.hashes
        # Only a run of known words within one text can hold a match.
        inner = words.bounds[(words.bounds > 0) & (words.bounds < len(known))]
        broken = np.r_[True, ~(known[1:] & known[:-1]), True]
        broken[inner] = True
        edges = np.flatnonzero(broken)
        runs = np.flatnonzero((np.diff(edges) >= self.shortest) & known[edges[:-1]])
        texts = np.searchsorted(words.bounds, edges[runs], side="right") - 1
        for start, end, text in zip(edges[runs].tolist(), edges[runs + 1].tolist(), texts.tolist(), strict=True):
            for last, window in self.automaton.iter(tuple(numbers[start:end].tolist())):
                hit[start + last + 1 - self.lengths[window]] += 1
                hit[start + last + 1] -= 1
                items.setdefault(text, set()).update(self.owners[window])
        return np.cumsum(hit)[:-1] > 0, items


def _spans(texts: pa.Array, words: Words, hit: np.ndarray) -> list[list[dict[str, int]]]:
    """Word and character ranges of each text's runs of hit words."""
    raw, _ = text_bytes(texts)
    out: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
    for text in np.flatnonzero(np.diff(np.r_[0, np.cumsum(hit)][words.bounds])).tolist():
        low, high, begin = words.bounds[text], words.bounds[text + 1], words.offsets[text]
        characters = np.r_[0, np.cumsum((raw[begin : words.offsets[text + 1]] & 0xC0) != 0x80)]
        steps = np.diff(np.r_[0, hit[low:high].astype(np.int8), 0])
        first, end = np.flatnonzero(steps > 0), np.flatnonzero(steps < 0)
        starts, ends = characters[words.starts[low + first] - begin], characters[words.ends[low + end - 1] - begin]
        out[text] = [dict(zip(SPAN, span, strict=True)) for span in np.stack([first, end, starts, ends], 1).tolist()]
    return out


def _scanned(docs: DataFrame, items: list[tuple[str, np.ndarray]], text: str) -> DataFrame:
    """``docs`` with what one automaton finds."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def start():
        finder, scanner = WordFinder(), Scanner(shared.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            words = finder.find(texts)
            hit, found = scanner.matches(words)
            n_hit = np.diff(np.r_[0, np.cumsum(hit)][words.bounds])
            names = [sorted(found.get(i, ())) for i in range(len(texts))]
            return [
                pa.array(words.counts(), pa.int64()), pa.array(n_hit, pa.int64()),
                pa.array(names, pa.list_(pa.string())),
                pa.array(_spans(texts, words, hit), pa.list_(pa.struct([(name, pa.int32()) for name in SPAN]))),
            ]

        return compute

    return add_columns(docs, text, COLUMNS, start)


def _joined(spans: Column) -> Column:
    """Ranges in order, those that overlap or touch made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(
            last["first_word"].alias("first_word"), F.greatest(last["end_word"], span["end_word"]).alias("end_word"),
            last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"),
        )
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end_word"] >= span["first_word"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), add)


def _with_earlier(found: DataFrame) -> DataFrame:
    """One part's findings joined with those of the parts before, which ``_earlier`` holds."""
    joined = found.withColumns({
        "items": F.array_sort(F.array_union("items", "_earlier.items")),
        "spans": _joined(F.concat("spans", "_earlier.spans")),
    })
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return joined.withColumn("n_hit", words).drop("_earlier")


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    part_words: int = PART_WORDS,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``n_hit`` counts the words of a text inside any match, ``items`` are the
    sorted ids of the items matched, ``spans`` the matched ranges of characters,
    end exclusive. Null and empty texts have no words. Items without words or
    without an id match nothing; an item listed twice counts once.
    """
    rows = benchmark.select(F.col(f"`{item_id}`").cast("string"), F.col(f"`{item_text}`").cast("string"))
    items = ((r[0], r[1]) for r in rows.distinct().toLocalIterator() if r[0] is not None)
    found = None
    for part in item_parts(items, part_words):
        if found is None:
            found = _scanned(docs, part, text)
        else:
            earlier = stored(found.withColumn("_earlier", F.struct("items", "spans")), "benchmark-parts")
            found = _with_earlier(_scanned(earlier, part, text))
    return found.withColumn("spans", F.transform("spans", lambda s: F.struct(s["start"], s["end"])))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with the same columns."""
    row = F.struct([F.col(f"`{c}`") for c in docs.columns]).alias("row")
    checked = benchmark_matches(docs.select(row, F.col(f"`{text}`").alias("body")), benchmark, "body")
    return checked.where("n_hit = 0").select("row.*")
