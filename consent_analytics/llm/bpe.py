"""Byte-level BPE encoding and decoding with a lexicon of frequent words.

Encoding splits a text into words and gives each word the token ids that the
tokenizer's merges lead to. Most words of a corpus are a few frequent ones: these
are merged once and compiled into a lexicon, a minimal acyclic automaton whose
words share prefixes and suffixes, with their token ids as outputs. Every worker
maps the lexicon file into memory and looks words up there; words that it does
not hold are merged on the spot, so the lexicon never changes a result.
"""

from __future__ import annotations

import heapq
import json
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consent_analytics.llm.blocks import Shared, add_columns, blocks
from consent_analytics.llm.words import RangeHasher, text_bytes
from consent_analytics.runtime import stored, work_dir

LEXICON_WORDS = 50_000
REMEMBERED_WORDS = 400_000
LONG_WORD = 200
LETTER, NUMBER, OTHER, SPACE, SPECIAL = range(1, 6)
ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Merges:
    """A tokenizer: its merges ordered by pair, the id of each byte, the bytes of each id."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    byte_ids: np.ndarray
    token_bytes: list[bytes]
    special: dict[str, int]

    @classmethod
    def from_json(cls, text: str) -> Merges:
        spec, letters = json.loads(text), _byte_letters()
        vocabulary = spec["model"]["vocab"]
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        names = {i: w for w, i in vocabulary.items()} | {i: w for w, i in special.items()}
        token_bytes = [bytes(letters[c] for c in names.get(i, "")) for i in range(max(names) + 1)]
        both = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in both], np.int64)
        order = np.argsort(keys)
        results = np.array([vocabulary[a + b] for a, b in both])
        byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            byte_ids[byte] = vocabulary[letter]
        return cls(keys[order], order, results[order], byte_ids, token_bytes, special)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and resulting id of each pair; the rank of a pair that never merges is the largest."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], len(self.pairs)), self.results[at]

    def merge_word(self, word: bytes) -> list[int]:
        """Token ids of one word, whatever its length, in n log n steps."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks, results = self.find(ids[:-1], ids[1:])
        never = len(self.pairs)
        now = ids.tolist()
        queue = [(r, i, now[i], now[i + 1], t) for i, (r, t) in enumerate(zip(ranks.tolist(), results.tolist(), strict=True)) if r < never]
        heapq.heapify(queue)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i]
            if now[i] != left or j >= len(now) or now[j] != right:
                continue
            now[i], now[j], after[i] = merged, -1, after[j]
            if after[j] < len(now):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(now):
                    rank, result = self.find(np.array([now[a]]), np.array([now[b]]))
                    if rank[0] < never:
                        heapq.heappush(queue, (int(rank[0]), a, now[a], now[b], int(result[0])))
        return [i for i in now if i >= 0]

    def merge_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word; all words take their next merge together."""
        out: list = [None] * len(words)
        short = [i for i, w in enumerate(words) if len(w) <= LONG_WORD]
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                out[i] = np.array(self.merge_word(word))
        ids = self.byte_ids[np.frombuffer(b"".join([words[i] for i in short]), np.uint8)]
        owner = np.repeat(np.array(short, np.int64), [len(words[i]) for i in short])
        while len(ids):
            rank, result = self.find(ids[:-1], ids[1:])
            rank = np.r_[np.where(owner[1:] == owner[:-1], rank, len(self.pairs)), len(self.pairs)]
            begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[begins, len(ids)])
            least = np.minimum.reduceat(rank, begins)
            done = np.repeat(least == len(self.pairs), sizes)
            for i, part in zip(owner[begins[least == len(self.pairs)]].tolist(), np.split(ids[done], np.cumsum(sizes[least == len(self.pairs)])[:-1]), strict=True) if done.any() else ():
                out[i] = part
            merging = (rank == np.repeat(least, sizes)) & ~done
            # Of overlapping equal pairs, as in "aaa", the first, third and so on merge.
            place = np.arange(len(ids))
            run = np.maximum.accumulate(np.where(merging & ~np.r_[False, merging[:-1]], place, 0))
            merging &= (place - run) % 2 == 0
            ids[:-1] = np.where(merging[:-1], result, ids[:-1])
            keep = ~done & ~np.r_[False, merging[:-1]]
            ids, owner = ids[keep], owner[keep]
        return out


def character_kinds() -> np.ndarray:
    """For every code point whether it is a letter, a number, white space or another character."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            points = np.frombuffer(run.group().encode("utf-32-le"), np.uint32)
            kinds[points] = kind
    return kinds


class WordSplitter:
    """Splits texts into the words that are merged on their own.

    A word is a run of letters, of numbers or of other characters, with one
    blank before it if there is one; or an English ending such as ``'s`` that
    begins a word; or a run of white space, without its last character if
    another word follows. Special tokens are words and cut the text.
    """

    def __init__(self, kinds: np.ndarray, special: dict[str, int]):
        self.kinds, self.special = kinds, [s.encode() for s in special]

    def _kinds(self, raw: np.ndarray) -> np.ndarray:
        found = self.kinds[raw]
        leads = np.flatnonzero(raw >= 0xC0)
        if len(leads):
            padded = np.r_[raw, np.zeros(3, np.uint8)].astype(np.int64)
            one, two, three, four = (padded[leads + i] for i in range(4))
            two, three, four = two & 0x3F, three & 0x3F, four & 0x3F
            points = np.where(one < 0xE0, (one & 0x1F) << 6 | two, (one & 0x0F) << 12 | two << 6 | three)
            points = np.where(one < 0xF0, points, (one & 0x07) << 18 | two << 12 | three << 6 | four)
            found[leads] = self.kinds[points]
            rest = np.flatnonzero((raw & 0xC0) == 0x80)
            found[rest] = found[leads[np.searchsorted(leads, rest) - 1]]
        return found

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All bytes, where each word begins (with the end of the last), and each text's first word."""
        raw, offsets = text_bytes(texts)
        size = len(raw)
        kinds, cuts = self._kinds(raw), np.zeros(size + 4, bool)
        cuts[offsets] = True
        for name in self.special:
            for found in regex.finditer(regex.escape(name), raw.tobytes()):
                begin, end = found.span()
                if not cuts[begin + 1 : end].any():
                    cuts[[begin, end]] = True
                    kinds[begin:end] = SPECIAL
        begins = cuts.copy()
        begins[1:size] |= kinds[1:] != kinds[:-1]
        padded = np.r_[raw, np.zeros(4, np.uint8)]
        # White space before another word gives up its last character: a blank joins that word.
        after = np.flatnonzero(begins[1:size] & ~cuts[1:size] & (kinds[:-1] == SPACE)) + 1 if size else cuts[:0]
        blank = padded[after - 1] == 0x20
        begins[after[blank]] = False
        last = after - 1
        for _ in range(3):
            last = last - ((padded[last] & 0xC0) == 0x80)
        begins[last] = True
        quotes = np.flatnonzero(begins[:size] & (raw == 0x27))
        for ending in ENDINGS:
            here = quotes
            for i, byte in enumerate(ending, 1):
                here = here[(padded[here + i] == byte) & ~cuts[here + i]]
            begins[here + 1] = False
            begins[here + len(ending) + 1] = True
        starts = np.r_[np.flatnonzero(begins[:size]), size]
        return raw, starts, np.searchsorted(starts, offsets)


def compile_lexicon(words: dict[bytes, list[int]]) -> bytes:
    """The minimal automaton of ``words`` and their outputs, as the bytes of a lexicon file.

    Words come in sorted order, so a state is final as soon as the next word
    leaves it, and equal states are merged at once. Each edge holds how many words
    precede those behind it: their sum along a path is the number of the word.
    """
    states: dict[tuple, int] = {}
    edges: list[tuple[int, int, int]] = []
    sizes: list[int] = []
    finals: list[bool] = []

    def closed(final: bool, children: list[tuple[int, int]]) -> int:
        key = (final, *children)
        if key not in states:
            state = states[key] = len(sizes)
            before = int(final)
            for byte, child in children:
                edges.append((state << 8 | byte, child, before))
                before += sizes[child]
            sizes.append(before)
            finals.append(final)
        return states[key]

    path: list[list] = [[False, []]]
    last = b""
    ordered = sorted(words)
    for word in [*ordered, b""]:
        common = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        while len(path) > common + 1:
            state = closed(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        path.extend([False, []] for _ in word[common:])
        if word:
            path[-1][0] = True
        last = word
    root = closed(*path[0])
    table = np.array(sorted(edges), np.int64).reshape(-1, 3)
    ends = np.cumsum([0, *(len(words[w]) for w in ordered)])
    ids = np.array([i for w in ordered for i in words[w]], np.int64)
    parts = [table[:, 0], table[:, 1], table[:, 2], np.array(finals, np.int64), ends, ids]
    head = np.array([root, *map(len, parts)], np.int64)
    return b"".join(np.ascontiguousarray(p, np.int64).tobytes() for p in [head, *parts])


class Lexicon:
    """A lexicon file mapped into memory."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, np.int64, "r"))
        self.root = int(data[0])
        self.keys, self.targets, self.before, self.final, self.ends, self.ids = np.split(
            data[7:], np.cumsum(data[1:6])
        )

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for words that the lexicon does not hold."""
        lengths = np.array([len(w) for w in words])
        begins = np.cumsum(lengths) - lengths
        raw = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        state, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        active = np.flatnonzero(lengths > 0) if len(self.keys) else np.empty(0, np.int64)
        number[lengths == 0 if len(self.keys) else slice(None)] = -1
        step = 0
        while len(active):
            key = state[active] << 8 | raw[begins[active] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            number[active[~known]] = -1
            active, at = active[known], at[known]
            state[active] = self.targets[at]
            number[active] += self.before[at]
            step += 1
            ended = lengths[active] == step
            number[active[ended & (self.final[state[active]] == 0)]] = -1
            active = active[~ended]
        return number


class Encoder:
    """Encodes blocks of texts; remembers the words it has met, by their hashes."""

    def __init__(self, merges: Merges, kinds: np.ndarray, lexicon: Lexicon | None):
        self.merges, self.lexicon = merges, lexicon
        self.splitter, self.hashed = WordSplitter(kinds, merges.special), RangeHasher()
        self.special = {name.encode(): i for name, i in merges.special.items()}
        self.forget()

    def forget(self) -> None:
        self.known, self.places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.ends = np.empty(0, np.int64), np.zeros(1, np.int64)

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        number = self.lexicon.numbers(words) if self.lexicon else np.full(len(words), -1)
        found: list = [None] * len(words)
        for i in np.flatnonzero(number >= 0).tolist():
            found[i] = self.lexicon.ids[self.lexicon.ends[number[i]] : self.lexicon.ends[number[i] + 1]]
        unseen = np.flatnonzero(number < 0).tolist()
        for i, ids in zip(unseen, self.merges.merge_words([words[i] for i in unseen]), strict=True):
            found[i] = np.array([self.special[words[i]]]) if words[i] in self.special else ids
        known = np.r_[self.known, hashes]
        places = np.r_[self.places, np.arange(len(words)) + len(self.places)]
        order = np.argsort(known)
        self.known, self.places = known[order], places[order]
        self.ids = np.concatenate([self.ids, *found])
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum([len(x) for x in found])]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        raw, starts, bounds = self.splitter.split(texts)
        every = self.hashed(raw, starts[:-1], starts[1:])
        hashes, first, which = np.unique(every, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new):
            begins, ends = starts[first[new]].tolist(), starts[first[new] + 1].tolist()
            content = raw.tobytes()
            self.learn(hashes[new], [content[a:b] for a, b in zip(begins, ends, strict=True)])
        place = self.places[np.searchsorted(self.known, hashes)][which]
        sizes = self.ends[place + 1] - self.ends[place]
        ends = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(self.ends[place] - ends[:-1], sizes) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[bounds].astype(np.int32)), pa.array(ids.astype(np.int32)))


def read_tokenizer(spark: SparkSession, path: str) -> Merges:
    """The tokenizer of a ``tokenizer.json`` file with byte-level BPE."""
    return Merges.from_json("\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect()))


def frequent_words(docs: DataFrame, text: str, kinds, most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of the whole corpus: at most ``most``, words of equal count in or out together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, hashed, counts = WordSplitter(kinds.value, {}), RangeHasher(), Counter()

        def rows() -> pa.RecordBatch:
            words, n = pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())
            return pa.RecordBatch.from_arrays([words.cast(pa.string()), n], names=["word", "n"])

        for batch in batches:
            for a, b in blocks(batch.column(0)):
                raw, starts, _ = splitter.split(batch.column(0).slice(a, b - a))
                _, first, n = np.unique(hashed(raw, starts[:-1], starts[1:]), return_index=True, return_counts=True)
                content = raw.tobytes()
                spans = zip(starts[first].tolist(), starts[first + 1].tolist(), strict=True)
                counts.update(dict(zip([content[i:j] for i, j in spans], n.tolist(), strict=True)))
                if len(counts) > REMEMBERED_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    texts = docs.select(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))
    total = stored(texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "lexicon")
    # Only counts are compared first, so that no task sends words which are not chosen.
    sizes = total.groupBy("n").count().orderBy(F.desc("n")).limit(most).collect()
    chosen, least = 0, None
    for row in sizes:
        chosen += row["count"]
        if chosen > most:
            break
        least = row["n"]
    words = total.where(F.col("n") >= F.lit(least)).select("word").collect()
    return sorted(r["word"] for r in words)


def share_lexicon(spark: SparkSession, merges: Merges, words: list[str]) -> str:
    """Compile the lexicon of ``words`` and send it to every executor; returns its file name."""
    raw = [w.encode() for w in words]
    content = compile_lexicon({w: ids.tolist() for w, ids in zip(raw, merges.merge_words(raw), strict=True)})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark, 'lexicon')}/{name}")
    file = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    file.write(bytearray(content))
    file.close()
    context.addFile(path.toString())
    return name


class Decoder:
    """Turns blocks of lists of token ids back into texts."""

    def __init__(self, token_bytes: list[bytes]):
        self.flat = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.lengths = np.array([*map(len, token_bytes), 0])
        self.begins = np.cumsum(self.lengths) - self.lengths

    def decode(self, lists: pa.Array) -> pa.Array:
        bounds = np.r_[0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)]
        tokens = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        unknown = len(self.lengths) - 1
        tokens = np.where((tokens >= 0) & (tokens < unknown), tokens, unknown)
        sizes = self.lengths[tokens]
        ends = np.r_[0, np.cumsum(sizes)]
        raw = self.flat[np.repeat(self.begins[tokens] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        places = ends[bounds].tolist()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(places, places[1:], strict=False)]
        return pa.array(texts, pa.string())


def encode(
    docs: DataFrame, tokenizer: str, text: str = "text", name: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """``docs`` with the token ids of each whole text; null and empty texts have none.

    ``tokenizer`` is the path of a ``tokenizer.json`` file with byte-level BPE. A
    special token written in a text becomes that token. ``decoded`` names a further
    column for the text that the ids decode to, for checking the round trip.
    """
    spark = docs.sparkSession
    merges = read_tokenizer(spark, tokenizer)
    kinds = spark.sparkContext.broadcast(character_kinds())
    lexicon = share_lexicon(spark, merges, frequent_words(docs, text, kinds))
    shared = Shared(spark, merges)

    def start():
        tokens = shared.value
        encoder = Encoder(tokens, kinds.value, Lexicon(SparkFiles.get(lexicon)))
        decoder = Decoder(tokens.token_bytes)

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(texts)
            return [ids, decoder.decode(ids)] if decoded else [ids]

        return compute

    new = T.StructType().add(name, T.ArrayType(T.IntegerType()))
    return add_columns(docs, text, new.add(decoded, T.StringType()) if decoded else new, start)


def decode(rows: DataFrame, tokenizer: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``rows`` with the text of each list of token ids.

    Ids outside the vocabulary are left out, as are null ids; bytes that are not
    UTF-8 become replacement characters; a null list gives an empty text.
    """
    shared = rows.sparkSession.sparkContext.broadcast(read_tokenizer(rows.sparkSession, tokenizer).token_bytes)

    def start():
        decoder = Decoder(shared.value)
        return lambda lists: [decoder.decode(lists)]

    lists = F.coalesce(F.col(f"`{ids}`").cast("array<int>"), F.array().cast("array<int>"))
    return add_columns(rows, lists, T.StructType().add(name, T.StringType()), start)
