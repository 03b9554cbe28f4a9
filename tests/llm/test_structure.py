"""Whitening, fingerprints and periodic runs against brute force, on small made-up rows."""

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from consent_analytics.llm import fingerprints, near_duplicates, repetition, whitening
from consent_analytics.llm.words import WordFinder


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _repetitive(pick):
    words = []
    while len(words) < pick.choice([0, 5, 30, 120, 300]):
        phrase = [f"w{pick.randrange(pick.choice([1, 2, 40]))}" for _ in range(pick.choice([1, 1, 2, 3, 5, 17]))]
        phrase *= pick.choice([1, 2, 4, 5, 9])
        words += phrase[: len(phrase) - pick.randrange(3)]
    return words


def test_runs_match_brute_force():
    pick = random.Random(1)
    finder = WordFinder(repetition._word_bytes())
    for _ in range(150):
        texts = [_repetitive(pick) for _ in range(8)]
        texts.append((texts[0] + ["z"]) * 5)
        runs, owner = repetition.find_runs(finder, pa.array([" ".join(t) for t in texts]))
        for i, words in enumerate(texts):
            assert [tuple(r) for r in runs[owner == i].tolist()] == _plain_runs(words)


def test_texts_without_repeats(spark):
    texts = [None, "", " \n", "a", "a  b\tA", "x x x x x x", "\x00 é \x00 é \x00 é \x00 é .", "to be or " * 4 + "not"]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] * 2, "id int, text string, Runs string")
    found = repetition.with_runs(rows).orderBy("id").collect()
    assert len(found) == 2 * len(texts)
    short = ["", "", "", "a", "a b A", "x", "\x00 é .", "to be or not"]
    assert [r["collapsed"] for r in found[::2]] == short == [r["collapsed"] for r in found[1::2]]
    assert [[tuple(run) for run in r["runs"]] for r in found[10::2]] == [[(0, 6, 1)], [(0, 8, 2)], [(0, 12, 3)]]
    assert repetition.with_runs(rows.limit(0)).count() == 0


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    triples = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(t, 42) for t in triples]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PIECE_BYTES", 7)
    texts = ["", " \t", "One", "One two", "é É Two one\x0bTWO one", "a b c " * 40, "x" * 50 + " y z w"]
    for text in texts:
        assert fingerprints.fingerprint(text.encode()) == _plain_fingerprint(text)
    same = spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()[0] % (1 << 64)
    assert fingerprints.fingerprint(b"One two  three") == same


def test_links_match_brute_force(spark):
    pick = random.Random(4)
    prints = {pick.getrandbits(64) for _ in range(200)} | {0, (1 << 64) - 1}
    for one in list(prints)[:60]:
        for _ in range(20):
            for bit in pick.sample(range(64), pick.choice([1, 2, 3, 4])):
                one ^= 1 << bit
            prints.add(one)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(p, 1) for p in signed], "fingerprint long, copies long")
    component = {r[0]: r[1] for r in fingerprints.linked_fingerprints(rows).collect()}
    expected = {p: p for p in signed}
    changed = True
    while changed:
        changed = False
        for one in signed:
            near = min(expected[two] for two in signed if ((one ^ two) % (1 << 64)).bit_count() <= 3)
            changed |= near < expected[one]
            expected[one] = min(near, expected[one])
    assert component == expected


def test_linked_documents(spark):
    pick = random.Random(6)
    long = [" ".join(pick.choices("abcdefghij", k=400)) for _ in range(2)]
    texts = [long[0], long[0] + " q", long[1], None, "", "one", "ONE", long[0]]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, Fingerprint string")
    found = {r["doc_id"]: r["component_id"] for r in fingerprints.linked_documents(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 0}
    assert fingerprints.linked_documents(docs.limit(0)).count() == 0


def test_whitened_components(spark):
    mixed = np.random.default_rng(3).normal(size=(300, 6)) @ np.diag([9, 5, 3, 2, 1, 0]) @ np.random.default_rng(4).normal(size=(6, 6))
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0]]
    vectors = [*mixed.tolist(), *mixed[:40].tolist(), *odd]
    rows = spark.createDataFrame([(i, v, "old") for i, v in enumerate(vectors)], "id long, embedding array<double>, Whitened string")
    stepped = whitening.stepped_vectors(rows)
    found, error = whitening.fit(stepped, components=4)
    x = np.floor(256 * mixed)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert found.n == 300 and error < 1e-9
    assert np.allclose(found.eigenvalues, values[::-1][:4], rtol=1e-10)
    assert np.allclose(np.abs((found.components * directions[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-10)
    result = whitening.whitened(stepped, found).orderBy("id").collect()
    assert len(result) == 340 and result[0]["whitened"] == result[300]["whitened"]
    sums = x.sum(axis=0).astype(int)
    assert [int(r["deviation"]) for r in result[:300]] == [sum((300 * int(e) - int(s)) ** 2 for e, s in zip(v, sums, strict=True)) for v in x]


def test_whitening_without_variance(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, embedding array<double>")
    for some in (rows, rows.limit(0)):
        stepped = whitening.stepped_vectors(some)
        found, _ = whitening.fit(stepped, components=4)
        assert len(found.eigenvalues) == 0
        assert [r["whitened"] for r in whitening.whitened(stepped, found).collect()] == [[]] * some.count()


def test_similar_pairs_among_alike_texts_are_found(spark):
    pick, texts = random.Random(2), []
    base = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(200)]
    for i in range(700):
        words = list(base)
        for place in pick.sample(range(200), 7):
            words[place] = f"q{i}x{place}"
        texts.append(words)
    copies = [[*words[:90], "changed", *words[91:]] for words in texts[:150]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + copies)], "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert len(classes) == 850 and sum(classes[i] == classes[700 + i] for i in range(150)) >= 149
