"""Text operators on small made-up rows, odd ones included."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from consent_analytics.llm import bpe, decontamination, language, near_duplicates, personal_data, quality

# All texts, addresses and numbers here are made up for the tests.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (4, "a"), (5, "Ä　é́ 😀\x00\x85z"), (6, "x" * 30_000), (7, "1" * 9_000 + "@" * 300)]


def _words(n, seed):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(
        [(i, t, "old", "old", "old") for i, t in ODD], "doc_id long, text string, score string, Spans string, token_ids string"
    )


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bpe_equals_the_tokenizers_library(spark, odd, tokenizer):
    more = ["it's 'sé I'LL 12345½ <|endoftext|> b <|endoftext|>\n\n  x", "aaaaaaa!!!   y", " ".join(_words(300, 1))]
    docs = odd.union(spark.createDataFrame([(9, t, "", "", "") for t in more], odd.schema))
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    library = Tokenizer.from_file(tokenizer)
    assert len(rows) == len(ODD) + len(more)
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False) == (row["text"] or "")


def test_lexicon_numbers_its_words(tmp_path):
    words = {w.encode(): [i] for i, w in enumerate(["a", "ab", "abc", "bc", "c", " the", " then"])}
    (tmp_path / "lexicon").write_bytes(bpe.compile_lexicon(words))
    lexicon = bpe.Lexicon(str(tmp_path / "lexicon"))
    asked = [*words, b"", b"b", b"abcd", b"x"]
    numbers = lexicon.numbers(asked).tolist()
    assert numbers[len(words) :] == [-1] * 4
    assert [lexicon.ids[lexicon.ends[n]] for n in numbers[: len(words)]] == [i for (i,) in words.values()]


def test_decoding_skips_unknown_ids(spark, tokenizer):
    rows = spark.createDataFrame([([72, None, -5, 10**6],), (None,), ([],)], "token_ids array<int>")
    assert [r["decoded"] for r in bpe.decode(rows, tokenizer).collect()] == ["i", "", ""]


def _brute_spans(text):
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, form in forms.items():
        for m in re.finditer(form, text):
            digits = [int(c) for c in m.group() if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            good = {
                "email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                yield kind, m.start(), m.end()


def test_rules_find_what_plain_patterns_find():
    pick = random.Random(3)
    for _ in range(5_000):
        text = "".join(pick.choices("a1@.+ -(_%290", k=45))
        assert personal_data.rule_spans(text) == list(_brute_spans(text))


def test_repeated_numbers_share_a_kind_and_are_redacted(spark, odd):
    calls = [(i, f"call +1 (132) 555-{i:04} or 10.0.{i % 250}.7 soon, {i} apples", "", "", "") for i in range(1000, 1200)]
    field = personal_data.train(spark.createDataFrame(calls, odd.schema).union(odd))
    spans = personal_data.all_spans("call +1 (132) 555-1352 now, later (132) 555-1352 and 12 apples", field)
    assert ("phone", 5, 22, True) in spans and ("phone", 34, 48, False) in spans and len(spans) == 2
    text = spark.createDataFrame([("é me@mail.example.com!", 1), (None, 2), ("", 3)], "text string, n int")
    clean = personal_data.redacted(text, field)
    assert clean.columns == ["text", "n"]
    assert [r["text"] for r in clean.orderBy("n").collect()] == ["é [EMAIL]!", None, ""]
    found = personal_data.find_personal_data(odd, field)
    assert found.columns == ["doc_id", "text", "score", "token_ids", "spans"] and found.count() == len(ODD)


def test_numbers_that_the_rules_miss_are_found(spark, odd):
    pick = random.Random(8)

    def number():
        # Made-up phone numbers.
        return f"({pick.randrange(200, 999)}) {pick.randrange(200, 999)}-{pick.randrange(1000, 9999)}"

    def text(item):
        return " ".join([*_words(8, pick.randrange(999)), item, *_words(5, pick.randrange(999)), str(pick.randrange(5000))])

    known = [(i, text(f"+1 {number()}" if i % 2 else "4845 1681 1440 7329"), "", "", "") for i in range(600)]
    field = personal_data.train(spark.createDataFrame(known, odd.schema))
    found = 0
    for _ in range(200):
        item = number()
        body = text(item)
        start = body.index(item)
        assert personal_data.rule_spans(body) == []
        found += personal_data.all_spans(body, field) == [("phone", start, start + len(item), False)]
    assert found >= 180
    # The last digit breaks the checksum.
    assert personal_data.all_spans(text("4845.1681.1440.7328"), field) == []
    assert [s[0] for s in personal_data.all_spans(text("4845.1681.1440.7329"), field)] == ["card"]


def test_disguised_items_keep_their_places():
    text = "a +1 (132) 555-1352, b 4845 1681 1440 7329 c x@y.example"
    hidden, spans = personal_data.disguised(text, personal_data.rule_spans(text))
    assert hidden == "a (132) 555-1352, b 4845.1681.1440.7329 c x@y.example"
    assert [(k, hidden[a:b]) for k, a, b in spans] == [("phone", "(132) 555-1352"), ("card", "4845.1681.1440.7329"), ("email", "x@y.example")]


def test_benchmark_windows_match_brute_force(spark, odd):
    words = _words(40, 5)
    items = [(1, " ".join(words[:14])), (2, "Short, item"), (3, None), (None, "x y"), (5, "..."), (1, " ".join(words[:14]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [
        " ".join(["é"] + words[:14] + words[:3]), " ".join(words[:9]), " ".join(words[3:13]).upper(),
        "a SHORT\nitem", "short", " ".join(words[:14]) * 2,
    ]
    docs = odd.union(spark.createDataFrame([(20 + i, t, "", "", "") for i, t in enumerate(texts)], odd.schema))
    rows = decontamination.benchmark_matches(docs, benchmark).collect()
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in rows}
    assert [found[20 + i] for i in range(5)] == [(14, ["1"]), (0, []), (10, ["1"]), (2, ["2"]), (0, [])]
    assert {r["doc_id"]: r for r in rows}[20]["text"][2:86] == texts[0][2:86]
    assert [tuple(s) for s in {r["doc_id"]: r for r in rows}[20]["spans"]] == [(2, 2 + 14 * 6 - 1)]
    assert all(found[i] == (0, []) for i, _ in ODD)
    in_parts = decontamination.benchmark_matches(docs, benchmark, part_words=11).collect()
    assert sorted(map(repr, in_parts)) == sorted(map(repr, rows))
    kept = decontamination.without_benchmark_text(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 4, 5, 6, 7, 21, 24}


def test_near_duplicates(spark, odd):
    base, other = _words(200, 7), _words(200, 8)
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(other), " ".join(base[:100] + other[:100])]
    docs = odd.union(spark.createDataFrame([(30 + i, t, "", "", "") for i, t in enumerate(texts)], odd.schema))
    rows = near_duplicates.duplicate_classes(docs).collect()
    classes = {r["doc_id"]: r["class_id"] for r in rows}
    assert len(rows) == docs.count()
    assert [classes[30 + i] for i in range(5)] == [30, 30, 30, 33, 34]
    assert all(classes[i] == i for i, _ in ODD)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 4, 5, 6, 7, 30, 33, 34}
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_one_word_edits_in_a_group_of_a_third_of_all_texts(spark):
    base, edits = _words(100, 9), []
    for i in range(400):
        edits.append(" ".join(base[: i % 100] + [f"edit{i}"] + base[i % 100 + 1 :]))
    texts = [" ".join(base)] * 600 + edits + [" ".join(_words(100, 1_000 + i)) for i in range(2_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert all(classes[i] == (0 if i < 1_000 else i) for i in range(len(texts)))


def test_one_row_stays_of_repeated_rows_and_ids(spark):
    x, y, z, w = (" ".join(_words(50, 20 + i)) for i in range(4))
    rows = [(5, x), (5, y), (3, y), (7, x), (1, z), (1, z), (None, w), (None, w), (8, None), (9, None)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 6
    assert {tuple(r) for r in kept} == {(5, x), (3, y), (1, z), (None, w), (8, None), (9, None)}


def test_quality_on_held_out_labels(spark, sf001, odd):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = quality.train(docs, labels.where(~held_out))
    scored = quality.score(docs, weights).join(labels.where(held_out), "doc_id").select("score", "quality").collect()
    right = [(r["score"] >= 0.5) == (r["quality"] == 1) for r in scored]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r["score"] <= 1 for r in quality.score(odd, weights).collect())
    nothing = quality.train(docs, labels.limit(0))
    assert quality.score(odd, nothing).agg(F.min("score"), F.max("score")).first() == (0.5, 0.5)


def test_language_on_held_out_documents(spark, sf001, odd):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    filters = language.train(docs.where(~held_out))
    found = language.identify(docs.where(held_out & F.col("lang").isNotNull()), filters)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    named = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(odd, filters).collect()}
    assert named[1] == named[2] == named[3] == named[7] == ("und", 0.0)
    assert named[4][0] in filters.languages
    none = language.train(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify(odd, none).collect()} == {"und"}


def test_rare_and_copied_languages_are_learnt(spark):
    # Each made-up language has words of its own letters.
    def text(letters, seed):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(letters, k=4)) for _ in range(60))

    rows = [("aa", text("abcd", i)) for i in range(60)] + [("bb", text("efgh", i)) for i in range(2)]
    rows += [("cc", text("ijkl", 1))] * 3_000
    filters = language.train(spark.createDataFrame(rows, "lang string, text string"))
    asked = spark.createDataFrame([(lang, t) for lang, t in dict.fromkeys(rows)], "lang string, text string")
    assert language.identify(asked, filters).where("lang = lang_pred").count() == 63
