"""Personal data in whole texts: fixed rules, and a skip-chain random field for the rest.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers by
their form. What they miss, such as a phone number written without its country
code, is often given away by its surroundings or by the same number elsewhere in
the document. A conditional random field labels every token that holds a digit
or ``@``: neighbouring tokens are linked, and so is each token with the next one
of the same letters and digits, or the same last digits, however far away. Loopy belief propagation lets
them agree on their labels. Its spans are added where no rule has found anything,
if they have as many digits as their kind and a card passes its checksum.

The field is trained piece by piece on what the rules find in a sample of texts:
token weights by logistic regression, link weights from how often linked tokens
share a kind. In half of the texts the found numbers first lose the signs that the rules
go by, so that the field learns to do without them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consent_analytics.llm.blocks import Shared, add_columns

KINDS = ("email", "ip", "card", "phone")
SAMPLE_TEXTS = 20_000
ROUNDS = 8
CERTAIN = 0.9

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
COUNTRY_CODE = re.compile(r"\+(?:[0-9]{1,3}[ .-]+)?")
SIGNAL = re.compile(r"[0-9@]\S*")
EDGES = ".,;:!?\"'*#$%&|[]{}<>="
SPANS = T.ArrayType(
    T.StructType()
    .add("kind", T.StringType())
    .add("start", T.IntegerType())
    .add("end", T.IntegerType())
    .add("rule", T.BooleanType())
)


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from each ``@`` outwards so that long words cost no more than their length."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        local = LOCAL.match(text[free:at][::-1])
        domain = DOMAIN.match(text, at + 1) if local else None
        free = at + 1
        if domain:
            found.append((at - local.end(), domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything the rules find, by kind and start."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def disguised(text: str, spans: list[tuple[str, int, int]]) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with phone numbers without country code and dots within cards, and its spans as they now lie.

    Of overlapping spans only the first is kept.
    """
    parts, moved, end, length = [], [], 0, 0
    for kind, a, b in sorted(spans, key=lambda s: s[1:]):
        if a < end:
            continue
        item = text[a:b]
        if kind == "phone":
            item = COUNTRY_CODE.sub("", item, count=1)
        elif kind == "card":
            item = item.replace(" ", ".").replace("-", ".")
        length += a - end
        parts += [text[end:a], item]
        moved.append((kind, length, length + len(item)))
        length, end = length + len(item), b
    return "".join([*parts, text[end:]]), moved


def _plausible(kind: str, value: str) -> bool:
    """Whether what the field takes for this kind can be one."""
    digits = "".join(filter(str.isdigit, value))
    if kind == "card":
        return digits.isascii() and 13 <= len(digits) <= 19 and _passes_luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    return "@" in value if kind == "email" else bool(IP.search(value))


@dataclass
class Token:
    start: int
    end: int
    core: str
    features: list[str]
    label: int = 0


def _shape(word: str) -> str:
    return re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", lambda m: f"9{min(len(m.group()), 20)}", word))[:40]


def tokens(text: str, spans: list[tuple[str, int, int]]) -> list[Token]:
    """The tokens of a text that hold a digit or ``@``, labelled by the rules' spans."""
    found: list[Token] = []
    before = 0
    for m in SIGNAL.finditer(text):
        start = max(text.rfind(gap, before, m.start()) + 1 for gap in " \n\t")
        start, before = max(start, before), m.end()
        word = text[start : m.end()]
        start += len(word) - len(word.lstrip(EDGES))
        word = word.strip(EDGES)
        if word:
            core = "".join(filter(str.isalnum, word.lower()))
            found.append(Token(start, start + len(word), core, [f"is {_shape(word)}", f"digits {min(sum(map(str.isdigit, word)), 20)}"]))
    shapes = [t.features[0][3:] for t in found]
    for i, token in enumerate(found):
        near_before = i > 0 and token.start - found[i - 1].end <= 2
        near_after = i + 1 < len(found) and found[i + 1].start - token.end <= 2
        token.features.append("after " + (shapes[i - 1] if near_before else "text"))
        token.features.append("before " + (shapes[i + 1] if near_after else "text"))
    ordered, at = sorted((a, b, kind) for kind, a, b in spans), 0
    for token in found:
        while at < len(ordered) and ordered[at][1] <= token.start:
            at += 1
        if at < len(ordered) and ordered[at][0] < token.end:
            token.label = KINDS.index(ordered[at][2]) + 1
    return found


def links(found: list[Token]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of neighbours, and each token with the next of the same letters and digits or, for numbers, last six digits."""
    near = [(i, i + 1) for i in range(len(found) - 1) if found[i + 1].start - found[i].end <= 2]
    last: dict[str, int] = {}
    same = []
    for i, token in enumerate(found):
        if len(token.core) >= 4:
            core = token.core[-6:] if token.core.isdigit() else token.core
            if core in last:
                same.append((last[core], i))
            last[core] = i
    return near, same


@dataclass
class Field:
    """A trained random field: weights by feature, and of the two sorts of links."""

    features: dict[str, int]
    weights: np.ndarray
    near: np.ndarray
    same: np.ndarray

    def evidence(self, found: list[Token]) -> np.ndarray:
        unknown = len(self.weights) - 1
        rows = np.array([[self.features.get(f, unknown) for f in t.features] for t in found])
        return self.weights[rows].sum(axis=1)

    def beliefs(self, found: list[Token], near: list[tuple[int, int]], same: list[tuple[int, int]]) -> np.ndarray:
        """Probability of each label for each token, by loopy belief propagation."""
        alone = self.evidence(found)
        pairs = np.array(near + same, np.int64).reshape(-1, 2)
        tables = np.concatenate([np.repeat(self.near[None], len(near), 0), np.repeat(self.same[None], len(same), 0)])
        source, target = np.r_[pairs[:, 0], pairs[:, 1]], np.r_[pairs[:, 1], pairs[:, 0]]
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(pairs))
        sent = np.zeros((len(source), len(KINDS) + 1))
        for _ in range(ROUNDS if len(pairs) else 0):
            total = alone.copy()
            np.add.at(total, target, sent)
            rest = (total[source] - sent[back])[:, :, None] + tables
            peak = rest.max(axis=1)
            fresh = peak + np.log(np.exp(rest - peak[:, None]).sum(axis=1))
            sent = (sent + fresh - fresh.max(axis=1, keepdims=True)) / 2
        total = alone.copy()
        np.add.at(total, target, sent)
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)


def fit(texts: list[list[Token]]) -> Field:
    """Train a field on labelled tokens of some texts."""
    size = len(KINDS) + 1
    names = sorted({f for found in texts for t in found for f in t.features})
    features = {name: i for i, name in enumerate(names)}
    weights = np.zeros((len(names) + 1, size))
    every = [t for found in texts for t in found]
    counts = np.ones((2, size, size))
    for found in texts:
        for sort, pairs in enumerate(links(found)):
            for i, j in pairs:
                counts[sort, found[i].label, found[j].label] += 1
                counts[sort, found[j].label, found[i].label] += 1
    if every:
        rows = np.array([[features[f] for f in t.features] for t in every])
        truth = np.eye(size)[[t.label for t in every]]
        seen = np.full(weights.shape, 1e-6)
        for _ in range(150):
            margin = weights[rows].sum(axis=1)
            guess = np.exp(margin - margin.max(axis=1, keepdims=True))
            guess /= guess.sum(axis=1, keepdims=True)
            slope = 1e-3 * weights
            for column in rows.T:
                np.add.at(slope, column, (guess - truth) / len(every))
            seen += slope**2
            weights -= 0.5 * slope / np.sqrt(seen)
        weights[-1] = 0
    together = counts / counts.sum(axis=(1, 2), keepdims=True)
    apart = together.sum(axis=2, keepdims=True) * together.sum(axis=1, keepdims=True)
    near, same = np.log(together / apart)
    return Field(features, weights, near, same)


def train(docs: DataFrame, text: str = "text") -> Field:
    """A field trained on about ``SAMPLE_TEXTS`` texts with digits or ``@``, the same ones every time.

    Without any such text the field finds nothing.
    """
    body = F.col(f"`{text}`").cast("string")
    signalling = docs.select(body.alias("body")).where(F.col("body").rlike("[0-9@]"))
    share = max(1, docs.count() // SAMPLE_TEXTS)
    sample = signalling.where(F.pmod(F.xxhash64("body"), F.lit(share)) == 0)
    kinds = T.ArrayType(
        T.StructType()
        .add("start", T.IntegerType())
        .add("end", T.IntegerType())
        .add("core", T.StringType())
        .add("features", T.ArrayType(T.StringType()))
        .add("label", T.IntegerType())
    )

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            found = []
            for x in texts.to_pylist():
                spans = rule_spans(x)
                if crc32(x.encode("utf-8", "replace")) % 2:
                    x, spans = disguised(x, spans)
                found.append([vars(t) for t in tokens(x, spans)])
            return [pa.array(found, T_ARROW)]

        return compute

    rows = add_columns(sample, "body", T.StructType().add("tokens", kinds), start).select("tokens")
    return fit([[Token(**t.asDict()) for t in r["tokens"]] for r in rows.orderBy(F.xxhash64("tokens")).collect()])


T_ARROW = pa.list_(
    pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("core", pa.string()), ("features", pa.list_(pa.string())),
         ("label", pa.int32())]
    )
)
SPANS_ARROW = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rule", pa.bool_())])
)


def all_spans(text: str, field: Field) -> list[tuple[str, int, int, bool]]:
    """Spans of the rules (marked true) and of the field, by kind and start."""
    spans = rule_spans(text)
    found = tokens(text, spans)
    out = [(*span, True) for span in spans]
    if any(t.label == 0 for t in found):
        near, same = links(found)
        beliefs = field.beliefs(found, near, same)
        labels = np.where(beliefs.max(axis=1) >= CERTAIN, beliefs.argmax(axis=1), 0).tolist()
        joined = {j for i, j in near if labels[i] == labels[j] and not found[i].label and not found[j].label}
        for i, (token, label) in enumerate(zip(found, labels, strict=True)):
            if not label or token.label:
                continue
            if i in joined:
                out[-1] = (*out[-1][:2], token.end, False)
            else:
                out.append((KINDS[label - 1], token.start, token.end, False))
    out = [s for s in out if s[3] or _plausible(s[0], text[s[1] : s[2]])]
    return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, field: Field, text: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` with the spans of personal data in each whole text.

    A span has a kind, a range of characters, end exclusive, and whether a rule
    found it. Null and empty texts have none.
    """
    shared = Shared(docs.sparkSession, field)
    signal = re.compile("[0-9@]")

    def start():
        learnt = shared.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [all_spans(x, learnt) if signal.search(x) else [] for x in texts.to_pylist()]
            names = ("kind", "start", "end", "rule")
            return [pa.array([[dict(zip(names, s, strict=True)) for s in spans] for spans in found], SPANS_ARROW)]

        return compute

    return add_columns(docs, text, T.StructType().add(name, SPANS), start)


def redacted(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind, as in ``[EMAIL]``.

    Of overlapping spans the first is named and all are removed. Null stays null.
    """
    shared = Shared(docs.sparkSession, field)

    def start():
        learnt = shared.value

        def cleaned(value: str) -> str:
            parts, end = [], 0
            for kind, a, b, _ in sorted(all_spans(value, learnt), key=lambda s: (s[1], -s[2])):
                if a >= end:
                    parts += [value[end:a], f"[{kind.upper()}]"]
                end = max(end, b)
            return "".join([*parts, value[end:]])

        return lambda texts: [pa.array([cleaned(x) for x in texts.to_pylist()], pa.string())]

    body = F.col(f"`{text}`")
    made = add_columns(docs, text, T.StructType().add("_clean", T.StringType()), start)
    clean = F.when(body.isNotNull(), F.col("_clean")).alias(text)
    return made.select([clean if c == text else F.col(f"`{c}`") for c in docs.columns])
