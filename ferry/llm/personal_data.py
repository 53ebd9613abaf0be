"""Find personal data and secrets with rules and a semi-Markov conditional random field.

The rules find what has a fixed form: email addresses, IP addresses, card
numbers and phone numbers. The random field adds what they miss, such as a
phone number without its country code, or a password.

It scores whole spans of up to five tokens, not single tokens: the form of
the span, its digits, what stands before it. A dynamic program over the
tokens chooses borders and kinds of all spans in a stretch of text together.
It learns from a bounded sample of stretches in which the rules, and one
rule for secrets that are named as such, mark the spans. Every span must
hold a digit or an at-sign, so only text near these is looked at.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.staging import documents, stored

KINDS = ("email", "ip", "card", "phone", "secret")
LONGEST = 5
# Stretches of text that the random field learns from.
TRAINING_STRETCHES = 1500
PASSES = 8
# Log-odds against plain text from which a span is reported.
SURE = 3.0

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NAMED_SECRET = re.compile(r"(?i)(?:password|passwd|secret|token|api_?key)\s*[=:]\s*[\"']?([A-Za-z0-9+/_-]{12,})")
_SIGNS = re.compile(r"[0-9@]+")
_TOKEN = re.compile(r"\S+")
_AROUND = 48
_FIELDS = ", ".join(f"{name} array<struct<kind: string, start: int, end: int>>" for name in ("ruled", "spans"))

Span = tuple[str, int, int]


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(doubled) + sum(digits[::-2])) % 10 == 0


def ruled_spans(text: str) -> list[Span]:
    """Spans of a fixed form, by kind and then start; those of one kind never overlap."""
    found: list[Span] = []
    if "@" in text:
        done = 0
        for domain in _DOMAIN.finditer(text):
            start = domain.start()
            while start > done and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < domain.start():
                done = domain.end()
                found.append(("email", start, done))
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in m.group().split("."))):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m.group())) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


def stretches(text: str) -> list[tuple[int, str]]:
    """Text around digits and at-signs, cut at white space, with the place of each stretch."""
    spans: list[list[int]] = []
    for m in _SIGNS.finditer(text):
        if spans and m.start() - _AROUND <= spans[-1][1]:
            spans[-1][1] = m.end() + _AROUND
        else:
            spans.append([max(m.start() - _AROUND, 0), m.end() + _AROUND])
    # A token cut at either end keeps its inner part, which holds no sign.
    return [(start, text[start:end]) for start, end in spans]


def _scan(batches):
    for batch in batches:
        ruled, places, texts = [], [], []
        for text in batch.column("text").to_pylist():
            if not text or not _SIGNS.search(text):
                ruled.append([]), places.append([]), texts.append([])
                continue
            near = stretches(text)
            ruled.append([dict(zip(("kind", "start", "end"), s)) for s in ruled_spans(text)])
            places.append([s for s, _ in near])
            texts.append([t for _, t in near])
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(ruled, pa.list_(span)), pa.array(places, pa.list_(pa.int32())),
             pa.array(texts, pa.list_(pa.string()))], names=["doc_id", "ruled", "places", "stretches"])


def _tokens(text: str) -> list[tuple[int, int]]:
    """Tokens without the quotes and stops around them."""
    found = []
    for m in _TOKEN.finditer(text):
        word = m.group()
        start = m.start() + len(word) - len(word.lstrip("\"'<[{,;"))
        end = m.end() - len(word) + len(word.rstrip("\"'>]},;.:!?"))
        if start < end:
            found.append((start, end))
    return found


def _features(text: str, tokens: list[tuple[int, int]], first: int, last: int) -> list[str]:
    """What is known of the span from token ``first`` to token ``last``."""
    span = text[tokens[first][0]:tokens[last][1]]
    form = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
    mixed = len(re.findall(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", span)) > 2
    digits = _digits(span)
    before = text[:tokens[first][0]].rstrip(" \"'")
    return ["any", f"form {re.sub('(?:a9|9a){2,}a?9?', 'mix', form)[:24]}", f"digits {min(len(digits), 20)}",
            f"tokens {last - first}", f"named {before.endswith(('=', ':'))} {mixed}",
            f"luhn {len(digits) > 12 and _luhn(digits)}", f"long {mixed} {min(len(span) // 6, 5)}"]


def _segments(text: str) -> tuple[list[tuple[int, int]], list[tuple[int, int, list[str]]]]:
    """Tokens, and every span that may be an entity with its features: ``first, after, features``."""
    tokens = _tokens(text)
    signs = [bool(_SIGNS.search(text, *t)) for t in tokens]
    spans = [(i, j + 1, _features(text, tokens, i, j))
             for i in range(len(tokens)) for j in range(i, min(i + LONGEST, len(tokens))) if signs[i] and signs[j]]
    return tokens, spans


def learn_field(texts: list[str]) -> dict[str, list[float]]:
    """Weights per feature and kind, by gradient steps on the likelihood of the ruled spans."""
    examples = []
    for text in texts:
        tokens, spans = _segments(text)
        wanted = {(s, e): k for k, s, e in ruled_spans(text)}
        wanted |= {m.span(1): "secret" for m in _NAMED_SECRET.finditer(text)}
        truth = []
        for first, after, _ in spans:
            start, end = tokens[first][0], tokens[after - 1][1]
            inner = max(start, text.rfind("=", start, end) + 1)
            truth.append(wanted.get((start, end)) or wanted.get((inner, end)))
        if spans:
            examples.append((len(tokens), spans, [KINDS.index(k) if k else -1 for k in truth]))
    weights: dict[str, list[float]] = defaultdict(lambda: [-0.5] * len(KINDS))
    steps: dict[str, float] = defaultdict(lambda: 1.0)
    for _ in range(PASSES):
        for size, spans, truth in examples:
            scores = [[sum(weights[f][k] for f in features) for k in range(len(KINDS))] for _, _, features in spans]
            before, behind = [0.0] * (size + 1), [0.0] * (size + 1)
            mass = [_log_sum(s) for s in scores]
            ending, starting = defaultdict(list), defaultdict(list)
            for (first, after, _), m in zip(spans, mass):
                ending[after].append((first, m))
                starting[first].append((after, m))
            for i in range(1, size + 1):
                before[i] = _log_sum([before[i - 1], *(before[a] + m for a, m in ending[i])])
            for i in range(size - 1, -1, -1):
                behind[i] = _log_sum([behind[i + 1], *(behind[b] + m for b, m in starting[i])])
            for (first, after, features), score, kind in zip(spans, scores, truth):
                outside = before[first] + behind[after] - before[size]
                for k, s in enumerate(score):
                    slope = (k == kind) - math.exp(min(outside + s, 0.0))
                    if abs(slope) > 1e-4:
                        for f in features:
                            steps[f] += slope * slope
                            weights[f][k] += 0.5 * slope / math.sqrt(steps[f])
    return dict(weights)


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def field_spans(text: str, weights: dict[str, list[float]]) -> list[Span]:
    """The likeliest set of spans in a stretch of text, found by dynamic programming."""
    tokens, spans = _segments(text)
    unseen = [-0.5] * len(KINDS)
    ending = defaultdict(list)
    for first, after, features in spans:
        known = [weights.get(f, unseen) for f in features]
        score, kind = max((sum(w[k] for w in known), k) for k in range(len(KINDS)))
        if score > SURE:
            ending[after].append((score, first, kind))
    best, chosen = [0.0], [None]
    for i in range(1, len(tokens) + 1):
        options = [(best[i - 1], None), *((best[first] + score, (first, kind)) for score, first, kind in ending[i])]
        score, step = max(options, key=lambda x: x[0])
        best.append(score)
        chosen.append(step)
    found, at = [], len(tokens)
    while at:
        if chosen[at]:
            first, kind = chosen[at]
            found.append((KINDS[kind], tokens[first][0], tokens[at - 1][1]))
            at = first
        else:
            at -= 1
    return found[::-1]


def _decode(batches, weights: dict[str, list[float]]):
    for batch in batches:
        spans = []
        for ruled, places, texts in zip(*(batch.column(c).to_pylist() for c in ("ruled", "places", "stretches"))):
            taken = [(s["start"], s["end"]) for s in ruled]
            added = [{"kind": k, "start": a + at, "end": b + at} for at, text in zip(places, texts)
                     for k, a, b in field_spans(text, weights)]
            added = [s for s in added if not any(a < s["end"] and s["start"] < b for a, b in taken)]
            spans.append(sorted(ruled + added, key=lambda s: (KINDS.index(s["kind"]), s["start"])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("ruled"), pa.array(spans, batch.schema.field("ruled").type)],
            names=["doc_id", "ruled", "spans"])


def find_personal_data(docs: DataFrame, training_stretches: int = TRAINING_STRETCHES) -> DataFrame:
    """``doc_id, ruled, spans`` for every row of ``docs``.

    ``ruled`` lists the spans that the rules find, and ``spans`` these and the
    ones the random field adds, as ``kind, start, end`` in characters, by kind
    and then start. Null and empty texts have none. Other columns are ignored.
    The field learns from at most ``training_stretches`` distinct stretches of
    text, the same ones in every run.
    """
    scanned = stored(docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, ruled array<struct<kind: string, start: int, end: int>>, places array<int>, "
               "stretches array<string>"), "personal_data")
    sample = (scanned.select(F.explode("stretches").alias("text")).distinct()
              .orderBy(F.xxhash64("text"), "text").limit(training_stretches).toArrow())
    weights = learn_field(sample["text"].to_pylist())
    return scanned.mapInArrow(partial(_decode, weights=weights), f"doc_id long, {_FIELDS}")


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the rules find, and all spans."""
    found = find_personal_data(documents(spark, root))
    counts = [F.expr(f"cast(size(filter(ruled, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(_joined("ruled"), 256).alias("base_sha256"),
                        _joined("spans").alias("spans"))
