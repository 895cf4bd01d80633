"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

E-mail and IP addresses, payment cards and international phone numbers have
fixed patterns; their matches always count.  The field looks at the rest of
each stretch of text that holds digits or an at sign.  It scores whole candidate
spans (digit count, checksum, alphabet, punctuation, what stands before and
after), and dynamic programming over spans of at most ``LONGEST`` pieces picks
boundaries and kinds together.  So it finds phone numbers without a plus sign
and secrets such as access keys, and leaves prices and version numbers alone.

The field learns from a bounded sample of the texts themselves, in which the
fixed patterns, variants of their matches and a pattern for keys name the spans.
"""

from __future__ import annotations

import array
import itertools
import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.batches import free_name, id_hash, sample_by_id, with_fields

KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = (*KINDS, "secret")
LONGEST = 16
#: Pieces of a stretch whose candidates are scored together.
PIECES_TOGETHER = 4096
FEATURES = 1 << 12

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_STRETCH = re.compile(r"[0-9@][^ \t-\r]*")
_SPACE = frozenset(" \t\n\x0b\x0c\r")
_PIECE = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
#: What keys look like, to learn from: a prefix with capitals and digits, or long hexadecimal numbers.
_KEY = re.compile(r"(?<![A-Za-z0-9])(?:[A-Z]{4}[A-Z0-9]{16}|(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{16,64})(?![A-Za-z0-9])")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_checksum(digits: str) -> bool:
    """Whether the last digit fits the others by the Luhn rule."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each at sign, the longest local part before it and domain after it."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and place."""
    if not _HINT.search(text):
        return []
    spans = [Span("email", *found) for found in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in m[0].split("."))):
            spans.append(Span("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if 13 <= len(digits := _only_digits(m[0])) <= 19 and passes_checksum(digits):
            spans.append(Span("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_only_digits(m[0])) <= 15:
            spans.append(Span("phone", m.start(), m.end()))
    return spans


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Runs of words that each hold a digit or an at sign, one space apart."""
    start = end = -2
    for m in _STRETCH.finditer(text):
        first = m.start()
        while first > 0 and text[first - 1] not in _SPACE:
            first -= 1
        if first == end + 1 and text[end] == " ":
            end = m.end()
            continue
        if end > 0:
            yield start, end
        start, end = first, m.end()
    if end > 0:
        yield start, end


class Candidates(NamedTuple):
    """Pieces of a stretch between ``cuts``, and the spans of pieces that could be an entity."""

    cuts: np.ndarray
    first: np.ndarray
    last: np.ndarray
    features: np.ndarray
    #: 0 for kinds that a span can be, a large negative number for the others.
    barred: np.ndarray


def _barred(span: str, digits: str) -> list[int]:
    """What a span of each learned kind must have: an at sign, four numbers, a valid checksum, digits in groups, no gap."""
    possible = (
        "@" in span and " " not in span,
        span.count(".") == 3 and len(digits) == len(span) - 3,
        13 <= len(digits) <= 19 and passes_checksum(digits),
        9 <= len(digits) <= 15 and not any(c.isalpha() or c == "@" for c in span) and not span.isdigit(),
        len(span) >= 12 and span.isalnum(),
    )
    return [0 if x else -1000 for x in possible]


def _alphabet(text: str) -> int:
    """Which kinds of characters a span has: digits, a-f, other small letters, capitals, others."""
    kinds = 0
    for c in set(text):
        kinds |= 1 if "0" <= c <= "9" else 2 if "a" <= c <= "f" else 4 if "g" <= c <= "z" else 8 if "A" <= c <= "Z" else 0
    return kinds


def pieces(text: str, start: int, end: int) -> np.ndarray:
    """Where the pieces of a stretch start and end."""
    ends = (m.end() for m in _PIECE.finditer(text, start, end))
    return np.fromiter(itertools.chain((start,), ends), np.int64)


def candidates(text: str, cuts: np.ndarray, begin: int = 0, stop: int | None = None) -> Candidates:
    """Spans within a stretch that hold a digit or at sign and start and end like an entity, with their features.

    Only those that start at pieces from ``begin`` to before ``stop``, in order.
    """
    start, offset = int(cuts[0]), begin
    stop = len(cuts) - 1 if stop is None else stop
    pieces_in_all = len(cuts) - 1
    whole, cuts = cuts, cuts[begin : stop + LONGEST + 1].tolist()
    word = re.sub(r"[^a-z]+", " ", text[max(0, start - 24) : start].lower()).split()[-1:]
    cue = zlib.crc32(word[0].encode()) if word else 0
    first, last, features, barred = [], [], [], []
    for i in range(stop - begin):
        opening = text[cuts[i]]
        if not (opening.isascii() and opening.isalnum() or opening in "+("):
            continue
        before = text[cuts[i] - 1] if cuts[i] else " "
        for j in range(i + 1, min(i + LONGEST, len(cuts) - 1) + 1):
            closing = text[cuts[j] - 1]
            if not (closing.isascii() and closing.isalnum()):
                continue
            span = text[cuts[i] : cuts[j]]
            if not _HINT.search(span):
                continue
            digits = _only_digits(span)
            after = text[cuts[j]] if cuts[j] < len(text) else " "
            marks = zlib.crc32("".join(sorted({c for c in span if not c.isalnum()})).encode())
            alphabet = _alphabet(span)
            told = (
                alphabet,
                min(len(digits), 24) * 32 + alphabet,
                marks,
                marks * 31 + min(len(digits), 24),
                (13 <= len(digits) <= 19) + (passes_checksum(digits) if digits else 0) * 2,
                min(len(span).bit_length(), 8) * 32 + alphabet,
                before.isalnum() * 2 + after.isalnum(),
                ord(before) if before in "=\"'(+.-@:/" else 0,
                ord(after) if after in "=\"').-@:/" else 0,
                cue * 7 + (i + offset == 0),
                (i + offset == 0) * 2 + (j + offset == pieces_in_all),
                0,
            )
            first.append(i + offset)
            last.append(j + offset)
            barred.append(_barred(span, digits))
            features.append([zlib.crc32(b"%d:%d" % x) % FEATURES for x in enumerate(told)])
    return Candidates(whole, np.array(first, int), np.array(last, int), np.array(features, int).reshape(-1, 12), np.array(barred, int).reshape(-1, len(LEARNED_KINDS)))


def best_spans(weights: np.ndarray, text: str, start: int, end: int) -> list[Span]:
    """The most likely choice of spans in a stretch that don't overlap, with their kinds.

    A span has few pieces, so candidates are scored a part of the stretch at a time.  What is kept
    for each place is the best score up to it, and the length and kind of the span that ends there.
    """
    cuts = pieces(text, start, end)
    best = array.array("d", [-math.inf]) * len(cuts)
    length, kinds = bytearray(len(cuts)), bytearray(len(cuts))
    best[0] = 0.0
    for begin in range(0, len(cuts) - 1, PIECES_TOGETHER):
        stop = min(begin + PIECES_TOGETHER, len(cuts) - 1)
        found = candidates(text, cuts, begin, stop)
        scores = weights[found.features].sum(axis=1) + found.barred
        spans = zip(found.first.tolist(), found.last.tolist(), scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist())
        at = begin
        for i, j, kind, score in itertools.chain(spans, [(stop, 0, 0, 0.0)]):
            while at < i:  # no more spans end there
                at += 1
                if best[at] <= best[at - 1]:
                    best[at], length[at] = best[at - 1], 0
            if j and (total := best[i] + score) > best[j]:
                best[j], length[j], kinds[j] = total, j - i, kind
    chosen, j = [], len(cuts) - 1
    while j > 0:
        if length[j]:
            chosen.append(Span(LEARNED_KINDS[kinds[j]], int(cuts[j - length[j]]), int(cuts[j])))
        j -= length[j] or 1
    return chosen[::-1]


def _chances(weights: np.ndarray, found: Candidates) -> np.ndarray:
    """The probability of every span and kind under the field, by summing over all ways to cut the stretch."""
    scores = weights[found.features].sum(axis=1) + found.barred
    total = np.logaddexp.reduce(scores, axis=1)
    n = len(found.cuts)
    ahead, behind = np.zeros(n), np.zeros(n)
    for j in range(1, n):
        ending = found.last == j
        ahead[j] = np.logaddexp.reduce(np.r_[ahead[j - 1], ahead[found.first[ending]] + total[ending]])
    for i in range(n - 2, -1, -1):
        starting = found.first == i
        behind[i] = np.logaddexp.reduce(np.r_[behind[i + 1], behind[found.last[starting]] + total[starting]])
    return np.exp(scores + (ahead[found.first] + behind[found.last] - ahead[-1])[:, None])


def fit(examples: list[tuple[str, list[Span]]], epochs: int = 6) -> np.ndarray:
    """Weights that make the named spans of the examples likely, by gradient ascent on their log-likelihood."""
    weights, sizes = np.zeros((FEATURES, len(LEARNED_KINDS))), np.ones((FEATURES, len(LEARNED_KINDS)))
    prepared = []
    for text, spans in examples:
        for start, end in stretches(text):
            found = candidates(text, pieces(text, start, end))
            named = {(s.start, s.end): LEARNED_KINDS.index(s.kind) for s in spans}
            target = np.zeros((len(found.first), len(LEARNED_KINDS)))
            for k, (i, j) in enumerate(zip(found.first.tolist(), found.last.tolist())):
                if (kind := named.get((found.cuts[i], found.cuts[j]))) is not None:
                    target[k, kind] = 1
            if 0 < len(target) < 2000:
                prepared.append((found, target))
    for _ in range(epochs):
        for found, target in prepared:
            error = target - _chances(weights, found)
            gradient = np.repeat(error[:, None], found.features.shape[1], axis=1).reshape(-1, error.shape[1])
            rows = found.features.ravel()
            np.add.at(sizes, rows, gradient**2)
            np.add.at(weights, rows, 0.3 * gradient / np.sqrt(sizes[rows]))
    return weights


def _examples(text: str) -> Iterator[tuple[str, list[Span]]]:
    """A text's stretches with some text before them, and the spans that patterns name there; phones also without their plus."""
    spans = pattern_spans(text)
    spans += [Span("secret", m.start(), m.end()) for m in _KEY.finditer(text) if not any(s.start < m.end() and m.start() < s.end for s in spans)]
    for start, end in stretches(text):
        if end - start > 300:
            continue
        left = max(0, start - 24)
        own = [Span(s.kind, s.start - left, s.end - left) for s in spans if start <= s.start and s.end <= end]
        part = text[left : end + 1]
        yield part, own
        if len(own) == 1 and own[0].kind == "phone":
            _, first, last = own[0]
            yield part[:first] + part[first + 1 :], [Span("phone", first, last - 1)]


def train(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", texts: int = 1500) -> np.ndarray:
    """Learn the field's weights from about ``texts`` texts that hold a digit or at sign."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).filter(F.col("text").rlike("[0-9@]"))
    sample = sample_by_id(rows, "id", texts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(h.as_py(), part, [tuple(s) for s in own]) for h, text in zip(*batch.columns) for part, own in _examples(text.as_py())][:4000]
            order, parts, spans = zip(*found) if found else ((), (), ())
            spans = ["\t".join(f"{k}:{a}:{b}" for k, a, b in own) for own in spans]
            yield pa.RecordBatch.from_arrays([pa.array(order, pa.int64()), pa.array(parts, pa.string()), pa.array(spans, pa.string())], ["order", "part", "spans"])

    found = sample.select(id_hash("id").alias("order"), "text").mapInArrow(cut, "order long, part string, spans string")
    found = found.orderBy("order", "part", "spans").limit(2 * texts).collect()
    named = [[Span(k, int(a), int(b)) for k, a, b in (s.split(":") for s in r.spans.split("\t") if s)] for r in found]
    return fit([(r.part, own) for r, own in zip(found, named)])


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """(matches of the fixed patterns, further spans that the field finds beside them)."""
    if not _HINT.search(text):
        return [], []
    fixed = pattern_spans(text)
    taken = sorted((s.start, s.end) for s in fixed)
    more, k = [], 0
    for start, end in stretches(text):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        at, m = start, k
        while m < len(taken) and taken[m][0] < end:
            if taken[m][0] > at:
                more += best_spans(weights, text, at, taken[m][0])
            at, m = max(at, taken[m][1]), m + 1
        if at < end:
            more += best_spans(weights, text, at, end)
    return fixed, more


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (LEARNED_KINDS.index(s.kind), s.start))


def written(spans: list[Span]) -> str:
    """Spans as text: kind:start:end by kind and place, joined by commas."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in in_order(spans))


def find_personal_data(documents: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fixed, spans) of every document, as arrays of (kind, start, end) in code points.

    ``fixed`` holds the matches of the fixed patterns, ``spans`` these and the
    learned ones.  Null and empty texts have none.  Repeated rows are returned as
    often as they come.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed, all_spans = [], []
            for text in batch.column(1):
                own, more = find_spans(text.as_py() or "", shared.value)
                fixed.append([s._asdict() for s in in_order(own)])
                all_spans.append([s._asdict() for s in in_order(own + more)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fixed, spans), pa.array(all_spans, spans)], ["id", "fixed", "spans"])

    chosen = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = "array<struct<kind:string,start:int,end:int>>"
    return chosen.mapInArrow(of_batches, f"id long, fixed {kind}, spans {kind}")


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; of overlapping spans, the first names the whole."""
    parts, free = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= free:
            parts += [text[free : span.start], f"[{span.kind.upper()}]"]
        free = max(free, span.end)
    return "".join([*parts, text[free:]])


def without_personal_data(documents: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``documents``, with personal data in the text replaced by its kind; null texts stay null."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    position, clean = documents.columns.index(text_column), free_name(documents, "clean_text")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_py() for x in batch.column(position))
            changed = [text and redact(text, [s for part in find_spans(text, shared.value) for s in part]) for text in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(changed, pa.string())], [*batch.schema.names, clean])

    changed = documents.mapInArrow(of_batches, with_fields(documents.schema, **{clean: "string"}))
    return changed.select(*(F.col(clean).alias(c) if c == text_column else F.col(c) for c in documents.columns))
