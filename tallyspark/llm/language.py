"""Language identification by averaged subword embeddings.

A text is read as lower-case words; every run of two to four bytes within a word
or across its edges is hashed to a bucket with a small embedding.  The average
embedding of a text goes through a linear softmax over the languages.  Both are
trained by stochastic gradient descent on a bounded sample of labelled texts.
A temperature fitted on held-out texts turns scores into probabilities that can
be taken at their word, and texts whose best language is less likely than
``least_score`` are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.batches import LETTER_VALUES, free_name, sample_by_id, text_slices, with_fields

UNKNOWN = "und"
BUCKETS = 1 << 13
GRAMS = (2, 3, 4)
EMBEDDING = 16

#: Letters as they are counted: A-Z as a-z, everything that parts words as one space.
_READ = np.where(LETTER_VALUES == 0, 32, LETTER_VALUES - 1).astype(np.uint32)


def _gram_buckets(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each gram length, the bucket of the gram that starts at every byte but the last ones."""
    read = _READ[data]
    code = read
    for size in range(2, max(GRAMS) + 1):
        code = code[:-1] * np.uint32(0x01000193) ^ read[size - 1 :]
        if size in GRAMS and len(code):
            yield size, ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)).astype(np.intp)


def gram_counts(data: np.ndarray) -> np.ndarray:
    """How often each bucket occurs in one text."""
    counts = np.zeros(BUCKETS, np.float32)
    for _, buckets in _gram_buckets(data):
        counts += np.bincount(buckets, minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Scores of every bucket for every language, and the temperature and score below which a text is rejected."""

    languages: tuple[str, ...]
    scores: np.ndarray
    temperature: float
    least_score: float

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row per text, one column per language."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        count = np.zeros(len(offsets) - 1)
        for size, buckets in _gram_buckets(data):
            # a gram belongs to the text it lies in as a whole
            first, last = offsets[:-1], np.maximum(offsets[1:] - size + 1, offsets[:-1])
            some = last > first
            edges = np.stack([first[some], last[some]], axis=1).ravel()
            if not len(edges):
                continue
            inside = edges[:-1] if edges[-1] >= len(buckets) else edges
            for k in range(len(self.languages)):
                total[some, k] += np.add.reduceat(self.scores[k][buckets], inside)[::2]
            count[some] += (last - first)[some]
        return _softmax(total / np.maximum(count, 1)[:, None] / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit(shares: np.ndarray, languages: np.ndarray, least_score: float, epochs: int = 8, seed: int = 7) -> LanguageModel:
    """Train on rows of bucket shares; every fifth row is kept for the temperature."""
    names = sorted(set(languages.tolist()))
    target = np.searchsorted(names, languages)
    chance = np.random.default_rng(seed)
    order = chance.permutation(len(target))
    held, used = (order[::5], np.delete(order, np.s_[::5])) if len(order) >= 50 else (order, order)
    embedding = chance.normal(0, 0.5, (BUCKETS, EMBEDDING)).astype(np.float32)
    weights = np.zeros((EMBEDDING, len(names)), np.float32)
    # languages count alike however many texts they have
    weight = (1 / np.maximum(np.bincount(target[used], minlength=len(names)), 1))[target] * len(used) / len(names)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for rows in np.array_split(chance.permutation(used), max(1, len(used) // 16)):
            x = shares[rows]
            mean = x @ embedding
            error = _softmax(mean @ weights)
            error[np.arange(len(rows)), target[rows]] -= 1
            error *= (weight[rows] / len(rows))[:, None].astype(np.float32)
            back = error @ weights.T
            weights -= 2 * rate * mean.T @ error
            seen = np.flatnonzero(x.any(axis=0))
            embedding[seen] -= 50 * rate * x[:, seen].T @ back
    scores = embedding @ weights
    raw = shares[held] @ scores
    losses = {
        t: -np.log(_softmax(raw / t)[np.arange(len(held)), target[held]] + 1e-12).mean() for t in np.geomspace(0.02, 5, 40)
    }
    return LanguageModel(tuple(names), np.ascontiguousarray(scores.T), float(min(losses, key=losses.get)), least_score)


def train(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    texts_per_language: int = 700,
    least_score: float = 0.4,
) -> LanguageModel:
    """Learn from about ``texts_per_language`` whole texts of each language; rows without text or language are left out."""
    rows = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("language")
    ).filter("text is not null and language is not null")
    chosen = sample_by_id(rows, "id", texts_per_language, "language")

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), 1):
                counts = gram_counts(part.data)
                seen = np.flatnonzero(counts)
                values = [batch.column(2).slice(part.start, 1), pa.array([seen.astype("<u2").tobytes()]), pa.array([counts[seen].tobytes()])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.start, 1), *values], ["id", "language", "buckets", "counts"])

    schema = f"id {dict(rows.dtypes)['id']}, language string, buckets binary, counts binary"
    found = sorted(chosen.mapInArrow(count_grams, schema).collect(), key=lambda r: (r.id is None, r.id))
    if not found:
        return LanguageModel((UNKNOWN,), np.zeros((1, BUCKETS), np.float32), 1.0, least_score)
    shares = np.zeros((len(found), BUCKETS), np.float32)
    for row, own in zip(found, shares):
        counts = np.frombuffer(row.counts, np.float32)
        own[np.frombuffer(row.buckets, "<u2")] = counts / max(1, counts.sum())
    return fit(shares, np.array([r.language for r in found], object), least_score)


def _has_letter(column: pa.Array, part, ascii_letters: np.ndarray) -> np.ndarray:
    """Which texts hold a letter; only those without an ASCII one are looked at character by character."""
    counts = np.concatenate([[0], np.cumsum(ascii_letters[part.data])])
    found = counts[part.offsets[1:]] > counts[part.offsets[:-1]]
    for row in np.flatnonzero(~found & (np.diff(part.offsets) > 0)):
        found[row] = any(map(str.isalpha, column[part.start + int(row)].as_py()))
    return found


def identify(documents: DataFrame, model: LanguageModel, text_column: str = "text", prefix: str = "language") -> tuple[DataFrame, dict[str, str]]:
    """All rows and columns of ``documents`` with three more: predicted language, its probability, rejected.

    Texts that are null or hold no letter are ``und`` with probability 0 and
    rejected.  The second value maps ``language``, ``score`` and ``rejected`` to
    the new columns' names, which are lengthened if the table has such a column.
    """
    names = {key: free_name(documents, f"{prefix}_{key}") for key in ("language", "score", "rejected")}
    shared = documents.sparkSession.sparkContext.broadcast(model)
    position = documents.columns.index(text_column)
    ascii_letters = np.array([b < 128 and chr(b).isalpha() for b in range(256)])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            text = batch.column(position)
            best, score = np.zeros(len(text), np.int64), np.zeros(len(text))
            letters = np.zeros(len(text), bool)
            for part in text_slices(text):
                chances = model.probabilities(part.data, part.offsets)
                best[part.start : part.stop], score[part.start : part.stop] = chances.argmax(axis=1), chances.max(axis=1)
                letters[part.start : part.stop] = _has_letter(text, part, ascii_letters)
            language = np.where(letters, np.array(model.languages, object)[best], UNKNOWN)
            score = np.where(letters, score, 0.0)
            rejected = ~letters | (score < model.least_score)
            added = [pa.array(language, pa.string()), pa.array(score), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *names.values()])

    schema = with_fields(documents.schema, **{names["language"]: "string", names["score"]: "double", names["rejected"]: "boolean"})
    return documents.mapInArrow(of_batches, schema), names
