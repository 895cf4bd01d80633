"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another.  Each classifier sees which
words a text holds and the probabilities that the classifiers before it gave.
In training those probabilities come from models that were fitted without the
text at hand, so later classifiers learn how far earlier ones can be trusted.

The vocabulary is chosen from the labelled sample: words that marked
and other texts of the same language use so differently that chance can't explain
it.  Every language has its share of the sample, so that a frequent one doesn't
decide alone which words count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.batches import LETTER_VALUES, hashed_words, sample_by_id, text_slices
from tallyspark.session import stored

FOLDS = 5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Chain:
    """Sorted hashes of the vocabulary; for each category the weights of words, earlier categories and a constant."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: tuple[np.ndarray, ...]
    #: A text has a category if its probability is above this.
    limits: tuple[float, ...]

    def probabilities(self, rows: np.ndarray, words: np.ndarray, texts: int) -> np.ndarray:
        """One row per text, one column per category, from (text, place in the vocabulary) pairs without repeats."""
        chances = np.zeros((texts, len(self.categories)))
        size = len(self.vocabulary)
        for k, weights in enumerate(self.weights):
            score = np.bincount(rows, weights[words], texts) if len(rows) else np.zeros(texts)
            chances[:, k] = _sigmoid(score + chances[:, :k] @ weights[size : size + k] + weights[-1])
        return chances


def words_held(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, word) of every different word of each text, as places in the vocabulary or, without one, as hashes."""
    found = hashed_words(data, offsets, LETTER_VALUES)
    row, word = found.row, found.hash.view(np.int64)
    if vocabulary is not None:
        if not len(vocabulary):
            return row[:0], row[:0]
        place = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
        known = vocabulary[place] == word
        held = np.unique(row[known] * len(vocabulary) + place[known])
        return held // len(vocabulary), held % len(vocabulary)
    order = np.lexsort((word, row))
    row, word = row[order], word[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (word[1:] != word[:-1])] if len(row) else np.zeros(0, bool)
    return row[new], word[new]


def _fit_linear(held: np.ndarray, target: np.ndarray, epochs: int = 250, decay: float = 2e-4) -> np.ndarray:
    """Logistic regression by gradient descent with momentum; the last column is the constant."""
    weights, speed = np.zeros(held.shape[1], np.float32), np.zeros(held.shape[1], np.float32)
    # frequent words would otherwise set the pace for the rare ones
    scale = 1 / np.maximum(held.mean(axis=0), 0.003)
    for _ in range(epochs):
        gradient = held.T @ (target - _sigmoid(held @ weights)).astype(np.float32) / len(target) - decay * weights
        speed = 0.9 * speed + 0.05 * gradient * np.minimum(scale, 60)
        weights = weights + speed
    return weights


def fit(rows: np.ndarray, words: np.ndarray, labels: np.ndarray, strata: np.ndarray, categories: Sequence[str], least_contrast: float = 4, most_words: int = 1000, least_limit: float = 0.15, seed: int = 3) -> Chain:
    """Choose the vocabulary and fit the chain; ``labels`` has one column of 0 and 1 per category, ``strata`` each text's language."""
    known, place = np.unique(words, return_inverse=True)
    contrast = np.zeros(len(known))
    for stratum in np.unique(strata):
        own = strata == stratum
        inside_own = own[rows]
        all_texts = np.bincount(place[inside_own], minlength=len(known))
        for marked in labels.T > 0:
            share = marked[own].mean()
            inside = np.bincount(place[inside_own], marked[rows[inside_own]], len(known))
            # how many standard deviations the marked texts among those with the word are from what chance would give
            chance = all_texts * share * (1 - share) * (1 - all_texts / (own.sum() + 1))
            contrast = np.maximum(contrast, np.abs(inside - all_texts * share) / np.sqrt(np.maximum(chance, 1)))
    chosen = np.sort(np.argsort(-contrast, kind="stable")[: min(most_words, int((contrast > least_contrast).sum()))])
    at = np.full(len(known), -1)
    at[chosen] = np.arange(len(chosen))
    used = at[place] >= 0
    held = np.zeros((len(labels), len(chosen) + 1), np.float32)
    held[rows[used], at[place[used]]] = 1
    held[:, -1] = 1
    fold = np.random.default_rng(seed).permutation(len(labels)) % FOLDS
    earlier = np.zeros((len(labels), 0), np.float32)
    weights, limits = [], []
    for k in range(labels.shape[1]):
        inputs = np.concatenate([held[:, :-1], earlier, held[:, -1:]], axis=1)
        target = labels[:, k].astype(np.float32)
        unseen = np.zeros(len(labels), np.float32)
        for part in range(FOLDS):
            unseen[fold == part] = _sigmoid(inputs[fold == part] @ _fit_linear(inputs[fold != part], target[fold != part]))
        weights.append(_fit_linear(inputs, target))
        earlier = np.concatenate([earlier, unseen[:, None]], axis=1)
        # hardly any text without the category may be taken for one that has it
        limits.append(float(max(least_limit, np.quantile(unseen[target == 0], 0.999) if (target == 0).any() else 0)))
    return Chain(tuple(categories), known[chosen], tuple(weights), tuple(limits))


def train(
    documents: DataFrame, labels: DataFrame, categories: Sequence[str], id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang", texts: int = 5000
) -> Chain:
    """Fit the chain on at most about ``texts`` labelled texts.

    ``labels`` has an ``id`` and one column of 0 and 1 per category.  Texts with any category and
    those without are drawn alike, and from each language alike.  Rows with a missing label are left out.
    """
    complete = labels.select("id", *categories).dropna().dropDuplicates(["id"])
    language = F.coalesce(F.col(stratum_column).cast("string"), F.lit(""))
    languages = documents.select(F.col(id_column).cast("long").alias("id"), language.alias("stratum")).dropDuplicates(["id"])
    marked = complete.join(languages, "id").withColumn("group", F.concat_ws(":", F.greatest(F.lit(0), *categories), "stratum"))
    marked = stored(marked, "labelled-texts")
    groups = max(1, marked.select("group").distinct().count())
    # the sample's size is bounded by the parameter, so it may go to every task
    chosen = F.broadcast(sample_by_id(marked, "id", max(1, texts // groups), "group").select(F.col("id").alias("of"), "stratum", *(F.col(c).cast("int").alias(f"label_{i}") for i, c in enumerate(categories))))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sample = rows.join(chosen, F.col("id") == F.col("of")).select("id", "text", F.array(*(f"label_{i}" for i in range(len(categories)))).alias("labels"), "stratum")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), 1):
                words = words_held(part.data, part.offsets)[1]
                one = batch.slice(part.start, 1)
                yield pa.RecordBatch.from_arrays([one.column(0), one.column(2), one.column(3), pa.array([words.tobytes()])], ["id", "labels", "stratum", "words"])

    found = sorted(sample.mapInArrow(read, "id long, labels array<int>, stratum string, words binary").collect(), key=lambda r: (r.id, r.words))
    if not found:
        return Chain(tuple(categories), np.zeros(0, np.int64), tuple(np.r_[np.zeros(k), -30.0] for k in range(len(categories))), (0.5,) * len(categories))
    words = [np.frombuffer(r.words, np.int64) for r in found]
    rows = np.repeat(np.arange(len(found)), list(map(len, words)))
    return fit(rows, np.concatenate(words), np.array([r.labels for r in found]), np.array([r.stratum for r in found]), categories)


def score(documents: DataFrame, chain: Chain, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, one probability per category) of every document; null and empty texts are judged as texts without words.

    Repeated rows are returned as often as they come.
    """
    shared = documents.sparkSession.sparkContext.broadcast(chain)
    names = ["id", *chain.categories]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = shared.value
        for batch in batches:
            for part in text_slices(batch.column(1)):
                chances = chain.probabilities(*words_held(part.data, part.offsets, chain.vocabulary), part.stop - part.start)
                ids = batch.column(0).slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, chances.T.copy())], names)

    chosen = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return chosen.mapInArrow(of_batches, ", ".join(["id long", *(f"`{c}` double" for c in chain.categories)]))
