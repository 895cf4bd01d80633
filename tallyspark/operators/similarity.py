"""Pairs of texts that are at most two edits apart, found without comparing all texts.

If two texts are at most two edits apart, deleting at most two characters from
each can make them equal.  So every text is filed under all it can become that
way, and only texts filed together are compared.  Common words or beginnings
don't bring texts together, as they would if texts were filed by their parts: a
group holds only texts that differ by a few characters.

A text of n characters is filed under about n²/2 numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_ONE, _TWO = np.uint64(_INVERSE), np.uint64(_INVERSE * _INVERSE % (1 << 64))

# Numbers made at once for a very long text.
_TOGETHER = 1 << 20


def shortened(text: str) -> Iterator[np.ndarray]:
    """A number for ``text`` and for all that is left of it after deleting one or two characters.

    A text's number is the sum of its characters times powers of a base.  Deleting characters
    splits it into parts that move by one or two places, so that each number is a sum of two terms.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    n = len(codes)
    powers = np.full(n, _BASE, np.uint64)
    powers[:1] = 1
    upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * np.cumprod(powers), dtype=np.uint64)))
    yield upto[-1:]
    if not n:
        return
    yield np.unique(upto[:-1] + (upto[-1] - upto[1:]) * _ONE)
    first = upto[:-1] - upto[1:] * _ONE
    second = upto[:-1] * _ONE + (upto[-1] - upto[1:]) * _TWO
    step = max(1, _TOGETHER // n)
    for start in range(0, n - 1, step):
        rows = np.arange(start, min(start + step, n - 1))
        pairs = first[rows, None] + second[None, :]
        yield np.unique(pairs[np.arange(n)[None, :] > rows[:, None]])


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, places, size = [], [], 0
        for number, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            for place in shortened(text):
                ids.append(np.full(len(place), number, np.int64))
                places.append(place.view(np.int64))
                size += len(place)
                if size >= _TOGETHER:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, places)], names=["id", "place"])
                    ids, places, size = [], [], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, places)], names=["id", "place"])


def similar_texts(texts: DataFrame, column: str) -> DataFrame:
    """(text_a, text_b, edits) for all different values of ``column`` that are 1 or 2 edits apart.

    An edit inserts, deletes or replaces one code point.  ``text_a`` comes first by code points;
    NULLs are skipped, and repeated texts count once.
    """
    known = texts.select(F.col(column).alias("text")).filter(F.col("text").isNotNull()).distinct()
    known = known.withColumn("id", F.xxhash64("text"))
    filed = known.select("id", "text").mapInArrow(_filed, "id long, place long")
    # There are hundreds of numbers to a text, which Spark's estimate doesn't know: the hint keeps it from broadcasting them.
    # Numbers can coincide, so the texts themselves are compared in the end.
    together = filed.hint("merge").join(filed.withColumnRenamed("id", "other"), "place").filter(F.col("id") < F.col("other"))
    pairs = together.select("id", "other").distinct()
    one = known.select("id", F.col("text").alias("one"))
    other = known.select(F.col("id").alias("other"), F.col("text").alias("two"))
    compared = pairs.join(one, "id").join(other, "other").withColumn("edits", F.levenshtein("one", "two", MOST_EDITS))
    return compared.filter(F.col("edits").between(1, MOST_EDITS)).select(
        F.least("one", "two").alias("text_a"), F.greatest("one", "two").alias("text_b"), "edits"
    )
