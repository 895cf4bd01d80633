"""Text columns as byte arrays, so that numpy can work on whole Arrow batches at once.

Words are the runs of bytes that a table maps to a non-zero value.  White space
and punctuation are single bytes in UTF-8, so cutting at them never splits a
character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPACES = b" \t\n\x0b\x0c\r"

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _lowered() -> np.ndarray:
    values = np.arange(1, 257, dtype=np.uint64)
    values[65:91] += np.uint64(32)
    return values


#: A-Z as a-z; white space parts words.
WORD_VALUES = _lowered()
WORD_VALUES[list(SPACES)] = 0

#: A-Z as a-z; every other ASCII character parts words, all other characters count as letters.
LETTER_VALUES = _lowered()
LETTER_VALUES[[b for b in range(128) if not chr(b).isalpha()]] = 0


class Slice(NamedTuple):
    """Consecutive rows of a batch: where they start and end, their text's bytes, and each row's offsets in those."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, most_bytes: int = 2 << 20) -> Iterator[Slice]:
    """Cut a text column into runs of rows of about ``most_bytes``; nulls are empty, longer texts stay whole."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
        stop = min(stop, len(column))
        yield Slice(start, stop, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
        start = stop


class Words(NamedTuple):
    """One entry per word, in text order: its row, first and past-the-last byte, and 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


_powers = {f: np.ones(1, np.uint64) for f in (_FACTOR, _INVERSE)}


def _powers_of(factor: int, n: int) -> np.ndarray:
    if len(_powers[factor]) < n:
        steps = np.full(max(n, 1 << 21), factor, np.uint64)
        steps[0] = 1
        _powers[factor] = np.cumprod(steps, dtype=np.uint64)
    return _powers[factor][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def hashed_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = WORD_VALUES) -> Words:
    """Find the words of consecutive texts and hash each one's mapped bytes."""
    n = len(data)
    mapped = values[data]
    inside = np.empty(n + 2, bool)
    inside[0] = inside[-1] = False
    np.not_equal(mapped, 0, out=inside[1:-1])
    first = np.zeros(n + 1, bool)
    first[offsets] = True  # a text's first byte starts a word though the text before may end in one
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mapped * _powers_of(_FACTOR, n), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, n + 1)[starts])
    return Words(np.searchsorted(offsets, starts, "right") - 1, starts, ends, hashes)


HASH_RANGE = 1 << 30


def id_hash(id_column: str) -> Column:
    """A number from 0 to HASH_RANGE that an id always gets, to draw samples by."""
    return F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(HASH_RANGE))


def sample_by_id(frame: DataFrame, id_column: str, about: int, group_column: str | None = None) -> DataFrame:
    """About ``about`` rows, of each group if there is a group column, chosen by a hash of their id; all if there are no more."""
    if group_column is None:
        total = frame.count()
        return frame if total <= about else frame.filter(id_hash(id_column) < int(HASH_RANGE * about / total))
    totals = frame.groupBy(F.col(group_column).alias("group")).count().filter("group is not null")
    shares = [F.lit(x) for r in totals.collect() for x in (r["group"], int(HASH_RANGE * min(1, about / r["count"])))]
    if not shares:
        return frame.limit(0)
    return frame.filter(id_hash(id_column) < F.element_at(F.create_map(*shares), F.col(group_column)))


def with_fields(schema: StructType, **kinds: str) -> StructType:
    """``schema`` with more columns at its end."""
    longer = StructType(list(schema.fields))
    for name, kind in kinds.items():
        longer.add(name, kind)
    return longer


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``frame`` has that name."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
