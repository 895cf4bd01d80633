"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Each document gets a 64-bit fingerprint: the majority, bit by bit, of the hashes
of its word shingles.  Documents whose fingerprints differ in few bits are
linked, and links are followed transitively.

Fingerprints that differ in at most three bits agree in at least two of five
blocks of bits.  So each distinct fingerprint is filed ten times, once for each
pair of blocks, and compared only with those that share both blocks.  Rows of a
file are sorted by the Gray rank of their bits, which puts similar ones next to
each other.  Over them stands a hierarchy: a node holds the bits that all
fingerprints below it share and that no node above has tested.  A search adds up
the differences on its way down and leaves a whole group as soon as the sum is
too large.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.graph import linked_groups
from tallyspark.session import stored

HASH_SEED = 42
MAX_DISTANCE = 3
FANOUT = 8

#: Bits are filed by two of these five blocks: (first bit, width).
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """A text's fingerprint; zero if it has no word."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    hashes = map(functools.partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles)
    ones = np.zeros(64, np.int64)
    while len(part := np.fromiter(itertools.islice(hashes, 1 << 16), np.uint64)):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every document, in their order; the fingerprint as a signed 64-bit number."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    chosen = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return chosen.mapInArrow(of_batches, "id long, fingerprint long")


def _filed(print_column: str) -> Column:
    """For each pair of blocks, its number and the fingerprint with those blocks' bits moved to the front."""
    files = []
    for number, pair in enumerate(itertools.combinations(range(len(BLOCKS)), 2)):
        moved, free = F.lit(0).cast("long"), 64
        for i in [*pair, *(i for i in range(len(BLOCKS)) if i not in pair)]:
            at, width = BLOCKS[i]
            free -= width
            block = F.shiftrightunsigned(print_column, at).bitwiseAND(F.lit((1 << width) - 1))
            moved = moved.bitwiseOR(F.shiftleft(block, free))
        files.append(F.struct(F.lit(number).alias("file"), moved.alias("bits")))
    return F.array(*files)


#: Leading bits that all rows of one group share, by file.
_KEY_BITS = np.array([BLOCKS[i][1] + BLOCKS[j][1] for i, j in itertools.combinations(range(len(BLOCKS)), 2)])


def _gray_rank(bits: Column) -> Column:
    """Where a pattern stands in the order in which neighbours differ in one bit."""
    for step in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, step))
    return bits


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair in place; a group's root is its smallest member."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def near_groups(codes: np.ndarray, group: np.ndarray, most: int = MAX_DISTANCE, at_once: int = 1 << 20) -> np.ndarray:
    """For every fingerprint, the first one it is linked to within its group, or itself.

    ``codes`` must be sorted by group and Gray rank; chains of links are followed.
    """
    n = len(codes)
    parent = np.arange(n)
    # levels[0] holds the fingerprints, the last level one node a group
    levels = [(codes, codes, group, None)]
    while len(levels[-1][0]) > 1 and (levels[-1][2][1:] == levels[-1][2][:-1]).any():
        ones, zeros, of, _ = levels[-1]
        new = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        place = np.arange(len(of)) - np.repeat(new, np.diff(np.r_[new, len(of)]))
        first = np.flatnonzero(place % FANOUT == 0)
        levels.append((np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(zeros, first), of[first], np.r_[first, len(of)]))
    shared = [~(ones ^ zeros) for ones, zeros, _, _ in levels]
    own = list(shared)
    for k in range(len(levels) - 1):
        below = np.diff(levels[k + 1][3])
        own[k] = shared[k] & ~np.repeat(shared[k + 1], below)
    top = np.searchsorted(levels[-1][2], group)
    size = np.bincount(top)[top]
    # few enough queries at once that their candidates fit, even if a group's members are all near each other
    cuts = np.searchsorted(np.cumsum(size), np.arange(at_once, int(size.sum()) + at_once, at_once), "left")
    for start, stop in itertools.pairwise(np.unique(np.r_[0, cuts, n])):
        query = np.arange(start, stop)
        node, off = top[query], np.zeros(len(query), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            ones = levels[k][0]
            off = off + np.bitwise_count((codes[query] ^ ones[node]) & own[k][node])
            keep = off <= most
            query, node, off = query[keep], node[keep], off[keep]
            if k:
                first = levels[k][3]
                count = first[node + 1] - first[node]
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                query, off, node = np.repeat(query, count), np.repeat(off, count), np.repeat(first[node], count) + step
        _merge(parent, query[node > query], node[node > query])
    return parent


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the near fingerprints of each file; a group is searched once all of it has arrived."""
    kept: list[tuple[np.ndarray, ...]] = []
    rows = 0

    def searched(file: np.ndarray, bits: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        new = np.flatnonzero(np.r_[True, (file[1:] != file[:-1]) | (_keys(file, bits)[1:] != _keys(file, bits)[:-1])])
        size = np.diff(np.r_[new, len(file)])
        shared = np.repeat(size > 1, size)
        group, bits, first = np.repeat(np.arange(len(new)), size)[shared], bits[shared], first[shared]
        parent = near_groups(bits, group) if len(bits) else np.zeros(0, np.int64)
        linked = parent != np.arange(len(parent))
        return pa.RecordBatch.from_arrays([pa.array(first[linked]), pa.array(first[parent[linked]])], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy()))
        rows += batch.num_rows
        if rows < 1 << 18:
            continue
        file, bits, first = map(np.concatenate, zip(*kept))
        keys = _keys(file, bits)
        whole = int(np.flatnonzero((keys != keys[-1]) | (file != file[-1]))[-1]) + 1 if (keys != keys[-1]).any() else 0
        if whole:
            yield searched(file[:whole], bits[:whole], first[:whole])
        kept, rows = [(file[whole:], bits[whole:], first[whole:])], len(file) - whole
    if kept:
        yield searched(*map(np.concatenate, zip(*kept)))


def _keys(file: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return bits >> (64 - _KEY_BITS[file]).astype(np.uint64)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint, component) of every document; component = smallest id reached over links of at most three bits.

    Null and empty texts have the fingerprint zero and are linked like any
    other.  Repeated rows are returned as often as they come.  Equal
    fingerprints are compared once, so a group of exact copies costs no more
    than one document.
    """
    prints = stored(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    filed = (
        distinct.filter("first is not null")
        .select("first", F.explode(_filed("fingerprint")).alias("x"))
        .select("x.file", "x.bits", "first")
        .withColumn("key", F.shiftrightunsigned("bits", 64 - int(_KEY_BITS.min())))
    )
    links = (
        filed.repartition("file", "key")
        .sortWithinPartitions("file", _gray_rank(F.col("bits")))
        .select("file", "bits", "first")
        .mapInArrow(_links, "a long, b long")
    )
    groups = linked_groups(links, "a", "b")
    labelled = distinct.join(groups, F.col("first") == F.col("member"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "first").alias("component")
    )
    return prints.join(labelled, F.col("fingerprint") == F.col("print")).select("id", "fingerprint", "component")


def hexadecimal(fingerprint_column: str) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint_column), 16, "0"))
