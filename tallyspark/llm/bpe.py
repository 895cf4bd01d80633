"""Byte-level BPE encoding and decoding by a tokenizer's public rank file.

A text is cut into pieces by the tokenizer's pattern and each piece is merged on
its own.  A segment tree stands over the piece's bytes; each leaf holds the rank
of the pair that starts there, each node the smaller of its two children, ties
going left.  The root therefore names the leftmost pair of lowest rank.  A merge
changes that leaf, its live left neighbour's and the one it swallows, and the
paths above these three.

The trees of many pieces are kept as rows of one array, so numpy performs one
merge in each piece at a time.  Pieces repeat a lot, so their ids are remembered.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: How the rank file's tokenizer cuts a text; white space is Unicode's, which leaves out U+001C to U+001F.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int64(1) << 40
#: Ids are remembered for so many pieces; beyond that all but the first ones, which common words are among, are dropped.
REMEMBERED_PIECES = 1_000_000
LASTING_PIECES = 100_000


class Tokenizer:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, rank_lines: Iterable[bytes], pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_lines if line.strip())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # every way to build a token from two others, as left id * number of ids + right id
        pairs = sorted(
            (ranks[token[:cut]] * len(self.tokens) + ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        self.pair_keys, self.pair_ranks = (np.array(x, np.int64) for x in zip(*pairs))
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of pieces of similar length, all merged side by side."""
        n, longest = len(pieces), max(map(len, pieces))
        leaves = 1 << max(0, longest - 1).bit_length()
        depth = leaves.bit_length() - 1
        size = np.array(list(map(len, pieces)))
        place = np.arange(leaves)
        ids = np.full((n, leaves), -1, np.int64)
        ids[place < size[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.broadcast_to(place + 1, ids.shape).copy()
        before = np.broadcast_to(place - 1, ids.shape).copy()
        # node 1 is the root, node i has the children 2i and 2i + 1; a value is rank * leaves + place
        tree = np.full((n, 2 * leaves), NO_PAIR * leaves, np.int64)
        tree[:, leaves : 2 * leaves - 1] = self._ranks_of(ids[:, :-1], ids[:, 1:]) * leaves + place[:-1]
        for level in range(depth - 1, -1, -1):
            first = 1 << level
            tree[:, first : 2 * first] = tree[:, 2 * first : 4 * first].reshape(n, first, 2).min(axis=2)
        # all three arrays are addressed as flat ones from here: a row is where its piece begins
        tree, ids, after, before = tree.ravel(), ids.ravel(), after.ravel(), before.ravel()
        none = NO_PAIR * leaves
        row = np.arange(n)
        best = tree[row * 2 * leaves + 1]
        while len(row := row[best < none]):
            best = best[best < none]
            at, start, root = best % leaves, row * leaves, row * 2 * leaves
            here, gone = best // leaves, after[start + at]
            ids[start + at] = here
            ids[start + gone] = -1
            right, left = after[start + gone], before[start + at]
            after[start + at] = right
            inner = right < leaves
            before[(start + right)[inner]] = at[inner]
            tree[root + leaves + gone] = none
            new_right = np.where(inner, ids[np.minimum(start + right, len(ids) - 1)], -1)
            tree[root + leaves + at] = self._ranks_of(here, new_right) * leaves + at
            some = left >= 0
            left, beside = left[some], root[some]
            tree[beside + leaves + left] = self._ranks_of(ids[start[some] + left], here[some]) * leaves + left
            for leaf, top in ((gone, root), (at, root), (left, beside)):
                node = leaf + leaves
                for _ in range(depth):
                    node >>= 1
                    children = top + 2 * node
                    tree[top + node] = np.minimum(tree[children], tree[children + 1])
            best = tree[root + 1]
        kept = ids >= 0
        flat = ids[kept].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(kept.reshape(n, leaves).sum(axis=1))).tolist()]
        return [flat[a:b] for a, b in itertools.pairwise(cuts)]

    def learn(self, pieces: Iterable[str]) -> None:
        """Merge new pieces and remember their ids; similar lengths go together, so trees are hardly ever padded."""
        by_depth: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            by_depth.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for depth, group in by_depth.items():
            step = max(1, (1 << 18) >> depth)
            for i in range(0, len(group), step):
                part = group[i : i + step]
                self.known.update(zip((piece for piece, _ in part), self.merge([raw for _, raw in part])))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known = dict(itertools.islice(self.known.items(), LASTING_PIECES))
        pieces = [self.split(text) for text in texts]
        found = [list(map(self.known.get, own)) for own in pieces]
        new = [i for i, ids in enumerate(found) if None in ids]
        self.learn({piece for i in new for piece, ids in zip(pieces[i], found[i]) if ids is None})
        for i in new:
            found[i] = map(self.known.__getitem__, pieces[i])
        return map(b"".join, found)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def _shipped_tokenizer(file_name: str, pattern: str) -> Tokenizer:
    with open(SparkFiles.get(file_name), "rb") as lines:
        return Tokenizer(lines, pattern)


def ship_ranks(spark: SparkSession, rank_file: str | None = None) -> str:
    """Send a rank file to all executors and return the name they know it by.

    ``rank_file`` defaults to a multilingual one in the folder TOKENIZER_DIR.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _texts_in_parts(texts: pa.Array, most_chars: int = 1 << 20) -> Iterator[list[str]]:
    part, chars = [], 0
    for value in texts:
        part.append(value.as_py() or "")
        chars += len(part[-1])
        if chars >= most_chars:
            yield part
            part, chars = [], 0
    yield part


def encode(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rank_file: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """(id, ids) of every document: its token ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  Repeated rows are returned as often as they come.
    """
    name = ship_ranks(documents.sparkSession, rank_file)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _shipped_tokenizer(name, pattern)
        for batch in batches:
            done = 0
            for part in _texts_in_parts(batch.column(1)):
                ids = pa.array(list(tokenizer.encode(part)), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(part)), ids], ["id", "ids"])
                done += len(part)

    chosen = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return chosen.mapInArrow(of_batches, "id long, ids binary")


def decode(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """(id, ids, decoded) of every row of (id, ids): the bytes that the packed ids stand for; null ids give no bytes."""
    name = ship_ranks(encoded.sparkSession, rank_file)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _shipped_tokenizer(name, SPLIT_PATTERN)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                decoded = pa.array([tokenizer.decode(x.as_py() or b"") for x in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], ["id", "ids", "decoded"])

    return encoded.select("id", "ids").mapInArrow(of_batches, "id long, ids binary, decoded binary")


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
