"""Packing of texts into training sequences of several permitted lengths.

Texts longer than the longest sequence are cut into pieces.  Pieces are placed
longest first, each into the open sequence that it fills best.  If none has
room, a new one is opened.  For every permitted length it is worked out how far the
pieces still to place could fill it, and the length that costs least per token,
padding included, is taken.  At the end every sequence shrinks to the shortest
permitted length that holds its contents.

Groups of texts, dealt by a hash of their ids, are packed independently; each is
large enough that its few unfinished sequences don't matter.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.bpe import SPLIT_PATTERN, ship_ranks

#: Permitted sequence lengths in tokens, and what a sequence of each costs to train on: attention makes long ones dearer.
SEQUENCE_COSTS = {length: length * (1 + length / 65536) for length in (512, 1024, 2048, 4096)}


class _Rooms:
    """Open sequences by the room they have left; the tightest fit is found in a tree of which rooms exist."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """(room, sequence) with the least room that is enough."""
        node = size + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        number = self.bins[room].pop()
        if not self.bins[room]:
            while node and not (node < self.leaves and (self.filled[2 * node] or self.filled[2 * node + 1])):
                self.filled[node] = 0
                node >>= 1
        return room, number


class _Waiting:
    """How many pieces of each size are still to be placed."""

    def __init__(self, sizes: np.ndarray, most: int):
        self.counts = np.bincount(sizes, minlength=most + 1).tolist()
        self.counts[0] = 0
        # the largest size with pieces up to each size; a size that runs out points to the one below
        self.below = list(range(most + 1))

    def largest(self, room: int) -> int:
        """The largest size of at most ``room`` with pieces, 0 if there is none."""
        path = []
        while room and not self.counts[room]:
            path.append(room)
            room = self.below[room] if self.below[room] != room else room - 1
        for size in path:
            self.below[size] = room
        return room

    def fill(self, length: int, first: int) -> int:
        """Tokens in a sequence that takes ``first`` and then the largest pieces that fit."""
        room, size = length - first, first
        while size := self.largest(min(room, size)):
            room -= size * min(room // size, self.counts[size] - (size == first))
            size -= 1
        return length - room


def pack(sizes: np.ndarray, costs: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray]:
    """(sequence of each piece, length of each sequence); sizes run from 0 to the longest permitted length."""
    lengths = sorted(costs)
    rooms = _Rooms(lengths[-1])
    placed = np.zeros(len(sizes), np.int64)
    used: list[int] = []
    waiting = _Waiting(sizes, lengths[-1])
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        if (found := rooms.take(size)) is None:
            length = min((x for x in lengths if x >= size), key=lambda x: costs[x] / max(1, waiting.fill(x, size)))
            found = length, len(used)
            used.append(0)
        room, number = found
        placed[piece] = number
        used[number] += size
        if size:
            waiting.counts[size] -= 1
        if room > size:
            rooms.add(room - size, number)
    return placed, np.array(lengths)[np.searchsorted(lengths, used)]


@functools.lru_cache(maxsize=2)
def _encoding(file_name: str) -> tiktoken.Encoding:
    with open(SparkFiles.get(file_name), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(file_name), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_counts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", rank_file: str | None = None) -> DataFrame:
    """(id, tokens) of every document; null and empty texts have none."""
    name = ship_ranks(documents.sparkSession, rank_file)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(name)
        for batch in batches:
            counts = pa.array([len(encoding.encode_ordinary(x.as_py() or "")) for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["id", "tokens"])

    chosen = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return chosen.mapInArrow(of_batches, "id long, tokens long")


def pack_texts(counted: DataFrame, costs: Mapping[int, float] = SEQUENCE_COSTS, tokens_per_group: int = 20_000_000) -> DataFrame:
    """Pack the texts of (id, tokens) into sequences.

    Returns one row per sequence: its group and number there, its length, the
    tokens in it, and its pieces as (doc_id, start, tokens) in token positions.
    Texts without tokens, or with an unknown number (null), are a piece of no tokens, so every row is packed once.
    """
    costs = dict(costs)
    most = max(costs)
    counted = counted.select("id", F.coalesce("tokens", F.lit(0)).alias("tokens"))
    # the number of pieces in a group is bounded too, whatever their sizes
    total = counted.agg(F.sum(F.col("tokens") + 16)).first()[0] or 0
    groups = 1 + total // tokens_per_group
    # a very long text's pieces are spread over the groups
    pieces = (
        counted.select("id", "tokens", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.col("tokens") - 1) / most)))).alias("piece"))
        .select("id", (F.col("piece") * most).alias("start"), F.least(F.lit(most), F.col("tokens") - F.col("piece") * most).alias("size"))
        .withColumn("pack", F.pmod(F.xxhash64("id", "start"), F.lit(groups)))
    )

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "ascending"), ("start", "ascending"), ("size", "ascending")])
        placed, lengths = pack(rows.column("size").to_numpy(), costs)
        order = np.argsort(placed, kind="stable")
        rows = rows.take(order)
        offsets = np.searchsorted(placed[order], np.arange(len(lengths) + 1)).astype(np.int32)
        columns = [rows.column(name).combine_chunks() for name in ("id", "start", "size")]
        contents = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["doc_id", "start", "tokens"]))
        used = np.bincount(placed, rows.column("size").to_numpy()[np.argsort(order)], len(lengths)).astype(np.int64)
        group = np.full(len(lengths), rows.column("pack")[0].as_py())
        return pa.table({"pack": group, "sequence": np.arange(len(lengths)), "length": lengths, "tokens": used, "pieces": contents})

    schema = "pack long, sequence long, length long, tokens long, pieces array<struct<doc_id:long,start:long,tokens:long>>"
    return pieces.groupBy("pack").applyInArrow(pack_group, schema)
