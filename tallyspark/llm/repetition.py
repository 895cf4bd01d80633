"""Find stretches of words that repeat with a period, by recompression, and collapse them to one period.

A text's words become a run-length grammar: blocks of equal symbols and pairs of
symbols from two halves of the alphabet are replaced by new symbols in turn, until
few are left.  Equal stretches are replaced alike but for their edges, so how far
two places agree is found by climbing the grammar from both and coming down again
where they differ.

A stretch with period p that is at least 3p long covers two places 2pk and 2pk + p
for some k.  So for every p only the places on that grid are compared, which makes
n/2p comparisons; those that agree for a few words are extended exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.batches import WORD_VALUES, mixed, text_slices

#: A grammar stops growing when so few symbols are left; they are compared one by one.
FEW = 32

#: Candidates that are extended together.
TOGETHER = 1 << 17

RUN = "struct<start:long,length:long,period:long>"


class Grammar:
    """Symbols and the levels of symbols that stand for them.

    The last symbol must occur nowhere else.  A level holds its symbols, each one's parent on the
    level above, each parent's first symbol, and whether its parents stand for blocks or for pairs.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, bool]] = []
        self.fresh = int(symbols.max()) + 1
        while len(symbols) > FEW:
            symbols = self._blocks(symbols)
            symbols = self._pairs(symbols)
        self.top = symbols

    def _raise(self, symbols: np.ndarray, first: np.ndarray, replaced: np.ndarray, keys: np.ndarray, blocks: bool) -> np.ndarray:
        above = symbols[first]
        codes, kinds = pd.factorize(keys)
        above[replaced] = self.fresh + codes
        self.fresh += len(kinds)
        parent = np.zeros(len(symbols), np.int32)
        parent[first[1:]] = 1
        self.levels.append((symbols, np.cumsum(parent, dtype=np.int32), np.append(first, len(symbols)).astype(np.int32), blocks))
        return above

    def _blocks(self, symbols: np.ndarray) -> np.ndarray:
        first = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
        if len(first) == len(symbols):
            return symbols
        length = np.diff(np.append(first, len(symbols)))
        many = length > 1
        return self._raise(symbols, first, many, symbols[first[many]] * (len(symbols) + 1) + length[many], True)

    def _pairs(self, symbols: np.ndarray) -> np.ndarray:
        half = (mixed(symbols.astype(np.uint64) + np.uint64(len(self.levels) << 40)) & np.uint64(1)).astype(bool)
        opens = half[:-1] & ~half[1:]
        closes = ~half[:-1] & half[1:]
        if closes.sum() > opens.sum():
            opens = closes
        first = np.flatnonzero(np.concatenate(([True], ~opens)))
        paired = np.append(opens, False)[first]
        left = first[paired]
        return self._raise(symbols, first, paired, symbols[left] * self.fresh + symbols[left + 1], False)

    def agreement(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols agree from each place in ``one`` and the different place in ``other`` on."""
        x, y = one.astype(np.int64), other.astype(np.int64)
        height = np.full(len(x), len(self.levels))
        rising = np.arange(len(x))
        for level, (symbols, parent, first, blocks) in enumerate(self.levels):
            a, b = x[rising], y[rising]
            while True:  # go on to where both are at the start of a parent
                inside = (first[parent[a]] != a) | (first[parent[b]] != b)
                differ = symbols[a] != symbols[b]
                moving = np.flatnonzero(inside & ~differ)
                if not len(moving):
                    break
                step = self._step(a[moving], b[moving], parent, first, blocks)
                a[moving] += step
                b[moving] += step
            ends = inside & differ
            height[rising[ends]] = level
            x[rising], y[rising] = np.where(ends, a, parent[a]), np.where(ends, b, parent[b])
            rising = rising[~ends]
        while len(rising):
            rising = rising[self.top[x[rising]] == self.top[y[rising]]]
            x[rising] += 1
            y[rising] += 1
        for level in range(len(self.levels) - 1, -1, -1):
            symbols, parent, first, blocks = self.levels[level]
            falling = np.flatnonzero(height > level)
            a, b = first[x[falling]].astype(np.int64), first[y[falling]].astype(np.int64)
            same = np.flatnonzero(symbols[a] == symbols[b])
            step = self._step(a[same], b[same], parent, first, blocks)
            a[same] += step
            b[same] += step
            x[falling], y[falling] = a, b
        return x - one

    @staticmethod
    def _step(a: np.ndarray, b: np.ndarray, parent: np.ndarray, first: np.ndarray, blocks: bool) -> np.ndarray | int:
        """Equal symbols: how many of them follow in both blocks, or just one."""
        return np.minimum(first[parent[a] + 1] - a, first[parent[b] + 1] - b) if blocks else 1


def _agree_nearby(symbols: np.ndarray, place: np.ndarray, period: np.ndarray, words: int = 4) -> np.ndarray:
    """Whether ``words`` words on one side of a place, itself included, equal those a period later."""
    ahead, behind = np.ones(len(place), bool), np.ones(len(place), bool)
    last = len(symbols) - 1
    for k in range(1, words):
        ahead &= symbols[np.minimum(place + k, last)] == symbols[np.minimum(place + period + k, last)]
        behind &= symbols[np.maximum(place - k, 0)] == symbols[np.maximum(place + period - k, 0)]
    return ahead | behind


def periodic_runs(symbols: np.ndarray, longest: int, least_length: int = 24, least_periods: int = 3) -> np.ndarray:
    """(start, end, period) of all maximal runs, in order; no run crosses a symbol that occurs once.

    The first and last symbols must occur once.  ``longest`` is the length of the longest stretch
    without such a symbol.  ``least_length`` must be at least 8, and ``least_periods`` at least 3.
    """
    size = len(symbols)
    found = [np.zeros((0, 3), np.int64)]
    member = np.full(size, -1, np.int32)  # the last run found at each place
    known = np.zeros((0, 3), np.int64)
    grammars: list[Grammar] = []
    places, periods, waiting = [], [], 0
    for period in range(1, longest // least_periods + 1):
        hits = np.flatnonzero(symbols[: size - period : 2 * period] == symbols[period :: 2 * period])
        if len(hits):
            places.append(hits * (2 * period))
            periods.append(np.full(len(hits), period))
            waiting += len(hits)
        if not waiting or waiting < TOGETHER and period < longest // least_periods:
            continue
        all_places, all_periods = np.concatenate(places), np.concatenate(periods)
        places, periods, waiting = [], [], 0
        near = _agree_nearby(symbols, all_places, all_periods)
        all_places, all_periods = all_places[near], all_periods[near]
        for start in range(0, len(all_places), TOGETHER):
            place, step = all_places[start : start + TOGETHER], all_periods[start : start + TOGETHER]
            run = member[place]
            # inside a run, multiples of its period lead to the same run
            new = (run < 0) | (run != member[place + step])
            new[~new] = step[~new] % known[run[~new], 2] != 0
            place, step = place[new], step[new]
            if not len(place):
                continue
            if not grammars:
                grammars = [Grammar(symbols), Grammar(symbols[::-1].copy())]
            end = place + step + grammars[0].agreement(place, place + step)
            begin = place - grammars[1].agreement(size - place, size - place - step)
            fits = end - begin >= np.maximum(least_length, least_periods * step)
            runs = np.unique(np.stack([begin[fits], end[fits], step[fits]], axis=1), axis=0)
            for number, (first, last, _) in enumerate(runs, len(known)):
                member[first:last] = number
            known = np.concatenate([known, runs])
    found.append(known)
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # of several periods of the same stretch, the smallest comes first
    keep = np.ones(len(runs), bool)
    keep[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[keep]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _split(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of consecutive texts, and how many words come before each text."""
    inside = WORD_VALUES[data] != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    opens[heads] = inside[heads]  # a text's first byte starts a word though the text before may end in one
    before = np.concatenate(([0], np.cumsum(inside)))
    starts = np.flatnonzero(opens)
    bounds = np.append(before[starts], before[-1])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[inside]))
    return words, np.searchsorted(starts, offsets)


def _collapse(data: np.ndarray, offsets: np.ndarray, least_length: int, least_periods: int) -> list[pa.Array]:
    words, firsts = _split(data, offsets)
    counts = np.diff(firsts)
    codes = words.dictionary_encode()
    # a symbol of its own before, between and after the texts
    symbols = np.empty(len(words) + len(firsts), np.int64)
    parts = firsts + np.arange(len(firsts))
    inner = np.ones(len(symbols), bool)
    inner[parts] = False
    symbols[parts] = len(codes.dictionary) + np.arange(len(firsts))
    symbols[inner] = codes.indices.to_numpy()
    runs = periodic_runs(symbols, int(counts.max()), least_length, least_periods)

    text = np.searchsorted(parts, runs[:, 0], "right") - 1
    columns = [pa.array(runs[:, 0] - parts[text] - 1), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])]
    runs_of = np.searchsorted(text, np.arange(len(firsts))).astype(np.int32)
    dropped = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    kept = np.cumsum(dropped)[:-1][inner] == 0
    kept_before = np.concatenate(([0], np.cumsum(kept)))[firsts]
    texts = pa.LargeListArray.from_arrays(kept_before, words.filter(pa.array(kept)))
    return [
        pa.array(counts),
        pa.ListArray.from_arrays(runs_of, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
        pc.binary_join(texts, pa.scalar(" ", pa.large_string())).cast(pa.string()),
    ]


def collapse_repetition(
    documents: DataFrame, least_length: int = 24, least_periods: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_words, runs, collapsed) of every row of ``documents``.

    A run is a stretch of words in which words one period apart are equal, that no neighbouring
    word extends, and that has at least ``least_length`` words and ``least_periods`` periods; its
    smallest period counts.  Runs are sorted by start, then period.  ``collapsed`` has the text's
    words, joined by single spaces, without those that only repeat a run's first period.  Null
    and empty texts have no words and collapse to an empty text; rows are never merged.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                columns = _collapse(part.data, part.offsets, least_length, least_periods)
                ids = batch.column("id").slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "n_words", "runs", "collapsed"])

    named = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(collapse, f"id {kind}, n_words long, runs array<{RUN}>, collapsed string")
