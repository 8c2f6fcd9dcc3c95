"""Finds stretches of a text that repeat themselves back to back, and shortens them.

A run is a stretch of words in which words a period apart are identical, at least two periods
and ``MIN_WORDS`` long, that no neighbouring word extends. Word numbers are compressed by
re-pairing: pairs of symbols that occur again become new symbols, most frequent first, until
each text is a single symbol. A run lies across the seam of the smallest symbol that holds it,
so seams are searched once per symbol, and what is found holds wherever the symbol stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.llm.blocks import spread
from tickframe.llm.words import EXACT, grams, hashed_words, mix

MIN_WORDS = 12
#: A run has at least so many words in a row that recur one period later
_AGAIN = MIN_WORDS // 2
#: Re-pairing ends when a turn joins less than this share of the symbols
_LEAST_JOINED = 0.05

RUNS = "array<struct<start: int, length: int, period: int>>"


def find_repetition(docs: DataFrame) -> DataFrame:
    """The runs of every text of ``docs`` (doc_id, text), and the text without their repeats.

    Returns doc_id, n_words, runs (ordered by start, then period; words count from 0) and
    collapsed: the words outside of what follows a run's first period, joined by one space.
    Words are runs of anything but ASCII white space, compared exactly. Texts of null or
    without words have no runs and an empty ``collapsed``; repeated rows give a row each, and
    other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_find, f"doc_id {key}, n_words long, runs {RUNS}, collapsed string")


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for at, starts, words in hashed_words(texts, EXACT):
            sizes = np.diff(starts)
            found = runs_of_texts(words, starts)
            bounds = np.searchsorted(found[0], np.arange(len(sizes) + 1))
            runs = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in found[1:]], ["start", "length", "period"])
            raw = texts.slice(at, len(sizes)).fill_null("").cast(pa.binary()).to_pylist()
            kept = [b" ".join(text.split()) for text in raw]
            for i in np.unique(found[0]).tolist():
                mine = slice(bounds[i], bounds[i + 1])
                kept[i] = b" ".join(compress(raw[i].split(), _outside_repeats(sizes[i], *(c[mine] for c in found[1:]))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(sizes)), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])


def _outside_repeats(size: int, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> list[bool]:
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return (np.cumsum(change[:-1]) == 0).tolist()


def runs_of_texts(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs, in this order, of texts that begin at ``starts`` (one more than texts)."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    # Only texts in which some words occur again in the same order can have runs.
    again = mix(grams(words, _AGAIN) + text[: max(len(words) - _AGAIN + 1, 0)].astype(np.uint64))
    again[text[: len(again)] != text[len(words) - len(again) :]] = 0
    by_value = np.argsort(again)
    same = by_value[1:][(np.diff(again[by_value]) == 0) & (again[by_value[1:]] != 0)]
    chosen = np.zeros(len(starts) - 1, bool)
    chosen[text[same]] = True
    inside = chosen[text]
    if not inside.any():
        return (np.zeros(0, np.int64),) * 4
    sizes = np.diff(starts)[chosen]
    edges = np.concatenate(([0], np.cumsum(sizes)))
    start, end, period = _Texts(np.unique(words[inside], return_inverse=True)[1], edges).runs()
    number = np.searchsorted(edges, start, "right") - 1
    return np.flatnonzero(chosen)[number], start - edges[number], end - start, period


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class _Texts:
    """Word numbers of several texts; ``edges`` are their first words and the end."""

    def __init__(self, words: np.ndarray, edges: np.ndarray):
        self.words, self.edges, n = words, edges, len(words)
        stop = np.repeat(edges[1:], np.diff(edges))
        #: names[k]: equal for places at which the same 2**k words follow; else the place itself, negative
        self.names = [words]
        width = 1
        while 2 * width <= np.diff(edges).max():
            last, place = self.names[-1], np.arange(n)
            whole = np.flatnonzero(place + 2 * width <= stop)
            name = -1 - place
            name[whole] = np.unique(_pairs(last[whole], last[whole + width]), return_inverse=True)[1]
            self.names.append(name)
            width *= 2
        #: Places of three words in a row, ordered by these words
        whole = np.flatnonzero(np.arange(n) + 3 <= stop)
        self.three = np.full(n, -1, np.int64)
        self.three[whole] = np.unique(_pairs(self.names[1][whole], words[whole + 2]), return_inverse=True)[1]
        self.sorted_threes = np.sort(_pairs(self.three[whole], whole))

    def same(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        """How many words are the same from places a and b on, or before them."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            names, width = self.names[k], 1 << k
            x, y = (a - length - width, b - length - width) if back else (a + length, b + length)
            fits = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(names))
            fits[fits] = names[x[fits]] == names[y[fits]]
            length += fits * width
        return length

    def across(self, low: np.ndarray, seam: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """(number, start, end, period) of runs within [low, high) across the seam, for each such triple.

        The words next to the seam, three before or three after it, recur a period away.
        """
        found = []
        for anchor in (seam, seam - 3):
            usable = np.flatnonzero((anchor >= low) & (anchor + 3 <= high))
            own = self.three[anchor[usable]]
            first = np.searchsorted(self.sorted_threes, _pairs(own, low[usable]))
            count = np.searchsorted(self.sorted_threes, _pairs(own, high[usable] - 2)) - first
            owner, place = spread(count)
            other = self.sorted_threes[first[owner] + place] & 0xFFFFFFFF
            number = usable[owner]
            a, b = np.minimum(anchor[number], other), np.maximum(anchor[number], other)
            number, a, b = (c[a < b] for c in (number, a, b))
            start = np.maximum(a - self.same(a, b, back=True), low[number])
            end = np.minimum(b + self.same(a, b, back=False), high[number])
            long = end - start >= np.maximum(2 * (b - a), MIN_WORDS)
            found.append(np.stack([number, start, end, b - a])[:, long])
        return tuple(np.unique(np.hstack(found), axis=1)) if sum(f.shape[1] for f in found) else (np.zeros(0, np.int64),) * 4

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, period) of all runs, ordered by start, then period."""
        symbols, place = self.words, np.arange(len(self.words))
        text = np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))
        next_symbol, repairing = int(symbols.max()) + 1, True
        found = []
        while len(symbols) > len(np.unique(text)):
            ends = np.append(place[1:], len(self.words))
            joined = np.flatnonzero(self._repeated(symbols, text)) if repairing else np.zeros(0, np.int64)
            if len(joined) < _LEAST_JOINED * len(symbols):
                # Few pairs are left that occur twice: join neighbours two by two.
                repairing = False
                first = np.searchsorted(text, text)
                joined = np.flatnonzero(((np.arange(len(text)) - first) % 2 == 0)[:-1] & (text[:-1] == text[1:]))
            _, example, name = np.unique(_pairs(symbols[joined], symbols[joined + 1]), return_index=True, return_inverse=True)
            low = place[joined]
            long = np.flatnonzero(ends[joined[example] + 1] - low[example] >= MIN_WORDS)
            at = joined[example[long]]
            number, start, end, period = self.across(place[at], place[at + 1], ends[at + 1])
            if len(number):
                # Every place of a symbol has the runs of its example.
                order = np.argsort(name, kind="stable")
                first = np.searchsorted(name[order], np.arange(len(example) + 1))
                own = long[number]
                owner, nth = spread(first[own + 1] - first[own])
                shift = low[order[first[own[owner]] + nth]] - low[example[own[owner]]]
                found.append(np.stack([start[owner] + shift, end[owner] + shift, period[owner]]))
            symbols = symbols.copy()
            symbols[joined] = next_symbol + name
            next_symbol += len(example)
            left = np.ones(len(symbols), bool)
            left[joined + 1] = False
            symbols, place, text = symbols[left], place[left], text[left]
        return self._maximal(np.hstack(found)) if found else (np.zeros(0, np.int64),) * 3

    @staticmethod
    def _repeated(symbols: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Where to join a symbol to the next: pairs that occur again and more often than those they overlap."""
        _, name, count = np.unique(_pairs(symbols[:-1], symbols[1:]), return_inverse=True, return_counts=True)
        order = mix(np.arange(1, len(count) + 1, dtype=np.uint64)) >> np.uint64(33)
        weight = ((count.astype(np.uint64) << np.uint64(31) | order) * (count > 1)).astype(np.int64)[name]
        weight[text[:-1] != text[1:]] = 0
        around = np.concatenate(([0], weight, [0]))
        top = (weight > 0) & (weight >= around[:-2]) & (weight >= around[2:])
        # Only a symbol's repeats give equal weights side by side; every other of them is joined.
        begins = np.flatnonzero(top & ~np.concatenate(([False], top[:-1])))
        number = np.cumsum(np.bincount(begins, minlength=len(top))) - 1
        return top & ((np.arange(len(top)) - begins[np.maximum(number, 0)]) % 2 == 0) if len(begins) else top

    def _maximal(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Drops what a symbol's border cut off, and multiples of a run's period."""
        start, end, period = found
        text = np.searchsorted(self.edges, start, "right") - 1
        order = np.lexsort((-end, start, text, period))
        start, end, period, text = (c[order] for c in (start, end, period, text))
        # Ends grow from text to text, so only the period has to set groups apart.
        reach = np.maximum.accumulate(_pairs(period, end))
        whole = np.concatenate(([True], _pairs(period, end)[1:] > reach[:-1]))
        start, end, period = start[whole], end[whole], period[whole]
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        least = np.concatenate(([True], (np.diff(start) != 0) | (np.diff(end) != 0)))
        start, end, period = start[least], end[least], period[least]
        order = np.lexsort((period, start))
        return start[order], end[order], period[order]
