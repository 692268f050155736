"""Find stretches of text that repeat themselves at once, with suffix trees.

A run is a stretch of words that equals itself shifted by its period, at
least twice as long as the period, and can't be extended. Every run holds its
Lyndon root: a stretch of one period that, in one of the two orders of words,
is the longest Lyndon word starting where it does. Each word therefore gives
two candidates, which are extended in both directions. How far two places
agree is the depth of a lowest common ancestor in the suffix tree of the text
(forwards) or of its reversal (backwards), read in constant time from the
trees' tours.

Trees are only grown where runs can be. In a run six words in a row come again
after one period at most, and so do their neighbours for nearly as long; other
places are left out beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordarrays import WHITE_SPACE, Words, alphabet, find_words, slices, window_hashes

LEAST_WORDS = 12
_GRAM = LEAST_WORDS // 2
_LETTERS = alphabet(WHITE_SPACE, fold_case=False)


class SuffixTree:
    """The suffix tree of a sequence of numbers above 0, built word by word from the left."""

    def __init__(self, words: list[int]) -> None:
        self.words = words = [*words, 0]  # the closing 0 gives each suffix a leaf of its own
        n = len(words)
        self.start, self.end, self.next = [0], [0], [{}]
        start, end, following, link = self.start, self.end, self.next, [0]

        def node(a: int, b: int, moves: dict[int, int]) -> int:
            start.append(a)
            end.append(b)
            following.append(moves)
            link.append(0)
            return len(start) - 1

        # All suffixes up to the present word that are not leaves yet start on the path to this place.
        at, edge, length, waiting = 0, 0, 0, 0
        for i, word in enumerate(words):
            waiting += 1
            made = 0
            while waiting:
                if not length:
                    edge = i
                child = following[at].get(words[edge])
                if child is None:
                    following[at][words[edge]] = node(i, n, {})
                    above = at
                else:
                    size = min(end[child], i + 1) - start[child]
                    if length >= size:
                        at, edge, length = child, edge + size, length - size
                        continue
                    middle = start[child] + length
                    if words[middle] == word:
                        length += 1
                        if made:
                            link[made] = at
                        break
                    above = node(start[child], middle, {word: node(i, n, {}), words[middle]: child})
                    following[at][words[edge]] = above
                    start[child] = middle
                if made:
                    link[made] = above
                made = above
                waiting -= 1
                if at:
                    at = link[at]
                elif length:
                    length -= 1
                    edge = i - waiting + 1

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and between neighbours the depth of their lowest common ancestor.

        Words are ordered by number, or against it; the end comes first in both.
        """
        start, end, following, n = self.start, self.end, self.next, len(self.words)
        order, depths, turned, stack = [], [], False, [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if turned:
                depths.append(depth)
                turned = False
            moves = following[node]
            if not moves:
                order.append(start[node] - depth)
                turned = True
                continue
            depth += end[node] - start[node]
            # The last one pushed is visited first.
            keys = sorted(moves, reverse=not descending)
            if descending and keys[0] == 0:
                keys = [*keys[1:], 0]
            stack += [(moves[k], depth) for k in keys]
        assert len(order) == n
        return np.array(order), np.array(depths, np.int64)


class Agreement:
    """How many words agree from two places on, by the least depth between their leaves."""

    def __init__(self, order: np.ndarray, depths: np.ndarray) -> None:
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.least = [depths.astype(np.int32)]  # of 1, 2, 4, ... neighbours
        while 2 << (len(self.least) - 1) <= len(depths):
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.place[x], self.place[y]), np.maximum(self.place[x], self.place[y])
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(x), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out


def lyndon_lengths(place: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each place on: up to the next suffix that comes earlier in order."""
    rank = place.tolist()
    n = len(rank) - 1
    out, later = [0] * n, [n]
    for i in range(n - 1, -1, -1):
        while rank[later[-1]] > rank[i]:
            later.pop()
        out[i] = later[-1] - i
        later.append(i)
    return np.array(out, np.int64)


def find_runs(words: list[int]) -> np.ndarray:
    """All runs of a sequence of numbers above 0, as rows (start, length, period), sorted."""
    n = len(words)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(words)
    forward = Agreement(*tree.tour())
    backward = Agreement(*SuffixTree(words[::-1]).tour())
    found = []
    at = np.arange(n)
    for place in (forward.place, Agreement(*tree.tour(descending=True)).place):
        period = lyndon_lengths(place)
        after = np.zeros(n, np.int64)
        inner = np.flatnonzero(at + period < n)
        after[inner] = forward(inner, inner + period[inner])
        before = np.zeros(n, np.int64)
        before[1:] = backward(n - at[1:], n - at[1:] - period[1:])
        length = before + period + after
        good = length >= 2 * period
        found.append(np.stack([at - before, length, period], 1)[good])
    return np.unique(np.concatenate(found), axis=0)


def places_with_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of words (start, end) outside which no run of ``LEAST_WORDS`` words has a part."""
    start, key = window_hashes(words, _GRAM)
    if not len(start):
        return start, start
    text = words.text[start]
    order = np.lexsort((start, key, text))
    again = (key[order][1:] == key[order][:-1]) & (text[order][1:] == text[order][:-1])
    distance = np.zeros(len(words.hash), np.int64)  # to the same words' next place, 0 without one
    distance[start[order][:-1][again]] = np.diff(start[order])[again]
    at = np.flatnonzero(distance)
    while True:
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (words.text[at][1:] != words.text[at][:-1])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(at)))
        near = distance[at] < np.repeat(size, size) + _GRAM
        if near.all():
            break
        at = at[near]
    # A run ends at most one period and six words after the last place that comes again.
    begin = at[first]
    stop = np.minimum(begin + 2 * size + 2 * _GRAM, words.first[1:][words.text[begin]])
    if not len(begin):
        return begin, stop
    reach = np.maximum.accumulate(stop)
    apart = np.concatenate([[True], begin[1:] >= reach[:-1]])
    return begin[apart], reach[np.append(np.flatnonzero(apart)[1:] - 1, len(begin) - 1)]


_COLUMNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch):
            words = find_words(rows["text"], _LETTERS)
            runs: list[list[np.ndarray]] = [[] for _ in range(rows.num_rows)]
            text = words.text
            for a, b in zip(*(x.tolist() for x in places_with_runs(words)), strict=True):
                found = find_runs((np.unique(words.hash[a:b], return_inverse=True)[1] + 1).tolist())
                found = found[found[:, 1] >= LEAST_WORDS]
                runs[text[a]].append(found + np.array([a - words.first[text[a]], 0, 0]))
            collapsed, listed = [], []
            for whole, parts in zip(rows["text"].to_pylist(), runs, strict=True):
                left = (whole or "").encode().split()  # at the six ASCII white-space characters
                found = np.concatenate(parts) if parts else np.zeros((0, 3), np.int64)
                if len(found):
                    edge = np.zeros(len(left) + 1, np.int64)
                    np.add.at(edge, found[:, 0] + found[:, 2], 1)
                    np.add.at(edge, found[:, 0] + found[:, 1], -1)
                    left = [left[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
                collapsed.append(b" ".join(left).decode())
                found = found[np.lexsort((found[:, 2], found[:, 0]))]
                listed.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(words.counts), pa.array(listed, _RUNS), pa.array(collapsed, pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of each text, and the text with one period of each: ``doc_id, n_words, runs, collapsed``.

    Words are split at ASCII white space and compared unchanged. ``runs`` holds
    ``start`` (a word's number), ``length`` and least ``period`` of every run of
    twelve words or more, by start, then period. ``collapsed`` has the words
    that no run holds after its first period, joined by single spaces. Null,
    empty and short texts have no runs, and no words if they are null. Each row
    has its own result, whatever its ``doc_id``.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_collapse, _COLUMNS)
