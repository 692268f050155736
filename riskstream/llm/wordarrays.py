"""Words of many texts as numpy arrays, read straight from Arrow string buffers.

A task meets texts as Arrow batches. Cutting them into Python strings costs
more than all later arithmetic, so words are found and hashed on the UTF-8
bytes: a byte is either part of a word or not (bytes of non-ASCII characters
always are), and a word's 64-bit hash is a polynomial of its bytes taken as
the difference of two running sums. Equal words have equal hashes in every
task, which makes the hashes usable as names across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_SLICE_BYTES = 1 << 21


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An order-sensitive hash of two hashes."""
    return mix64(a * np.uint64(0x9E3779B97F4A7C15) + (b ^ np.uint64(0xD6E8FEB86659FD93)))


_BASE = 0x2545F4914F6CDD1B
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = n + n // 4
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]``; equal runs hash equally wherever they stand."""
    up, down = _POWERS.to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    raw = (sums[ends] - sums[starts]) * down[starts]
    return mix64(raw + (ends - starts).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the value each byte is hashed as."""

    in_word: np.ndarray
    values: np.ndarray


def alphabet(separators: bytes, fold_case: bool) -> Alphabet:
    """Words are maximal runs of bytes outside ``separators`` (ASCII bytes only)."""
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    folded = np.arange(256)
    if fold_case:
        folded[65:91] += 32
    return Alphabet(in_word, _BYTE_VALUES[folded])


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray   # int64, one more than there are texts
    start: np.ndarray   # byte position in data
    end: np.ndarray
    hash: np.ndarray    # uint64
    data: np.ndarray    # uint8, the texts' bytes one after the other

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and each text's bounds in them; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def token_runs(data: np.ndarray, bounds: np.ndarray, letters: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in the bytes of texts that lie between ``bounds``."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = letters.in_word[data]
    opens = inside[1:] & ~inside[:-1]    # at byte i: a word starts there
    closes = inside[:-1] & ~inside[1:]   # at byte i: a word ended just before
    cuts = bounds[1:-1]                  # a word never crosses from one text into the next
    opens[cuts] |= inside[1:][cuts]
    closes[cuts] |= inside[:-1][cuts]
    return np.flatnonzero(opens), np.flatnonzero(closes)


def find_words(texts: pa.Array, letters: Alphabet) -> Words:
    data, bounds = utf8(texts)
    start, end = token_runs(data, bounds, letters)
    return Words(np.searchsorted(start, bounds), start, end,
                 run_hashes(letters.values[data], start, end), data)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices of a batch that hold about ``size`` bytes of text each, at least one row."""
    if not batch.num_rows:
        return
    _, bounds = utf8(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        to = min(to, batch.num_rows)
        yield batch.slice(at, to - at)
        at = to


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``width`` words that lies within one text."""
    last = np.repeat(words.first[1:], words.counts)
    at = np.flatnonzero(np.arange(len(words.hash)) + width <= last)
    return at, run_hashes(words.hash, at, at + width)
