"""Remove passages that an earlier document already has, found by recompression.

Two rounds shorten the sequence of words. Each names runs of one symbol and
then pairs of neighbours, a left one before a right one, so that every symbol
of a round stands for one or more of the round before. Names are hashes of what
they stand for: all tasks give the same names without exchanging a dictionary.
Whether two neighbours join depends on them alone, so equal passages have equal
symbols except at their edges.

Each window of words is filed under one symbol of the second round that lies
inside it with three words to either side: the one with the least name. A
window without any, which long runs can cause, is filed under the hash of its
own words. Symbols that occur in several documents reveal repeats. Where the
words around a symbol agree everywhere, all its windows are settled at once;
only where they differ, at the edges of repeats, are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_job_dir
from .wordarrays import WHITE_SPACE, Words, alphabet, find_words, pair_hash, run_hashes, slices

WINDOW = 13
_REACH = 3  # words to either side that a symbol of the second round depends on
_LETTERS = alphabet(WHITE_SPACE, fold_case=False)
_FAR = np.uint64((1 << 64) - 1)


class Stretches(NamedTuple):
    """Runs of neighbouring windows filed under one symbol."""

    text: np.ndarray
    start: np.ndarray    # first word of the first window, counted over all texts
    count: np.ndarray    # number of windows
    name: np.ndarray     # of the symbol, with the words around it
    content: np.ndarray  # hash of all words in the windows, and of the symbol's place among them


class Symbols(NamedTuple):
    """What a round makes of a sequence of names."""

    name: np.ndarray
    start: np.ndarray    # first place in the sequence that each symbol stands for
    single: np.ndarray   # whether it holds no run


def compress(names: np.ndarray, bit: int) -> Symbols:
    """One round: runs of equal names become symbols, then each left one joins a right one that follows.

    ``bit`` of a name decides its side, also that of a run of it.
    """
    run = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    size = np.diff(np.append(run, len(names)))
    symbol = np.where(size > 1, pair_hash(names[run], size.astype(np.uint64)), names[run])
    left = (names[run] >> np.uint64(bit)) & np.uint64(1) == 0
    joins = np.append(left[:-1] & ~left[1:], False)
    head = np.flatnonzero(~np.append(False, joins[:-1]))
    other = head + joins[head]  # itself where it stays alone
    return Symbols(np.where(joins[head], pair_hash(symbol[head], symbol[other]), symbol[head]), run[head],
                   (size[head] == 1) & (size[other] == 1))


def symbol_names(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name and length in words of the second round's symbol that starts at each word.

    The name is the largest value where none starts, and where the symbol
    depends on more than ``_REACH`` words to either side: it is part of a run,
    or a neighbour is longer than two words.
    """
    names, length = np.full(len(h), _FAR), np.zeros(len(h), np.int64)
    if len(h) < WINDOW:
        return names, length
    once = compress(h, 0)
    twice = compress(once.name, 1)
    bounds = np.append(once.start, len(h))
    inner = np.arange(1, len(twice.name) - 1)
    first, after = twice.start[inner], twice.start[inner + 1]
    start, end = bounds[first], bounds[after]
    near = (start - bounds[first - 1] < _REACH) & (bounds[after + 1] - end < _REACH)
    kept = np.flatnonzero(twice.single[inner] & near & (start >= _REACH) & (end + _REACH <= len(h)))
    start, end = start[kept], end[kept]
    around = run_hashes(h, start - _REACH, end + _REACH)
    names[start] = pair_hash(twice.name[inner[kept]], around) >> np.uint64(1)
    length[start] = end - start
    return names, length


def file_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's first word, the name it is filed under, and where that symbol starts (-1 without one).

    A window that holds a run may have no symbol; it is its own name.
    """
    last = np.repeat(words.first[1:], words.counts)
    start = np.flatnonzero(np.arange(len(words.hash)) + WINDOW <= last)
    names, length = symbol_names(words.hash)
    best, place = np.full(len(start), _FAR), np.full(len(start), -1)
    for step in range(_REACH, WINDOW - _REACH):
        inside = np.where(length <= WINDOW - _REACH - step, names, _FAR)
        name = inside[start + step]
        less = name < best
        best[less], place[less] = name[less], start[less] + step
    bare = np.flatnonzero(place < 0)
    best[bare] = run_hashes(words.hash, start[bare], start[bare] + WINDOW) | np.uint64(1 << 63)
    return start, best, place


def find_stretches(words: Words) -> Stretches:
    start, name, place = file_windows(words)
    text = words.text[start]
    new = np.ones(len(start), bool)
    new[1:] = (text[1:] != text[:-1]) | (name[1:] != name[:-1]) | (place[1:] != place[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    begin = start[first]
    content = run_hashes(words.hash, begin, begin + count - 1 + WINDOW)
    content = pair_hash(content, (place[first] - begin).astype(np.uint64))
    bare = place[first] < 0  # equal names already mean equal windows
    content[bare] = name[first][bare]
    return Stretches(text[first], begin, count, name[first], content)


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each document; ``place`` holds the first window in its upper half and their number in the lower."""
    for batch in batches:
        for rows in slices(batch):
            words = find_words(rows["text"], _LETTERS)
            s = find_stretches(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(s.name.view(np.int64)), pa.array(s.content.view(np.int64)),
                 rows["doc_id"].take(pa.array(s.text)),
                 pa.array(((s.start - words.first[s.text]) << 32) | s.count)], names=["name", "content", "doc_id", "place"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single windows of the symbols that are named in ``unsettled``."""
    for batch in batches:
        for rows in slices(batch):
            words = find_words(rows["text"], _LETTERS)
            start, name, _ = file_windows(words)
            text = words.text[start]
            wanted = rows["unsettled"]
            asked = np.unique(wanted.flatten().to_numpy()).view(np.uint64)
            some = np.flatnonzero(np.isin(name, asked))
            owner = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            pairs = pair_hash(wanted.flatten().to_numpy().view(np.uint64), owner.astype(np.uint64))
            some = some[np.isin(pair_hash(name[some], text[some].astype(np.uint64)), pairs)]
            window = run_hashes(words.hash, start[some], start[some] + WINDOW)
            yield pa.RecordBatch.from_arrays(
                [pa.array(window.view(np.int64)), rows["doc_id"].take(pa.array(text[some])),
                 pa.array(((start[some] - words.first[text[some]]) << 32) | 1)], names=["window", "doc_id", "place"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of the given stretches of windows."""
    for batch in batches:
        totals, removed, kept = [], [], []
        for text, repeats in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist(), strict=True):
            words = (text or "").encode().split()  # bytes split at the six ASCII white-space characters
            totals.append(len(words))
            if repeats:
                place, edge = np.array(repeats), np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, place >> 32, 1)
                np.add.at(edge, (place >> 32) + (place & 0xFFFFFFFF) - 1 + WINDOW, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Documents without passages of earlier ones: ``doc_id, n_words, n_removed, kept``.

    Words are split at ASCII white space and compared unchanged. A word goes if
    it lies in 13 consecutive words that also stand together in a document with
    a smaller ``doc_id``, whatever happens to that document. ``kept`` is the
    rest, joined by single spaces. Null and short texts lose nothing; a null
    text has no words. ``doc_id`` must be unique where there is one; rows without
    one are neither earlier nor later than others and keep all their words.
    """
    spark = documents.sparkSession
    # The filter also makes both joins below read the documents through one and the same exchange.
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    nameless = documents.where("doc_id is null")
    documents = documents.where("doc_id is not null")
    stretches = documents.mapInArrow(_stretch_rows, "name long, content long, doc_id long, place long")
    shared = stretches.groupBy("name").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"),
        (F.min("content") == F.max("content")).alias("settled")).where("earliest < latest").drop("latest")
    folder = new_job_dir(spark, "repeats")
    stretches.join(shared, "name").where("not settled or earliest < doc_id").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("settled"), F.col("place"))).alias("repeats"),
        F.collect_set(F.when(~F.col("settled"), F.col("name"))).alias("unsettled")).write.parquet(folder)
    found = spark.read.parquet(folder)

    windows = documents.join(found.where(F.size("unsettled") > 0), "doc_id").select("doc_id", "text", "unsettled").mapInArrow(
        _window_rows, "window long, doc_id long, place long")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    edges = (windows.join(first.where("earliest < latest"), "window").where("earliest < doc_id")
             .groupBy("doc_id").agg(F.collect_list("place").alias("edges")))
    return (documents.join(found.select("doc_id", "repeats"), "doc_id", "left").join(edges, "doc_id", "left")
            .select("doc_id", "text", F.concat(*[F.coalesce(c, F.array().cast("array<long>"))
                                                 for c in ("repeats", "edges")]).alias("repeats"))
            .unionByName(nameless.withColumn("repeats", F.array().cast("array<long>")))
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string"))
