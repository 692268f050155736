"""Find and cut benchmark passages in training texts with a generalised suffix automaton.

The automaton of all test items accepts exactly the word sequences that occur
in some item. A document's words are streamed through it; after each word its
state tells the longest passage, ending there, that also stands in an item.
Every stretch of ``window`` item words found this way is a hit, as is a whole
item that has fewer words. Documents that hits cover too far are dropped;
from the others, passages that are too long are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_job_dir
from .wordarrays import NOT_ALPHANUMERIC, alphabet, find_words, run_hashes, slices

WORD_LETTERS = alphabet(NOT_ALPHANUMERIC, fold_case=True)
_GRAM = 4


class SuffixAutomaton:
    """All word sequences that occur in the items, with the items each one occurs in."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._mark(items)

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        """The state for the sequences of ``q`` that are one word longer than those of ``p``."""
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:  # an earlier item went this way
            return self._split(last, word, self.next[last][word])
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word, self.next[p][word])
        return new

    def _mark(self, items: list[tuple[str, list[int]]]) -> None:
        """For each state: items holding its window, and short items that end there."""
        holders: list[set[str]] = [set() for _ in self.length]
        ends: dict[int, set[tuple[int, str]]] = {}
        for name, words in items:
            state = 0
            for word in words:
                state = at = self.next[state][word]
                while at > 0 and name not in holders[at]:
                    holders[at].add(name)
                    at = self.link[at]
            if 0 < len(words) < self.window:
                ends.setdefault(state, set()).add((len(words), name))
        self.found: list[tuple[frozenset, tuple]] = [(frozenset(), ())] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            long, short = self.found[self.link[state]]
            if self.length[self.link[state]] < self.window <= self.length[state]:
                long = frozenset(holders[state])
            self.found[state] = (long, short + tuple(ends.get(state, ())))

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, frozenset | set]]:
        """Runs of words (start, end) that are an item's window or a short item, with the items."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            long, short = self.found[state]
            if long and length >= self.window:
                yield i + 1 - self.window, i + 1, long
            for size, name in short:
                if size <= length:
                    yield i + 1 - size, i + 1, {name}


class ItemMatcher:
    """The automaton of a block of items, and a quick test of which words can matter to it."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        words = find_words(pa.array([text for _, text in items], pa.string()), WORD_LETTERS)
        coded = [(name, words.hash[a:b].tolist())
                 for (name, _), a, b in zip(items, words.first[:-1], words.first[1:], strict=True) if a < b]
        self.automaton = SuffixAutomaton(coded, window)
        # Each hit is a chain of known runs of `gram` words; everything else need not be streamed.
        self.gram = min([_GRAM, window, *(len(w) for _, w in coded)])
        at = np.flatnonzero(np.arange(len(words.hash)) + self.gram <= np.repeat(words.first[1:], words.counts))
        self.grams = np.unique(run_hashes(words.hash, at, at + self.gram))

    def search(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, frozenset | set]]:
        """Hits in texts whose words are ``hashes[first[i]:first[i + 1]]``: text, start, end, items."""
        if not len(self.grams) or len(hashes) < self.gram:
            return
        at = np.arange(len(hashes) - self.gram + 1)
        key = run_hashes(hashes, at, at + self.gram)
        known = self.grams[np.minimum(np.searchsorted(self.grams, key), len(self.grams) - 1)] == key
        text = np.searchsorted(first, at, "right") - 1
        known = np.flatnonzero(known & (at + self.gram <= first[text + 1]))
        if not len(known):
            return
        breaks = np.flatnonzero((np.diff(known) > 1) | (np.diff(text[known]) > 0)) + 1
        for run in np.split(known, breaks):
            i, a, b = int(text[run[0]]), int(run[0]), int(run[-1]) + self.gram
            for start, end, items in self.automaton.hits(hashes[a:b].tolist()):
                yield i, a + start - int(first[i]), a + end - int(first[i]), items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_COLUMNS = "doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                     ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     ("items", pa.list_(pa.string()))])


def _match(documents: DataFrame, matcher: Broadcast) -> DataFrame:
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part["text"], WORD_LETTERS)
                spans: list[list] = [[] for _ in range(part.num_rows)]
                items: list[set] = [set() for _ in range(part.num_rows)]
                for i, start, end, names in matcher.value.search(words.hash, words.first):
                    spans[i].append((start, end))
                    items[i] |= names
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].cast(pa.int64()), pa.array(words.counts),
                    pa.array([[{"start": a, "end": b} for a, b in _merged(x)] for x in spans], _RESULT.field(2).type),
                    pa.array([sorted(x) for x in items], _RESULT.field(3).type)], schema=_RESULT)

    return documents.select("doc_id", "text").mapInArrow(matched, _COLUMNS)


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the spans of several blocks merged where they meet."""
    for batch in batches:
        spans = [_merged([(s["start"], s["end"]) for s in row]) for row in batch["spans"].to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], batch["n_words"],
            pa.array([[{"start": a, "end": b} for a, b in x] for x in spans], _RESULT.field(2).type),
            batch["items"]], schema=_RESULT)


def covered_words(spans: Column) -> Column:
    """How many words lie in at least one of the (start, end) spans."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.array_sort(spans), zero, lambda acc, s: F.struct(
        (acc.n + F.greatest(s.end - F.greatest(s.start, acc.upto), F.lit(0).cast("long"))).alias("n"),
        F.greatest(acc.upto, s.end).alias("upto")), lambda acc: acc.n)


def find_contamination(documents: DataFrame, items: DataFrame, window: int = 13,
                       block_chars: int = 2_000_000) -> DataFrame:
    """Test items found in documents: ``doc_id, n_words, n_hit, spans, items``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Words are runs of letters and digits, A-Z lower-cased. ``spans``
    are the word positions (end exclusive) that lie in hits, ``n_hit`` counts
    their words, ``items`` are the sorted ids, as strings, of the items hit.

    Null or wordless documents have no words and no hits; items without id or
    words are ignored; repeated items count once. Items are taken in blocks of
    about ``block_chars`` characters, one automaton at a time, so that it
    always fits the driver and a task. Every row gets its own result, also
    where a ``doc_id`` is repeated or null.
    """
    spark = documents.sparkSession
    items = items.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-size // block_chars) or 1

    def matcher(block: int) -> Broadcast:
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        texts = zip(rows["item_id"].to_pylist(), rows["text"].to_pylist(), strict=True)
        return spark.sparkContext.broadcast(ItemMatcher(list(texts), window))

    if blocks == 1:
        found = _match(documents, matcher(0))
    else:
        # The rows are stored with their numbers, so that all blocks see the same ones.
        folder = new_job_dir(spark, "contamination")
        documents.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"),
                         "text").write.parquet(f"{folder}/rows")
        stored = spark.read.parquet(f"{folder}/rows")
        texts = stored.select(F.col("row_id").alias("doc_id"), "text")
        for block in range(blocks):
            shared = matcher(block)
            _match(texts, shared).write.mode("append").parquet(f"{folder}/found")
            shared.destroy()
        found = spark.read.parquet(f"{folder}/found").groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        found = found.mapInArrow(_merge_spans, _COLUMNS).withColumnRenamed("doc_id", "row_id").join(
            stored.select("row_id", "doc_id"), "row_id")
    return found.select("doc_id", "n_words", covered_words(F.col("spans")).alias("n_hit"), "spans", "items")


def is_contaminated(percent: int = 5) -> Column:
    """Whether hits make up at least ``percent`` of the words of a row of :func:`find_contamination`."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def cut_words(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    """The text with each span of words (start, end) replaced by ``mark``."""
    words = find_words(pa.array([text]), WORD_LETTERS)
    data, out, at = words.data.tobytes(), [], 0
    for start, end in spans:
        out += [data[at:words.start[start]], mark.encode()]
        at = int(words.end[end - 1])
    return b"".join([*out, data[at:]]).decode()


def remove_contamination(documents: DataFrame, items: DataFrame, key: str, window: int = 13, percent: int = 5,
                         longest: int = 12, mark: str = "\u2026") -> DataFrame:
    """The documents without test items, in their own columns.

    Documents go if hits make up at least ``percent`` per cent of their words.
    In the others each run of more than ``longest`` hit words is replaced by
    ``mark``; as it counts as a word, the text on both sides does not join up
    to another passage. ``key`` names a column that is unique and never null.
    Rows without hits, null texts among them, stay as they are.
    """
    found = find_contamination(documents.select(F.col(key).alias("doc_id"), "text"), items, window).where("n_hit > 0")
    hits = found.select(F.col("doc_id").alias("_key"), is_contaminated(percent).alias("_bad"),
                        F.filter("spans", lambda s: s.end - s.start > longest).alias("_spans"))
    columns = documents.columns
    rows = documents.join(hits, documents[key] == hits["_key"], "left").where(~F.coalesce("_bad", F.lit(False)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["_spans"].to_pylist()
            at = [i for i, s in enumerate(spans) if s]
            texts = batch["text"]
            if at:
                texts = texts.to_pylist()
                for i in at:
                    texts[i] = cut_words(texts[i], [(s["start"], s["end"]) for s in spans[i]], mark)
                texts = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([texts if c == "text" else batch[c] for c in columns], names=columns)

    return rows.select(*columns, "_spans").mapInArrow(cut, documents.schema)
