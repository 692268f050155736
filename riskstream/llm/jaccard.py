"""Exact word-shingle Jaccard join of all documents, with signature trees.

Comparing every tree node with every other would grow with the square of the
corpus, so documents are first routed to the forest's trees. In any order of
all shingles, two sets that are similar enough share one of their first few,
and each further one that is looked at is shared as well or makes up for one
that is not. Twice as many as needed are looked at, by hash order. Each set
then drops half of them, those that most documents hold, and can still not
miss a similar one. Shingles that no other document holds need not be sent
anywhere, so that most documents end here. The others, joined by the shingles
they are sent to, form groups, and every link lies within a group.

Each group is a signature tree. A node holds the OR of its documents' token
bitmaps and their range of sizes. Pairs of nodes are followed down from the
root; a pair is dropped when even the largest possible overlap is too small,
or when everything in it is linked already. Pairs of documents that are left
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import smallest_reachable
from ..session import new_job_dir
from .wordarrays import WHITE_SPACE, alphabet, find_words, mix64, run_hashes, slices

_LETTERS = alphabet(WHITE_SPACE, fold_case=True)
_FANOUT = 8
_BITMAP_WORDS = 64       # 4,096 bits for each document or node
_UNIT_SHINGLES = 1_000_000
_BATCH_PAIRS = 1 << 13
_SHARED_BITS = 1 << 26  # size of the table that tells most unshared shingles, whatever the corpus' size
_BITMAP_BITS = 1 << 15  # of Spark's bitmap functions


class ShingleSets(NamedTuple):
    """Distinct shingles of consecutive texts, sorted within each: text ``i`` owns ``first[i]:first[i + 1]``."""

    first: np.ndarray
    hash: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    words = find_words(texts, _LETTERS)
    last = np.repeat(words.first[1:], words.counts)
    begin = np.repeat(words.first[:-1], words.counts)
    at = np.arange(len(words.hash))
    # A text with fewer words than a shingle has one shingle of all its words.
    at = at[(at + width <= last) | (at == begin)]
    text = words.text[at]
    key = run_hashes(words.hash, at, np.minimum(at + width, last[at]))
    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    return ShingleSets(np.searchsorted(text[new], np.arange(len(texts) + 1)), key[new])


def size_classes(percent: int, upto: int) -> np.ndarray:
    """Least set sizes of classes such that sets similar enough lie in one class or in neighbours."""
    bounds = [1]
    while bounds[-1] <= upto:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


def routes_needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its first shingles each set must be sent to, so that it meets every similar set.

    A similar set holds at least ``percent`` per cent of the shingles, so that
    it can't miss more than one fewer than these.
    """
    return np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)


def _looked_at(sets: ShingleSets, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles that routes are chosen from, in hash order: their places, how many each set has, and may drop."""
    sizes = np.diff(sets.first)
    needed = routes_needed(sizes, percent)
    counts = np.minimum(sizes, 2 * needed)
    at = np.repeat(sets.first[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return at, counts, counts - needed


def _held(width: int, percent: int):
    """The shingles that routes are chosen from, and how many documents of a slice hold each."""
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                sets = shingle_sets(rows["text"], width)
                name, n = np.unique(sets.hash[_looked_at(sets, percent)[0]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    return held


def _bit_table(shared: DataFrame) -> np.ndarray:
    """A table of fixed size with a bit for each shared shingle; others may have the same bit."""
    slot = F.col("shingle").bitwiseAND(F.lit(_SHARED_BITS - 1)) + 1
    rows = shared.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow()
    table = np.zeros((_SHARED_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for bucket, bits in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist(), strict=True):
        table[bucket - 1] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def _routes(width: int, percent: int, table: Broadcast):
    """Per document: size and hash of its shingle set, shingles that may be shared, and how many shared ones it may drop."""
    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                sets = shingle_sets(rows["text"], width)
                whole = run_hashes(sets.hash, sets.first[:-1], sets.first[1:]).view(np.int64)
                at, counts, spare = _looked_at(sets, percent)
                slot = (sets.hash[at] & np.uint64(_SHARED_BITS - 1)).astype(np.int64)
                likely = table.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0
                ends = np.concatenate([[0], np.cumsum(likely)])[np.concatenate([[0], np.cumsum(counts)])]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].cast(pa.int64()), pa.array(np.diff(sets.first)), pa.array(whole), pa.array(spare),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(sets.hash[at][likely].view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_id", "spare", "shingles"])

    return routed


class _Level(NamedTuple):
    """Nodes of one height: bitmaps, sizes, the most tokens that share bits, and each node's first child."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    hidden: np.ndarray
    child: np.ndarray


def _bitmaps(first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros((len(first) - 1, _BITMAP_WORDS), np.uint64)
    spot = mix64(hashes) % np.uint64(64 * _BITMAP_WORDS)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    np.bitwise_or.at(bits, (row, (spot >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (spot & np.uint64(63)))
    return bits


def _grow(below: _Level, tree: np.ndarray) -> tuple[_Level, np.ndarray]:
    """The level above: up to eight neighbours of one tree under each node."""
    start = np.flatnonzero(np.concatenate([[True], tree[1:] != tree[:-1]]))
    nth = np.arange(len(tree)) - np.repeat(start, np.diff(np.append(start, len(tree))))
    child = np.flatnonzero(nth % _FANOUT == 0)
    return _Level(np.bitwise_or.reduceat(below.bits, child), np.minimum.reduceat(below.least, child),
                  np.maximum.reduceat(below.most, child), np.maximum.reduceat(below.hidden, child),
                  np.append(child, len(tree))), tree[child]


def _possible(level: _Level, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether some set under ``x`` and some set under ``y`` may be similar enough."""
    fits = (100 * level.most[x] >= percent * level.least[y]) & (100 * level.most[y] >= percent * level.least[x])
    x, y, out = x[fits], y[fits], np.flatnonzero(fits)
    shared = np.bitwise_count(level.bits[x] & level.bits[y]).sum(1, dtype=np.int64)
    overlap = shared + np.minimum(level.hidden[x], level.hidden[y])
    good = np.zeros(len(fits), bool)
    good[out] = (100 + percent) * overlap >= percent * (level.least[x] + level.least[y])
    return good


class _Classes:
    """Classes of linked documents, as the smallest position in each."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, x: np.ndarray, y: np.ndarray) -> None:
        while len(x):
            a, b = self.root[x], self.root[y]
            apart = a != b
            x, y, a, b = x[apart], y[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def tree_links(tree: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, percent: int) -> np.ndarray:
    """Class of each document, as the position of its first member, by a dual traversal of all trees.

    Documents stand tree by tree (``tree`` numbers them); ``hashes`` holds
    their sorted shingle sets one after the other.
    """
    first = np.concatenate([[0], np.cumsum(sizes)])
    bits = _bitmaps(first, hashes)
    levels = [_Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1, dtype=np.int64), np.arange(len(tree) + 1))]
    while len(np.unique(tree)) < len(tree):
        above, tree = _grow(levels[-1], tree)
        levels.append(above)
    classes = _Classes(len(sizes))
    names, tokens = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    held = owner * len(names) + tokens  # ascending: sets are sorted

    def compare(x: np.ndarray, y: np.ndarray) -> None:
        """Link the pairs whose sets are similar enough; the smaller set is looked up in the larger."""
        x, y = np.where(sizes[x] <= sizes[y], x, y), np.where(sizes[x] <= sizes[y], y, x)
        ends = np.cumsum(sizes[x])
        step = 0
        while step < len(x):
            upto = max(step + 1, int(np.searchsorted(ends, (ends[step - 1] if step else 0) + (1 << 19), "right")))
            a, b = x[step:upto], y[step:upto]
            n = sizes[a]
            pair = np.repeat(np.arange(len(a)), n)
            at = np.repeat(first[a] - np.cumsum(n) + n, n) + np.arange(n.sum())
            key = b[pair] * len(names) + tokens[at]
            same = held[np.minimum(np.searchsorted(held, key), len(held) - 1)] == key
            inter = np.bincount(pair, same, len(a)).astype(np.int64)
            alike = 100 * inter >= percent * (n + sizes[b] - inter)
            classes.link(a[alike], b[alike])
            step = upto

    # Depth first over batches of node pairs, so that few are held at a time.
    top = np.arange(len(levels[-1].least))
    waiting = [(len(levels) - 1, top, top)]
    while waiting:
        height, x, y = waiting.pop()
        if len(x) > _BATCH_PAIRS:
            half = len(x) // 2
            waiting += [(height, x[half:], y[half:]), (height, x[:half], y[:half])]
            continue
        if height == 0:
            apart = (x < y) & (classes.root[x] != classes.root[y])
            x, y = x[apart], y[apart]
            good = _possible(levels[0], x, y, percent)
            x, y = x[good], y[good]
            size = max(1024, len(sizes))
            while len(x):  # what one round links, the next need not compare
                compare(x[:size], y[:size])
                x, y = x[size:], y[size:]
                apart = classes.root[x] != classes.root[y]
                x, y = x[apart], y[apart]
            continue
        good = _possible(levels[height], x, y, percent)
        x, y, child = x[good], y[good], levels[height].child
        nx, ny = child[x + 1] - child[x], child[y + 1] - child[y]
        pair = np.repeat(np.arange(len(x)), nx * ny)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(nx * ny) - nx * ny, nx * ny)
        below_x, below_y = child[x][pair] + nth // ny[pair], child[y][pair] + nth % ny[pair]
        kept = below_x <= below_y
        waiting.append((height - 1, below_x[kept], below_y[kept]))
    return classes.root


def _unit_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The texts' shingle sets, as bytes beside their unit and document; texts of other sets under a repeated id go."""
    for batch in batches:
        for rows in slices(batch):
            sets = shingle_sets(rows["text"], width)
            whole = run_hashes(sets.hash, sets.first[:-1], sets.first[1:]).view(np.int64)
            data = sets.hash.tobytes()
            found = pa.RecordBatch.from_arrays(
                [rows["unit"], rows["doc_id"],
                 pa.array([data[8 * a:8 * b] for a, b in zip(sets.first[:-1], sets.first[1:], strict=True)], pa.binary())],
                names=["unit", "doc_id", "shingles"])
            yield found.filter(pa.array((np.diff(sets.first) > 0) & (whole == rows["set_id"].to_numpy())))


def _linked(width: int, percent: int):
    """Links of each unit of documents; units arrive whole, one after the other."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        size = 0

        def join(rows: pa.Table) -> pa.RecordBatch:
            unit = rows["unit"].to_numpy()
            tree = np.cumsum(np.concatenate([[0], unit[1:] != unit[:-1]]))
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
            sizes, ids = np.array([len(s) for s in sets]), rows["doc_id"].to_numpy()
            # Sets of like size and like smallest shingle stand side by side.
            order = np.lexsort(([s[0] for s in sets], sizes, tree))
            root = tree_links(tree[order], sizes[order], np.concatenate([sets[i] for i in order]), percent)
            at = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(ids[order][at]), pa.array(ids[order][root[at]])], names=["a", "b"])

        for batch in _unit_sets(batches, width):
            if not batch.num_rows:
                continue
            if size >= _UNIT_SHINGLES * 8:
                rows = pa.Table.from_batches(kept)
                unit = rows["unit"].to_numpy()
                cut = int(np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))[-1])  # the last unit may go on
                if cut:
                    yield join(rows.slice(0, cut))
                    kept = rows.slice(cut).to_batches()
                    size = sum(b["shingles"].nbytes for b in kept)
            kept.append(batch)
            size += batch["shingles"].nbytes
        if kept:
            yield join(pa.Table.from_batches(kept))

    return linked


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id``.

    A document's set holds its distinct runs of ``width`` words (A-Z
    lower-cased, split at white space), or all its words as one run if it has
    fewer. Two documents link when their sets' intersection is at least
    ``percent`` per cent of their union; ``component_id`` is the smallest
    ``doc_id`` that links lead to. Null, empty and wordless texts have an empty
    set and link with nothing. Equal sets are compared once. Each row of a
    repeated ``doc_id`` is grouped by its own text; a row without one only
    joins the group of documents with an equal set.
    """
    spark = documents.sparkSession
    folder = new_job_dir(spark, "jaccard")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (documents.select("text").mapInArrow(_held(width, percent), "shingle long, n long")
     .groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1").write.parquet(f"{folder}/shared"))
    shared = spark.read.parquet(f"{folder}/shared")
    table = spark.sparkContext.broadcast(_bit_table(shared))
    documents.mapInArrow(_routes(width, percent, table), "doc_id long, n_shingles long, set_id long, spare long, "
                                                         "shingles array<long>").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # One document stands for all with its set; the least set sent to a shingle ties the others to it.
    leads = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("lead"),
                                                               F.min("n_shingles").alias("size"))
    most_shared = Window.partitionBy("set_id").orderBy(F.desc("n"), "shingle")
    (sets.select("set_id", "spare", F.explode("shingles").alias("shingle")).distinct().join(shared, "shingle")
     .withColumn("nth", F.row_number().over(most_shared)).where("nth > spare")
     .select("shingle", "set_id").write.parquet(f"{folder}/sent"))
    sent = spark.read.parquet(f"{folder}/sent")
    hubs = sent.groupBy("shingle").agg(F.min("set_id").alias("a"), F.max("set_id").alias("z")).where("a < z")
    ties = sent.join(hubs, "shingle").where("set_id <> a").select("a", F.col("set_id").alias("b")).distinct()
    groups = smallest_reachable(ties)

    # A tree with too many shingles for one task is cut by size class, then into pairs of chunks.
    members = groups.join(leads, groups.node == leads.set_id).select("root", "set_id", "lead", "size")
    bounds = F.array(*[F.lit(int(b)) for b in size_classes(percent, 1 << 31)])
    level = F.size(F.filter(bounds, lambda b: b <= F.col("size")))
    whole = members.groupBy("root").agg((F.sum("size") <= _UNIT_SHINGLES).alias("whole"))
    members = members.join(whole, "root").withColumn("level", F.explode(
        F.when(F.col("whole"), F.array(F.lit(0))).otherwise(F.array(level, level + 1))))
    chunks = members.groupBy("root", "level").agg(
        F.ceil(2 * F.sum("size") / _UNIT_SHINGLES).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("lead"), F.col("chunks")).cast("int")
    members = members.join(chunks, ["root", "level"]).withColumn("chunks", F.when(F.col("whole"), 1).otherwise(F.col("chunks")))
    members = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    members = members.select(F.col("lead").alias("doc_id"), "set_id", F.xxhash64(
        "root", "level", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))

    # Texts move to their units, as they take less room than their shingles.
    units = (documents.join(members, "doc_id").select("unit", "doc_id", "set_id", "text")
             .repartition("unit").sortWithinPartitions("unit"))
    links = units.mapInArrow(_linked(width, percent), "a long, b long")
    roots = smallest_reachable(links)
    classes = leads.join(roots, leads.lead == roots.node, "left").select(
        "set_id", F.coalesce("root", "lead").alias("component_id"))
    return (sets.select("doc_id", "n_shingles", "set_id")
            .join(classes, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
