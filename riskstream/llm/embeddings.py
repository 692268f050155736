"""Near-duplicate vectors by a range join in low-dimensional blocks.

Two unit vectors with cosine c are sqrt(2 - 2c) apart. After a rotation that
spreads the difference evenly, the coordinates are split into blocks of eight.
If two vectors are within the distance, they are so in at least one block with
that block's proportional share of the squared distance. Each block is
therefore joined on its own: its space is cut into cells by the signs of its
coordinates, and a vector also visits the cells that its range reaches into.
The pairs that any block finds are checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import smallest_reachable
from ..session import checkpoint_once

BLOCK = 8
_COORDS = [f"x{i}" for i in range(BLOCK)]
_FLIPS = (np.arange(1 << BLOCK)[:, None] >> np.arange(BLOCK)) & 1
_ROUNDING = 1e-9


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors that have a direction, as the bytes of their doubles."""
    for batch in batches:
        keep, data = [], []
        for i, vector in enumerate(batch["embedding"]):
            if vector.is_valid and not vector.values.null_count:
                values = vector.values.to_numpy().astype(float)
                if np.isfinite(values).all() and values.any():
                    keep.append(i)
                    data.append((values + 0.0).tobytes())
        kept = batch.select(["vec_id", "label"]).take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(data, pa.binary())], names=["vec_id", "label", "vector"])


def _cells(distance: float):
    """Rows of a vector for each block: its own cell, and lower cells that its range reaches into."""
    names = ["vec_id", "place", "cell", "home", *_COORDS]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.array([len(v) // 8 for v in batch["vector"].to_pylist()])
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(rows))
                vectors = np.frombuffer(b"".join(part["vector"].to_pylist())).reshape(-1, size)
                vectors = vectors / np.abs(vectors).max(1, keepdims=True)
                vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                if size not in turns:
                    turns[size] = _rotation(size)
                vectors = vectors @ turns[size]
                label, ids = part["label"].to_numpy().astype(np.int64), part["vec_id"].to_numpy()
                for block, dims in enumerate(np.array_split(np.arange(size), -(-size // BLOCK))):
                    x = np.zeros((len(rows), BLOCK))
                    x[:, :len(dims)] = vectors[:, dims]
                    own = (x > 0) @ (1 << np.arange(BLOCK))
                    near = (x * x) @ _FLIPS.T <= distance * len(dims) / size + _ROUNDING
                    row, flip = np.nonzero(near)
                    cell = own[row] ^ flip
                    kept = cell <= own[row]
                    row, cell = row[kept], cell[kept]
                    place = (label[row] << 32) | (size << 16) | block  # label, length and block
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[row]), pa.array(place), pa.array(cell), pa.array(cell == own[row]),
                         *[pa.array(x[row, i]) for i in range(BLOCK)]], names=names)

    return spread


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cosine = []
        for a, b in zip(batch["va"].to_pylist(), batch["vb"].to_pylist(), strict=True):
            a, b = np.frombuffer(a), np.frombuffer(b)
            cosine.append(float(a @ b / (np.sqrt(a @ a) * np.sqrt(b @ b))))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(cosine, pa.float64())],
                                         names=["a", "b", "cosine"])


def link_vectors(embeddings: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Links between vectors with one label: ``vec_id, n_links, component_id, kept``.

    Two vectors link when their labels are equal and not null, they have one
    length, and their cosine is at least ``least_cosine``. ``n_links`` counts
    the vectors linked directly, ``component_id`` is the smallest ``vec_id``
    that links lead to (itself included), and ``kept`` marks that one. Vectors
    that are null, zero, or hold null or non-finite components link with
    nothing. Equal vectors are compared once and counted in full.
    """
    distance = 2 - 2 * least_cosine
    usable = embeddings.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), "embedding")
    usable = checkpoint_once(usable.mapInArrow(_usable, "vec_id long, label int, vector binary")
                             .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v"))
                             .select("vec_id", "v.label", "v.vector"))
    distinct = checkpoint_once(usable.groupBy("label", "vector").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")))

    columns = ", ".join(["vec_id long, place long, cell long, home boolean", *[f"{c} double" for c in _COORDS]])
    cells = distinct.select(F.col("first").alias("vec_id"), "label", "vector").mapInArrow(_cells(distance), columns)
    here = cells.where("home").select("place", "cell", F.col("vec_id").alias("a"), *[F.col(c).alias(f"a{c}") for c in _COORDS])
    there = cells.select("place", "cell", F.col("vec_id").alias("b"), "home", *_COORDS)
    apart = sum(((F.col(f"a{c}") - F.col(c)) * (F.col(f"a{c}") - F.col(c)) for c in _COORDS), F.lit(0.0))
    # A block's share of the squared distance is in proportion to its dimensions: array_split makes
    # them equal or one fewer, so the largest share holds for all.
    size = F.shiftright("place", 16).bitwiseAND(0xFFFF)
    share = distance * F.least(F.lit(1.0), F.ceil(size / F.ceil(size / BLOCK)) / size) + _ROUNDING
    found = (here.join(there, ["place", "cell"])
             .where((apart <= share) & (~F.col("home") | (F.col("a") < F.col("b"))))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    vectors = distinct.select("first", "vector")
    links = checkpoint_once(
        found.join(vectors.toDF("a", "va"), "a").join(vectors.toDF("b", "vb"), "b").select("a", "b", "va", "vb")
        .mapInArrow(_cosines, "a long, b long, cosine double").where(F.col("cosine") >= least_cosine).select("a", "b"))

    copies = distinct.select("first", "copies")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(copies.toDF("b", "n"), "b").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    roots = smallest_reachable(links).withColumnRenamed("node", "first")
    classes = distinct.join(others, "first", "left").join(roots, "first", "left").select(
        "label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "first").alias("component_id"))
    members = usable.join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).join(members, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
