"""Text quality as the probability given by a small byte-level convolutional network.

A text is read as bytes. Each byte has a short learned vector; each filter
looks at chunks of 16 bytes that start every 8 bytes, so neighbouring chunks
overlap and together they cover the whole text. A filter's largest response
anywhere in the text is its feature, and a logistic layer combines the
features into one probability. Nothing but the text enters the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .wordarrays import slices, utf8

BLOCK = 8            # bytes per half chunk: a chunk is a block and the one after it
_PIECE = 1 << 19     # longer texts are scored in pieces of so many bytes that share a block
_TINY = np.float32(-1e30)


class ByteNet(NamedTuple):
    """Weights: byte vectors (256, E), filters (2, BLOCK * E, N), their biases, and the logistic layer."""

    vectors: np.ndarray
    filters: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    offset: float


def _blocks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``data[start:end]`` laid out in whole blocks, zero-filled, each with at least one chunk."""
    sizes = ends - starts
    count = np.maximum(2, -(-sizes // BLOCK))
    first = np.concatenate([[0], np.cumsum(count)])
    padded = np.zeros(first[-1] * BLOCK, np.uint8)
    at = np.repeat(first[:-1] * BLOCK - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    source = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    padded[at] = data[source]
    return padded.reshape(-1, BLOCK), first


def _responses(net: ByteNet, blocks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Every filter's response to the chunk that starts at each block."""
    seen = net.vectors[blocks].reshape(len(blocks), -1)
    out = seen @ net.filters[0]
    out[:-1] += (seen @ net.filters[1])[1:]
    out[first[1:] - 1] = _TINY  # the last block of a run starts no chunk
    return out


def text_scores(net: ByteNet, texts: pa.Array) -> np.ndarray:
    """Probability of good quality for each text; null reads as empty."""
    data, bounds = utf8(texts)
    sizes = np.diff(bounds)
    pieces = np.maximum(1, -(-(sizes - BLOCK) // _PIECE))
    owner = np.concatenate([[0], np.cumsum(pieces)])
    nth = np.arange(owner[-1]) - np.repeat(owner[:-1], pieces)
    starts = np.repeat(bounds[:-1], pieces) + nth * _PIECE
    ends = np.minimum(starts + _PIECE + BLOCK, np.repeat(bounds[1:], pieces))
    peaks, at = [], 0
    total = np.cumsum(ends - starts)
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _PIECE, "right")))
        blocks, first = _blocks(data, starts[at:to], ends[at:to])
        peaks.append(np.maximum.reduceat(_responses(net, blocks, first), first[:-1]))
        at = to
    if not peaks:
        return np.zeros(0)
    features = np.maximum(np.maximum.reduceat(np.concatenate(peaks), owner[:-1]) + net.shifts, 0)
    return 1 / (1 + np.exp(-np.clip((features @ net.weights).astype(float) + net.offset, -30, 30)))


def train(texts: list[str], good: list[int], width: int = 8, filters: int = 32, epochs: int = 8,
          batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNet:
    """Fit the network by mini-batch gradient steps (Adam).

    With no texts, or texts of one label only, the network's answer is the
    (smoothed) share of good labels for every text.
    """
    label = np.asarray(good, np.float32)
    share = (label.sum() + 1) / (len(label) + 2)
    rng = np.random.default_rng(seed)
    p = {
        "vectors": rng.normal(0, 0.5, (256, width)),
        "filters": rng.normal(0, 1 / np.sqrt(2 * BLOCK * width), (2, BLOCK * width, filters)),
        "shifts": np.zeros(filters),
        "weights": rng.normal(0, 0.1, filters),
        "offset": np.full(1, np.log(share / (1 - share))),
    }
    p = {k: v.astype(np.float32) for k, v in p.items()}
    if len(set(good)) < 2:
        p["weights"][:] = 0
        return ByteNet(p["vectors"], p["filters"], p["shifts"], p["weights"], float(p["offset"][0]))
    coded = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in p.items()}
    step, steps = 0, epochs * -(-len(coded) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(coded))
        for rows in np.split(order, range(batch, len(order), batch)):
            step += 1
            grads = _gradients(p, [coded[i] for i in rows], label[rows])
            speed = rate * (1 - step / (steps + 1))
            for k, g in grads.items():
                m, v = moment[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p[k] -= speed * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return ByteNet(p["vectors"], p["filters"], p["shifts"], p["weights"], float(p["offset"][0]))


def _gradients(p: dict, coded: list[np.ndarray], label: np.ndarray) -> dict:
    net = ByteNet(p["vectors"], p["filters"], p["shifts"], p["weights"], float(p["offset"][0]))
    bounds = np.concatenate([[0], np.cumsum([len(c) for c in coded])]).astype(np.int64)
    blocks, first = _blocks(np.concatenate(coded), bounds[:-1], bounds[1:])
    out = _responses(net, blocks, first)
    # Only the chunk with the largest response carries a filter's gradient.
    top = np.stack([a + out[a:b].argmax(0) for a, b in zip(first[:-1], first[1:], strict=True)])
    reached = np.take_along_axis(out, top, 0) + net.shifts
    features = np.maximum(reached, 0)
    error = 1 / (1 + np.exp(-np.clip(features @ net.weights + net.offset, -30, 30))) - label
    error /= len(label)
    back = error[:, None] * net.weights * (reached > 0)
    grads = {"weights": features.T @ error, "offset": error.sum(keepdims=True), "shifts": back.sum(0)}
    grads["filters"], grads["vectors"] = np.empty_like(net.filters), np.zeros_like(net.vectors)
    for half in (0, 1):
        chars = blocks[top + half]                                         # (rows, filters, BLOCK)
        seen = net.vectors[chars].reshape(*top.shape, -1)                  # (rows, filters, BLOCK * width)
        grads["filters"][half] = np.einsum("bnd,bn->dn", seen, back)
        pulled = back[:, :, None] * net.filters[half].T                    # (rows, filters, BLOCK * width)
        np.add.at(grads["vectors"], chars.ravel(), pulled.reshape(-1, net.vectors.shape[1]))
    return grads


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents, chosen by a hash of their id."""
    picked = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(picked), "doc_id").select("text", "label").toArrow())  # at most a few rows per picked id
    return found["text"].to_pylist(), found["label"].to_pylist()


def score_quality(documents: DataFrame, net: ByteNet, threshold: float = 0.7,
                  carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns in ``carry``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts are scored as empty texts; repeated rows each get a
    row; further columns of ``documents`` are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_scored"):
                score = text_scores(net, part["_scored"])
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in carry), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                    names=[*carry, "score", "predicted"])

    kept = documents.select(*carry, F.col("text").alias("_scored"))
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])
    return kept.mapInArrow(scored, schema)
