"""Token counts of the parts of a document, from one encoding of the whole document.

Encoding each part alone would give other tokens at the joints. Here the
document is encoded once; token lengths give every token's place in the text,
and the places are matched with the parts' bounds.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from .wordarrays import slices, utf8

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RULES = ("first", "most")
_NEW_LINE = 10


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def allocate(token_ends: np.ndarray, part_ends: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens of each part, and how many tokens cross a bound.

    Both arguments are ascending byte positions; the parts tile the text. A
    token that crosses a bound goes to the part with its first byte
    (``first``) or to the one with most of its bytes, the earliest such part
    in a tie (``most``).
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    part = np.searchsorted(part_ends, starts, "right")
    last = np.searchsorted(part_ends, token_ends, "left")
    crossing = np.flatnonzero(last > part)
    if rule == "most":
        bounds = np.concatenate([[0], part_ends])
        for t in crossing:
            held = np.arange(part[t], last[t] + 1)
            shares = np.minimum(bounds[held + 1], token_ends[t]) - np.maximum(bounds[held], starts[t])
            part[t] = held[shares.argmax()]
    return np.bincount(part, minlength=len(part_ends)), len(crossing)


def count_tokens(documents: DataFrame, ranks_path: str | None = None, rule: str = "first") -> DataFrame:
    """Tokens per document and per line: ``doc_id, n_tokens, n_crossing, line_tokens``.

    A line includes the line break that ends it. ``line_tokens`` has one count
    per line, in order, and adds up to ``n_tokens``; ``n_crossing`` tokens
    reach over a line's end and went to one line by ``rule`` (see
    :func:`allocate`). Null and empty texts have no tokens and no lines.
    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``;
    the driver reads it and sends the vocabulary (about 1 MB) to the tasks.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = documents.sparkSession.sparkContext.broadcast(
        read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        sizes = np.zeros(max(ranks.value.values()) + 1, np.int64)
        for token, rank in ranks.value.items():
            sizes[rank] = len(token)
        for batch in batches:
            for part in slices(batch):
                data, bounds = utf8(part["text"])
                totals, crossings, lines = [], [], []
                for text, a, b in zip(part["text"].to_pylist(), bounds[:-1], bounds[1:], strict=True):
                    ends = np.cumsum(sizes[encoding.encode_ordinary(text)]) if text else np.zeros(0, np.int64)
                    breaks = np.flatnonzero(data[a:b] == _NEW_LINE) + 1
                    if b > a and (not len(breaks) or breaks[-1] < b - a):
                        breaks = np.append(breaks, b - a)
                    counts, crossing = allocate(ends, breaks, rule) if text else (np.zeros(0, np.int64), 0)
                    totals.append(len(ends))
                    crossings.append(crossing)
                    lines.append(counts)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(totals, pa.int64()), pa.array(crossings, pa.int64()),
                     pa.array(lines, pa.list_(pa.int64()))],
                    names=["doc_id", "n_tokens", "n_crossing", "line_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {kind}, n_tokens long, n_crossing long, line_tokens array<long>")
