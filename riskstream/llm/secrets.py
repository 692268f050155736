"""Find credentials in texts by fixed patterns and by formats learned from examples.

The patterns find values that follow a telling name, cloud access keys and
long hexadecimal strings. Their finds serve as labelled examples: for each
kind a prefix tree of the examples is turned into a probabilistic automaton
by merging states whose continuations agree statistically. The automata then
score every other token made of the characters that credentials have. Those
as likely as the examples, and far likelier than as a piece of ordinary text,
are reported too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_job_dir
from .wordarrays import alphabet, slices, token_runs, utf8

# kind, pattern, the group whose length counts, and its least length
PATTERNS = (
    ("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+))"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
KINDS = ("assign", "access", "hex", "format")
# What must be present for a pattern to match at all; cheaper to look for.
_HEX_RUN = re.compile(r"[0-9a-f]{24}")
_NAMES = re.compile(r"(?ai:passw|secret|token|api_?key)")
_TOKEN_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
_TOKENS = alphabet(bytes(set(range(256)) - set(_TOKEN_BYTES)), fold_case=False)
_EVIDENCE = math.log(1e6)  # how many times likelier as a credential than as text


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    value: int  # where the credential itself starts


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, leftmost first and without overlap per kind, in code points."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        if kind == "access" and "AKIA" not in text:
            continue
        if (kind == "hex" and not _HEX_RUN.search(text)) or (kind == "assign" and not _NAMES.search(text)):
            continue
        found += [Span(m.start(), m.end(), kind, m.start(group)) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


class FormatModel(NamedTuple):
    """A probabilistic automaton, the least likelihood per character that it accepts, and the shortest example."""

    moves: list[dict[str, tuple[int, float]]]  # per state: next state and log probability of a character
    floor: float
    shortest: int

    def likelihood(self, token: str) -> float:
        """Mean log probability of the token's characters; minus infinity off the learned format."""
        state = total = 0
        for c in token:
            if c not in self.moves[state]:
                return -math.inf
            state, log_p = self.moves[state][c]
            total += log_p
        return total / max(1, len(token))

    def accepts(self, token: str, as_text: float) -> bool:
        """Whether the token has the format; ``as_text`` is its log probability as ordinary text."""
        mean = self.likelihood(token)
        return len(token) >= self.shortest and mean >= self.floor and mean * len(token) - as_text >= _EVIDENCE

    def best(self) -> np.ndarray:
        """The highest log probability that each byte has in any state."""
        out = np.full(256, -np.inf)
        for moves in self.moves:
            for c, (_, log_p) in moves.items():
                out[ord(c)] = max(out[ord(c)], log_p)
        return out


class _Tree:
    """A prefix tree with counts, whose states can be merged."""

    def __init__(self, examples: list[str]) -> None:
        self.moves: list[dict[str, int]] = [{}]
        self.visits, self.uses = [0], [{}]
        for example in examples:
            state = 0
            self.visits[0] += 1
            for c in example:
                self.uses[state][c] = self.uses[state].get(c, 0) + 1
                if c not in self.moves[state]:
                    self.moves[state][c] = len(self.moves)
                    self.moves.append({})
                    self.visits.append(0)
                    self.uses.append({})
                state = self.moves[state][c]
                self.visits[state] += 1

    def alike(self, a: int, b: int, slack: float) -> bool:
        """Whether both states, and those they lead to, continue alike within sampling error."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            if not n or not m:
                continue
            bound = slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for c in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a].get(c, 0) / n - self.uses[b].get(c, 0) / m) > bound:
                    return False
            pairs += [(self.moves[a][c], self.moves[b][c]) for c in self.moves[a].keys() & self.moves[b].keys()]
        return True

    def merge(self, parent: int, c: str, into: int) -> None:
        """Lead ``parent``'s move on ``c`` to ``into`` and fold the subtree that stood there into it."""
        pairs = [(into, self.moves[parent][c])]
        self.moves[parent][c] = into
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            for c, n in self.uses[b].items():
                self.uses[a][c] = self.uses[a].get(c, 0) + n
                if c in self.moves[a]:
                    pairs.append((self.moves[a][c], self.moves[b][c]))
                else:
                    self.moves[a][c] = self.moves[b][c]


def learn_format(examples: list[str], confidence: float = 0.05) -> FormatModel | None:
    """Merge compatible states of the examples' prefix tree; None without examples.

    States are settled in breadth-first order: each is merged into the first
    settled state that it agrees with by the Hoeffding bound, or is settled.
    """
    examples = [e for e in examples if e]
    if not examples:
        return None
    tree, slack = _Tree(examples), math.sqrt(0.5 * math.log(2 / confidence))
    settled, at = [0], 0
    known = {0}
    while at < len(settled):
        state = settled[at]
        for c in sorted(tree.moves[state]):
            child = tree.moves[state][c]
            if child in known:
                continue
            twin = next((s for s in settled if tree.alike(s, child, slack)), None)
            if twin is None:
                known.add(child)
                settled.append(child)
            else:
                tree.merge(state, c, twin)
                at = -1  # the settled states may have new moves
                break
        at += 1
    place = {s: i for i, s in enumerate(settled)}
    moves = [{c: (place[t], math.log(tree.uses[s][c] / sum(tree.uses[s].values())))
              for c, t in tree.moves[s].items()} for s in settled]
    model = FormatModel(moves, -math.inf, min(map(len, examples)))
    scores = sorted(map(model.likelihood, examples))
    return model._replace(floor=scores[len(scores) // 100])


class TextModel(NamedTuple):
    """Log probability of each byte after each other one in ordinary text, ``log_p[before, byte]``."""

    log_p: np.ndarray

    @staticmethod
    def pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' bytes, the pair that each one ends, as a number, and each text's bounds; a space stands before a text."""
        data, bounds = utf8(texts)
        before = np.empty(len(data), np.int64)
        before[1:] = data[:-1]
        before[bounds[:-1][bounds[:-1] < bounds[1:]]] = 0x20
        return data, before * 256 + data, bounds


def learn_text(documents: DataFrame) -> TextModel:
    """Pairs of bytes counted over all documents; each pair counts one more, so that none is impossible."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(TextModel.pairs(part["text"])[1], minlength=1 << 16)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["pair", "n"])

    rows = documents.select("text").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(1 << 16)
    counts[rows["pair"].to_numpy()] += rows["n"].to_numpy()
    counts = counts.reshape(256, 256)
    return TextModel(np.log(counts / counts.sum(1, keepdims=True)))


def format_spans(texts: pa.Array, models: list[FormatModel], plain: TextModel) -> Iterator[tuple[int, int, int]]:
    """Tokens of a learned format, as text number, start and end in code points.

    What a token can score at best, its bytes taken apart, is a sum over the
    bytes; only tokens for which that would do are run through the automata.
    A full stop at the end of a token ends a sentence.
    """
    data, pairs, bounds = TextModel.pairs(texts)
    start, end = token_runs(data, bounds, _TOKENS)
    for _ in range(3):
        end = end - ((end > start) & (data[np.maximum(end, 1) - 1] == ord(".")))
    as_text = np.concatenate([[0], np.cumsum(plain.log_p.reshape(-1)[pairs])])
    size, possible = end - start, np.zeros(len(start), bool)
    for model in models:
        best = model.best()
        known = np.isfinite(best)
        total = np.concatenate([[0], np.cumsum(np.where(known, best, 0)[data])])
        foreign = np.concatenate([[0], np.cumsum(~known[data])])
        most = total[end] - total[start] + 1e-3  # a little room for rounding
        possible |= ((size >= model.shortest) & (foreign[end] == foreign[start]) & (most >= model.floor * size)
                     & (most - as_text[end] + as_text[start] >= _EVIDENCE))
    at = np.flatnonzero(possible)
    if not len(at):
        return
    place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    owner = np.searchsorted(bounds, start[at], "right") - 1
    for i, a, b in zip(owner.tolist(), start[at].tolist(), end[at].tolist(), strict=True):
        token, score = data[a:b].tobytes().decode(), float(plain.log_p.reshape(-1)[pairs[a:b]].sum())
        if any(model.accepts(token, score) for model in models):
            yield i, int(place[a] - place[bounds[i]]), int(place[b] - place[bounds[i]])


def all_spans(texts: pa.Array, models: list[FormatModel], plain: TextModel | None) -> list[list[Span]]:
    """Per text: pattern matches and, apart from them, tokens of a learned format."""
    found = [pattern_spans(t) if t else [] for t in texts.to_pylist()]
    base = [list(s) for s in found]
    for i, start, end in format_spans(texts, models, plain) if models else ():
        if all(end <= s.start or s.end <= start for s in base[i]):
            found[i].append(Span(start, end, "format", start))
    return [sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind))) for spans in found]


def labelled_credentials(documents: DataFrame, per_kind: int = 300, longest: int = 4096) -> dict[str, list[str]]:
    """Distinct credentials that the patterns find: a sample of ``per_kind`` whole ones of each kind, chosen by hash.

    Values of more than ``longest`` characters are found but not learned from.
    """
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = {(s.kind, text[s.value:s.end].rstrip(".")) for text in part["text"].to_pylist() if text
                         for s in pattern_spans(text) if s.end - s.value <= longest}
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.string()),
                                                  pa.array([v for _, v in found], pa.string())], names=["kind", "value"])

    spark, folder = documents.sparkSession, new_job_dir(documents.sparkSession, "credentials")
    documents.select("text").mapInArrow(values, "kind string, value string").distinct().write.parquet(folder)
    found = spark.read.schema("kind string, value string").parquet(folder)
    out: dict[str, list[str]] = {}
    for kind in KINDS[:3]:
        rows = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(per_kind).collect()
        if rows:
            out[kind] = sorted(r.value for r in rows)
    return out


def find_secrets(documents: DataFrame, credentials: dict[str, list[str]],
                 carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns in ``carry``, ``spans`` and ``redacted``.

    ``spans`` are (start, end, kind) in code points, by start; ``redacted`` is
    the text with each credential replaced by ``[secret]``, the names before it
    kept. ``credentials`` are the labelled examples per kind from which formats
    are learned; without any, only the patterns apply. A null text has no
    spans and stays null; repeated rows each get their own result.
    """
    models = [m for m in map(learn_format, credentials.values()) if m]
    plain = learn_text(documents) if models else None

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_searched"):
                texts = part["_searched"].to_pylist()
                spans = all_spans(part["_searched"], models, plain)
                yield pa.RecordBatch.from_arrays([
                    *(part[c] for c in carry),
                    pa.array([[{"start": s.start, "end": s.end, "kind": s.kind} for s in found] for found in spans],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))),
                    pa.array([redact(t, s) if s else t for t, s in zip(texts, spans, strict=True)], pa.string()),
                ], names=[*carry, "spans", "redacted"])

    kept = documents.select(*carry, F.col("text").alias("_searched"))
    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                                      T.StructField("kind", T.StringType())]))
    return kept.mapInArrow(found, T.StructType([*kept.schema.fields[:-1], T.StructField("spans", spans),
                                                T.StructField("redacted", T.StringType())]))


def redact(text: str, spans: list[Span]) -> str:
    """The text with the credential of every span replaced; overlapping ones are replaced once."""
    out, at = [], 0
    for start, end in sorted((s.value, s.end) for s in spans):
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
