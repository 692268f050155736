"""SentencePiece encoding and decoding of many texts at once, in numpy.

A text is cut between characters that stand side by side in no piece, such as
a letter and the space after it. The distinct cuts are encoded by a Viterbi search in which all cuts of equal
length advance together, one character at a time: hashes of the substrings
that end there are looked up among the hashes of all pieces, and the best
admissible last piece is kept as a back pointer. For a byte-pair vocabulary
a piece is admissible after another when merging by rank would leave the
bound between them alone, so the result is the vocabulary's own encoding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from .wordarrays import mix64, run_hashes, slices, utf8

SPACE, MARK = 0x20, "▁"
_NONE = -1
_CACHED_CUTS = 500_000
_SLICE_BYTES = 1 << 21


class Vocabulary:
    """Pieces of a SentencePiece byte-pair model with byte fallback.

    Ranks follow the model's scores: the higher a score, the earlier a merge.
    A character that is no piece becomes the tokens of its UTF-8 bytes.
    """

    def __init__(self, model: bytes) -> None:
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        ids = np.arange(size)
        names = [source.id_to_piece(i) for i in range(size)]
        normal = [not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))
                  for i in range(size)]
        self.byte_ids = np.array([source.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.text = [name.replace(MARK, " ").encode() if keep else b"" for name, keep in zip(names, normal, strict=True)]
        for b, i in enumerate(self.byte_ids):
            self.text[i] = bytes([b])
        self.size, self.longest = size, max(len(n) for n, keep in zip(names, normal, strict=True) if keep)
        self.unknown = size  # stands for a character without a piece while a cut is searched
        length = np.array([len(n) for n in names] + [1])
        score = np.array([source.get_score(i) for i in range(size)] + [0.0])
        # Single characters come before any merge.
        self.rank = np.where(length == 1, -1, np.argsort(np.argsort(-score, kind="stable"), kind="stable"))
        usable = ids[normal]
        codes = np.frombuffer("".join(names[i] for i in usable).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(length[usable])
        keys = run_hashes(mix64(codes.astype(np.uint64)), ends - length[usable], ends)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], usable[order]
        self.seen = np.zeros(1 << 20, bool)  # most substrings are no piece: one look tells
        self.seen[keys & np.uint64(len(self.seen) - 1)] = True
        self._learn_merges(names, usable, length)
        self.tried = np.zeros(1 << 22, np.uint64)
        self.answer = np.zeros(1 << 22, bool)
        inside = np.frombuffer(b"".join(self.text[i] + b"\0" for i in usable), np.uint8).astype(np.int64)
        self.joined = np.zeros(1 << 16, bool)  # pairs of bytes that stand side by side in some piece
        self.joined[inside[:-1] * 256 + inside[1:]] = True

    def _learn_merges(self, names: list[str], usable: np.ndarray, length: np.ndarray) -> None:
        """Which two pieces make which, and the two that each piece is made of."""
        place = {names[i]: int(i) for i in usable}
        joined = sorted((a * (self.size + 1) + b, self.rank[i], a, b, i) for i in usable for cut in range(1, length[i])
                        for a, b in [(place.get(names[i][:cut]), place.get(names[i][cut:]))]
                        if a is not None and b is not None)
        self.pair_keys = np.array([j[0] for j in joined], np.int64)
        self.pair_ranks = np.array([j[1] for j in joined], np.int64)
        self.left = np.arange(self.size + 1)
        self.right = np.arange(self.size + 1)
        ways: dict[int, list[tuple[int, int]]] = {}
        for _, _, a, b, i in joined:
            ways.setdefault(int(i), []).append((a, b))
        # Parts always have a better rank than the whole, so rounds by length settle each piece once.
        for size in range(2, self.longest + 1):
            wholes = [i for i in ways if length[i] == size]
            a = np.array([w[0] for i in wholes for w in ways[i]], np.int64)
            b = np.array([w[1] for i in wholes for w in ways[i]], np.int64)
            whole = np.repeat(wholes, [len(ways[i]) for i in wholes]).astype(np.int64)
            good = self._stays_apart(a, b, self.rank[whole])
            self.left[whole[good]], self.right[whole[good]] = a[good], b[good]

    def _stays_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging by rank leaves the bound between pieces ``a`` and ``b`` alone.

        The merges that made both pieces are undone from the last; a merge
        across the bound that would have come earlier than the one undone
        breaks it. ``until`` looks only at merges before that rank.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), np.iinfo(np.int64).max) if until is None else until.copy()
        good, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * (self.size + 1) + y
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            across = np.where(self.pair_keys[at] == key, self.pair_ranks[at], np.iinfo(np.int64).max)
            broken = across < limit[open_]
            good[open_[broken]] = False
            made_x, made_y = self.left[x] != x, self.left[y] != y
            undo_x = made_x & (~made_y | (self.rank[x] > self.rank[y]))
            undo_y = made_y & ~undo_x
            # With equal ranks the leftmost merge comes first.
            limit[open_] = np.where(undo_x, self.rank[x], self.rank[y] + 1)
            a[open_] = np.where(undo_x, self.right[x], x)
            b[open_] = np.where(undo_y, self.left[y], y)
            open_ = open_[~broken & (undo_x | undo_y)]
        return good

    def admissible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """:meth:`_stays_apart` with a table of earlier answers."""
        key = a * (self.size + 1) + b + 1
        slot = (mix64(key.astype(np.uint64)) & np.uint64(len(self.tried) - 1)).astype(np.int64)
        new = np.flatnonzero(self.tried[slot] != key)
        out = self.answer[slot]
        if len(new):
            pairs, back = np.unique(key[new], return_inverse=True)
            fresh = self._stays_apart((pairs - 1) // (self.size + 1), (pairs - 1) % (self.size + 1))
            out[new] = fresh[back]
            # Two pairs may want one slot: write key and answer of the same one.
            last = np.unique(slot[new][::-1], return_index=True)[1]
            chosen = new[::-1][last]
            self.tried[slot[chosen]], self.answer[slot[chosen]] = key[chosen], out[chosen]
        return out

    def _pieces_at(self, codes: np.ndarray, n: int, length: int) -> list[np.ndarray]:
        """For each piece length, the piece that starts at each character of ``n`` cuts, or none."""
        values = mix64(codes.astype(np.uint64))
        column = np.tile(np.arange(length), n)
        out = []
        for size in range(1, min(self.longest, length) + 1):
            at = np.flatnonzero(column + size <= length)
            key = run_hashes(values, at, at + size)
            maybe = self.seen[key & np.uint64(len(self.seen) - 1)]
            key, at = key[maybe], at[maybe]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[place] == key
            ids = np.full(n * length, self.unknown if size == 1 else _NONE)
            ids[at[hit]] = self.key_ids[place[hit]]
            out.append(ids.reshape(n, length))
        return out

    def search(self, codes: np.ndarray, n: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``n`` cuts of ``length`` characters: last piece, and its size, at each end position."""
        pieces = self._pieces_at(codes, n, length)
        last = np.full((n, length + 1), _NONE)
        back = np.zeros((n, length + 1), np.int64)
        for end in range(1, length + 1):
            best = np.full(n, np.iinfo(np.int64).min)
            for size in range(1, min(self.longest, end) + 1):
                piece = pieces[size - 1][:, end - size]
                rows = np.flatnonzero(piece != _NONE)
                before = last[rows, end - size]
                if end > size:
                    rows = rows[before != _NONE]
                    before = before[before != _NONE]
                    rows = rows[self.admissible(before, piece[rows])]
                better = rows[best[rows] < size]
                best[better], last[better, end], back[better, end] = size, piece[better], size
        return last, back

    def encode_cuts(self, cuts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all cuts, none of them empty, one after the other, and how many each has."""
        lengths = np.fromiter(map(len, cuts), np.int64, len(cuts))
        order = np.argsort(lengths, kind="stable")
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            length = int(lengths[group[0]]) if len(group) else 1
            step = max(1, (1 << 18) // length)
            for at in range(0, len(group), step):
                rows = group[at:at + step]
                codes = np.frombuffer("".join([cuts[i] for i in rows]).encode("utf-32-le"), np.uint32)
                last, back = self.search(codes, len(rows), length)
                end, alive = np.full(len(rows), length), np.arange(len(rows))
                while len(alive):
                    stop = end[alive]
                    piece = last[alive, stop]
                    strange = piece == self.unknown
                    if strange.any():  # the character itself, below zero, until its bytes are known
                        piece = np.where(strange, -codes[alive * length + stop - 1].astype(np.int64), piece)
                    found.append((rows[alive], stop, piece))
                    end[alive] = stop - back[alive, stop]
                    alive = alive[end[alive] > 0]
        row, stop, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        sort = np.lexsort((stop, row))
        row, piece = row[sort], piece[sort]
        strange = np.flatnonzero(piece < 0)
        if len(strange):
            spelt = [list(chr(-c).encode()) for c in piece[strange].tolist()]
            copies = np.ones(len(piece), np.int64)
            copies[strange] = [len(x) for x in spelt]
            row, piece = np.repeat(row, copies), np.repeat(piece, copies)
            piece[piece < 0] = self.byte_ids[[b for x in spelt for b in x]]
        return piece.astype(np.int32), np.bincount(row, minlength=len(cuts))


class Encoder:
    """Encodes batches of texts and remembers the cuts it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids one after the other, and each text's bounds among them."""
        data, bounds = _marked(texts)
        n = len(data)
        opens = np.zeros(n + 1, bool)
        opens[1:n] = ~self.vocabulary.joined[data[:-1].astype(np.int64) * 256 + data[1:]] & (data[1:] & 0xC0 != 0x80)
        opens[bounds[:-1]] = True
        opens[n] = False
        start = np.flatnonzero(opens)
        end = np.append(start[1:], n)[:len(start)]
        keys, first, cut = np.unique(run_hashes(_VALUES[data], start, end), return_index=True, return_inverse=True)
        if len(self.known) > _CACHED_CUTS:
            self._forget()
        keys = keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        raw = data.tobytes()
        ids, sizes = self.vocabulary.encode_cuts([raw[a:b].decode().replace(" ", MARK) for a, b in
                                                  zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)])
        self.known.update(zip([keys[i] for i in new], range(len(self.known), len(self.known) + len(new)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        rows = np.fromiter((self.known[key] for key in keys), np.int64, len(keys))[cut]
        ends = np.concatenate([[0], np.cumsum(self.bounds[rows + 1] - self.bounds[rows])])
        return _gather(self.ids, self.bounds, rows), ends[np.searchsorted(start, bounds)]


_VALUES = mix64(np.arange(1, 257, dtype=np.uint64))


def _marked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts as the model reads them: a space before each text that isn't empty."""
    data, bounds = utf8(texts)
    if MARK.encode() in data.tobytes():  # the mark itself reads as a space
        data, bounds = utf8(pa.array([(t or "").replace(MARK, " ") for t in texts.to_pylist()], pa.string()))
    full = np.diff(bounds) > 0
    return np.insert(data, bounds[:-1][full], SPACE), bounds + np.concatenate([[0], np.cumsum(full)])


def _gather(pool: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The runs ``pool[bounds[r]:bounds[r + 1]]`` of all ``rows``, one after the other."""
    sizes = bounds[rows + 1] - bounds[rows]
    ends = np.cumsum(sizes)
    return pool[np.repeat(bounds[rows] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def decode(vocabulary: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """Texts of runs of token ids; bytes that are no UTF-8 read as the replacement character."""
    sizes = np.fromiter(map(len, vocabulary.text), np.int64, vocabulary.size)
    pool = np.frombuffer(b"".join(vocabulary.text), np.uint8)
    data = _gather(pool, np.concatenate([[0], np.cumsum(sizes)]), ids).tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes[ids])])[bounds].tolist()
    return [data[a:b].removeprefix(b" ").decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def encode_texts(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Token ids of each document and a check that they give its text back.

    Returns ``doc_id, n_tokens, tokens, exact``: ``exact`` is whether decoding
    ``tokens`` gives the text, which fails only for texts that hold the
    model's own space mark (U+2581). Null and empty texts have no tokens.
    ``model_path`` defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``;
    the driver reads it and sends it (about 0.5 MB) to the tasks.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(Vocabulary(f.read()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for part in slices(batch, size=_SLICE_BYTES):
                ids, bounds = encoder.encode(part["text"])
                same = [a == (b or "") for a, b in
                        zip(decode(vocabulary.value, ids, bounds), part["text"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)), pa.array(same, pa.bool_())],
                    names=["doc_id", "n_tokens", "tokens", "exact"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encoded, f"doc_id {kind}, n_tokens long, tokens array<int>, exact boolean")
