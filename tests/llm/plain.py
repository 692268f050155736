"""Plain, slow versions of the text operators' results, to compare with."""

import hashlib
import re
from itertools import combinations

import numpy as np

BLANK = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def classes(ids, links):
    """Smallest id that each id reaches."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def groups(docs, width, percent):
    """{id: (set size, class)} by comparing every pair of documents."""
    sets = {}
    for i, text in docs:
        w = BLANK.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b]))
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = classes(sets, links)
    return {i: (len(sets[i]), root[i]) for i in sets}


def without_repeats(docs, window=13):
    """{id: (words, removed, digest of the rest)}."""
    first = {}
    for i, text in sorted(docs):
        w = BLANK.findall(text or "")
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    out = {}
    for i, text in docs:
        w = BLANK.findall(text or "")
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def contamination(docs, items, window=13):
    """{id: (words, hit, items, digest of item ids, contaminated)}."""
    windows = {}
    for item, text in items:
        w = ALNUM.findall((text or "").translate(LOWER))
        for k in range(max(1, len(w) - window + 1)) if w else ():
            windows.setdefault(tuple(w[k:k + window]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for i, text in docs:
        w = ALNUM.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        out[i] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), len(hit) > 0 and 20 * len(hit) >= len(w))
    return out


def vector_links(rows, least=0.98):
    """{id: (links, class)} by comparing every pair with one label."""
    good = {}
    for i, vector, label in rows:
        if label is not None and vector is not None and None not in list(vector):
            v = np.array(vector, float)
            if np.isfinite(v).all() and v.any():
                good.setdefault((label, len(v)), []).append((i, v))
    links = []
    for members in good.values():
        ids = [i for i, _ in members]
        m = np.stack([v for _, v in members])
        cos = m @ m.T / np.sqrt((m * m).sum(1))[:, None] / np.sqrt((m * m).sum(1))
        links += [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(cos >= least, 1)), strict=True)]
    root = classes([r[0] for r in rows], links)
    return {r[0]: (sum(r[0] in link for link in links), root[r[0]]) for r in rows}


def secrets(text):
    """[(start, kind, end)] of the fixed patterns."""
    kinds = [("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    found = [(m.start(), n, m.end()) for n, (_, p, g, least) in enumerate(kinds)
             for m in re.finditer(p, text or "") if len(m.group(g)) >= least]
    return [(a, kinds[n][0], b) for a, n, b in sorted(found)]
