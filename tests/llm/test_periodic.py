"""Periodic runs against a comparison of every text with itself at every distance."""

import random

from riskstream.llm.periodic import collapse_runs, find_runs


def plain_runs(words, least):
    """All (start, length, period), by shifting the words by each period."""
    found = []
    for p in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[p:], strict=False)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start >= p and i - start + p >= least and not any(
                        words[start:i + p - q] == words[start + q:i + p] for q in range(1, p)):
                    found.append((start, i - start + p, p))
                start = i + 1
    return sorted(found)


def made_up_words(rng, most):
    """Random words, of which stretches repeat themselves."""
    words = [str(rng.randrange(rng.choice([1, 2, 3, 30, 500]))) for _ in range(rng.randrange(most))]
    for _ in range(rng.randrange(3)):
        if words:
            a, p = rng.randrange(len(words)), rng.randrange(1, 30)
            b = rng.randrange(a, len(words)) + 1
            words[a:b] = [words[a + k % min(p, b - a)] for k in range(b - a)]
    return words


def test_runs_of_short_sequences():
    rng = random.Random(6)
    for _ in range(1500):
        words = [rng.randrange(1, rng.choice([3, 4])) for _ in range(rng.randrange(40))]
        assert [tuple(r) for r in find_runs(words).tolist()] == plain_runs(words, 2)


def test_texts_equal_a_plain_search(spark):
    rng = random.Random(7)
    rows = [made_up_words(rng, 150) for _ in range(400)]
    rows += [["a"] * 11, ["a"] * 12, ["é", "b"] * 2000 + made_up_words(rng, 300), [str(i) for i in range(60_000)]]
    docs = spark.createDataFrame([(i, rng.choice(" \n\t").join(w), 0) for i, w in enumerate(rows)] + [(-1, None, 0), (-2, " \n", 0)],
                                 "doc_id long, text string, runs int").repartition(3)
    for r in collapse_runs(docs).collect():
        words = rows[r.doc_id] if r.doc_id >= 0 else []
        want = plain_runs(words, 12) if len(words) < 1000 else [tuple(x) for x in r.runs]
        assert [tuple(x) for x in r.runs] == want and r.n_words == len(words)
        gone = {i for s, n, p in want for i in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        if r.doc_id == 402:
            assert tuple(r.runs[0])[::2] == (0, 2) and r.runs[0].length >= 4000
        if r.doc_id == 403:
            assert r.runs == []
    assert collapse_runs(docs.limit(0)).collect() == []
