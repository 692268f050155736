"""Text operators against versions that follow their rules one byte, turn or rule at a time. All input is made up here."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from riskstream.llm.preferences import format_preferences
from riskstream.llm.quality import score_quality, train
from riskstream.llm.token_counts import SPLIT_PATTERN, count_tokens, read_ranks
from riskstream.llm.url_filter import RULES, judge_urls


def plain_quality(net, text):
    """Largest response of each filter over chunks of 16 bytes that start every 8, then the logistic layer."""
    data = (text or "").encode()
    data += b"\0" * (max(16, -(-len(data) // 8) * 8) - len(data))
    weights = np.concatenate(list(net.filters)).astype(float)
    peaks = np.full(weights.shape[1], -np.inf)
    for at in range(0, len(data) - 8, 8):
        chunk = net.vectors[list(data[at:at + 16])].astype(float).ravel()
        peaks = np.maximum(peaks, chunk @ weights)
    return 1 / (1 + np.exp(-(np.maximum(peaks + net.shifts, 0) @ net.weights + net.offset)))


def test_quality_is_the_plain_convolution(spark):
    rng = random.Random(2)
    letters = "abcdefgh .,ü🙂\n\0"
    texts = [None, "", "a", "1234567", "12345678", "123456789", "1234567890123456", "12345678901234567"]
    texts += ["".join(rng.choices(letters, k=rng.randrange(300))) for _ in range(60)]
    texts.append("".join(rng.choices(letters, k=700_000)))  # scored in pieces
    net = train([t or "" for t in texts[:60]], [i % 2 for i in range(60)], epochs=2)
    got = dict(tuple(r)[:2] for r in score_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), net).collect())
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == pytest.approx(plain_quality(net, text), abs=1e-4), i


@pytest.mark.parametrize("rule", ["first", "most"])
def test_each_line_gets_its_tokens(spark, rule):
    rng = random.Random(4)
    parts = ["\n", "\n\n", "\n\n\n\n", " ", "    ", "\t", "word", " word", "def f():", "é", "你好", "🙂", "12", "\r\n", "..."]
    texts = [None, "", "\n", "no line break", "\n" * 50] + ["".join(rng.choices(parts, k=rng.randrange(1, 80))) for _ in range(150)]
    texts.append("".join(rng.choices(parts, k=200_000)))
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    crossed = 0
    for r in count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), rule=rule).collect():
        text, line, lines, crossing = texts[r.doc_id] or "", 0, Counter(), 0
        tokens = encoding.encode_ordinary(text)
        for token in encoding.decode_tokens_bytes(tokens):
            held = Counter()  # bytes of this token on each line
            for byte in token:
                held[line] += 1
                line += byte == 10
            lines[min(held) if rule == "first" else min(held, key=lambda n: (-held[n], n))] += 1
            crossing += len(held) > 1
        n_lines = text.count("\n") + (text[-1:] not in ("", "\n"))
        assert (r.n_tokens, r.n_crossing, r.line_tokens) == (len(tokens), crossing, [lines[i] for i in range(n_lines)])
        crossed += crossing
    assert crossed > 100


def test_preferences_of_random_conversations(spark):
    rng = random.Random(6)
    turns, pairs = [], {}
    for pair in range(80):
        shared = [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "", None, "ü🙂", "why?"])) for _ in range(rng.randrange(4))]
        for side in ("chosen", "rejected"):
            said = shared + [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no", ""])) for _ in range(rng.randrange(4))]
            pairs[pair, side] = [(role or "user", text or "") for role, text in said]
            rows = [(pair, side, n * 2, role, text) for n, (role, text) in enumerate(said)]
            turns += rows + rows[:rng.randrange(2)]  # sometimes a repeated row
    rng.shuffle(turns)
    got = format_preferences(spark.createDataFrame(turns, "pair_id int, side string, turn int, role string, text string")).collect()
    assert {r.pair_id for r in got} == {t[0] for t in turns}

    def rendered(said):
        return "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in said)

    for r in got:
        chosen, rejected = pairs[r.pair_id, "chosen"], pairs[r.pair_id, "rejected"]
        n = len(os.path.commonprefix([chosen, rejected]))
        assert (r.n_shared, r.prompt) == (n, rendered(chosen[:n]))
        for text, mask, said in ((r.chosen, r.chosen_mask, chosen[n:]), (r.rejected, r.rejected_mask, rejected[n:])):
            assert text == rendered(said)
            want, at = [], 0
            for role, words in said:
                start, at = at + len(f"<|{role}|>\n"), at + len(rendered([(role, words)]))
                want += [(start, at)] if role == "assistant" else []
            assert [tuple(span) for span in mask] == want


def plain_verdict(url, listed):
    def split(u):
        rest = u.split("://", 1)[1] if u and "://" in u else ""
        host = re.split(r"[/?#]", rest)[0]
        return host.lower(), re.split(r"[?#]", rest[len(host):])[0]

    def canonical(u):
        host, path = split(u)
        short = path[:-5] if path.endswith(".html") else path[:-1] if path.endswith("/") else path
        return (host[4:] if host.startswith("www.") else host[2:] if host.startswith("m.") else host) + short if host else None

    host, path = split(url)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.host + r.path))
        return host, path, best.host + best.path, best.verdict
    return host, path, None, "block" if canonical(url) in {canonical(u) for u in listed} - {None} else "allow"


def test_url_verdicts_one_by_one(spark):
    rng = random.Random(8)
    hosts = ["example.com", "Example.NET", "a.example.net", "notexample.com", "x.org", "org", "net", "www.site.io", "m.site.io", "site.io", ""]
    paths = ["", "/", "/de/", "/de", "/en/a", "/fr/x.html", "/fr/x", "/a/", "/a", "/a.html", "/a?b=/c", "#/en/", "?x://y/", "/en/#f"]
    urls = [rng.choice(["http://", "https://", "://", ""]) + rng.choice(hosts) + rng.choice(paths) for _ in range(600)] + [None, "", "://"]
    listed = [u for u in urls if rng.random() < 0.1] + [None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame([(u,) for u in listed], "url string")).collect()
    assert len(got) == len(urls)
    for r in got:
        assert tuple(r)[1:] == plain_verdict(urls[r.page_id], listed), urls[r.page_id]
    assert {(r.rule is None, r.verdict) for r in got} == {(a, b) for a in (True, False) for b in ("allow", "block")}
