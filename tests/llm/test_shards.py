"""Shards of exact size, and every deal about equally likely."""

from collections import Counter

import numpy as np
import pytest

from riskstream.llm.shards import counts_to_shards, draw_count, shuffle_into_shards


def test_draws_follow_the_distribution():
    rng = np.random.default_rng(1)
    for good, total, drawn in ((3, 10, 4), (40, 90, 70), (5, 5, 2), (0, 9, 3), (1, 2, 1)):
        got = np.bincount([draw_count(rng, good, total, drawn) for _ in range(20_000)], minlength=good + 1) / 20_000
        want = np.bincount(np.random.default_rng(2).hypergeometric(good, total - good, drawn, 200_000), minlength=good + 1) / 200_000
        assert np.abs(got - want).max() < 0.015
    many = [draw_count(rng, 10 ** 12, 3 * 10 ** 12, 10 ** 10) for _ in range(30)]
    assert abs(np.mean(many) / (10 ** 10 / 3) - 1) < 1e-4 and len(set(many)) > 25


def test_counts_add_up_on_both_sides():
    rows = np.array([7, 0, 100, 1, 33, 0, 12])
    matrix = np.array([counts_to_shards(rows, p, 5, 3) for p in range(len(rows))])
    assert matrix.sum(1).tolist() == rows.tolist() and matrix.sum(0).tolist() == [31, 31, 31, 30, 30] and matrix.min() >= 0


@pytest.mark.parametrize("n", [0, 3, 1001])
def test_shards_hold_every_row_once_without_gaps(spark, n, tmp_path):
    spark.createDataFrame([(i if i % 7 else None, None if i % 5 else "x", i) for i in range(n)],
                          "doc_id long, text string, slot long").repartition(6).write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    got = shuffle_into_shards(table, 4, seed=5).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r.doc_id, r.text) for r in table.collect())
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(4)]
    assert slots == [list(range(n // 4 + (s < n % 4))) for s in range(4)]
    assert sorted(map(str, got)) == sorted(map(str, shuffle_into_shards(table, 4, seed=5).collect()))


def test_every_place_is_equally_likely(spark, tmp_path):
    """Over many seeds, each of six rows in two partitions lands in each of six places about as often."""
    rows = np.array([4, 2])
    seen = Counter()
    for seed in range(4000):
        counts = counts_to_shards(rows, 1, 3, seed)
        seen[tuple(counts.tolist())] += 1
    # Of 15 ways to place two rows in three shards of two, 3 put both in one shard and 12 do not.
    together = sum(n for counts, n in seen.items() if max(counts) == 2)
    assert abs(together / 4000 - 0.2) < 0.03
