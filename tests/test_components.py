import random

from riskstream.operators.graph import smallest_reachable


def roots(spark, edges):
    return {r.node: r.root for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}


def test_long_path_with_labels_against_the_order(spark):
    order = list(range(400))
    random.Random(3).shuffle(order)
    path = list(zip(order[:-1], order[1:], strict=True))
    assert roots(spark, path) == dict.fromkeys(range(400), 0)


def test_repeats_loops_nulls_and_no_edges(spark):
    assert roots(spark, [(5, 2), (2, 5), (5, 2), (7, 7), (None, 1), (9, None), (8, 5), (4, 3)]) == {
        2: 2, 5: 2, 8: 2, 3: 3, 4: 3}
    assert roots(spark, []) == {}
