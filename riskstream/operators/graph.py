"""The user-card-device graph: connected components and risk propagation.

Both algorithms iterate joins of an edge table with a node-value table.
Each round's values are written to the shared folder, so the plan does not
grow with the number of rounds and a lost executor only recomputes the
current round. Messages are combined with ``min``/``max``
aggregates, which Spark pre-combines map-side, so a node with a huge degree
(a device shared by thousands of users) never has its messages gathered in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import StoredRounds, checkpoint_once


def entity_edges(transactions: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(src, dst)``, both directions.

    Each transaction links ``user:<user_id>`` to ``card:<card_id>`` and
    ``card:<card_id>`` to ``device:<device_id>`` where both ends are present.
    """
    user = F.concat(F.lit("user:"), F.col("user_id"))
    card = F.concat(F.lit("card:"), F.col("card_id"))
    device = F.concat(F.lit("device:"), F.col("device_id"))
    uc = transactions.where(F.col("user_id").isNotNull() & F.col("card_id").isNotNull()).select(
        user.alias("a"), card.alias("b"))
    cd = transactions.where(F.col("card_id").isNotNull() & F.col("device_id").isNotNull()).select(
        card.alias("a"), device.alias("b"))
    pairs = uc.unionByName(cd).distinct()
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))


def entity_nodes(transactions: DataFrame) -> DataFrame:
    """Every non-null user, card and device as a node text."""
    parts = [transactions.where(F.col(c).isNotNull()).select(F.concat(F.lit(p), F.col(c)).alias("node"))
             for c, p in (("user_id", "user:"), ("card_id", "card:"), ("device_id", "device:"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge list reaches: ``node, root``.

    ``edges`` has columns ``a`` and ``b`` of one ordered type; direction,
    repeats and loops make no difference, edges with a null end are left out,
    and nodes whose only edge is a loop don't appear. Two steps alternate
    until nothing changes: every node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones. This turns each component
    into a star around its smallest node in a number of rounds that grows with
    the logarithm of the component's size, not with the length of its paths.
    """
    rounds = StoredRounds(edges.sparkSession, "components")
    now = rounds.store(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        now = rounds.store(
            large.join(lowest, "a").select(F.explode(F.array(
                F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every larger end ``a`` has one edge only and is no other edge's smaller end ``b``."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
                        .alias("e")).select("e.*")
    mixed = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1")
    return mixed.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node text of its component.

    Returns ``node, component, component_size``; a node without edges is its
    own component.
    """
    roots = smallest_reachable(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labels = nodes.select("node").join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def propagate_risk(edges: DataFrame, seeds: DataFrame, rounds: int = 10, decay: float = 0.5) -> DataFrame:
    """Spread seed risk over the graph for a fixed number of rounds.

    Each round a node's value becomes the larger of its seed value and
    ``decay`` times the largest value among its neighbours in the previous
    round. Only nodes with a positive value are carried, so the work follows
    the seeds' neighbourhoods, not the whole graph. Returns ``node, risk``.
    """
    edges = checkpoint_once(edges)
    seed_values = checkpoint_once(seeds.select("node").distinct().select("node", F.lit(1.0).alias("seed")))
    values = seed_values.select("node", F.col("seed").alias("value"))
    for _ in range(rounds):
        offers = (edges.join(values, edges.src == values.node)
                  .groupBy(F.col("dst").alias("node")).agg(F.max(F.col("value") * decay).alias("offer")))
        values = (offers.join(seed_values, "node", "full")
                  .select("node", F.greatest(F.coalesce("seed", F.lit(0.0)), F.coalesce("offer", F.lit(0.0)))
                          .alias("value"))
                  .where(F.col("value") > 0))
        values = checkpoint_once(values)
    return values.select("node", F.col("value").alias("risk"))
