import random
from collections import defaultdict, deque

from riskstream.operators import graph as gr


def _transactions():
    rnd = random.Random(5)
    rows = []
    # a long chain user0-card0-dev0-card1-user1-... so labels must travel far
    for i in range(30):
        rows.append((f"u{i}", f"c{i}", f"d{i}"))
        rows.append((f"u{i + 1}", f"c{i}", None))
    # a hub device shared by many cards, plus random small groups
    for i in range(40):
        rows.append((f"h{i}", f"hc{i}", "hub"))
    for _ in range(60):
        rows.append((f"r{rnd.randint(0, 30)}", f"rc{rnd.randint(0, 40)}", rnd.choice([None, f"rd{rnd.randint(0, 20)}"])))
    rows += [(None, "lonely_card", None), ("lonely_user", None, "lonely_dev"), (None, None, None)]
    return rows


def _adjacency(rows):
    adj = defaultdict(set)
    nodes = set()
    for u, c, d in rows:
        for p, v in (("user:", u), ("card:", c), ("device:", d)):
            if v is not None:
                nodes.add(p + v)
        if u is not None and c is not None:
            adj["user:" + u].add("card:" + c); adj["card:" + c].add("user:" + u)
        if c is not None and d is not None:
            adj["card:" + c].add("device:" + d); adj["device:" + d].add("card:" + c)
    return nodes, adj


def test_components_match_union_find(spark):
    rows = _transactions()
    df = spark.createDataFrame(rows, "user_id string, card_id string, device_id string")
    got = {r["node"]: (r["component"], r["component_size"])
           for r in gr.connected_components(gr.entity_nodes(df), gr.entity_edges(df)).collect()}
    nodes, adj = _adjacency(rows)
    want = {}
    seen = set()
    for n in sorted(nodes):
        if n in seen:
            continue
        comp, queue = [], deque([n])
        seen.add(n)
        while queue:
            x = queue.popleft(); comp.append(x)
            for y in adj[x]:
                if y not in seen:
                    seen.add(y); queue.append(y)
        label = min(comp)
        for x in comp:
            want[x] = (label, len(comp))
    assert got == want


def test_risk_propagation_matches_bfs(spark):
    rows = _transactions()
    df = spark.createDataFrame(rows, "user_id string, card_id string, device_id string")
    seeds = spark.createDataFrame([("user:u0",), ("device:hub",)], "node string")
    got = {r["node"]: r["risk"] for r in gr.propagate_risk(gr.entity_edges(df), seeds, rounds=10).collect()}
    _, adj = _adjacency(rows)
    dist = {}
    queue = deque()
    for s in ("user:u0", "device:hub"):
        dist[s] = 0; queue.append(s)
    while queue:
        x = queue.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1; queue.append(y)
    want = {n: 0.5 ** h for n, h in dist.items() if h <= 10}
    assert got == want
