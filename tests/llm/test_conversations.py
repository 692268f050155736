"""Conversation repair against a plain search over all cheap edits, on conversations made up here."""

import hashlib
import random
from functools import lru_cache

from riskstream.llm.conversations import conversation_digests, plan_repairs, repair_conversations

SPACE = " \t\n\x0b\x0c\r"
STEPS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired) of the (turn, role, text) of a conversation."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, last, inserts):
        found = []
        if i == len(rows):
            if last in ("", "a"):
                found.append((0, "", ()))
        else:
            _, role, text = rows[i]
            cost, audit, rest = best(i + 1, last, 0)
            found.append((cost + 4, "D" + audit, rest))
            if faults[i] in ("", "truncated"):
                for edit, name, price in (("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)):
                    if name[:1] and name[0] in STEPS[last]:
                        cost, audit, rest = best(i + 1, name[0], 0)
                        found.append((cost + price + 3 * (faults[i] == "truncated"), edit + audit, ((name, text), *rest)))
        if inserts < 3:
            for name in ("user", "assistant"):
                if name[0] in STEPS[last]:
                    cost, audit, rest = best(i, name[0], inserts + 1)
                    found.append((cost + 3, "I" + audit, ((name, ""), *rest)))
        return min(found, default=(10 ** 9, "", ()))

    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), *best(0, "", 0))


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(8)
    talks = {i: [(rng.choice([None, *range(9)]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", "", None]),
                  rng.choice(["Yes.", "No?\n", "so", "so.", "", " \t", None, "é!", "ok. \x0b", "a ", "Hm"]))
                 for _ in range(rng.randrange(1, 9))] for i in range(400)}
    talks[None] = [(0, "user", "Hello."), (1, "assistant", "Hi."), (1, "assistant", "Hi.")]
    talks[-5] = [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(700)]
    turns = spark.createDataFrame([(i, *row, "x", 1) for i, rows in talks.items() for row in rows],
                                  "conv_id long, turn long, role string, text string, letter string, nth int").repartition(7)
    plans = plan_repairs(turns)
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    got = {r.conv_id: tuple(r[n] for n in names) for r in plans.collect()}
    want = {i: plain_repair(rows) for i, rows in talks.items() if i != -5}
    assert {i: w[:7] for i, w in want.items()} == {i: g for i, g in got.items() if i != -5}
    assert got[-5] == (0, 0, 0, 0, 0, 0, "K" * 700)
    repaired = repair_conversations(turns, plans)
    turned = {}
    for r in repaired.collect():
        turned.setdefault(r.conv_id, {})[r.turn] = (r.role, r.text)
    assert {i: list(w[7]) for i, w in want.items() if w[7]} == {
        i: [t[k] for k in range(len(t))] for i, t in turned.items() if i != -5}
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(f"{t[k][0]}:{t[k][1]}" for k in range(len(t))).encode()).hexdigest()
                       for i, t in turned.items()}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = plan_repairs(turns)
    assert plans.collect() == [] and repair_conversations(turns, plans).collect() == []
