"""Keyed reductions and behaviour operators against brute-force Python."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from riskstream.operators import dedupe as dd
from riskstream.plans import topic_reports

UTC = timezone.utc
T0 = datetime(2025, 3, 1, tzinfo=UTC)


def test_dedupe_keeps_earliest_record(spark):
    rows = [  # (record_id, transaction_id, kafka_ts offset s, partition, offset)
        (1, "a", 10, 0, 5), (2, "a", 5, 1, 9), (3, "a", 5, 0, 7), (4, "A", 1, 0, 1),
        (5, None, 0, 0, 0), (6, "b ", 3, 2, 3), (7, "b", 3, 2, 2)]
    df = spark.createDataFrame(
        [(r, t, T0 + timedelta(seconds=s), p, o) for r, t, s, p, o in rows],
        "record_id long, transaction_id string, kafka_ts timestamp, kafka_partition int, kafka_offset long")
    got = {r["transaction_id"]: (r["record_id"], r["copies"]) for r in dd.dedupe_transactions(df).collect()}
    assert got == {"a": (3, 3), "A": (4, 1), "b ": (6, 1), "b": (7, 1)}


def test_alert_ids_are_strings_only(spark):
    alerts = spark.createDataFrame(
        [(1, None, '{"transaction_id":"7","score":1.5}'), (2, None, '{"transaction_id":7,"score":NaN}'),
         (3, None, '{"transaction_id":null}'), (4, None, '{"transaction_id":"7","score":"high"}'), (5, None, "{}")],
        "record_id long, kafka_ts timestamp, value string")
    assert [tuple(r) for r in dd.dedupe_alerts(alerts).collect()] == [("7", 1, None, 2, 1.5)]


def test_key_repeated_in_one_object_counts_once(spark, tmp_path):
    rows = [('{"a":1,"a":2,"b":null}',), ('{"a":null}',), ("[]",)]
    spark.createDataFrame(rows, "value string").selectExpr("cast(value as binary) value").write.parquet(
        f"{tmp_path}/tx_messages.parquet")
    got = {tuple(r) for r in topic_reports.schema_key_report(spark, str(tmp_path)).collect()}
    assert got == {("a", 2, 1, False), ("b", 1, 1, False)}


def test_latest_verdicts_rules(spark):
    t = [T0 + timedelta(hours=i) for i in range(5)]
    rows = [("x", " Fraud ", t[1]), ("x", "legit", t[1]), ("x", "LEGIT", t[0]),   # tie goes to fraud
            ("y", "legit", t[2]), ("y", "unsure", t[3]), ("y", None, t[4]),     # invalid later rows ignored
            ("z", "unsure", t[0]), ("w", "fraud", t[0]), ("w", "fraud", t[0]), ("w", "legit ", t[3])]
    df = spark.createDataFrame(rows, "transaction_id string, verdict string, labelled_at timestamp")
    got = {r["transaction_id"]: (r["verdict"], r["labels"]) for r in dd.latest_verdicts(df).collect()}
    assert got == {"x": ("fraud", 3), "y": ("legit", 1), "w": ("legit", 3)}


def test_upsert_is_idempotent_and_new_wins_ties(spark):
    from riskstream.schemas import SCORED_SCHEMA
    def row(tid, score, hours):
        return (tid, T0, "u", "c", 1.0, "USD", "m", "d", "ip", False, 0.1, 0, 0, score, T0 + timedelta(hours=hours))
    old = spark.createDataFrame([row("a", 0.1, 1), row("b", 0.2, 5), row(None, 0.0, 0)], SCORED_SCHEMA)
    new = spark.createDataFrame([row("a", 0.9, 1), row("b", 0.3, 2), row("c", 0.4, 1), row(None, 0.0, 1)],
                                SCORED_SCHEMA)
    once = dd.upsert_scored(old, new)
    got = {r["transaction_id"]: r["score"] for r in once.where(F.col("transaction_id").isNotNull()).collect()}
    assert got == {"a": 0.9, "b": 0.2, "c": 0.4}
    assert once.where(F.col("transaction_id").isNull()).count() == 2
    twice = dd.upsert_scored(once, new)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def _brute_chains(rows, gap_s, break_at_gap):
    chains = {}
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = None
        for t in ts:
            d = None if prev is None else (t - prev).total_seconds()
            new = prev is None or (d >= gap_s if break_at_gap else d > gap_s)
            if new:
                start = t
            chains.setdefault((k, start), []).append(t)
            prev = t
    return {(k, start.replace(tzinfo=None)): len(v) for (k, start), v in chains.items()}


def _random_events(n, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        # one hot key with a third of the rows; gaps that straddle hour buckets
        k = "hot" if rnd.random() < 0.34 else f"k{rnd.randint(1, 6)}"
        rows.append((k, T0 + timedelta(seconds=rnd.randint(0, 6 * 3600))))
    rows.append(("edge", T0 + timedelta(minutes=59, seconds=59)))
    rows.append(("edge", T0 + timedelta(minutes=60)))       # next bucket, 1 s later
    rows.append(("edge", T0 + timedelta(minutes=90)))       # exactly 30 min later
    rows.append(("edge", T0 + timedelta(minutes=90)))       # same instant
    return rows
