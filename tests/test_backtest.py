"""Weekly retraining in hindsight: what each week's model may know, and how its quality is measured."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from riskstream.operators.backtest import auc_by_week, weekly_labels
from riskstream.plans import feedback_jobs, history_jobs

CUT = datetime(2025, 2, 10, tzinfo=timezone.utc)  # a Monday


def test_a_week_knows_nothing_of_later_ones(spark, sf_mid, tmp_path):
    scored, verdicts = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("scored_rows", "verdicts"))
    scored.where(F.col("ts") < CUT).write.parquet(f"{tmp_path}/cut/scored_rows.parquet")
    verdicts.where(F.col("labelled_at") < CUT - timedelta(days=7)).write.parquet(f"{tmp_path}/cut/verdicts.parquet")
    whole = feedback_jobs.weekly_retraining_backtest(spark, sf_mid, f"{tmp_path}/whole")
    cut = feedback_jobs.weekly_retraining_backtest(spark, f"{tmp_path}/cut", f"{tmp_path}/part")
    early = {r.transaction_id: r for r in whole.where(F.col("week") < CUT.date()).collect()}
    later = {r.transaction_id: r for r in cut.collect()}
    assert early.keys() == later.keys()
    for tx, r in early.items():
        assert (r.week, r.training_rows) == (later[tx].week, later[tx].training_rows)
        assert r.fraud_probability == (None if later[tx].fraud_probability is None else pytest.approx(later[tx].fraud_probability))

    # How many cases each week could learn from, counted one by one.
    monday = F.trunc(F.to_date("ts"), "week")
    first = {r[0]: r[1] for r in history_jobs.latest_scored_rows(spark, sf_mid).where("ts is not null").select(
        "transaction_id", monday).collect()}
    labels = [(r[0], r[1]) for r in verdicts.where(F.lower(F.trim("verdict")).isin("fraud", "legit")).select(
        "transaction_id", F.to_date("labelled_at")).collect()]
    for week, rows in {(r.week, r.training_rows) for r in whole.select("week", "training_rows").distinct().collect()}:
        assert rows == len({tx for tx, day in labels if day < week and tx in first and first[tx] < week})


def test_labels_count_from_the_next_week(spark):
    """Verdicts made up for this test."""
    day = datetime(2025, 2, 3, tzinfo=timezone.utc)
    rows = [("a", "fraud", day), ("a", "legit", day + timedelta(days=2)), ("a", "fraud", day + timedelta(days=7)),
            ("b", "unsure", day), ("b", None, day), ("c", "fraud", None), ("d", " Fraud", day), ("d", "legit", day)]
    got = weekly_labels(spark.createDataFrame(rows, "transaction_id string, verdict string, labelled_at timestamp"))
    assert sorted(map(tuple, got.select("transaction_id", "verdict", F.unix_micros("labelled_at") + 1).collect())) == [
        (tx, verdict, int((day + timedelta(days=after)).timestamp()) * 1_000_000)
        for tx, verdict, after in [("a", "fraud", 14), ("a", "legit", 7), ("d", "fraud", 7)]]


def test_area_counts_pairs(spark):
    rng = random.Random(3)
    rows = [(date(2025, 2, 3 + 7 * rng.randrange(2)), rng.randrange(2), rng.choice([None, -0.5, 0.1, 0.101, 0.7, rng.random()]))
            for _ in range(200)] + [(date(2025, 3, 3), 1, 0.5)]
    got = auc_by_week(spark.createDataFrame(rows, "week date, label int, p double"), ["p"]).collect()
    assert len(got) == 3
    for r in got:
        frauds, legits = ([p for week, label, p in rows if week == r.week and label == want and p is not None] for want in (1, 0))
        wins = sum((a > b) + (a == b) / 2 for a in frauds for b in legits)
        assert (r.frauds, r.legits) == (len(frauds), len(legits))
        assert r.auc == (pytest.approx(wins / len(frauds) / len(legits)) if legits else None)


def test_labels_are_not_copied_to_every_task(spark, tmp_path):
    """Transactions and verdicts made up for this test, with fewer verdicts than a broadcast join is planned for."""
    n, text = F.col("id"), lambda kind: F.sha2(F.concat(F.lit(kind), F.col("id")), 256)
    start = F.unix_micros(F.lit(CUT)) + n * 300_000_000
    rows = spark.range(6000).select(
        text("t").alias("transaction_id"), F.timestamp_micros(start).alias("ts"), text("u").alias("user_id"), text("c").alias("card_id"),
        (n % 1000).cast("double").alias("amount"), F.lit("EUR").alias("currency"), text("m").alias("merchant"), text("d").alias("device_id"),
        text("i").alias("ip"), (n % 7 == 0).alias("is_high_risk_country"), F.lit(0.5).alias("base_score"), F.lit(0).alias("high_risk_flag"),
        F.lit(0).alias("large_amount_flag"), F.lit(0.5).alias("score"), F.timestamp_micros(start).alias("ingest_ts"))
    rows.write.parquet(f"{tmp_path}/scored_rows.parquet")
    spark.range(0, 6000, 8).select(
        text("t").alias("transaction_id"), F.when(n % 3 == 0, "fraud").otherwise("legit").alias("verdict"), F.lit("a").alias("analyst"),
        F.timestamp_micros(start).alias("labelled_at"), F.lit("r").alias("reason")).write.parquet(f"{tmp_path}/verdicts.parquet")
    size = sum(f.stat().st_size for f in (tmp_path / "verdicts.parquet").glob("*.parquet"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": size, "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxBroadcastTableSize": 1}  # any broadcast fails
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        got = feedback_jobs.weekly_retraining_backtest(spark, str(tmp_path), f"{tmp_path}/out").groupBy("week").agg(
            F.max("training_rows").alias("n"), F.count("fraud_probability").alias("scored")).orderBy("week").collect()
    finally:
        for key in conf:
            spark.conf.unset(key)
    assert [tuple(r)[1:] for r in got] == [(0, 0), (252, 2016), (504, 1968)]
