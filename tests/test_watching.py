"""Jobs that watch, roll out, summarise, repair and sample."""

import json

import pytest
from pyspark.sql import functions as F
from riskstream.plans import feedback_jobs, history_jobs, scoring_jobs
from riskstream.sources.topics import LandedTopic
from riskstream.streaming import pipelines as sp


def test_rule_versions_hold_for_their_days_and_for_repeated_batches(spark, sf_small, tmp_path, monkeypatch):
    rules = spark.read.parquet(f"{sf_small}/rule_sets.parquet")
    paths, topic = sp.RunPaths(str(tmp_path / "run")), LandedTopic(sf_small, "tx_messages")
    encode = sp.al.encode_alerts
    monkeypatch.setattr(sp.al, "encode_alerts", lambda alerts: encode(alerts).where(F.raise_error(F.lit("no disk")).isNull()))
    with pytest.raises(Exception, match="no disk"):
        sp.roll_out_rules(spark, topic, lambda: rules, paths)
    monkeypatch.setattr(sp.al, "encode_alerts", encode)
    newer = rules.withColumn("rule_version", F.col("rule_version") + 10)
    sp.roll_out_rules(spark, topic, lambda: newer, paths)  # the batch that failed keeps its versions
    got = {r.record_id: r for r in spark.read.parquet(paths.output("scored")).collect()}
    days = spark.read.parquet(f"{sf_small}/tx_messages.parquet").select("record_id", F.date_format("kafka_ts", "MMdd").alias("d"))
    for r in days.collect():
        assert got[r.record_id].rule_version == (3 if r.d >= "0324" else 2 if r.d >= "0310" else 1)
    plain = scoring_jobs.score_custom_rules(spark, sf_small).collect()  # version 3
    assert all((r.score, r.alert) == (got[r.record_id].score, got[r.record_id].alert) for r in plain if got[r.record_id].rule_version == 3)
    assert spark.read.option("recursiveFileLookup", "true").text(paths.output("alerts")).count() == sum(r.alert for r in got.values())


def test_audit_sample_stands_for_all_eligible(spark, sf_mid, tmp_path):
    got = feedback_jobs.audit_sample_to_label_queue(spark, sf_mid, queue_dir=str(tmp_path / "q")).collect()
    by_day = {}
    for r in got:
        by_day.setdefault(r.day, []).append(r)
    rows = history_jobs.latest_scored_rows(spark, sf_mid).where("score < 1 and ts is not null").join(
        history_jobs.latest_verdicts(spark, sf_mid), "transaction_id", "left_anti")
    days = {r[0]: r[1] for r in rows.groupBy(F.to_date("ts")).count().collect()}
    assert {d: (len(r), round(sum(x.weight for x in r))) for d, r in by_day.items()} == {d: (min(n, 20), n) for d, n in days.items()}
    again = feedback_jobs.audit_sample_to_label_queue(spark, sf_mid).collect()
    other = feedback_jobs.audit_sample_to_label_queue(spark, sf_mid, seed=2).collect()
    assert set(again) == set(got) != set(other)
    lines = spark.read.text(str(tmp_path / "q" / "lines"), wholetext=True).collect()
    assert all(any(r.transaction_id in line.value for line in lines) for r in got[:50])
