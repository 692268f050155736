"""Jobs that learn from stored data and verdicts, against plain versions on rows made up here."""

import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from riskstream.operators.scoring import DEFAULT_RULES, score_columns
from riskstream.operators.tuning import candidate_rules, f1_of_rules
from riskstream.plans import feedback_jobs

START = datetime(2025, 1, 1, tzinfo=timezone.utc)
NAN = float("nan")


def settled(labels, before):
    """Latest valid verdict given before a time; fraud wins a tie."""
    valid = [(at, v.strip().lower() == "fraud") for at, v in labels if at < before and v and v.strip().lower() in ("fraud", "legit")]
    return max(valid)[1] if valid else None


def plain_distance(live, old, numbers):
    """Largest gap between shares up to a number, or half the sum of the gaps between shares."""
    if numbers:
        live, old = ([float("inf") if x != x else x for x in side if x is not None] for side in (live, old))
    if not live or not old:
        return None
    if numbers:
        return max(abs(sum(x <= v for x in live) / len(live) - sum(x <= v for x in old) / len(old)) for v in {*live, *old})
    a, b = Counter(live), Counter(old)
    return sum(abs(a[v] / len(live) - b[v] / len(old)) for v in {*a, *b}) / 2


def test_rule_sets_score_as_single_ones_do(spark):
    rng = random.Random(2)
    cases = spark.createDataFrame(
        [(rng.choice([None, NAN, round(rng.uniform(-5, 2000), 2)]), rng.choice([True, False, None]), rng.randrange(2), rng.random() < 0.4)
         for _ in range(400)], "amount double, is_high_risk_country boolean, label int, heldout boolean").persist()
    rules = candidate_rules()
    assert len(rules) == 1650
    got = {r.place: (r.train_f1, r.heldout_f1) for r in f1_of_rules(cases, rules).collect()}
    for place in (0, 777, 1649):
        alert = score_columns(F.col("amount"), F.col("is_high_risk_country"), rules[place])["score"] >= rules[place].alert_threshold
        for held, f1 in zip((False, True), got[place], strict=True):
            r = cases.where(F.col("heldout") == held).agg(F.sum((alert & (F.col("label") == 1)).cast("int")).alias("tp"),
                                                          F.sum(alert.cast("int")).alias("alerts"), F.sum("label").alias("frauds")).first()
            assert f1 == pytest.approx(2 * r.tp / (r.alerts + r.frauds))
    nothing = f1_of_rules(cases.limit(0), [DEFAULT_RULES]).collect()
    assert nothing == []


def test_proposed_rules_ignore_held_out_verdicts(spark, sf_small, tmp_path):
    for name in ("scored_rows", "rule_sets"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    verdicts = spark.read.parquet(f"{sf_small}/verdicts.parquet")
    held = F.substring("transaction_id", -1, 1).isin("0", "1", "2", "3")
    verdicts.withColumn("verdict", F.when(held, "fraud").otherwise(F.col("verdict"))).write.parquet(f"{tmp_path}/verdicts.parquet")
    a, b = (feedback_jobs.tune_rules_from_verdicts(spark, d).first() for d in (sf_small, str(tmp_path)))
    assert tuple(a)[:8] == tuple(b)[:8] and a.heldout_f1 != b.heldout_f1
    assert a.rule_version == 4 and a.train_f1 >= a.train_f1_before
