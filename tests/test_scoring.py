import bisect
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from riskstream.operators import scoring as sc

# (amount, high risk, expected score, alerts) for the default rules.
EDGE_CASES = [
    (0.0, False, 0.0, False), (250.0, False, 0.25, False), (700.0, False, 0.7, False),
    (700.01, False, 1.1, True), (1000.0, True, 1.9, True), (2500.0, False, 1.4, True),
    (499.49, True, 0.999, False), (499.5, True, 1.0, True), (None, True, 0.5, False),
    (None, None, 0.0, False), (800.0, None, 1.2, True), (-100.0, False, -0.1, False),
    (float("nan"), False, 1.4, True), (0.5, True, 0.501, False), (117.5, True, 0.617, False),
]


def test_edge_cases(spark):
    df = spark.createDataFrame([(a, h) for a, h, _, _ in EDGE_CASES],
                               "amount double, is_high_risk_country boolean")
    parts = sc.score_columns(F.col("amount"), F.col("is_high_risk_country"))
    got = df.select(parts["score"].alias("s"), sc.alert_flag(parts["score"]).alias("a")).collect()
    for (amount, risk, score, alert), row in zip(EDGE_CASES, got):
        assert row["s"] == score, (amount, risk, row["s"])
        assert row["a"] == alert, (amount, risk)


def test_exhaustive_whole_cent_amounts(spark):
    # Every amount from 0.00 to 1000.00 with both risk values: the alert
    # decision must equal the closed form amount > 700, or high risk and
    # amount >= 499.50.
    cents = spark.range(0, 100001).select((F.col("id") / F.lit(100.0)).alias("amount"), F.col("id"))
    df = cents.withColumn("is_high_risk_country", F.lit(True)).unionByName(
        cents.withColumn("is_high_risk_country", F.lit(False)))
    parts = sc.score_columns(F.col("amount"), F.col("is_high_risk_country"))
    closed = (F.col("id") > 70000) | (F.col("is_high_risk_country") & (F.col("id") >= 49950))
    wrong = df.where(sc.alert_flag(parts["score"]) != closed)
    assert df.count() == 200002
    assert wrong.count() == 0


def test_custom_rules_version_one_equals_defaults(spark, sf_small):
    from riskstream.plans import scoring_jobs as sj
    custom = sj.score_custom_rules(spark, sf_small, rule_version=1).select("record_id", "score")
    default = sj.score_transactions(spark, sf_small).select("record_id", F.col("score").alias("d"))
    assert custom.join(default, "record_id").where(F.col("score") != F.col("d")).count() == 0


def rule_table(spark, versions):
    """Rule sets made up for a test: (version, valid_from), told apart by their scale."""
    return spark.createDataFrame([(v, at, 100.0 * v + i, 1.0, 0.5, 0.4, 700.0, 1.0) for i, (v, at) in enumerate(versions)],
                                 "rule_version int, valid_from timestamp, " + ", ".join(f"{p} double" for p in sc.RULE_PARAMETERS))


def test_version_in_force(spark):
    utc = timezone.utc
    versions = [(1, datetime(2024, 12, 1, tzinfo=utc)), (2, datetime(2025, 3, 10, tzinfo=utc)), (3, datetime(2025, 3, 24, tzinfo=utc))]
    rows = [(datetime(2025, 3, 9, tzinfo=utc), datetime(2025, 3, 9, tzinfo=utc), 1),
            (datetime(2025, 3, 10, tzinfo=utc), datetime(2025, 3, 1, tzinfo=utc), 2),
            (datetime(2025, 3, 30, tzinfo=utc), datetime(2025, 3, 1, tzinfo=utc), 3),
            (None, datetime(2025, 3, 25, tzinfo=utc), 3),
            (datetime(2020, 1, 1, tzinfo=utc), datetime(2025, 3, 11, tzinfo=utc), 2),
            (None, datetime(2020, 1, 1, tzinfo=utc), 1), (None, None, 1)]
    df = spark.createDataFrame(rows, "ts timestamp, kafka_ts timestamp, want int")
    got = sc.with_rules_in_force(df, rule_table(spark, versions), "ts", "kafka_ts").collect()
    assert len(got) == len(rows) and all(r["want"] == r["rule_version"] and r["amount_scale"] is not None for r in got)
    none = sc.with_rules_in_force(df, rule_table(spark, []), "ts", "kafka_ts").collect()
    assert len(none) == len(rows) and {(r["rule_version"], r["amount_scale"]) for r in none} == {(1, None)}


def test_many_versions_in_force(spark):
    """More than ten thousand versions, many a day, some that start together or never."""
    start, rng = datetime(2025, 1, 1, tzinfo=timezone.utc), random.Random(9)
    versions = [(v, start + timedelta(minutes=rng.randrange(50_000))) for v in range(2, 12_000)] + [(1, None), (12_001, None)]
    moments = [start + timedelta(minutes=rng.randrange(-500, 60_000), seconds=rng.choice([0, 0, 30])) for _ in range(500)]
    df = spark.createDataFrame([(i, at) for i, at in enumerate(moments)], "id int, ts timestamp")
    got = sc.with_rules_in_force(df, rule_table(spark, versions), "ts", "ts").collect()
    dated = sorted((at, v) for v, at in versions if at)
    assert len(got) == len(moments)
    for r in got:
        place = bisect.bisect_right(dated, (moments[r["id"]], 1_000_000))
        assert r["rule_version"] == (dated[place - 1][1] if place else 1)


def test_scored_shape_and_clock(spark, sf_small):
    from riskstream.plans import scoring_jobs as sj
    df = sj.score_transactions(spark, sf_small)
    assert df.columns[0] == "record_id" and df.columns[1:] == sc.SCORED_COLUMNS
    assert df.where(F.col("score").isNull()).count() == 0
    assert df.select("ingest_ts").distinct().count() == 1
    assert df.count() == spark.read.parquet(f"{sf_small}/tx_messages.parquet").count()
