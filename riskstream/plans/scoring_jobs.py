"""Batch jobs over the raw transaction topic: decode, parse, score, alert."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts as al
from ..operators import messages as msg
from ..operators import scoring as sc
from ..session import new_job_dir
from ..sources.tables import RULE_SETS, TX_MESSAGES, read_table
from . import REPORT_CLOCK


def raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TX_MESSAGES, spread=True)


def parsed_records(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Raw records parsed to transaction fields plus event time ``ts``."""
    return msg.parse_records(raw_records(spark, base_dir), keep=keep or ["record_id"])


def scored_records(spark: SparkSession, base_dir: str, now: datetime | str | None = REPORT_CLOCK,
                   rules: sc.Rules = sc.DEFAULT_RULES, keep: list[str] | None = None) -> DataFrame:
    """Every raw record scored: ``keep`` columns (default record_id) then the stored shape."""
    keep = keep or ["record_id"]
    return sc.score(parsed_records(spark, base_dir, keep), rules, now, keep=keep)


def decode_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """record_id and the payload as UTF-8 text, unchanged."""
    return msg.decode(raw_records(spark, base_dir), keep=["record_id"])


def parse_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """record_id and the eleven parsed transaction fields."""
    return msg.parse_transactions(decode_payload(spark, base_dir), keep=["record_id"])


def parse_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """record_id and the event time parsed from the wire timestamp."""
    return parsed_records(spark, base_dir).select("record_id", "ts")


def base_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """record_id, amount and the amount part of the score."""
    p = parse_transactions(spark, base_dir)
    return p.select("record_id", "amount", sc.base_score(F.col("amount")).alias("base_score"))


def risk_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """record_id and the two 0/1 rule flags."""
    p = parse_transactions(spark, base_dir)
    return p.select("record_id",
                    sc.high_risk_flag(F.col("is_high_risk_country")).alias("high_risk_flag"),
                    sc.large_amount_flag(F.col("amount")).alias("large_amount_flag"))


def score_transactions(spark: SparkSession, base_dir: str,
                       now: datetime | str | None = REPORT_CLOCK) -> DataFrame:
    """record_id and the stored scored-row shape, default rules."""
    return scored_records(spark, base_dir, now)


def select_alerts(spark: SparkSession, base_dir: str, threshold: float = 1.0,
                  now: datetime | str | None = REPORT_CLOCK) -> DataFrame:
    """record_id and the alert shape for rows whose rounded score reaches the threshold."""
    return al.select_alerts(scored_records(spark, base_dir, now), threshold, keep=["record_id"])


def encode_alerts(spark: SparkSession, base_dir: str, threshold: float = 1.0,
                  now: datetime | str | None = REPORT_CLOCK) -> DataFrame:
    """record_id and the JSON alert message of every alert."""
    return al.encode_alerts(select_alerts(spark, base_dir, threshold, now), keep=["record_id"])


def score_custom_rules(spark: SparkSession, base_dir: str, rule_version: int = 3) -> DataFrame:
    """Score parts, score and alert flag under one stored rule version."""
    rules = sc.rules_version(read_table(spark, base_dir, RULE_SETS), rule_version)
    p = parse_transactions(spark, base_dir)
    parts = sc.score_columns(F.col("amount"), F.col("is_high_risk_country"), rules)
    return p.select("record_id", *[c.alias(n) for n, c in parts.items()],
                    sc.alert_flag(parts["score"], rules).alias("alert"))


def score_with_rule_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score each record with the rule version in force at its event time."""
    records = parsed_records(spark, base_dir, keep=["record_id", "kafka_ts"]).select(
        "record_id", "ts", "kafka_ts", "amount", "is_high_risk_country")
    ruled = sc.with_rules_in_force(records, read_table(spark, base_dir, RULE_SETS), "ts", "kafka_ts")
    return ruled.withColumn("score", sc.score_by_parameters()).select(
        "record_id", "rule_version", "score", (F.col("score") >= F.col("alert_threshold")).alias("alert"))


def quarantine_bad_messages(spark: SparkSession, base_dir: str,
                            now: datetime | str | None = REPORT_CLOCK,
                            out_dir: str | None = None) -> DataFrame:
    """Write good records' scores and the quarantine; return the quarantine.

    Quarantined: null, empty, non-JSON and non-object payloads, each with its
    partition, offset and raw text for inspection and replay.
    """
    out_dir = out_dir or new_job_dir(spark, "quarantine")
    good, bad = msg.split_quarantine(raw_records(spark, base_dir))
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    scored = sc.score(msg.parse_records(good, keep=["record_id"]), now=now, keep=["record_id"])
    scored.write.mode("errorifexists").parquet(f"{out_dir}/scored")
    return spark.read.parquet(f"{out_dir}/quarantine")


def transactions_to_alerts(transactions: DataFrame, now: datetime | str | None = REPORT_CLOCK,
                           threshold: float = 1.0) -> DataFrame:
    """Round trip used to check the wire format: transactions (with ``ts``)
    are encoded as messages, then decoded, parsed, scored and filtered."""
    messages = msg.encode_transactions(transactions)
    parsed = msg.with_event_time(msg.parse_transactions(messages.select(F.col("value").alias("json_str"))))
    return al.select_alerts(sc.score(parsed, now=now), threshold)
