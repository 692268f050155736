"""Batch jobs over the stored scored table, rule versions and analyst verdicts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import MICROS_PER_HOUR, utc_date
from ..operators import alerts as al
from ..operators import dedupe as dd
from ..operators import messages as msg
from ..operators import scoring as sc
from ..operators import storage as st
from ..schemas import SCORED_COLUMNS, SCORED_SCHEMA
from ..session import new_job_dir
from ..sources import bucketed
from ..sources.tables import RULE_SETS, SCORED_ROWS, VERDICTS, read_table
from . import REPORT_CLOCK
from .scoring_jobs import scored_records


def stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SCORED_ROWS)


def latest_scored_rows(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The latest stored row per transaction (optionally only some columns)."""
    return dd.latest_scored_rows(stored(spark, base_dir), columns)


def latest_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The settled verdict per labelled transaction."""
    return dd.latest_verdicts(read_table(spark, base_dir, VERDICTS))


def replay_alerts_from_scored(spark: SparkSession, base_dir: str, threshold: float = 1.0) -> DataFrame:
    """Alerts rebuilt from the stored rows, stored values unchanged."""
    return al.select_alerts(stored(spark, base_dir), threshold)


def replay_scored_as_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows encoded back into raw transaction messages, repeats kept."""
    return msg.encode_transactions(stored(spark, base_dir))


def replay_period_through_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows re-encoded, re-parsed and re-scored; old and new score side by side."""
    rows = stored(spark, base_dir).select(
        "transaction_id", F.col("score").alias("stored_score"),
        msg.transaction_message(stored(spark, base_dir)).alias("json_str"))
    parsed = msg.parse_transactions(rows, keep=["stored_score"])
    replay = sc.score_columns(F.col("amount"), F.col("is_high_risk_country"))["score"]
    return (parsed.select("transaction_id", "stored_score", replay.alias("replay_score"))
            .withColumn("same", F.col("stored_score").eqNullSafe(F.col("replay_score"))))


def rescore_history_with_rules(spark: SparkSession, base_dir: str, rule_version: int = 3) -> DataFrame:
    """Every stored row re-scored under another rule version."""
    rules = sc.rules_version(read_table(spark, base_dir, RULE_SETS), rule_version)
    new = sc.score_columns(F.col("amount"), F.col("is_high_risk_country"), rules)["score"]
    return stored(spark, base_dir).select(
        "transaction_id", "ingest_ts", F.col("score").alias("old_score"),
        new.alias("new_score"), sc.alert_flag(new, rules).alias("new_alert"))


def alert_diff_between_rule_versions(spark: SparkSession, base_dir: str,
                                     old_version: int = 1, new_version: int = 3) -> DataFrame:
    """Stored transactions whose alert decision differs between two rule versions."""
    rule_sets = read_table(spark, base_dir, RULE_SETS)
    r_old, r_new = sc.rules_version(rule_sets, old_version), sc.rules_version(rule_sets, new_version)
    amount, risk = F.col("amount"), F.col("is_high_risk_country")
    s_old = sc.score_columns(amount, risk, r_old)["score"]
    s_new = sc.score_columns(amount, risk, r_new)["score"]
    per_row = (stored(spark, base_dir).where(F.col("transaction_id").isNotNull())
               .select("transaction_id",
                       sc.alert_flag(s_old, r_old).alias("alert_v1"),
                       sc.alert_flag(s_new, r_new).alias("alert_v3"),
                       s_old.alias("score_v1"), s_new.alias("score_v3")))
    changed = per_row.where(F.col("alert_v1") != F.col("alert_v3"))
    # Copies of one transaction carry the same fields, hence the same scores.
    return changed.groupBy("transaction_id").agg(
        *[F.min(c).alias(c) for c in ["alert_v1", "alert_v3", "score_v1", "score_v3"]])


def upsert_scored_table(spark: SparkSession, base_dir: str, now: datetime | str | None = REPORT_CLOCK,
                        table_root: str | None = None, buckets: int = 32) -> DataFrame:
    """Merge newly scored raw records into the stored table, one row per id.

    The table at ``table_root`` starts out as the stored one, in ``buckets`` by
    transaction id. Only buckets with new rows are rewritten, readers switch
    to them at once, and a re-run over the same input gives the same table.
    """
    root = table_root or new_job_dir(spark, "scored_table")
    updates = scored_records(spark, base_dir, now).select(*SCORED_COLUMNS)
    if bucketed.has_rows(spark, root):
        bucketed.merge(updates, root, dd.upsert_place(), dd.upsert_scored)
    else:
        bucketed.create(dd.upsert_scored(stored(spark, base_dir), updates), root, dd.upsert_place(), buckets)
    return bucketed.read(spark, root, SCORED_SCHEMA)


def write_scored_partitioned_by_date(spark: SparkSession, base_dir: str,
                                     now: datetime | str | None = REPORT_CLOCK,
                                     out_path: str | None = None) -> DataFrame:
    """Score the raw records into a table partitioned by event date; read it back."""
    path = out_path or new_job_dir(spark, "scored_by_date")
    scored = scored_records(spark, base_dir, now)
    st.write_partitioned_by_date(scored, path)
    back = spark.read.schema(T.StructType([*scored.schema.fields, T.StructField("event_date", T.DateType())])).parquet(path)
    return back.select("record_id", *SCORED_COLUMNS, "event_date")


def compact_scored_files(spark: SparkSession, base_dir: str, table_root: str | None = None,
                         target_file_bytes: int = st.DEFAULT_TARGET_FILE_BYTES,
                         source_path: str | None = None) -> DataFrame:
    """Compact a scored table's small files into a new committed version."""
    root = table_root or new_job_dir(spark, "scored_compacted")
    src = source_path or f"{base_dir.rstrip('/')}/{SCORED_ROWS}.parquet"
    written = st.compact(spark, src, root, target_file_bytes)
    return spark.read.parquet(written).select(*SCORED_COLUMNS)


# --- verdict analytics -------------------------------------------------------

def verdict_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions labelled both fraud and legit."""
    v = dd.normalise_verdicts(read_table(spark, base_dir, VERDICTS)).where(F.col("verdict").isNotNull())
    per = v.groupBy("transaction_id").agg(
        F.count(F.when(F.col("verdict") == "fraud", True)).alias("n_fraud"),
        F.count(F.when(F.col("verdict") == "legit", True)).alias("n_legit"),
        F.min("labelled_at").alias("first_labelled_at"),
        F.max("labelled_at").alias("last_labelled_at"))
    return per.where((F.col("n_fraud") > 0) & (F.col("n_legit") > 0))


def analyst_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per analyst and day: labels given, distinct transactions, fraud share."""
    v = dd.normalise_verdicts(read_table(spark, base_dir, VERDICTS))
    per = v.groupBy("analyst", utc_date("labelled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("transaction_id").alias("transactions"),
        F.count("verdict").alias("valid"),
        F.count(F.when(F.col("verdict") == "fraud", True)).alias("_fraud"))
    return per.select("analyst", "day", "rows", "transactions", "valid",
                      F.when(F.col("valid") > 0, F.col("_fraud") / F.col("valid")).alias("fraud_share"))


def labelled_scores(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest stored rows joined to their settled verdicts (ids in both)."""
    return latest_scored_rows(spark, base_dir, columns).join(latest_verdicts(spark, base_dir), "transaction_id")


def verdict_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled transaction's score, alert outcome, verdict and time to label."""
    j = labelled_scores(spark, base_dir, ["score"])
    hours = (F.unix_micros("labelled_at") - F.unix_micros("ingest_ts")) / F.lit(float(MICROS_PER_HOUR))
    return j.select("transaction_id", "score", (F.col("score") >= 1.0).alias("alerted"),
                    "verdict", "labelled_at", hours.alias("hours_to_label"))


def rule_precision_by_threshold(spark: SparkSession, base_dir: str,
                                thresholds: list[float] | None = None) -> DataFrame:
    """Confusion counts, precision and recall of the rule score per threshold.

    One pass over the labelled rows: each threshold is a conditional count,
    so the labelled set is scanned once whatever the number of thresholds.
    """
    ts = thresholds or [round(0.5 + 0.1 * i, 1) for i in range(15)]
    j = labelled_scores(spark, base_dir, ["score"])
    fraud = F.col("verdict") == "fraud"
    aggs = []
    for i, t in enumerate(ts):
        hit = F.col("score") >= F.lit(t)
        aggs += [F.count(F.when(hit & fraud, True)).alias(f"tp{i}"),
                 F.count(F.when(hit & ~fraud, True)).alias(f"fp{i}"),
                 F.count(F.when(~hit & fraud, True)).alias(f"fn{i}"),
                 F.count(F.when(~hit & ~fraud, True)).alias(f"tn{i}")]
    wide = j.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                 F.col(f"fn{i}").alias("fn"), F.col(f"tn{i}").alias("tn"))
        for i, t in enumerate(ts)]))
    long = wide.select(rows.alias("r")).select("r.*")
    return long.select(
        "threshold", "tp", "fp", "fn", "tn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"))


def merchant_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant: stored transactions, alerts, labelled cases, confirmed fraud share."""
    j = latest_scored_rows(spark, base_dir, ["merchant", "score"]).join(
        latest_verdicts(spark, base_dir), "transaction_id", "left")
    per = j.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("score") >= 1.0, True)).alias("alerts"),
        F.count("verdict").alias("labelled"),
        F.count(F.when(F.col("verdict") == "fraud", True)).alias("fraud"))
    return per.withColumn("fraud_share", F.when(F.col("labelled") > 0, F.col("fraud") / F.col("labelled")))


def shared_device_fraud_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices with confirmed fraud and the other transactions still unlabelled on them."""
    j = latest_scored_rows(spark, base_dir, ["device_id", "user_id"]).where(F.col("device_id").isNotNull()).join(
        latest_verdicts(spark, base_dir), "transaction_id", "left")
    per = j.groupBy("device_id").agg(
        F.count(F.when(F.col("verdict") == "fraud", True)).alias("fraud_transactions"),
        F.count(F.when(F.col("verdict") == "legit", True)).alias("legit_transactions"),
        F.count(F.when(F.col("verdict").isNull(), True)).alias("unlabelled_transactions"),
        F.countDistinct("user_id").alias("users"))
    return per.where(F.col("fraud_transactions") > 0)
