"""Jobs that feed what analysts found back into rules, model and stored data."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..operators import alerts as al
from ..operators import backtest, erasure, history, repair, summaries, tuning
from ..operators import label_queue as lq
from ..operators import messages as msg
from ..operators import scoring as sc
from ..operators.drift import drift_by_day
from ..operators.model import heldout_mask
from ..session import new_job_dir
from ..sources import snapshots
from ..sources.tables import ALERT_MESSAGES, RULE_SETS, SCORED_ROWS, TX_MESSAGES, VERDICTS, read_table
from . import REPORT_CLOCK
from .history_jobs import latest_scored_rows, latest_verdicts
from .scoring_jobs import raw_records
from .topic_reports import kept


def point_in_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training table of the fraud model: what was known when each stored transaction took place, and its verdict."""
    rows = latest_scored_rows(spark, base_dir, ["transaction_id", "ts", "user_id", "card_id", "amount", "device_id"])
    found = history.point_in_time_features(rows.where("ts is not null"), read_table(spark, base_dir, VERDICTS))
    labels = latest_verdicts(spark, base_dir).select("transaction_id", (F.col("verdict") == "fraud").cast("int").alias("label"))
    return found.join(labels.hint("merge"), "transaction_id", "left")


def live_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each broker day's transactions are from the stored history, to tell when rules and model need renewal."""
    live = sc.score(kept(spark, base_dir), keep=["kafka_ts"]).withColumn("day", utc_date("kafka_ts"))
    return drift_by_day(live, latest_scored_rows(spark, base_dir))


def tune_rules_from_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next rule version, chosen on training verdicts, beside the newest stored one.

    Of all stored versions and tried combinations the one with the best F1
    wins, the first of equals. Held-out verdicts only measure it.
    """
    stored = sc.load_rules(read_table(spark, base_dir, RULE_SETS))
    labels = latest_verdicts(spark, base_dir).select("transaction_id", (F.col("verdict") == "fraud").cast("int").alias("label"))
    cases = latest_scored_rows(spark, base_dir, ["transaction_id", "amount", "is_high_risk_country"]).join(
        labels, "transaction_id").withColumn("heldout", heldout_mask())
    rules = stored + tuning.candidate_rules()
    f1 = {r.place: (r.train_f1, r.heldout_f1) for r in tuning.f1_of_rules(cases, rules).collect()}  # one row a rule set
    best = max(range(len(rules)), key=lambda i: (f1.get(i, (None,))[0] or 0.0, -i))
    newest = max(range(len(stored)), key=lambda i: (stored[i].valid_from, stored[i].rule_version), default=None)
    row = (max((r.rule_version for r in stored), default=0) + 1, *(float(getattr(rules[best], p)) for p in sc.RULE_PARAMETERS),
           *f1.get(best, (None, None)), *f1.get(newest, (None, None)))
    names = [*sc.RULE_PARAMETERS, "train_f1", "heldout_f1", "train_f1_before", "heldout_f1_before"]
    return spark.createDataFrame([row], "rule_version int, " + ", ".join(f"{n} double" for n in names))


def _identified(name: str, table: DataFrame) -> DataFrame:
    """A stored table with the transaction and user that each row names."""
    if name == VERDICTS:
        return table.withColumn("_tx", F.col("transaction_id"))
    if name == SCORED_ROWS:
        return table.withColumn("_tx", F.col("transaction_id")).withColumn("_user", F.col("user_id"))
    text = F.col("value").cast("string")
    if name == TX_MESSAGES:
        parsed = msg.parse_transactions(table.withColumn("_json", text), "_json", keep=table.columns)
        return parsed.select(*table.columns, F.col("transaction_id").alias("_tx"), F.col("user_id").alias("_user"))
    fields = lq.extract_alert_fields(table.select(F.struct(*table.columns).alias("_row"), F.when(
        lq.is_valid_alert(F.col("value")), text).alias("value")), keep=["_row"])
    return fields.select("_row.*", F.nullif("tx_id", F.lit("")).alias("_tx"), F.nullif("user_id", F.lit("")).alias("_user"))


def erase_user_data(spark: SparkSession, base_dir: str, user_id: str = "user_1", store: str | None = None) -> DataFrame:
    """Erase a user from all four tables in one commit to ``store``; returns how many rows went, by table and transaction.

    ``store`` holds the tables as earlier runs left them; before the first run
    they are taken from ``base_dir``.
    """
    store = store or new_job_dir(spark, "stored_tables")
    names = (TX_MESSAGES, SCORED_ROWS, ALERT_MESSAGES, VERDICTS)
    tables = snapshots.read_tables(spark, store) or {n: read_table(spark, base_dir, n) for n in names}
    marked = erasure.mark_user_rows({n: _identified(n, tables[n]) for n in names}, user_id)
    log = [t.where("_erase").groupBy(F.lit(n).alias("table_name"), F.col("_tx").alias("transaction_id")).agg(
        F.count(F.lit(1)).alias("rows_erased")) for n, t in marked.items()]
    left = {n: t.where(~F.col("_erase")).select(*tables[n].columns) for n, t in marked.items()}
    snapshots.commit_tables({**left, "deletion_log": reduce(DataFrame.unionByName, log)}, store)
    return snapshots.read_tables(spark, store)["deletion_log"]


def refresh_merchant_summaries(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Daily summary per merchant, brought up to date instalment by instalment: the stored rows, then each broker day."""
    store, folder = store or new_job_dir(spark, "merchant_summaries"), new_job_dir(spark, "scored_by_day")
    live = sc.score(msg.parse_records(raw_records(spark, base_dir), keep=["kafka_ts"]), keep=["kafka_ts"])
    live.select(*summaries.READ, utc_date("kafka_ts").cast("string").alias("instalment")).write.partitionBy("instalment").parquet(folder)
    arrived = spark.read.schema("merchant string, ts timestamp, card_id string, amount double, score double, instalment string").parquet(folder)
    summaries.add_instalment(read_table(spark, base_dir, SCORED_ROWS), "stored", store)
    for row in arrived.select("instalment").distinct().orderBy("instalment").collect():  # one a day
        summaries.add_instalment(arrived.where(F.col("instalment") == row.instalment), row.instalment, store)
    return summaries.read_summary(spark, store)


def common_point_of_compromise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants and days whose cards turned fraudulent later more often than other cards used that day."""
    rows = latest_scored_rows(spark, base_dir, ["transaction_id", "ts", "card_id", "merchant"]).where(
        "ts is not null and card_id is not null").withColumn("day", utc_date("ts"))
    fraud = latest_verdicts(spark, base_dir).where("verdict = 'fraud'").select("transaction_id")
    turned = rows.join(fraud, "transaction_id").groupBy("card_id").agg(F.min("day").alias("turned"))
    uses = rows.select("merchant", "day", "card_id").distinct().join(turned, "card_id", "left").where("turned is null or turned > day")
    counts = [F.count(F.lit(1)).alias("cards"), F.count("turned").alias("later_fraud_cards")]
    by_day = uses.select("day", "card_id", "turned").distinct().groupBy("day").agg(*counts)
    usual = by_day.select("day", (F.col("later_fraud_cards") / F.col("cards")).alias("usual"))
    return uses.groupBy("merchant", "day").agg(*counts).join(usual, "day").select(
        "merchant", "day", "cards", "later_fraud_cards",
        F.try_divide(F.col("later_fraud_cards") / F.col("cards"), "usual").alias("lift"))


def recover_misread_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records that were read wrongly for small errors in writing, repaired and scored anew; missed alerts are published."""
    out_dir = out_dir or new_job_dir(spark, "recovered")
    repaired = repair.repair_messages(msg.decode(raw_records(spark, base_dir), keep=["record_id"]))
    repaired.write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    al.encode_alerts(rows.where("missed_alert").withColumn("ingest_ts", F.current_timestamp())).write.text(f"{out_dir}/alerts")
    return rows


def audit_sample_to_label_queue(spark: SparkSession, base_dir: str, per_day: int = 20, seed: int = 1,
                                now: datetime | str | None = REPORT_CLOCK, queue_dir: str | None = None) -> DataFrame:
    """Queue ``per_day`` transactions of each day that raised no alert, drawn at random, so that labels cover them too.

    ``weight`` tells how many eligible transactions each drawn one stands for.
    """
    queue_dir = queue_dir or new_job_dir(spark, "audit_queue")
    rows = latest_scored_rows(spark, base_dir).where("score < 1.0 and ts is not null").join(
        latest_verdicts(spark, base_dir).select("transaction_id"), "transaction_id", "left_anti").withColumn("day", utc_date("ts"))
    # The smallest of random numbers are drawn, first within parts of a day, so that no task ranks all of a busy one.
    draw = F.xxhash64(F.lit(seed), "transaction_id")
    ranked = rows.withColumn("_draw", draw).withColumn("_part", F.pmod("_draw", F.lit(64)))
    for keys in (["day", "_part"], ["day"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("_draw", "transaction_id"))
        ranked = ranked.withColumn("_place", place).where(F.col("_place") <= per_day)
    drawn = ranked.groupBy("day").agg(F.count(F.lit(1)).alias("_drawn")).join(
        rows.groupBy("day").agg(F.count(F.lit(1)).alias("eligible")), "day")
    ranked.join(drawn, "day").withColumn("weight", F.col("eligible") / F.col("_drawn")).write.parquet(f"{queue_dir}/rows")
    queued = spark.read.parquet(f"{queue_dir}/rows")
    fields = lq.extract_alert_fields(al.encode_alerts(queued))
    lq.label_lines(lq.label_rows(fields, now)).write.mode("append").text(f"{queue_dir}/lines")
    return queued.select("transaction_id", "day", "score", "eligible", "weight")


def weekly_retraining_backtest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What a model retrained every Monday would have said of each stored transaction.

    ``<out_dir>/report`` compares it with the rule score, week by week, on all
    transactions that got a verdict since.
    """
    out_dir = out_dir or new_job_dir(spark, "backtest")
    stored = latest_scored_rows(spark, base_dir).where("ts is not null")
    scored = backtest.backtest(stored, read_table(spark, base_dir, VERDICTS), out_dir)
    labels = latest_verdicts(spark, base_dir).select("transaction_id", (F.col("verdict") == "fraud").cast("int").alias("label"))
    rule = stored.select("transaction_id", "score")
    cases = scored.join(rule.hint("merge"), "transaction_id").join(labels.hint("merge"), "transaction_id")
    backtest.auc_by_week(cases, ["fraud_probability", "score"]).write.parquet(f"{out_dir}/report")
    return scored.select("transaction_id", "week", "training_rows", "fraud_probability")
