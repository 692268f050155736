"""Reports over the raw transaction topic: data quality, activity, behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import as_object_map, is_json_object
from ..functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_time, seconds_between, utc_date
from ..operators import behaviour as bh
from ..operators import dedupe as dd
from ..operators import messages as msg
from ..operators import scoring as sc
from ..schemas import KNOWN_CURRENCIES, TRANSACTION_COLUMNS
from .scoring_jobs import raw_records, scored_records

_META = ["record_id", "kafka_ts", "kafka_partition", "kafka_offset"]


def parsed_with_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.parse_records(raw_records(spark, base_dir), keep=_META)


def kept(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One parsed record per transaction id: the earliest copy on the topic.

    ``columns`` limits the carried fields, so JSON parsing and the shuffle
    touch only what the report uses.
    """
    p = parsed_with_meta(spark, base_dir)
    carry = None if columns is None else _META + [c for c in columns if c not in _META]
    return dd.kept_transactions(p, carry)


def not_nan(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


# --- data quality ----------------------------------------------------------

def dedupe_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per transaction id: kept record, its broker time, copies."""
    return dd.dedupe_transactions(parsed_with_meta(spark, base_dir))


def parse_error_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per broker hour: null payloads, non-objects and all-null parses."""
    raw = raw_records(spark, base_dir)
    text = F.col("value").cast("string")
    parsed = msg.parse_transactions(
        raw.select("kafka_ts", "value", text.alias("json_str")), keep=["kafka_ts", "value", "json_str"])
    all_null = F.lit(True)
    for c in TRANSACTION_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    per = parsed.groupBy(floor_time("kafka_ts", MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), True)).alias("null_values"),
        F.count(F.when(F.col("value").isNotNull() & ~is_json_object(F.col("json_str")), True)).alias("not_objects"),
        F.count(F.when(all_null, True)).alias("all_null"))
    return per.withColumn("all_null_share", F.col("all_null") / F.col("records"))


def schema_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level keys seen in raw JSON objects, in how many, and in how many null."""
    members = raw_records(spark, base_dir).select(as_object_map(F.col("value").cast("string")).alias("m"))
    keys = members.where(F.col("m").isNotNull()).select("m", F.explode(F.array_distinct(F.map_keys("m"))).alias("key_name"))
    pairs = keys.select("key_name", F.col("m")[F.col("key_name")].alias("v"))
    return pairs.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("v").isNull(), True)).alias("null_values")).withColumn(
        "known", F.col("key_name").isin(*TRANSACTION_COLUMNS))


def field_null_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of parsed rows in which each transaction field is null."""
    fields = [c for c in TRANSACTION_COLUMNS if c != "timestamp"] + ["ts"]
    p = parsed_with_meta(spark, base_dir)
    wide = p.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count(F.when(F.col(c).isNull(), True)).alias(c) for c in fields])
    stacked = wide.select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("nulls")) for c in fields])).alias("f"))
    return stacked.select("f.field", "f.nulls", "rows", F.try_divide("f.nulls", "rows").alias("null_share"))


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per broker day: how far event time trails arrival, late and early counts."""
    p = parsed_with_meta(spark, base_dir).select("kafka_ts", "ts")
    lag = seconds_between("kafka_ts", "ts")
    return p.groupBy(utc_date("kafka_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("ts").alias("with_ts"),
        F.count(F.when(lag > 60, True)).alias("late_1m"),
        F.count(F.when(lag > 3600, True)).alias("late_1h"),
        F.count(F.when(lag > 86400, True)).alias("late_1d"),
        F.count(F.when(lag < 0, True)).alias("ahead"),
        F.max(lag).alias("max_lag_s"))


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: offsets present, holes and repeats.

    Holes are counted without ordering a partition's offsets in one task: an
    offset starts a run when offset-1 is absent (an anti-join on the full
    key, spread over all tasks); gaps = runs - 1, and the absent offsets are
    the span minus the distinct offsets.
    """
    keys = ["topic", "kafka_partition"]
    raw = raw_records(spark, base_dir).select(*keys, "kafka_offset")
    totals = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"),
                                    F.min("kafka_offset").alias("min_offset"),
                                    F.max("kafka_offset").alias("max_offset"))
    present = raw.distinct()
    after = present.select(*keys, (F.col("kafka_offset") + 1).alias("kafka_offset"))
    runs = present.join(after, keys + ["kafka_offset"], "left_anti").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"))
    distinct = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_offsets"))
    out = totals.join(distinct, keys).join(runs, keys)
    return out.select(*keys, "records", "min_offset", "max_offset", "distinct_offsets",
                      (F.col("runs") - 1).alias("gaps"),
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
                      (F.col("records") - F.col("distinct_offsets")).alias("repeated"))


# --- activity summaries ----------------------------------------------------

def daily_alert_rate_by_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event day and merchant: scored transactions and the share that alerted."""
    s = scored_records(spark, base_dir)
    per = s.groupBy(utc_date("ts").alias("day"), "merchant").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("score") >= 1.0, True)).alias("alerts"))
    return per.withColumn("alert_share", F.col("alerts") / F.col("transactions"))


def user_spend_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily spend per user and currency, no conversion."""
    k = kept(spark, base_dir, ["user_id", "ts", "currency", "amount"]).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return k.groupBy("user_id", utc_date("ts").alias("day"), "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("amount_sum"),
        F.max("amount").alias("max_amount"))


def top_users_by_volume(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` users sending the most raw records (ties by user id)."""
    p = parsed_with_meta(spark, base_dir).where(F.col("user_id").isNotNull())
    per = p.groupBy("user_id").agg(F.count(F.lit(1)).alias("records"),
                                   F.countDistinct("card_id").alias("cards"),
                                   F.sum("amount").alias("amount_sum"))
    # A top-k sort keeps k rows per task; the rank window then sees only the
    # k rows the limit kept, so its single partition is bounded by k.
    top = per.orderBy(F.col("records").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("records").desc(), F.col("user_id").asc())).cast("int"))
    return ranked.select("rank", "user_id", "records", "cards", "amount_sum")


def device_sharing(spark: SparkSession, base_dir: str, min_users: int = 3) -> DataFrame:
    """Devices used by at least ``min_users`` distinct users."""
    p = parsed_with_meta(spark, base_dir).where(F.col("device_id").isNotNull() & F.col("user_id").isNotNull())
    per = p.groupBy("device_id").agg(F.countDistinct("user_id").alias("users"),
                                     F.countDistinct("card_id").alias("cards"),
                                     F.count(F.lit(1)).alias("records"))
    return per.where(F.col("users") >= min_users)


IPV4_PATTERN = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\z"


def ip_prefix_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity per /24 prefix of well-formed IPv4 sender addresses."""
    k = kept(spark, base_dir, ["ip", "user_id", "card_id"])
    octets = [F.regexp_extract("ip", IPV4_PATTERN, i) for i in range(1, 5)]
    valid = F.col("ip").rlike(IPV4_PATTERN)
    for o in octets:
        valid = valid & (o.cast("int") <= 255)
    with_prefix = k.where(valid).withColumn("prefix", F.concat_ws(".", *octets[:3]))
    return with_prefix.groupBy("prefix").agg(F.count(F.lit(1)).alias("transactions"),
                                             F.countDistinct("user_id").alias("users"),
                                             F.countDistinct("card_id").alias("cards"))


def amount_histogram(spark: SparkSession, base_dir: str, width: float = 50.0) -> DataFrame:
    """Raw records per amount bucket of ``width`` and how many alerted."""
    s = scored_records(spark, base_dir).where(not_nan("amount"))
    bucket = (F.floor(F.col("amount") / F.lit(width)) * F.lit(width)).cast("double")
    return s.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("score") >= 1.0, True)).alias("alerts"))


def currency_amount_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per currency text: counts and amount range, exposing bad codes."""
    k = kept(spark, base_dir, ["currency", "amount"])
    finite = F.when(not_nan("amount"), F.col("amount"))
    return k.groupBy("currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min(finite).alias("amount_min"),
        F.max(finite).alias("amount_max"),
        F.count(F.when(F.isnan("amount"), True)).alias("nan_amounts"),
        F.count(F.when(F.col("amount") < 0, True)).alias("negative_amounts")).withColumn(
        "known", F.coalesce(F.col("currency").isin(*KNOWN_CURRENCIES), F.lit(False)))


# --- approximate aggregates ------------------------------------------------

def distinct_cards_per_merchant_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per merchant: exact records and a HyperLogLog++ estimate of distinct cards."""
    p = parsed_with_meta(spark, base_dir).where(F.col("card_id").isNotNull())
    return p.groupBy("merchant").agg(F.count(F.lit(1)).alias("records"),
                                     F.approx_count_distinct("card_id", rsd).alias("cards_approx"))


def amount_quantiles_by_currency(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per currency text: exact count and approximate 50/90/99th percentiles."""
    k = kept(spark, base_dir, ["currency", "amount"]).where(not_nan("amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per = k.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("currency", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def heavy_hitter_users(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Users sending at least ``share`` of all raw records.

    Counts per user are combined map-side, so the result is exact; the total
    is a scalar subquery computed once inside the same plan.
    """
    p = parsed_with_meta(spark, base_dir).where(F.col("user_id").isNotNull()).select("user_id")
    total = p.agg(F.count(F.lit(1)).alias("n"))
    per = p.groupBy("user_id").agg(F.count(F.lit(1)).alias("records_est"))
    return per.where(F.col("records_est") >= F.lit(share) * total.scalar())


def sample_mask(key: str, fraction: float, seed: int):
    """Deterministic Bernoulli sample: a record is in when its seeded hash falls
    under ``fraction``. Independent of partitioning, so re-runs agree."""
    h = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30))
    return h < F.lit(int(fraction * (1 << 30)))


def alert_share_estimate(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                         seed: int = 42) -> DataFrame:
    """Per broker day: alert share estimated from a fixed-rate sample of records."""
    s = scored_records(spark, base_dir, keep=["record_id", "kafka_ts"])
    sample = s.where(sample_mask("record_id", fraction, seed))
    per = sample.groupBy(utc_date("kafka_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("sampled"),
        F.count(F.when(F.col("score") >= 1.0, True)).alias("_alerts"))
    return per.select("day", "sampled", (F.col("_alerts") / F.col("sampled")).alias("alert_share_est"))


# --- per-card and per-user behaviour --------------------------------------

def amount_zscore_by_card(spark: SparkSession, base_dir: str, min_n: int = 10,
                          z_limit: float = 3.0) -> DataFrame:
    """Transactions whose amount is more than ``z_limit`` deviations from the card's mean."""
    k = kept(spark, base_dir, ["card_id", "amount"]).where(F.col("card_id").isNotNull() & not_nan("amount")).select(
        "transaction_id", "card_id", "amount")
    stats = k.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"), F.avg("amount").alias("card_mean"),
                                     F.stddev_samp("amount").alias("card_stddev"))
    stats = stats.where((F.col("n") >= min_n) & (F.col("card_stddev") > 0))
    z = (F.col("amount") - F.col("card_mean")) / F.col("card_stddev")
    return (k.join(stats, "card_id").withColumn("z", z).where(F.abs(F.col("z")) > z_limit)
            .select("transaction_id", "card_id", "amount", "card_mean", "card_stddev", "z"))


def first_device_for_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """First use of each card on each device, with use counts."""
    k = kept(spark, base_dir, ["card_id", "device_id", "ts"]).where(
        F.col("card_id").isNotNull() & F.col("device_id").isNotNull() & F.col("ts").isNotNull())
    pairs = k.groupBy("card_id", "device_id").agg(
        F.min(F.struct("ts", "transaction_id")).alias("_f"), F.count(F.lit(1)).alias("uses"))
    per_card = pairs.groupBy("card_id").agg(F.count(F.lit(1)).alias("card_devices"))
    return pairs.join(per_card, "card_id").select(
        "card_id", "device_id", F.col("_f.ts").alias("first_ts"),
        F.col("_f.transaction_id").alias("transaction_id"), "uses", "card_devices")


def card_velocity_windows(spark: SparkSession, base_dir: str, minutes: int = 10,
                          min_transactions: int = 3) -> DataFrame:
    """Per card, tumbling event-time windows holding at least ``min_transactions``."""
    k = kept(spark, base_dir, ["card_id", "ts", "amount", "device_id", "merchant"]).where(
        F.col("card_id").isNotNull() & F.col("ts").isNotNull())
    per = k.groupBy("card_id", F.window("ts", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount_sum"),
        F.countDistinct("device_id").alias("devices"), F.countDistinct("merchant").alias("merchants"))
    return per.where(F.col("transactions") >= min_transactions).select(
        "card_id", F.col("w.start").alias("window_start"), "transactions", "amount_sum", "devices", "merchants")


def card_velocity_sliding(spark: SparkSession, base_dir: str, minutes: int = 60,
                          slide_minutes: int = 5, min_transactions: int = 5) -> DataFrame:
    """Per card, sliding event-time windows holding at least ``min_transactions``.

    Rows are summed per slide first, and only the sums are copied into the
    windows over them; ``minutes`` is a multiple of ``slide_minutes``.
    """
    if minutes % slide_minutes:
        raise ValueError("minutes must be a multiple of slide_minutes")
    k = kept(spark, base_dir, ["card_id", "ts", "amount"]).where(
        F.col("card_id").isNotNull() & F.col("ts").isNotNull())
    slides = k.groupBy("card_id", F.unix_micros(F.window("ts", f"{slide_minutes} minutes").start).alias("_t")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"))
    slide, length = slide_minutes * MICROS_PER_MINUTE, minutes * MICROS_PER_MINUTE
    starts = F.sequence(F.col("_t") - F.lit(length - slide), F.col("_t"), F.lit(slide))
    per = slides.select("card_id", "_n", "_sum", F.explode(starts).alias("_start")).groupBy("card_id", "_start").agg(
        F.sum("_n").alias("transactions"), F.sum("_sum").alias("amount_sum"))
    return per.where(F.col("transactions") >= min_transactions).select(
        "card_id", F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(length)).alias("window_end"), "transactions", "amount_sum")


def user_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's transactions grouped into sessions split by ``gap_minutes`` of inactivity."""
    gap = gap_minutes * MICROS_PER_MINUTE
    k = kept(spark, base_dir, ["user_id", "ts", "card_id", "amount"]).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "ts", "card_id", "amount")
    chained = bh.assign_gap_chains(k, "user_id", "ts", gap, break_at_gap=True)
    per = chained.groupBy("user_id", F.col("chain_start").alias("session_start")).agg(
        F.max("ts").alias("_last"), F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("card_id").alias("cards"), F.sum("amount").alias("amount_sum"))
    return per.select("user_id", "session_start",
                      F.timestamp_micros(F.unix_micros("_last") + F.lit(gap)).alias("session_end"),
                      "transactions", "cards", "amount_sum")


def card_testing_bursts(spark: SparkSession, base_dir: str, max_amount: float = 6.0,
                        gap_minutes: int = 5, min_transactions: int = 8) -> DataFrame:
    """Runs of small payments on one card, each within ``gap_minutes`` of the previous."""
    k = kept(spark, base_dir, ["card_id", "ts", "device_id", "amount"]).where(
        F.col("card_id").isNotNull() & F.col("ts").isNotNull()
        & (F.col("amount") >= 0) & (F.col("amount") < max_amount) & ~F.isnan("amount")).select(
        "card_id", "ts", "device_id", "amount")
    chained = bh.assign_gap_chains(k, "card_id", "ts", gap_minutes * MICROS_PER_MINUTE, break_at_gap=False)
    per = chained.groupBy("card_id", F.col("chain_start").alias("burst_start")).agg(
        F.max("ts").alias("burst_end"), F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("device_id").alias("devices"), F.sum("amount").alias("amount_sum"))
    return per.where(F.col("transactions") >= min_transactions)


def stateful_card_score(spark: SparkSession, base_dir: str, window_minutes: int = 60) -> DataFrame:
    """Each transaction with its card's count and amount over the preceding hour."""
    k = kept(spark, base_dir, ["card_id", "ts", "amount", "is_high_risk_country"]).where(
        F.col("card_id").isNotNull() & F.col("ts").isNotNull())
    rule_score = sc.score_columns(F.col("amount"), F.col("is_high_risk_country"))["score"]
    s = k.select("transaction_id", "card_id", "ts", rule_score.alias("score"), "amount")
    stats = bh.trailing_window_stats(s, "card_id", "ts", "amount", window_minutes * MICROS_PER_MINUTE)
    return stats.select("transaction_id", "card_id", "ts", "score",
                        F.col("prior_count").alias("prior_count_1h"),
                        F.col("prior_sum").alias("prior_amount_1h"))
