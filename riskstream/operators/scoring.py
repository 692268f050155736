"""Rule-based risk score: base from the amount plus weighted rule flags."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_DAY, timestamp_literal
from ..schemas import SCORED_COLUMNS


@dataclass(frozen=True)
class Rules:
    """One version of the scoring rules.

    score = min(base_cap, amount / amount_scale)      (0 for a null amount)
          + risk_weight  * [high-risk country]
          + large_weight * [amount > large_above]
    rounded half-up to 3 decimals; a row alerts when score >= alert_threshold.
    NaN amounts count as larger than every number.
    """

    amount_scale: float = 1000.0
    base_cap: float = 1.0
    risk_weight: float = 0.5
    large_weight: float = 0.4
    large_above: float = 700.0
    alert_threshold: float = 1.0
    rule_version: int = 1
    valid_from: datetime | None = None


DEFAULT_RULES = Rules()

# rule_sets columns that carry the parameters of a rule version.
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
RULE_PARAMETERS = ["amount_scale", "base_cap", "risk_weight", "large_weight",
                   "large_above", "alert_threshold"]


def base_score(amount: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """``amount / scale`` capped at ``base_cap``; 0 when amount is null."""
    return (F.when(amount.isNull(), F.lit(0.0))
            .otherwise(F.least(F.lit(float(rules.base_cap)), amount / F.lit(float(rules.amount_scale)))))


def high_risk_flag(is_high_risk_country: Column) -> Column:
    """1 when the country is high risk; 0 when false or null."""
    return F.when(is_high_risk_country, F.lit(1)).otherwise(F.lit(0))


def large_amount_flag(amount: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """1 when amount is strictly above the bound (NaN included); else 0."""
    return F.when(amount > F.lit(float(rules.large_above)), F.lit(1)).otherwise(F.lit(0))


def combine_score(base: Column, risk: Column, large: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Sum the parts in doubles, in this order, and round half-up to 3 places.

    Spark rounds the shortest decimal text of the double, so 0.5005 gives
    0.501 and 0.6174999999999999 gives 0.617.
    """
    return F.round(base + risk * F.lit(float(rules.risk_weight))
                   + large * F.lit(float(rules.large_weight)), 3)


def score_columns(amount: Column, is_high_risk_country: Column,
                  rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """The four score columns for one rule version."""
    base = base_score(amount, rules)
    risk = high_risk_flag(is_high_risk_country)
    large = large_amount_flag(amount, rules)
    return {
        "base_score": base,
        "high_risk_flag": risk,
        "large_amount_flag": large,
        "score": combine_score(base, risk, large, rules),
    }


def score_by_parameters() -> Column:
    """The score of rows that carry a rule set's parameters in columns of these names."""
    amount = F.col("amount")
    base = F.when(amount.isNull(), F.lit(0.0)).otherwise(F.least("base_cap", amount / F.col("amount_scale")))
    large = F.when(amount > F.col("large_above"), F.lit(1)).otherwise(F.lit(0))
    return F.round(base + high_risk_flag(F.col("is_high_risk_country")) * F.col("risk_weight") + large * F.col("large_weight"), 3)


def rules_by_day(days: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """The rule version in force when each ``day`` (UTC) began, with its parameters.

    It is the one with the latest ``valid_from`` by then, the highest number
    on a tie; days before all versions take the earliest one.
    """
    start = F.timestamp_micros(F.unix_date("day") * F.lit(MICROS_PER_DAY))
    rule = F.struct(F.unix_micros("valid_from").alias("since"), "rule_version", *RULE_PARAMETERS)
    current = days.join(rule_sets, F.col("valid_from") <= start).groupBy("day").agg(F.max(rule).alias("_current"))
    first = rule_sets.agg(F.min(rule).alias("_first"))
    return (days.withColumn("_one", F.lit(1)).join(first.withColumn("_one", F.lit(1)), "_one").join(current, "day", "left")
            .select("day", F.coalesce("_current", "_first").alias("_rule")).select("day", "_rule.*").drop("since"))


def with_ingest_time(df: DataFrame, now: datetime | str | None = None) -> DataFrame:
    """Add ``ingest_ts``: ``now`` if given, else the time of the (micro-)batch."""
    return df.withColumn("ingest_ts", timestamp_literal(now))


def scored_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The stored 15 columns in order (``labels`` and wire text dropped)."""
    return df.select(*(keep or []), *SCORED_COLUMNS)


def score(df: DataFrame, rules: Rules = DEFAULT_RULES, now: datetime | str | None = None,
          keep: list[str] | None = None) -> DataFrame:
    """Scored rows: the stored 15-column shape, plus any ``keep`` columns first.

    ``now`` fixes the processing time ``ingest_ts``; by default it is the time
    of the (micro-)batch. ``labels`` and the wire timestamp are dropped.
    """
    parts = score_columns(F.col("amount"), F.col("is_high_risk_country"), rules)
    scored = df.select(*df.columns, *[c.alias(n) for n, c in parts.items()],
                       timestamp_literal(now).alias("ingest_ts"))
    return scored.select(*(keep or []), *SCORED_COLUMNS)


def alert_flag(score_col: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True when the rounded score reaches the rule set's threshold."""
    return score_col >= F.lit(float(rules.alert_threshold))


def rules_from_row(row) -> Rules:
    """Rules from a row of :func:`_rule_rows`."""
    d = row.asDict()
    start = None if d["valid_from"] is None else _EPOCH + timedelta(microseconds=d["valid_from"])
    return Rules(**{k: float(d[k]) for k in RULE_PARAMETERS},
                 rule_version=int(d["rule_version"]), valid_from=start)


def _rule_rows(rule_sets: DataFrame) -> DataFrame:
    """Rule sets as they reach the driver. A timestamp would arrive in the driver's own zone, microseconds don't."""
    return rule_sets.select("rule_version", F.unix_micros("valid_from").alias("valid_from"), *RULE_PARAMETERS)


def load_rules(rule_sets: DataFrame, max_versions: int = 10_000) -> list[Rules]:
    """All rule versions, oldest first.

    Rule sets are configuration: a handful of rows. At most
    ``max_versions + 1`` rows ever reach the driver, so a wrong table fails
    loudly instead of flooding it.
    """
    rows = _rule_rows(rule_sets).limit(max_versions + 1).collect()
    if len(rows) > max_versions:
        raise ValueError(f"rule_sets holds more than {max_versions} versions; that is not configuration")
    rules = [rules_from_row(r) for r in rows]
    return sorted(rules, key=lambda r: (r.valid_from is None, r.valid_from or 0, r.rule_version))


def rules_version(rule_sets: DataFrame, version: int) -> Rules:
    """The parameters of one rule version."""
    rows = _rule_rows(rule_sets.where(F.col("rule_version") == version)).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"rule version {version} is not defined exactly once")
    return rules_from_row(rows[0])


def _validity(rule_sets: DataFrame, default_version: int) -> DataFrame:
    """Rule sets with the days they are in force on, ``since`` and ``until`` when (microseconds).

    The newest one has the day after its first as its last. The default
    version stands on no day (null) as well, for moments before all others.
    """
    rules = rule_sets.select(F.unix_micros("valid_from").alias("since"), "rule_version", *RULE_PARAMETERS)
    # One task sorts the versions, not the records; of versions that start together the highest number holds.
    until = F.lead("since").over(Window.orderBy("since", "rule_version"))
    dated = rules.where("since is not null").withColumn("until", until).where("until is null or until > since")
    last = F.coalesce(_day(F.col("until")), _day(F.col("since")) + 1)
    default = rules.where(F.col("rule_version") == default_version).groupBy("rule_version").agg(
        F.min(F.struct("since", *RULE_PARAMETERS)).alias("_first"))
    return dated.select("*", F.explode(F.sequence(_day(F.col("since")), last)).alias("day")).unionByName(
        default.select("rule_version", *[F.col(f"_first.{p}") for p in RULE_PARAMETERS],
                       *[F.lit(None).cast("long").alias(c) for c in ("since", "until", "day")]))


def _day(micros: Column) -> Column:
    return F.floor(micros / F.lit(MICROS_PER_DAY))


def with_rules_in_force(df: DataFrame, rule_sets: DataFrame, ts: str, fallback_ts: str, default_version: int = 1) -> DataFrame:
    """Add ``rule_version`` and its parameters: those in force at ``ts`` (latest valid_from at or before it).

    When ``ts`` is null or earlier than every version, ``fallback_ts``
    decides; if that finds none either, ``default_version`` applies, with null
    parameters where it isn't defined. There may be any number of versions:
    records meet them by day, in a join whose smaller side Spark broadcasts
    only when it is small.
    """
    ends = rule_sets.agg(F.min(F.unix_micros("valid_from")), F.max(F.unix_micros("valid_from"))).first()
    first, last = (F.lit(end).cast("long") for end in ends)
    moment = F.coalesce(*[F.when(F.unix_micros(c) >= first, F.unix_micros(c)) for c in (ts, fallback_ts)])
    rows = df.withColumn("_at", moment).withColumn("_day", F.least(_day(F.col("_at")), _day(last) + 1))
    # least() skips nulls, so a record without a moment needs its null day back.
    rows = rows.withColumn("_day", F.when(F.col("_at").isNotNull(), F.col("_day")))
    rules = _validity(rule_sets, default_version)
    holds = F.col("_day").eqNullSafe(F.col("day")) & F.coalesce(
        (F.col("since") <= F.col("_at")) & (F.col("until").isNull() | (F.col("_at") < F.col("until"))), F.lit(True))
    return rows.join(rules, holds, "left").select(
        *df.columns, F.coalesce("rule_version", F.lit(default_version)).alias("rule_version"), *RULE_PARAMETERS)
