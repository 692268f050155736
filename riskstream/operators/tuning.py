"""Propose scoring rules that fit the analysts' verdicts."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scoring import DEFAULT_RULES, RULE_PARAMETERS, Rules, score_by_parameters

WEIGHTS = (0.2, 0.4, 0.6, 0.8, 1.0)
LARGE_ABOVE = tuple(range(500, 1501, 100))
THRESHOLDS = (0.6, 0.8, 1.0, 1.2, 1.4, 1.6)


def candidate_rules() -> list[Rules]:
    """All combinations of weights, large-amount bounds and alert thresholds that are tried."""
    return [replace(DEFAULT_RULES, risk_weight=r, large_weight=w, large_above=float(a), alert_threshold=t)
            for r, w, a, t in product(WEIGHTS, WEIGHTS, LARGE_ABOVE, THRESHOLDS)]


def f1_of_rules(cases: DataFrame, rules: list[Rules]) -> DataFrame:
    """F1 of each rule set, by its place in the list, on training and held-out cases: ``place, train_f1, heldout_f1``.

    ``cases`` has ``amount, is_high_risk_country, label`` (1 for fraud) and
    ``heldout``. Cases that rules can't tell apart are counted first, so that
    each kind is scored once. F1 is null without frauds and alerts.
    """
    risk = F.coalesce("is_high_risk_country", F.lit(False)).alias("is_high_risk_country")
    kinds = cases.groupBy("amount", risk, "label", "heldout").agg(F.count(F.lit(1)).alias("n"))
    schema = "place int, " + ", ".join(f"{p} double" for p in RULE_PARAMETERS)
    table = cases.sparkSession.createDataFrame(
        [(i, *(float(getattr(r, p)) for p in RULE_PARAMETERS)) for i, r in enumerate(rules)], schema)
    # Every rule set meets every kind; the rule sets are few and go to all tasks.
    tried = kinds.withColumn("_all", F.lit(1)).join(F.broadcast(table.withColumn("_all", F.lit(1))), "_all")
    alert = (score_by_parameters() >= F.col("alert_threshold")).cast("int")

    def f1(part):
        right = F.sum(F.when(part, 2 * alert * F.col("label") * F.col("n")).otherwise(0))
        return F.try_divide(right, F.sum(F.when(part, (alert + F.col("label")) * F.col("n")).otherwise(0)))

    return tried.groupBy("place").agg(f1(~F.col("heldout")).alias("train_f1"), f1(F.col("heldout")).alias("heldout_f1"))
