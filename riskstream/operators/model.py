"""Fraud model from analyst verdicts: features, training, scoring, AUC.

Features come from the stored scored rows: the transaction's own fields and
counts over the whole table per device, card, user and IP (for example how
many distinct users share the device). The counts are computed once as
per-entity tables and joined back, so they scale with the number of
entities, not with pairs of transactions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_HOUR, utc_date

# Entity count tables: (key column, count name, distinct column or None).
ENTITY_COUNTS = [
    ("device_id", "device_transactions", None),
    ("device_id", "device_users", "user_id"),
    ("device_id", "device_cards", "card_id"),
    ("card_id", "card_transactions", None),
    ("card_id", "card_devices", "device_id"),
    ("user_id", "user_transactions", None),
    ("user_id", "user_cards", "card_id"),
    ("ip", "ip_transactions", None),
]
ROW_FEATURES = ["amount_f", "amount_nan", "high_risk", "large_flag", "rule_score", "hour", "weekday"]
FEATURES = ROW_FEATURES + [name for _, name, _ in ENTITY_COUNTS]
MISSING = -1.0


def entity_count_tables(base: DataFrame) -> dict[str, DataFrame]:
    """Per-entity counts over the base rows, one small table per key."""
    tables: dict[str, list] = {}
    for key, name, distinct in ENTITY_COUNTS:
        agg = (F.count(F.lit(1)) if distinct is None else F.countDistinct(distinct)).alias(name)
        tables.setdefault(key, []).append(agg)
    return {key: base.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
            for key, aggs in tables.items()}


def with_row_features(rows: DataFrame) -> DataFrame:
    """Add the features that a transaction's own fields give (nulls become a sentinel value)."""
    amount = F.col("amount")
    return rows.select(
        "*",
        F.when(amount.isNull() | F.isnan(amount), F.lit(MISSING)).otherwise(amount).alias("amount_f"),
        F.when(F.isnan(amount), 1.0).otherwise(0.0).alias("amount_nan"),
        F.when(F.col("is_high_risk_country"), 1.0).otherwise(0.0).alias("high_risk"),
        F.col("large_amount_flag").cast("double").alias("large_flag"),
        F.col("score").cast("double").alias("rule_score"),
        F.coalesce(F.pmod(F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("double"),
                   F.lit(MISSING)).alias("hour"),
        F.coalesce(F.dayofweek(utc_date("ts")).cast("double"), F.lit(MISSING)).alias("weekday"),
    )


def with_features(rows: DataFrame, count_tables: dict[str, DataFrame]) -> DataFrame:
    """Add the model's feature columns: a transaction's own and the counts of its entities."""
    out = with_row_features(rows)
    for key, table in count_tables.items():
        out = out.join(table, key, "left")
    for _, name, _ in ENTITY_COUNTS:
        out = out.withColumn(name, F.coalesce(F.col(name).cast("double"), F.lit(0.0)))
    return out


def heldout_mask(transaction_id: str = "transaction_id"):
    """Held-out cases: ids ending in 0, 1, 2 or 3; the rest train."""
    return F.substring(F.col(transaction_id), -1, 1).isin("0", "1", "2", "3")


@dataclass
class TrainedModel:
    """A fitted pipeline and its ordered features; or, learned from one class or none, the same probability for all."""

    model: PipelineModel | None
    features: list[str]
    constant: float | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted pipeline, if any, and beside it the ordered feature list."""
        if self.model:
            self.model.write().overwrite().save(f"{path}/pipeline")
        spark.createDataFrame([(json.dumps(self.features), self.constant)], "features string, constant double").coalesce(1).write.mode(
            "overwrite").option("ignoreNullFields", "false").json(f"{path}/features")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TrainedModel":
        row = spark.read.schema("features string, constant double").json(f"{path}/features").first()
        model = PipelineModel.load(f"{path}/pipeline") if row.constant is None else None
        return TrainedModel(model, json.loads(row.features), row.constant)


def train(labelled: DataFrame, seed: int = 7, max_iter: int = 30, max_depth: int = 4) -> TrainedModel:
    """Fit gradient-boosted trees on ``label`` (1 fraud, 0 legit) and the features.

    Without both labels there is nothing to tell apart: everything then gets
    the share of fraud, one more case of either label counted in.
    """
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return TrainedModel(None, list(FEATURES), (counts.get(1.0, 0) + 1) / (sum(counts.values()) + 2))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                        seed=seed, stepSize=0.1, subsamplingRate=0.8)
    return TrainedModel(Pipeline(stages=[assembler, gbt]).fit(labelled), list(FEATURES))


def fraud_probability(model: TrainedModel, rows: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` (probability of the fraud class)."""
    if model.model is None:
        return rows.withColumn("fraud_probability", F.lit(model.constant))
    scored = model.model.transform(rows)
    return scored.withColumn("fraud_probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def area_under_roc(df: DataFrame, score_col: str, label_col: str = "label") -> float:
    """Exact area under the ROC curve, tied scores counted half.

    Spark's evaluator sorts scores in a distributed way; with ``numBins=0``
    it keeps every distinct threshold instead of down-sampling.
    """
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(df.select(F.col(score_col).cast("double").alias(score_col),
                                       F.col(label_col).cast("double").alias(label_col))))
