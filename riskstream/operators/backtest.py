"""What weekly retraining would have predicted: each week scored by a model that knows only earlier labels."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_DAY, utc_date
from .dedupe import latest_verdicts
from .history import point_in_time_features, totals_before
from .model import MISSING, ROW_FEATURES, with_row_features

PAST_FEATURES = ["card_prior", "card_prior_avg", "device_prior_users", "device_prior_frauds"]
SCORED = "transaction_id string, training_rows long, fraud_probability double, week date"
ROWS_PER_PARTITION = 100_000


def monday(ts: str) -> Column:
    """The Monday (UTC) that begins the week of a timestamp."""
    return F.trunc(utc_date(ts), "week")


def start_of(day: Column) -> Column:
    """The moment a date begins in UTC."""
    return F.timestamp_micros(F.unix_date(day) * F.lit(MICROS_PER_DAY))


def weekly_labels(verdicts: DataFrame) -> DataFrame:
    """Each week's last word on a transaction, dated to the last moment of that week, when retraining takes it up."""
    week = verdicts.where("labelled_at is not null").withColumn("week", monday("labelled_at"))
    by_week = latest_verdicts(week.withColumn("transaction_id", F.struct("transaction_id", "week")))
    after = F.unix_micros(start_of(F.date_add(F.col("transaction_id.week"), 7)))
    return by_week.select("transaction_id.transaction_id", "verdict", F.timestamp_micros(after - 1).alias("labelled_at"))


def weekly_features(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Features of each transaction from its own fields, earlier transactions, and labels given before its week.

    ``transactions`` are stored rows, one per id and with an event time.
    ``labels`` holds a transaction's own labels, one a week, for :func:`label_by`.
    """
    weekly = weekly_labels(verdicts)
    past = point_in_time_features(transactions, weekly).drop("ts")
    # Labels grow with the transactions, so they are shuffled, however small their files are.
    own = weekly.groupBy("transaction_id").agg(
        F.collect_list(F.struct("labelled_at", (F.col("verdict") == "fraud").alias("fraud"))).alias("labels")).hint("merge")
    rows = with_row_features(transactions).join(past, "transaction_id").join(own, "transaction_id", "left")
    return rows.select("transaction_id", monday("ts").alias("week"), "score", "labels", *ROW_FEATURES,
                       *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in PAST_FEATURES])


def label_by(week: date) -> Column:
    """A transaction's label as it stood when the week began: 1 for fraud, 0 for legit, null without one."""
    given = F.filter("labels", lambda x: x.labelled_at < start_of(F.lit(week)))
    return F.array_max(given).getField("fraud").cast("double")


def _score_week(features: DataFrame, week: date, seed: int) -> DataFrame:
    """The week's rows, scored by a forest grown on earlier transactions with a verdict by then."""
    cases = features.where(F.col("week") < F.lit(week)).withColumn("label", label_by(week)).drop("labels").where("label is not null")
    counts = {r.label: r["count"] for r in cases.groupBy("label").count().collect()}
    rows, total = features.where(F.col("week") == F.lit(week)), sum(counts.values())
    if len(counts) < 2:
        scored = rows.withColumn("fraud_probability", F.lit(None).cast("double"))
    else:
        vectors = VectorAssembler(inputCols=[*ROW_FEATURES, *PAST_FEATURES], outputCol="features")
        # Trees draw their samples by partition and order, so these must follow from the cases alone.
        cases = cases.repartition(1 + total // ROWS_PER_PARTITION, "transaction_id").sortWithinPartitions("transaction_id")
        forest = RandomForestClassifier(labelCol="label", numTrees=60, maxDepth=7, minInstancesPerNode=5, seed=seed)
        scored = forest.fit(vectors.transform(cases)).transform(vectors.transform(rows)).withColumn(
            "fraud_probability", vector_to_array("probability")[1])
    return scored.select("transaction_id", F.lit(total).cast("long").alias("training_rows"), "fraud_probability")


def backtest(transactions: DataFrame, verdicts: DataFrame, folder: str, parallel: int = 4, seed: int = 7) -> DataFrame:
    """Probability of fraud for each transaction: ``transaction_id, training_rows, fraud_probability, week``.

    One model is trained for each week with transactions, ``parallel`` of them
    at a time, and its scores are written below ``folder``, which must be new.
    The probability is null where earlier labels lack fraud or legit.
    """
    spark = transactions.sparkSession
    weekly_features(transactions, verdicts).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    weeks = [r.week for r in features.select("week").distinct().collect()]
    if not weeks:
        return spark.createDataFrame([], SCORED)

    def write(week: date) -> None:
        _score_week(features, week, seed).write.parquet(f"{folder}/scored/week={week}")

    with ThreadPoolExecutor(parallel) as pool:
        list(pool.map(write, sorted(weeks)))
    return spark.read.schema(SCORED).parquet(f"{folder}/scored")


def auc_by_week(cases: DataFrame, measures: list[str]) -> DataFrame:
    """Area under the ROC curve of each measure, ties counted half: ``week, measure, frauds, legits, auc``.

    ``cases`` has ``week``, ``label`` (1 for fraud) and the measures; null ones
    are left out. The area is null for a week without frauds or legits.
    """
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
    points = (cases.select("week", "label", values.alias("_v")).select("week", "label", "_v.*").where("value is not null")
              .groupBy("week", "measure", "value").agg(
                  F.sum(F.col("label").cast("long")).alias("frauds"), F.sum(1 - F.col("label").cast("long")).alias("legits")))
    below = totals_before(points.drop("frauds"), ["week", "measure"], "value", F.floor(F.col("value") * 100))
    joined = points.join(below.withColumnRenamed("legits", "lower"), ["week", "measure", "value"])
    wins = F.sum(F.col("frauds") * (F.col("lower") + F.col("legits") / 2))
    return joined.groupBy("week", "measure").agg(
        F.sum("frauds").alias("frauds"), F.sum("legits").alias("legits"),
        F.try_divide(wins, F.sum("frauds") * F.sum("legits")).alias("auc"))
