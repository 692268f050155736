"""Synthetic card transactions, as a table or as a stream, for load tests.

Every field is drawn from the first 8 hex digits of ``md5("<seed>:<field>:<id>")``,
so the same seed gives the same rows whatever the number of partitions or
executors, and the draws can be reproduced outside Spark. ``id`` comes from
``spark.range`` (table) or the rate source (stream), so generation is spread
over the whole cluster.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import timestamp_literal

# Value lists of the producer being simulated.
CURRENCIES = ["USD", "EUR", "GBP", "EGP"]
MERCHANTS = ["store_A", "store_B", "store_C", "online_X"]
USERS, CARDS, DEVICES = 2000, 5000, 3000
HIGH_RISK_SHARE = 0.02
DEFAULT_START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _hash(seed: int, field: str, id_col: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), id_col.cast("string")))


def draw(seed: int, field: str, id_col: Column) -> Column:
    """A uniform integer in [0, 2^32) for this seed, field and id."""
    return F.conv(F.substring(_hash(seed, field, id_col), 1, 8), 16, 10).cast("long")


def _pick(values: list[str], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(u, F.lit(len(values))) + 1).cast("int"))


def _uuid(seed: int, id_col: Column) -> Column:
    h = _hash(seed, "transaction_id", id_col)
    return F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def transaction_columns(id_col: Column, seed: int, ts: Column) -> list[Column]:
    """The transaction fields (with event time ``ts``) drawn for each id."""
    def one_in(n: int, field: str) -> Column:
        return (F.pmod(draw(seed, field, id_col), F.lit(n)) + 1).cast("string")

    return [
        _uuid(seed, id_col).alias("transaction_id"),
        ts.alias("ts"),
        F.concat(F.lit("user_"), one_in(USERS, "user_id")).alias("user_id"),
        F.concat(F.lit("card_"), one_in(CARDS, "card_id")).alias("card_id"),
        (F.pmod(draw(seed, "amount", id_col), F.lit(100001)) / F.lit(100.0)).alias("amount"),
        _pick(CURRENCIES, draw(seed, "currency", id_col)).alias("currency"),
        _pick(MERCHANTS, draw(seed, "merchant", id_col)).alias("merchant"),
        F.concat(F.lit("dev_"), one_in(DEVICES, "device_id")).alias("device_id"),
        F.concat(F.lit("192.168."), F.pmod(draw(seed, "ip_subnet", id_col), F.lit(256)).cast("string"),
                 F.lit("."), (F.pmod(draw(seed, "ip_host", id_col), F.lit(254)) + 1).cast("string")).alias("ip"),
        (draw(seed, "is_high_risk_country", id_col) < F.lit(int(HIGH_RISK_SHARE * 2 ** 32))).alias(
            "is_high_risk_country"),
    ]


def generate_transactions(spark: SparkSession, total: int, seed: int = 0,
                          start: datetime = DEFAULT_START, step_micros: int = 200_000,
                          partitions: int | None = None) -> DataFrame:
    """``total`` transactions; event time is ``start`` plus ``step_micros`` per id."""
    ids = spark.range(0, total, numPartitions=partitions) if partitions else spark.range(0, total)
    ts = F.timestamp_micros(F.unix_micros(timestamp_literal(start)) + F.col("id") * F.lit(step_micros))
    return ids.select(*transaction_columns(F.col("id"), seed, ts))


def generate_stream(spark: SparkSession, rate: int = 5, total: int = 0, seed: int = 0,
                    rows_per_batch: int = 100_000) -> DataFrame:
    """An endless (``total <= 0``) or bounded stream of transactions.

    ``rate`` rows per second through the rate source; ``rate <= 0`` means
    unthrottled, ``rows_per_batch`` rows per micro-batch. Event time is the
    time the row was generated.
    """
    if rate > 0:
        src = spark.readStream.format("rate").option("rowsPerSecond", str(rate)).load()
    else:
        src = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch)).load()
    if total > 0:
        src = src.where(F.col("value") < F.lit(total))
    return src.select(*transaction_columns(F.col("value"), seed, F.col("timestamp")))

