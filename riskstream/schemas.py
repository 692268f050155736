"""Record shapes: raw transaction, scored row, alert, label-queue row."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a raw transaction message, parsed with this schema.
TRANSACTION_FIELDS = [
    ("transaction_id", T.StringType()),
    ("timestamp", T.StringType()),
    ("user_id", T.StringType()),
    ("card_id", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("merchant", T.StringType()),
    ("device_id", T.StringType()),
    ("ip", T.StringType()),
    ("is_high_risk_country", T.BooleanType()),
    ("labels", T.StringType()),
]
TRANSACTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])
TRANSACTION_COLUMNS = [n for n, _ in TRANSACTION_FIELDS]

# Columns of the stored scored table, in order.
SCORED_COLUMNS = [
    "transaction_id", "ts", "user_id", "card_id", "amount", "currency", "merchant",
    "device_id", "ip", "is_high_risk_country", "base_score", "high_risk_flag",
    "large_amount_flag", "score", "ingest_ts",
]
SCORED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("is_high_risk_country", T.BooleanType()),
    T.StructField("base_score", T.DoubleType()),
    T.StructField("high_risk_flag", T.IntegerType()),
    T.StructField("large_amount_flag", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

# Fields of an alert, in the order they are encoded.
ALERT_COLUMNS = [
    "transaction_id", "user_id", "card_id", "amount", "currency", "merchant",
    "device_id", "ip", "score", "ingest_ts",
]
ALERT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

# The seven alert fields the label queue carries, as (json key, column name).
LABEL_FIELDS = [
    ("transaction_id", "tx_id"),
    ("user_id", "user_id"),
    ("card_id", "card_id"),
    ("amount", "amount"),
    ("currency", "currency"),
    ("merchant", "merchant"),
    ("score", "score"),
]
LABEL_ROW_COLUMNS = ["queued_at"] + [c for _, c in LABEL_FIELDS]

# A landed topic record: Kafka's metadata plus the payload bytes.
RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("kafka_ts", T.TimestampType()),
])
ALERT_RECORD_SCHEMA = T.StructType([f for f in RECORD_SCHEMA.fields if f.name != "kafka_key"])

KNOWN_CURRENCIES = ["USD", "EUR", "GBP", "EGP"]
