"""Raw transaction messages: decode, parse, event time, encode, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import bare_non_finite, is_json_object, only_object
from ..functions.time import format_utc, parse_iso_timestamp
from ..schemas import SCORED_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

# Wire format of the event time written into messages: UTC, microseconds, Z.
MESSAGE_TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def decode(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Payload bytes to UTF-8 text in ``json_str``; transport metadata dropped.

    ``keep`` names columns to carry along (for example ``record_id``).
    """
    return df.select(*(keep or []), F.col("value").cast("string").alias("json_str"))


def parse_transactions(df: DataFrame, text_col: str = "json_str",
                       keep: list[str] | None = None) -> DataFrame:
    """JSON text to the eleven transaction columns; bad messages become nulls.

    Keys match case-sensitively and unknown keys are ignored. A value of the
    wrong JSON type is null, except that text fields take the JSON text of
    numbers and booleans and ``labels`` takes the raw JSON of its value.
    A message that is not a JSON object yields a row of nulls and is kept.
    """
    keep = list(keep or [])
    # A filter on the fields can't move below a generator, where it would parse the text once more.
    parsed = df.select(*keep, F.col(text_col).alias("_text"), F.inline(F.array(only_object(text_col, TRANSACTION_SCHEMA))))
    amount = F.col("amount")
    # Of numbers in quotes only NaN counts; the parser takes infinities too.
    quoted = (F.abs(amount) == float("inf")) & F.col("_text").rlike(r'"amount"\s*:\s*"')
    return parsed.select(*keep, *[F.when(~quoted, amount).alias(c) if c == "amount" else F.col(c) for c in TRANSACTION_COLUMNS])


def with_event_time(df: DataFrame) -> DataFrame:
    """Replace the wire ``timestamp`` text with the event time ``ts``."""
    cols = [c for c in df.columns if c != "timestamp"]
    pos = df.columns.index("timestamp")
    out = cols[:pos] + ["ts"] + cols[pos:]
    return df.withColumn("ts", parse_iso_timestamp(F.col("timestamp"))).select(*out)


def parse_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode, parse and add event time to landed topic records in one step."""
    keep = list(keep or [])
    decoded = records.select(*keep, F.col("value").cast("string").alias("json_str"))
    return with_event_time(parse_transactions(decoded, keep=keep))


def transaction_message(df: DataFrame) -> Column:
    """One JSON message per transaction row, as a producer sends it.

    Keys follow the transaction field order, null fields are left out, the
    event time ``ts`` is written as UTC text with six fraction digits and Z,
    and ``labels`` is an empty array.
    """
    fields = []
    for name in TRANSACTION_COLUMNS:
        if name == "timestamp":
            fields.append(format_utc(F.col("ts"), MESSAGE_TIMESTAMP_PATTERN,
                                     df.sparkSession).alias("timestamp"))
        elif name == "labels":
            fields.append(F.array().cast("array<string>").alias("labels"))
        else:
            fields.append(F.col(name))
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return bare_non_finite(text, ["amount"])


def encode_transactions(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Transactions (with event time ``ts``) to raw messages in ``value``."""
    return df.select(*(keep or []), transaction_message(df).alias("value"))


def scored_message(df: DataFrame) -> Column:
    """One JSON message per scored row: the stored columns in order, times as UTC text, null fields left out."""
    fields = [format_utc(F.col(c), MESSAGE_TIMESTAMP_PATTERN, df.sparkSession).alias(c) if c in ("ts", "ingest_ts") else F.col(c)
              for c in SCORED_COLUMNS]
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return bare_non_finite(text, ["amount", "base_score", "score"])


def quarantine_reason(value: Column) -> Column:
    """Why a raw record cannot be parsed, or null for a JSON object."""
    text = value.cast("string")
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(~is_json_object(text), F.lit("not_json_object")))


def split_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw records into (good records, quarantined records).

    Quarantined: value null, empty, not JSON, or JSON that is not an object.
    Objects with no known key stay good and score 0 downstream.
    """
    reason = quarantine_reason(F.col("value"))
    tagged = records.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        "record_id", "kafka_partition", "kafka_offset",
        F.col("value").cast("string").alias("raw"), F.col("_reason").alias("reason"))
    return good, bad
