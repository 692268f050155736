"""One row per key: first record per transaction, latest stored row, settled verdict.

Every reduction here is a ``groupBy`` with ``min``/``max`` of a struct whose
leading fields are the ordering keys. Spark combines these map-side before
the shuffle, so a key with millions of copies (a replayed batch, a hot
producer) costs one partial row per task rather than one task holding all of
them, as a window with ``row_number`` would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import SCORED_COLUMNS

# Order of records within a topic: broker time, then partition and offset.
RECORD_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]


def _first_by(df: DataFrame, key: str, order: list[str], carry: list[str],
              extra_aggs: list[Column] | None = None, use_max: bool = False) -> DataFrame:
    cols = list(dict.fromkeys(order + [c for c in carry if c not in order]))
    agg = F.max if use_max else F.min
    packed = agg(F.struct(*[F.col(c) for c in cols])).alias("_first")
    out = df.groupBy(key).agg(packed, *(extra_aggs or []))
    extras = [c for c in out.columns if c not in (key, "_first")]
    return out.select(key, *[F.col("_first").getField(c).alias(c) for c in cols if c != key], *extras)


def dedupe_transactions(parsed: DataFrame) -> DataFrame:
    """One row per non-null transaction id: the earliest record and the copies.

    Columns: transaction_id, record_id, first_kafka_ts, copies. Ids compare
    exactly. ``parsed`` holds parsed records with their topic metadata.
    """
    first = _first_by(parsed.where(F.col("transaction_id").isNotNull()), "transaction_id",
                      RECORD_ORDER, ["record_id"], [F.count(F.lit(1)).alias("copies")])
    return first.select("transaction_id", "record_id", F.col("kafka_ts").alias("first_kafka_ts"), "copies")


def kept_transactions(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The records ``dedupe_transactions`` keeps, with their parsed fields.

    ``columns`` are the fields to carry (default: every column).
    """
    carry = [c for c in (columns or parsed.columns) if c != "transaction_id"]
    first = _first_by(parsed.where(F.col("transaction_id").isNotNull()), "transaction_id",
                      RECORD_ORDER, carry)
    return first.select("transaction_id", *carry)


def latest_scored_rows(scored: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One stored row per non-null transaction id: the one with the latest ingest_ts.

    ``columns`` limits the carried columns (default: all stored columns); a
    report that needs three columns then reads only those from storage.
    """
    wanted = columns or SCORED_COLUMNS
    carry = [c for c in wanted if c not in ("transaction_id", "ingest_ts")]
    latest = _first_by(scored.where(F.col("transaction_id").isNotNull()), "transaction_id",
                       ["ingest_ts"], carry, use_max=True)
    return latest.select(*[c for c in SCORED_COLUMNS if c in wanted or c in ("transaction_id", "ingest_ts")])


ALERT_KEYS = T.StructType([T.StructField("transaction_id", T.VariantType()),
                            T.StructField("score", T.DoubleType())])


def written_alert_id(parsed: Column) -> Column:
    """The transaction id of an alert parsed by ``ALERT_KEYS``, if it is a JSON string."""
    written = parsed.getField("transaction_id")
    return F.when(F.schema_of_variant(written) == "STRING", F.try_variant_get(written, "$", "string"))


def dedupe_alerts(valid: DataFrame) -> DataFrame:
    """One row per alerted transaction id: earliest record and its copies.

    ``valid`` holds valid alert records with ``value`` as text. Columns:
    transaction_id, record_id, first_kafka_ts, copies, score (as a double
    from the earliest record; null when missing or not a number). Only ids
    written as JSON strings count.
    """
    keyed = valid.select("record_id", "kafka_ts",
                         F.from_json(F.col("value"), ALERT_KEYS).alias("_a"))
    keyed = keyed.select("record_id", "kafka_ts", written_alert_id(F.col("_a")).alias("transaction_id"), "_a.score")
    first = _first_by(keyed.where(F.col("transaction_id").isNotNull()), "transaction_id",
                      ["kafka_ts", "record_id"], ["score"], [F.count(F.lit(1)).alias("copies")])
    return first.select("transaction_id", "record_id", F.col("kafka_ts").alias("first_kafka_ts"),
                        "copies", "score")


VALID_VERDICTS = ("fraud", "legit")


def normalised_verdict(verdict: Column) -> Column:
    """Trim white space and lower-case; only fraud and legit are kept, else null."""
    v = F.lower(F.regexp_replace(verdict, r"^\s+|\s+$", ""))
    return F.when(v.isin(*VALID_VERDICTS), v)


def normalise_verdicts(verdicts: DataFrame) -> DataFrame:
    """Verdict rows with ``verdict`` normalised (null when not valid)."""
    return verdicts.withColumn("verdict", normalised_verdict(F.col("verdict")))


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """One settled verdict per labelled transaction: the latest valid label.

    Ties on ``labelled_at`` go to fraud. ``labels`` counts the valid rows,
    exact repeats included.
    """
    valid = normalise_verdicts(verdicts).where(F.col("verdict").isNotNull())
    latest = (valid.groupBy("transaction_id")
              .agg(F.max(F.struct(F.col("labelled_at"), (F.col("verdict") == "fraud").alias("is_fraud")))
                   .alias("_l"), F.count(F.lit(1)).alias("labels")))
    return latest.select(
        "transaction_id",
        F.when(F.col("_l.is_fraud"), F.lit("fraud")).otherwise(F.lit("legit")).alias("verdict"),
        F.col("_l.labelled_at").alias("labelled_at"),
        "labels")


def upsert_place() -> Column:
    """A hash that is the same for all rows that :func:`upsert_scored` compares.

    Rows without an id are compared whole, so they are spread by their other fields.
    """
    return F.when(F.col("transaction_id").isNotNull(), F.xxhash64("transaction_id")).otherwise(
        F.xxhash64("ts", "user_id", "card_id", "device_id", "ingest_ts"))


def upsert_scored(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge newly scored rows into a stored scored table, keyed by transaction id.

    Per non-null id the row with the greatest ``ingest_ts`` survives, a new row
    winning a tie. Rows with a null id cannot be matched by key: the target's
    are kept, and an update's are added unless the target already holds that
    exact row (multiset difference), so merging the same updates again gives
    the same table.
    """
    old = target.select(*SCORED_COLUMNS).withColumn("_new", F.lit(0))
    new = updates.select(*SCORED_COLUMNS).withColumn("_new", F.lit(1))
    both = old.unionByName(new)
    carry = [c for c in SCORED_COLUMNS if c not in ("transaction_id", "ingest_ts")]
    merged = _first_by(both.where(F.col("transaction_id").isNotNull()), "transaction_id",
                       ["ingest_ts", "_new"], carry, use_max=True).select(*SCORED_COLUMNS)
    old_nulls = target.select(*SCORED_COLUMNS).where(F.col("transaction_id").isNull())
    new_nulls = updates.select(*SCORED_COLUMNS).where(F.col("transaction_id").isNull())
    return merged.unionByName(old_nulls).unionByName(new_nulls.exceptAll(old_nulls))
