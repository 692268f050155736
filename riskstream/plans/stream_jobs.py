"""Streaming jobs over the landed topics, run to completion and read back.

The raw and alert topics are read as file streams over the landed Parquet
records (the same code reads Kafka when given a ``KafkaTopic``). Each job
drains the backlog (``availableNow``) into its sinks under a fresh folder of
the shared work area and returns what the sinks hold.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import ALERT_KEYS, written_alert_id
from ..operators.history import history_tables, with_history
from ..operators.label_queue import valid_alerts
from ..operators.messages import scored_message
from ..schemas import LABEL_ROW_COLUMNS, RECORD_SCHEMA, SCORED_COLUMNS
from ..session import new_job_dir
from ..sources import versioned
from ..sources.tables import ALERT_MESSAGES, RULE_SETS, SCORED_ROWS, TX_MESSAGES, read_table
from ..sources.topics import ALERT_TOPIC, SCORED_TOPIC, LandedTopic, LinesTopic, read_topic_stream
from ..streaming import analytics as sa
from ..streaming import pipelines as sp
from ..streaming import stateful as ss
from ..streaming.runner import AVAILABLE_NOW
from . import REPORT_CLOCK
from .history_jobs import latest_scored_rows, latest_verdicts

_META = ["record_id", "kafka_ts", "kafka_partition", "kafka_offset"]


def raw_topic(base_dir: str) -> LandedTopic:
    return LandedTopic(base_dir, TX_MESSAGES)


def alert_topic(base_dir: str) -> LandedTopic:
    return LandedTopic(base_dir, ALERT_MESSAGES)


def score_stream_to_parquet(spark: SparkSession, base_dir: str, now: datetime | str | None = REPORT_CLOCK,
                            out_root: str | None = None) -> DataFrame:
    """Stream every raw record through parse and score into a Parquet table."""
    paths = sp.RunPaths(out_root or new_job_dir(spark, "score_stream"))
    sp.score_to_parquet(spark, raw_topic(base_dir), paths, now=now)
    return sp.read_scored(spark, paths)


def score_and_alert_stream(spark: SparkSession, base_dir: str, now: datetime | str | None = REPORT_CLOCK,
                           threshold: float = 1.0, out_root: str | None = None) -> DataFrame:
    """Scored table, alert messages and alert preview from one definition;
    returns the published alerts with their source record ids."""
    paths = sp.RunPaths(out_root or new_job_dir(spark, "score_and_alert"))
    sp.score_and_alert(spark, raw_topic(base_dir), paths, now=now, threshold=threshold)
    return sp.read_alerts(spark, paths).select("record_id", "transaction_id", "user_id", "card_id", "amount",
                                               "currency", "merchant", "device_id", "ip", "score",
                                               "ingest_ts", "value")


def bounded_score_run(spark: SparkSession, base_dir: str, run_seconds: float = 600.0,
                      now: datetime | str | None = REPORT_CLOCK, trigger: str | None = AVAILABLE_NOW,
                      out_root: str | None = None) -> DataFrame:
    """Score and alert for at most ``run_seconds`` under one deadline; return
    the scored rows the run committed."""
    paths = sp.RunPaths(out_root or new_job_dir(spark, "bounded_run"))
    sp.score_and_alert(spark, raw_topic(base_dir), paths, now=now, trigger=trigger, run_seconds=run_seconds)
    return sp.read_scored(spark, paths)


def isolated_score_runs(spark: SparkSession, base_dir: str, run_ids: tuple[str, ...] = ("a", "b"),
                        now: datetime | str | None = REPORT_CLOCK, out_root: str | None = None) -> DataFrame:
    """Drain the same input under several run ids, then re-run the first one;
    each run's table holds every record once, whatever the other runs did."""
    root = out_root or new_job_dir(spark, "isolated_runs")
    for run_id in list(run_ids) + [run_ids[0]]:
        sp.score_to_parquet(spark, raw_topic(base_dir), sp.RunPaths(root, run_id), now=now, preview=False)
    parts = [sp.read_scored(spark, sp.RunPaths(root, r)).select(F.lit(r).alias("run_id"), "*") for r in run_ids]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alerts_to_label_queue(spark: SparkSession, base_dir: str, now: datetime | str | None = REPORT_CLOCK,
                          out_root: str | None = None) -> DataFrame:
    """Stream alert records into the CSV label queue; return the queued rows."""
    paths = sp.RunPaths(out_root or new_job_dir(spark, "label_queue"))
    sp.append_label_queue(spark, alert_topic(base_dir), paths, now=now)
    return sp.read_label_queue_rows(spark, paths)


def raw_to_label_queue(spark: SparkSession, base_dir: str, now: datetime | str | None = REPORT_CLOCK,
                       out_root: str | None = None) -> DataFrame:
    """The whole way from raw messages to the analysts' queue, which is read back.

    The scoring job and the queueing job only share the published alerts. Run
    again on the same ``out_root``, both go on from their checkpoints.
    """
    paths = sp.RunPaths(out_root or new_job_dir(spark, "raw_to_queue"))
    sp.score_and_publish(spark, raw_topic(base_dir), paths, ALERT_TOPIC, now=now, alerts_only=True)
    sp.append_label_queue(spark, LinesTopic(paths.output(ALERT_TOPIC)), paths, now=now)
    queued = sp.read_label_queue_lines(spark, paths)
    return queued.select(*[(F.col(c).try_cast("double") if c in ("amount", "score") else F.coalesce(c, F.lit(""))).alias(c)
                           for c in LABEL_ROW_COLUMNS])


def scored_topic_publish(spark: SparkSession, base_dir: str, now: datetime | str | None = REPORT_CLOCK,
                         out_root: str | None = None) -> DataFrame:
    """Every scored row stored in the table and published as a message; returns the rows with their messages."""
    paths = sp.RunPaths(out_root or new_job_dir(spark, "scored_topic"))
    sp.score_and_publish(spark, raw_topic(base_dir), paths, SCORED_TOPIC, now=now)
    stored = sp.read_scored(spark, paths)
    return stored.select(*stored.columns, scored_message(stored).alias("value"))


def score_with_history_stream(spark: SparkSession, base_dir: str, max_files_per_batch: int | None = None,
                              out_root: str | None = None) -> DataFrame:
    """Score the live stream beside what is stored about each record's card and device.

    The history is written down before the stream starts and stays the same
    for the whole run, whatever is stored meanwhile.
    """
    root = out_root or new_job_dir(spark, "score_with_history")
    snapshot = history_tables(latest_scored_rows(spark, base_dir, ["transaction_id", "card_id", "device_id", "amount"]),
                              latest_verdicts(spark, base_dir))
    for name, table in snapshot.items():
        table.write.mode("ignore").parquet(f"{root}/history/{name}")  # a restarted run keeps its history
    frozen = {name: spark.read.parquet(f"{root}/history/{name}") for name in snapshot}
    topic = LandedTopic(base_dir, TX_MESSAGES, max_files_per_batch)
    scored = sp.scored_stream(read_topic_stream(spark, topic, RECORD_SCHEMA))
    sa.run(spark, [sa.write_append(with_history(scored, frozen), f"{root}/scored", f"{root}/_checkpoints/scored")])
    return spark.read.parquet(f"{root}/scored")


def live_rule_rollout(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Score the raw topic by the rule versions in force each broker day, taken up as they are stored."""
    paths = sp.RunPaths(out_root or new_job_dir(spark, "rule_rollout"))
    sp.roll_out_rules(spark, raw_topic(base_dir), lambda: read_table(spark, base_dir, RULE_SETS), paths)
    return spark.read.parquet(paths.output("scored")).drop("batch")


def _closing(spark: SparkSession, folder: str) -> DataFrame:
    """A stream that has nothing to say until a closing time is written to its folder."""
    schema = "transaction_id string, seen_at timestamp"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def alert_delivery_watch(spark: SparkSession, base_dir: str, delay: str = "1 hour", out_root: str | None = None) -> DataFrame:
    """Alert-level rows that were never published, and published alerts without such a row, from both streams to their end.

    What is stored by now comes as one batch, so that nothing in it is too late
    whatever its order; later batches may be ``delay`` behind. Once both are
    read, a closing time far ahead lets the watermark pass what still waits for
    a partner.
    """
    root = out_root or new_job_dir(spark, "delivery_watch")
    stored = read_topic_stream(spark, LandedTopic(base_dir, SCORED_ROWS)).where(
        "score >= 1.0 and transaction_id is not null").select("transaction_id", F.col("ingest_ts").alias("seen_at"))
    valid = valid_alerts(read_topic_stream(spark, LandedTopic(base_dir, ALERT_MESSAGES)), keep=["kafka_ts"])
    published = valid.select(written_alert_id(F.from_json("value", ALERT_KEYS)).alias("transaction_id"),
                             F.col("kafka_ts").alias("seen_at")).where("transaction_id is not null")

    def drain() -> None:
        missing = sa.undelivered(stored.unionByName(_closing(spark, f"{root}/closing")),
                                 published.unionByName(_closing(spark, f"{root}/closing")), delay=delay)
        sa.run(spark, [sa.write_append(missing.where("transaction_id is not null"), f"{root}/missing", f"{root}/_checkpoints/missing")])

    drain()
    spark.sql("select cast(null as string) as transaction_id, timestamp'9000-01-01' as seen_at").write.mode("append").parquet(
        f"{root}/closing")
    drain()
    return spark.read.parquet(f"{root}/missing")


def console_preview(spark: SparkSession, base_dir: str, rows: int = 5,
                    now: datetime | str | None = REPORT_CLOCK, out_root: str | None = None) -> DataFrame:
    """Print up to ``rows`` untruncated scored rows per micro-batch; the rows
    shown are also kept, with their batch id, and returned."""
    root = out_root or new_job_dir(spark, "console_preview")
    scored = sp.scored_stream(read_topic_stream(spark, raw_topic(base_dir), RECORD_SCHEMA), now=now)

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(rows)
        head.show(rows, truncate=False)
        head.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{root}/shown/batch={batch_id:08d}")

    q = (scored.writeStream.foreachBatch(show_batch).option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(availableNow=True).start())
    sa.run(spark, [q])
    return spark.read.parquet(f"{root}/shown").drop("batch")


def streaming_dedupe_with_watermark(spark: SparkSession, base_dir: str, delay: str = "1 hour",
                                    now: datetime | str | None = REPORT_CLOCK,
                                    out_root: str | None = None) -> DataFrame:
    """Scoring stream that drops transaction ids repeated within the watermark delay."""
    root = out_root or new_job_dir(spark, "stream_dedupe")
    scored = sp.scored_stream(read_topic_stream(spark, raw_topic(base_dir), RECORD_SCHEMA), now=now, keep=_META)
    deduped = sa.dedupe_within_watermark(scored, delay).select("record_id", *SCORED_COLUMNS)
    sa.run(spark, [sa.write_append(deduped, f"{root}/scored", f"{root}/_checkpoints/scored")])
    return spark.read.parquet(f"{root}/scored")


def watermarked_window_counts(spark: SparkSession, base_dir: str, window: str = "10 minutes",
                              delay: str = "10 minutes", now: datetime | str | None = REPORT_CLOCK,
                              out_root: str | None = None) -> DataFrame:
    """Per-card tumbling window counts emitted in append mode behind a watermark."""
    root = out_root or new_job_dir(spark, "window_counts")
    scored = sp.scored_stream(read_topic_stream(spark, raw_topic(base_dir), RECORD_SCHEMA), now=now, keep=_META)
    counts = sa.windowed_card_counts(scored, window, delay)
    sa.run(spark, [sa.write_append(counts, f"{root}/counts", f"{root}/_checkpoints/counts")])
    return spark.read.parquet(f"{root}/counts")


def hourly_volume_by_currency(spark: SparkSession, base_dir: str, now: datetime | str | None = REPORT_CLOCK,
                              out_root: str | None = None) -> DataFrame:
    """Dashboard table of transactions, amount and alerts per event hour and currency."""
    root = out_root or new_job_dir(spark, "hourly_volume")
    scored = sp.scored_stream(read_topic_stream(spark, raw_topic(base_dir), RECORD_SCHEMA), now=now)
    q = sa.publish_complete(sa.hourly_volume(scored), f"{root}/table", f"{root}/_checkpoints/table")
    sa.run(spark, [q])
    return versioned.read_current(spark, f"{root}/table")



def stateful_card_score_stream(spark: SparkSession, base_dir: str, delay: str = "2 hours",
                               now: datetime | str | None = REPORT_CLOCK, card_slots: int = 16,
                               bucket_hours: int = 24, out_root: str | None = None) -> DataFrame:
    """Streaming card state: each transaction with its card's count and amount
    over the preceding hour, repeated ids dropped within the watermark.

    The landed topic arrives as one large backlog, so state is bucketed by
    day; a live stream would use hour buckets. Cards are hashed into
    ``card_slots`` slots, a number that a restarted stream must keep.
    """
    root = out_root or new_job_dir(spark, "card_state")
    scored = sp.scored_stream(read_topic_stream(spark, raw_topic(base_dir), RECORD_SCHEMA), now=now, keep=_META)
    deduped = sa.dedupe_within_watermark(scored.where(F.col("transaction_id").isNotNull()), delay)
    answers = ss.card_trailing_state(deduped, watermark=None, card_slots=card_slots,
                                     bucket_micros=bucket_hours * 3600 * 1_000_000)
    sa.run(spark, [sa.write_append(answers, f"{root}/answers", f"{root}/_checkpoints/answers")])
    return spark.read.parquet(f"{root}/answers")
