"""Streaming scoring and label-queue jobs.

One scoring definition feeds several sinks, each its own query with its own
checkpoint: the Parquet table of every scored row (exactly once through the
file sink's log), the alert messages (Kafka, at least once; or a folder),
and an optional console preview. A run id scopes every checkpoint and every
output folder, so runs never share state and a new checkpoint is never
pointed at an old output folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import utc_date
from ..operators import alerts as al
from ..operators import label_queue as lq
from ..operators import messages as msg
from ..operators import scoring as sc
from ..schemas import ALERT_COLUMNS, SCORED_COLUMNS
from ..sources.topics import KafkaTopic, LandedTopic, LinesTopic, kafka_write_options, read_topic_stream
from .runner import AVAILABLE_NOW, RunResult, run_queries, with_trigger


@dataclass(frozen=True)
class RunPaths:
    """Output and checkpoint folders of one run.

    With a run id everything lives under ``<root>/runs/<run_id>``; without
    one, directly under ``root``.
    """

    root: str
    run_id: str | None = None

    @property
    def base(self) -> str:
        return self.root if self.run_id is None else f"{self.root}/runs/{self.run_id}"

    def output(self, sink: str) -> str:
        return f"{self.base}/{sink}"

    def checkpoint(self, sink: str) -> str:
        return f"{self.base}/_checkpoints/{sink}"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def ensure_resumable(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse a fresh checkpoint on an output folder that already has a sink log.

    The file sink skips batch ids already in its log, so a new checkpoint
    writing into an old folder would silently drop rows.
    """
    if _fs_exists(spark, f"{output}/_spark_metadata") and not _fs_exists(spark, f"{checkpoint}/commits"):
        raise RuntimeError(
            f"{output} already holds a streaming table but {checkpoint} has no commits; "
            "use the original checkpoint or a new run id")


def scored_stream(records: DataFrame, rules: sc.Rules = sc.DEFAULT_RULES,
                  now: datetime | str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Raw topic records to scored rows; ``keep`` columns (default
    ``record_id`` when present) come first."""
    if keep is None:
        keep = [c for c in ("record_id",) if c in records.columns]
    return sc.score(msg.parse_records(records, keep=keep), rules, now, keep=keep)


def start_scored_sink(scored: DataFrame, paths: RunPaths, trigger: str | None = AVAILABLE_NOW,
                      name: str = "scored") -> StreamingQuery:
    out, ckpt = paths.output("scored"), paths.checkpoint("scored")
    ensure_resumable(scored.sparkSession, out, ckpt)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", ckpt).queryName(f"{name}_{paths.run_id or 'main'}"))
    return with_trigger(writer, trigger).start()


def start_alert_sink(scored: DataFrame, paths: RunPaths, threshold: float = 1.0,
                     kafka: KafkaTopic | None = None, trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Publish alerts: to Kafka (value only, no key) or to a folder of JSON lines.

    Beside the lines, the alerts with their record ids are kept in Parquet for
    audits. A batch replayed after a failure replaces its own files.
    """
    keep = [c for c in ("record_id",) if c in scored.columns]
    alerts = al.select_alerts(scored, threshold, keep=keep)
    messages = al.encode_alerts(alerts, keep=keep + ALERT_COLUMNS)
    ckpt = paths.checkpoint("alerts")
    if kafka is not None:
        writer = (messages.select("value").writeStream.format("kafka")
                  .options(**kafka_write_options(kafka.topic, kafka.bootstrap_servers, ckpt)))
    else:
        lines, audit = paths.output("alerts"), paths.output("alert_rows")
        spark = scored.sparkSession
        if _fs_exists(spark, lines) and not _fs_exists(spark, ckpt):
            raise RuntimeError(f"{lines} already holds alerts but {ckpt} is missing; use a new run id")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                batch.select("value").write.mode("overwrite").text(f"{lines}/batch={batch_id:08d}")
                batch.write.mode("overwrite").parquet(f"{audit}/batch={batch_id:08d}")
            finally:
                batch.unpersist()

        writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", ckpt)
    return with_trigger(writer.queryName(f"alerts_{paths.run_id or 'main'}"), trigger).start()


def start_message_sink(messages: DataFrame, paths: RunPaths, topic: str, kafka: KafkaTopic | None = None,
                       trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Publish a ``value`` column to Kafka, or as lines in the run's folder named ``topic``.

    Readers of the folder see each message once, also after a failure, since
    they go by the sink's log of finished batches.
    """
    ckpt = paths.checkpoint(topic)
    if kafka is not None:
        writer = messages.select("value").writeStream.format("kafka").options(
            **kafka_write_options(kafka.topic, kafka.bootstrap_servers, ckpt))
    else:
        ensure_resumable(messages.sparkSession, paths.output(topic), ckpt)
        writer = (messages.select("value").writeStream.format("text").option("lineSep", "\n")
                  .option("path", paths.output(topic)).option("checkpointLocation", ckpt))
    return with_trigger(writer.queryName(f"{topic}_{paths.run_id or 'main'}"), trigger).start()


def start_console_preview(df: DataFrame, checkpoint: str, rows: int = 5,
                          trigger: str | None = AVAILABLE_NOW, name: str = "preview") -> StreamingQuery:
    """Print up to ``rows`` untruncated rows of each micro-batch.

    Spark's console sink ships every row of a batch to the driver before
    printing a few; here each batch is only asked for its first rows, so the
    preview costs a few rows whatever the batch size.
    """
    def show_batch(batch: DataFrame, batch_id: int) -> None:
        print(f"-- {name}: batch {batch_id}")
        batch.show(rows, truncate=False)

    writer = (df.writeStream.foreachBatch(show_batch).option("checkpointLocation", checkpoint)
              .queryName(name))
    return with_trigger(writer, trigger).start()


def score_to_parquet(spark: SparkSession, source: KafkaTopic | LandedTopic, paths: RunPaths,
                     rules: sc.Rules = sc.DEFAULT_RULES, now: datetime | str | None = None,
                     trigger: str | None = AVAILABLE_NOW, preview: bool = True,
                     run_seconds: float | None = None) -> RunResult:
    """Score the topic into the Parquet table of ``paths`` (plus a preview)."""
    scored = scored_stream(read_topic_stream(spark, source), rules, now)
    queries = [start_scored_sink(scored, paths, trigger)]
    if preview:
        queries.append(start_console_preview(scored, paths.checkpoint("preview"), trigger=trigger,
                                             name=f"preview_scored_{paths.run_id or 'main'}"))
    return run_queries(spark, queries, run_seconds)


def score_and_alert(spark: SparkSession, source: KafkaTopic | LandedTopic, paths: RunPaths,
                    rules: sc.Rules = sc.DEFAULT_RULES, now: datetime | str | None = None,
                    threshold: float | None = None, alerts_kafka: KafkaTopic | None = None,
                    trigger: str | None = AVAILABLE_NOW, preview: bool = True,
                    run_seconds: float | None = None) -> RunResult:
    """One scoring definition fanned out to the scored table, the alert sink
    and a console preview of the alerts, all under one deadline."""
    threshold = rules.alert_threshold if threshold is None else threshold
    scored = scored_stream(read_topic_stream(spark, source), rules, now)
    queries = [start_scored_sink(scored, paths, trigger)]
    try:
        queries.append(start_alert_sink(scored, paths, threshold, alerts_kafka, trigger))
        if preview:
            alerts = al.select_alerts(scored, threshold)
            queries.append(start_console_preview(alerts, paths.checkpoint("preview"), trigger=trigger,
                                                 name=f"preview_alerts_{paths.run_id or 'main'}"))
    except BaseException:
        for q in queries:
            q.stop()
        raise
    return run_queries(spark, queries, run_seconds)


def score_and_publish(spark: SparkSession, source: KafkaTopic | LandedTopic, paths: RunPaths, topic: str,
                      now: datetime | str | None = None, alerts_only: bool = False, kafka: KafkaTopic | None = None,
                      trigger: str | None = AVAILABLE_NOW, run_seconds: float | None = None) -> RunResult:
    """Store every scored row and publish each as a message, or the alerts only; one failure stops both."""
    scored = scored_stream(read_topic_stream(spark, source), now=now)
    messages = (al.encode_alerts(al.select_alerts(scored)) if alerts_only
                else scored.select(msg.scored_message(scored).alias("value")))
    queries = [start_scored_sink(scored, paths, trigger)]
    try:
        queries.append(start_message_sink(messages, paths, topic, kafka, trigger))
    except BaseException:
        queries[0].stop()
        raise
    return run_queries(spark, queries, run_seconds)


def roll_out_rules(spark: SparkSession, source: KafkaTopic | LandedTopic, rule_sets: Callable[[], DataFrame], paths: RunPaths,
                   trigger: str | None = AVAILABLE_NOW, run_seconds: float | None = None) -> RunResult:
    """Score and alert under rule versions that may change while the stream runs.

    ``rule_sets`` is asked for the stored versions at every batch. A record is
    scored by the version in force when its broker day began. Each batch writes
    its days' versions down before it scores, so that a repeated batch uses the
    same ones, and replaces its own output.
    """
    parsed = msg.parse_records(read_topic_stream(spark, source), keep=["record_id", "kafka_ts"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id:08d}"
        rows = batch.withColumn("day", utc_date("kafka_ts")).persist()
        try:
            if not _fs_exists(spark, f"{paths.output('rule_choices')}/{name}/_SUCCESS"):
                sc.rules_by_day(rows.select("day").distinct(), rule_sets()).write.mode("overwrite").parquet(
                    f"{paths.output('rule_choices')}/{name}")
            chosen = spark.read.parquet(f"{paths.output('rule_choices')}/{name}")
            scored = rows.join(F.broadcast(chosen), "day").withColumn("score", sc.score_by_parameters())  # one row a day
            scored = scored.withColumn("alert", F.col("score") >= F.col("alert_threshold"))
            scored.select("record_id", "rule_version", "score", "alert").write.mode("overwrite").parquet(
                f"{paths.output('scored')}/{name}")
            alerts = scored.where("alert").withColumn("ingest_ts", F.current_timestamp())
            al.encode_alerts(alerts).write.mode("overwrite").text(f"{paths.output('alerts')}/{name}")
        finally:
            rows.unpersist()

    writer = (parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint("rollout"))
              .queryName(f"rollout_{paths.run_id or 'main'}"))
    return run_queries(spark, [with_trigger(writer, trigger).start()], run_seconds)


def read_scored(spark: SparkSession, paths: RunPaths) -> DataFrame:
    """The scored table a run wrote (through the sink log: committed files only)."""
    df = spark.read.parquet(paths.output("scored"))
    keep = [c for c in ("record_id",) if c in df.columns]
    return df.select(*keep, *SCORED_COLUMNS)


def read_alerts(spark: SparkSession, paths: RunPaths) -> DataFrame:
    """The alerts a run published to a folder, with their record ids."""
    return spark.read.parquet(paths.output("alert_rows")).drop("batch")


# --- alerts to label queue ---------------------------------------------------

def label_queue_stream(records: DataFrame, now: datetime | str | None = None) -> DataFrame:
    """Alert topic records to label rows with their CSV line; non-objects dropped."""
    keep = [c for c in ("record_id",) if c in records.columns]
    valid = lq.valid_alerts(records, keep=keep)
    rows = lq.label_rows(lq.extract_alert_fields(valid, keep=keep), now, keep=keep)
    return rows.select(*rows.columns, lq.label_line(*[F.col(c) for c in lq.LABEL_ROW_COLUMNS]).alias("line"))


def append_label_queue(spark: SparkSession, source: KafkaTopic | LandedTopic | LinesTopic, paths: RunPaths,
                       now: datetime | str | None = None, trigger: str | None = AVAILABLE_NOW,
                       run_seconds: float | None = None) -> RunResult:
    """Append one CSV line (no header) per valid alert to the queue folder.

    Each micro-batch writes into a folder named by its batch id with
    overwrite, so a batch replayed after a failure replaces its own files
    instead of adding lines twice. Beside the CSV lines, the rows with their
    record ids are kept in Parquet for audits.
    """
    rows = label_queue_stream(read_topic_stream(spark, source), now)
    queue, audit = paths.output("label_queue"), paths.output("label_queue_rows")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.select(*lq.LABEL_ROW_COLUMNS).write.mode("overwrite").options(**lq.CSV_OPTIONS).option(
                "header", "false").csv(f"{queue}/batch={batch_id:08d}")
            batch.write.mode("overwrite").parquet(f"{audit}/batch={batch_id:08d}")
        finally:
            batch.unpersist()

    writer = (rows.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", paths.checkpoint("label_queue"))
              .queryName(f"label_queue_{paths.run_id or 'main'}"))
    return run_queries(spark, [with_trigger(writer, trigger).start()], run_seconds)


def read_label_queue_lines(spark: SparkSession, paths: RunPaths) -> DataFrame:
    """The queue's CSV records read back as the eight text fields."""
    return spark.read.options(**lq.CSV_READ_OPTIONS).schema(
        ", ".join(f"{c} string" for c in lq.LABEL_ROW_COLUMNS)).csv(paths.output("label_queue"))


def read_label_queue_rows(spark: SparkSession, paths: RunPaths) -> DataFrame:
    return spark.read.parquet(paths.output("label_queue_rows")).drop("batch")
