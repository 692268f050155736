"""Topics: Kafka, or folders of landed topic records in Parquet.

A topic read here always has the landed-record columns: ``topic``,
``kafka_partition``, ``kafka_offset``, ``kafka_key``, ``value`` (bytes) and
``kafka_ts``. Landed folders also carry a ``record_id``. Kafka needs the
``spark-sql-kafka-0-10`` package on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read_table_files, stream_table

RAW_TOPIC = "transactions.raw"
ALERT_TOPIC = "transactions.alerts"
SCORED_TOPIC = "transactions.scored"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic and the options to read it.

    A stream without a checkpoint starts with messages sent after it; to drain
    a topic's backlog, set ``starting_offsets`` to ``earliest``.
    """

    topic: str
    bootstrap_servers: str
    starting_offsets: str = "latest"
    options: dict[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            # Only committed messages of transactional producers.
            "kafka.isolation.level": "read_committed",
            "failOnDataLoss": "true",
        }
        opts.update(self.options)
        return opts


@dataclass(frozen=True)
class LandedTopic:
    """Topic records landed as Parquet files in a folder.

    ``name`` is the file stem (``<folder>/<name>.parquet``, or part files
    matching ``<name>*.parquet``); new files are new micro-batches.
    """

    folder: str
    name: str
    max_files_per_trigger: int | None = None


@dataclass(frozen=True)
class LinesTopic:
    """A folder of JSON lines that a stream publishes to in place of a topic; records have a ``value`` only."""

    folder: str


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").alias("kafka_key"),
        F.col("value"),
        F.col("timestamp").alias("kafka_ts"),
    )


def read_topic_stream(spark: SparkSession, source: KafkaTopic | LandedTopic | LinesTopic,
                      schema: T.StructType | None = None) -> DataFrame:
    """A topic as a streaming DataFrame of records."""
    if isinstance(source, LinesTopic):
        return spark.readStream.format("text").option("lineSep", "\n").load(source.folder).select(
            F.col("value").cast("binary").alias("value"))
    if isinstance(source, KafkaTopic):
        return _from_kafka(spark.readStream.format("kafka").options(**source.read_options()).load())
    return stream_table(spark, source.folder, source.name, schema, source.max_files_per_trigger)


def read_topic_batch(spark: SparkSession, source: KafkaTopic | LandedTopic) -> DataFrame:
    """A topic's retained records as a batch DataFrame."""
    if isinstance(source, KafkaTopic):
        opts = {"endingOffsets": "latest", **source.read_options(), "startingOffsets": "earliest"}
        return _from_kafka(spark.read.format("kafka").options(**opts).load())
    return read_table_files(spark, source.folder, source.name)


def kafka_write_options(topic: str, bootstrap_servers: str, checkpoint: str | None = None,
                        extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for publishing a ``value`` column (and no key) to a topic."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    if checkpoint:
        opts["checkpointLocation"] = checkpoint
    opts.update(extra or {})
    return opts


def publish_batch(messages: DataFrame, topic: str, bootstrap_servers: str) -> None:
    """Send a batch of ``value`` messages to a Kafka topic, without key."""
    (messages.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka").options(**kafka_write_options(topic, bootstrap_servers)).save())


def publish_stream(messages: DataFrame, topic: KafkaTopic, checkpoint: str, trigger: str | None = None):
    """Start a stream sending ``value`` messages (no key) to a Kafka topic.

    The Kafka sink is at least once: after a failure the last batch may be
    sent again, so consumers de-duplicate by transaction id.
    """
    writer = (messages.select(F.col("value").cast("string").alias("value")).writeStream.format("kafka")
              .options(**kafka_write_options(topic.topic, topic.bootstrap_servers, checkpoint)))
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
