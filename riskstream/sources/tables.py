"""Batch and streaming readers for the stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TX_MESSAGES = "tx_messages"
SCORED_ROWS = "scored_rows"
ALERT_MESSAGES = "alert_messages"
VERDICTS = "verdicts"
RULE_SETS = "rule_sets"
EVENTS = "events"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = False) -> DataFrame:
    """A stored table ``<base_dir>/<name>.parquet`` as a batch DataFrame.

    ``spread`` is for inputs whose per-row work is heavy (JSON parsing): when
    the files give fewer scan splits than the session's parallelism (one
    large row group, a few unsplittable files), rows are spread round-robin
    so every core works. Inputs with enough splits are left alone, so on a
    large table this adds no shuffle.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    if spread:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a file stream: its new files arrive as micro-batches.

    A table stored as a folder of part files is streamed from that folder. The
    file source can't open a single file, so for a table in one file (or in
    files that start with its name) ``base_dir`` is streamed with a name filter.
    """
    path = table_path(base_dir, name)
    if schema is None:
        schema = read_table_files(spark, base_dir, name).schema
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_folder(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").load(base_dir)


def read_table_files(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The files that :func:`stream_table` would stream, as a batch DataFrame."""
    path = table_path(base_dir, name)
    if _is_folder(spark, path):
        return spark.read.parquet(path)
    return spark.read.option("pathGlobFilter", f"{name}*.parquet").parquet(base_dir)


def _is_folder(spark: SparkSession, location: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()
