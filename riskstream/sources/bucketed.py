"""A Parquet table in buckets of rows, of which an update rewrites only those that it reaches.

Every merge writes the buckets it changed as a new version folder. A manifest
that names the current folder of each bucket is written last, so readers see
the table from before a merge or from after it. One merge may run at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_once
from . import versioned

_MANIFEST = "bucket int, buckets int, path string"


def _manifest(spark: SparkSession, root: str) -> list:
    current = versioned.current_path(spark, f"{root}/manifest")
    return spark.read.schema(_MANIFEST).parquet(current).collect() if current else []  # one row a bucket


def has_rows(spark: SparkSession, root: str) -> bool:
    """Whether there is anything to merge with; a table without rows can be created again."""
    return bool(_manifest(spark, root))


def _read(spark: SparkSession, schema, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read(spark: SparkSession, root: str, schema) -> DataFrame:
    """The table as of its newest merge; no rows before the first."""
    return _read(spark, schema, [r.path for r in _manifest(spark, root)])


def create(rows: DataFrame, root: str, place: Column, buckets: int) -> None:
    """Write the first version of a table; ``place`` is a hash by which rows go into buckets."""
    _write(rows, root, place, buckets, {})


def merge(updates: DataFrame, root: str, place: Column, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
    """Replace each bucket that ``updates`` reach by ``combine(bucket's rows, updates)``; returns these buckets.

    ``place`` must give rows that ``combine`` compares the same value, and be
    the one the table was created with.
    """
    spark, current = updates.sparkSession, {r.bucket: r for r in _manifest(updates.sparkSession, root)}
    if not current:
        raise ValueError(f"no rows under {root} to merge with; create the table first")
    buckets = next(iter(current.values())).buckets
    updates = checkpoint_once(updates)
    reached = sorted(r.bucket for r in updates.select(_bucket(place, buckets).alias("bucket")).distinct().collect())
    if reached:
        old = _read(spark, updates.schema, [current[b].path for b in reached if b in current])
        _write(combine(old, updates), root, place, buckets, {b: r.path for b, r in current.items()})
    return reached


def _bucket(place: Column, buckets: int) -> Column:
    return F.pmod(place, F.lit(buckets)).cast("int")


def _write(rows: DataFrame, root: str, place: Column, buckets: int, paths: dict[int, str]) -> None:
    spark = rows.sparkSession
    placed = rows.withColumn("_bucket", _bucket(place, buckets)).hint("rebalance", "_bucket")
    folder = versioned.write_new_version(placed, f"{root}/data", partition_by=["_bucket"])
    written = [r[0] for r in spark.read.schema("_bucket int").parquet(folder).select("_bucket").distinct().collect()]
    paths = paths | {b: f"{folder}/_bucket={b}" for b in written}
    manifest = spark.createDataFrame([(b, buckets, path) for b, path in paths.items()], _MANIFEST)
    versioned.write_new_version(manifest.coalesce(1), f"{root}/manifest")
