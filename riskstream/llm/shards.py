"""Shuffle a table uniformly into shards whose row counts differ by at most one.

Of all ways to deal the rows, each shall be as likely as any other. How many
rows each partition sends to each shard is drawn first: a row of a matrix with
given sums on both sides, that is, a draw without replacement. Each partition
then deals its rows by a random permutation of these counts, the rows are
exchanged, and each shard is put in random order.

The matrix is never held whole. Partitions are split in halves again and
again, and each half's share of every shard is drawn from its parent's, by a
seed that belongs to the half; a task only follows the path to its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_job_dir

_CELL_ROWS = 1_000_000


def draw_count(rng: np.random.Generator, good: int, total: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken from ``total`` without replacement, are among the ``good`` ones.

    The distribution is summed outwards from its middle; what lies more than
    16 standard deviations away has less weight than rounding.
    """
    low, high = max(0, drawn + good - total), min(good, drawn)
    if low == high:
        return low
    middle = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    spread = (drawn * (good / total) * (1 - good / total) * (total - drawn) / max(1, total - 1)) ** 0.5
    low, high = max(low, middle - int(16 * spread) - 16), min(high, middle + int(16 * spread) + 16)
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (total - good - drawn + k + 1))
    weight = np.concatenate([[0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1], "right").clip(0, high - low))


def counts_to_shards(rows: np.ndarray, partition: int, shards: int, seed: int) -> np.ndarray:
    """How many rows the partition sends to each shard; ``rows`` holds the row count of every partition."""
    sums = np.concatenate([[0], np.cumsum(rows)])
    total = int(sums[-1])
    room = [total // shards + (s < total % shards) for s in range(shards)]
    first, end = 0, len(rows)
    while end - first > 1:
        middle = (first + end) // 2
        rng = np.random.default_rng([seed, first, end])
        left, pool = int(sums[middle] - sums[first]), int(sums[end] - sums[first])
        taken = []
        for size in room:
            taken.append(draw_count(rng, size, pool, left))
            left, pool = left - taken[-1], pool - size
        if partition < middle:
            room, end = taken, middle
        else:
            room, first = [a - b for a, b in zip(room, taken, strict=True)], middle
    return np.array(room)


def _deal(rows: np.ndarray, shards: int, seed: int, names: list[str]):
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, partition])
        counts = counts_to_shards(rows, partition, shards, seed) if partition < len(rows) else np.zeros(shards, int)
        shard = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), counts))
        at = 0
        for batch in batches:
            part = shard[at:at + batch.num_rows]
            at += batch.num_rows
            if len(part) < batch.num_rows:
                break
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part), pa.array(rng.integers(1 << 62, size=len(part)))],
                                             names=[*names, "shard", "_draw"])
        if at != len(shard):
            raise ValueError("the table gave other rows when it was read again; store it first")

    return dealt


def shuffle_into_shards(table: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """The table's rows with their ``shard``, from 0, and ``slot``, their place in it without gaps.

    Every deal with row counts at most one apart is equally likely; the same
    table, laid out alike, and ``seed`` give the same one. Columns that are
    already called ``shard`` or ``slot`` are replaced. Rows are dealt whatever
    they hold, so nulls and repeated rows make no difference, and an empty
    table gives an empty one. The table is read twice, the second time written
    to the shared folder; it must be a stored one, or give the same partitions
    each time.
    """
    spark = table.sparkSession
    table = table.drop("shard", "slot")
    found = {r[0]: r[1] for r in table.groupBy(F.spark_partition_id()).count().collect()}  # two numbers a partition
    rows = np.zeros(max(found, default=-1) + 1, np.int64)
    rows[list(found)] = list(found.values())
    schema = T.StructType([*table.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("_draw", T.LongType())])
    folder = new_job_dir(spark, "shards")
    table.mapInArrow(_deal(rows, shards, seed, table.columns), schema).write.parquet(folder)

    # A shard is ordered by the numbers drawn, in cells small enough for one task each.
    cells = int(rows.sum()) // (shards * _CELL_ROWS) + 1
    dealt = spark.read.schema(schema).parquet(folder).withColumn("_cell", F.col("_draw") % cells)
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "_cell").count().select(
        "shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_draw"))
    return (dealt.withColumn("_place", place).join(offsets, ["shard", "_cell"])
            .select(*table.columns, "shard", (F.col("_before") + F.col("_place") - 1).alias("slot")))
