"""Spark session settings and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings a scoring job wants on any cluster: AQE re-plans joins and
# coalesces small shuffle partitions at run time, and its skew-join rule
# splits oversized partitions of a hot key.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def cluster_conf(input_bytes: int, total_cores: int,
                 target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings sized to the input, for jobs over large landed topics.

    Scan splits and post-shuffle partitions aim at ``target_partition_bytes``
    so each task's share fits executor memory and spills rarely; the initial
    shuffle width is at least twice the cores and enough for the input, and
    AQE then merges small partitions and splits skewed ones (a partition
    five times the median and over 1 GiB is cut into target-size pieces).
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * 1024 * 1024),
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    }


def build_session(master: str | None = None, app_name: str = "riskstream",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    The web UI stays off: jobs are batch or headless streams.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables a job writes and for checkpoints that cut lineage.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only a local-mode session without that setting gets a fresh folder of its
    own, which is then recorded as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder")
    folder = tempfile.mkdtemp(prefix="riskstream-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


class StoredRounds:
    """Results of a loop's rounds, each written to the shared folder and read again.

    The files of a round are removed once the next round, which read them, is
    complete; a reader of an earlier round's result must not outlive that.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.folder, self.n = spark, new_job_dir(spark, job), 0

    def _path(self, n: int) -> str:
        return f"{self.folder}/round={n}"

    def store(self, df: DataFrame) -> DataFrame:
        self.n += 1
        df.write.parquet(self._path(self.n))
        if self.n > 1:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path(self.n - 1))
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.schema(df.schema).parquet(self._path(self.n))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``Dataset.checkpoint()`` has a reliable folder to write to."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{base}/rdd")


def checkpoint_once(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it cut from its lineage.

    A reliable checkpoint runs the plan once to count and once more to write
    the files; persisting first makes the write reuse the computed blocks.
    The blocks are released once the checkpoint files exist.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
