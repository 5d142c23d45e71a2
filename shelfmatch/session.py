"""Session settings and shared folders.

Jobs that write intermediate or output folders without being given a path
(the ready-made table queries, streaming checkpoints) put them under the
session's checkpoint directory, which on a cluster names a shared folder
(``spark.checkpoint.dir``).  Nothing is written to executor-local temporary
folders.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Settings these jobs are designed for: adaptive execution (partition
# coalescing and skew-join splitting, so a hot match key's partition of a
# join is split across tasks), UTC timestamps, and input splits of 256 MiB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = 256 * 1024 * 1024) -> int:
    """A ``spark.sql.shuffle.partitions`` value giving about ``target_bytes`` per reducer.

    AQE coalesces small partitions at run time, so erring high is cheap;
    erring low makes reducers spill.
    """
    return max(1, -(-shuffle_bytes // target_bytes))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to ``spark``."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use.

    The folder comes from ``spark.checkpoint.dir``.  Only a session whose
    executors run in this very process (a ``local`` master) gets a temporary
    folder of its own when none is configured; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="shelfmatch-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new, not yet existing folder for one run, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/shelfmatch-{kind}/{uuid.uuid4().hex}"


def saved(df: DataFrame, kind: str, *by: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    This cuts lineage like a checkpoint, keeps columns apart, and lets Spark
    choose joins by the true size.  The folder goes when the session's JVM ends.
    Rows are filed by the columns ``by``, which must come last.
    """
    return saved_in_turn(df.sparkSession, [df], kind, *by)


def saved_in_turn(spark: SparkSession, parts: Iterable[DataFrame], kind: str, *by: str) -> DataFrame:
    """The rows of all ``parts``, one or more of one schema, saved as one table; each is written before the next is asked for."""
    folder = run_folder(spark, kind)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    for df in parts:
        df.write.mode("append").partitionBy(*by).parquet(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
