"""Cutting lineage with tables written to the cluster's checkpoint folder.

Iterative jobs (hold-outs, sequential model fits) reuse intermediate tables
several times. Re-deriving them from the raw inputs each time would redo
shuffles and let query plans grow with every stage, so they are written once
as Parquet under ``spark.checkpoint.dir`` and read back: the read is a plain
scan with column pruning and filter pushdown, and it survives executor loss.

The folder comes from the session. Only a local session without one gets a
private temporary folder (as in tests); on a cluster a shared folder must be
configured, since an executor-local path would not be visible to others.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class CheckpointFolderMissing(RuntimeError):
    pass


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starling-ckpt-"))
        return sc.getCheckpointDir()
    raise CheckpointFolderMissing(
        "set spark.checkpoint.dir to a folder every executor can reach")


def lasting_root(spark: SparkSession) -> str:
    """The configured checkpoint folder, which later applications find again; without one, this session's own."""
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/tables/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under the checkpoint folder and return a scan of it.

    With ``partition_by``, a filter on these columns reads only the matching folders.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over all cores if it comes in fewer partitions, as a table of one large file does."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def measured_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``; for a written table, its files' size."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (-1 disables broadcasting)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(raw[: -len(suffix)]) * units[suffix]
    return int(raw)


def fits_broadcast(df: DataFrame) -> bool:
    """True when the measured size of ``df`` is within the broadcast threshold."""
    limit = broadcast_limit(df.sparkSession)
    return limit >= 0 and measured_bytes(df) <= limit
