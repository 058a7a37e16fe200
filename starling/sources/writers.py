"""Write-once tables and resumable job stages.

Nothing here deletes or overwrites files. Each write goes into a new attempt
folder (``<table>/attempt-<id>``) and fails rather than replace anything; an
attempt is complete when Spark's ``_SUCCESS`` marker exists. Readers take the
first complete attempt by name, so a job that restarts after a stop reads
complete stages back instead of recomputing them, and a write cut off
mid-way is simply left aside and redone in a new attempt.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on any Hadoop-supported file system."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop-supported file system ([] if absent)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def file_fingerprint(spark: SparkSession, path: str) -> tuple:
    """(files, bytes, checksum of names, lengths and modification times) of the table at ``path``; () if absent.

    One aggregate over Spark's own file listing; no file is opened.
    """
    if not path_exists(spark, path):
        return ()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    checksum = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    n, size, total = files.agg(F.count("path"), F.coalesce(F.sum("length"), F.lit(0)), checksum).first()
    return n, size, str(total)


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


ATTEMPT_PREFIX = "attempt-"


def new_attempt(path: str) -> str:
    """A fresh attempt folder under the table folder ``path`` (not created yet)."""
    return f"{path.rstrip('/')}/{ATTEMPT_PREFIX}{uuid.uuid4().hex}"


def complete_attempt(spark: SparkSession, path: str, marker: str = "") -> str | None:
    """The first complete attempt under ``path`` by name, or None.

    ``marker`` names a sub-folder whose ``_SUCCESS`` marks completion (for
    attempts made of several tables); by default the attempt's own marker.
    """
    base = path.rstrip("/")
    for name in sorted(list_names(spark, base)):
        if name.startswith(ATTEMPT_PREFIX):
            folder = f"{base}/{name}"
            if is_complete(spark, f"{folder}/{marker}" if marker else folder):
                return folder
    return None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new attempt of the table at ``path``; returns the attempt folder."""
    target = new_attempt(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The complete attempt of the table at ``path``."""
    done = complete_attempt(spark, path)
    if done is None:
        raise FileNotFoundError(f"no complete table under {path}")
    return spark.read.parquet(done)


def stage(spark: SparkSession, path: str, build: Callable[[], DataFrame],
          partition_by: list[str] | None = None) -> DataFrame:
    """Return the table at ``path``, building and writing it first if no attempt is complete."""
    done = complete_attempt(spark, path)
    if done is None:
        done = write_table(build(), path, partition_by)
    return spark.read.parquet(done)
