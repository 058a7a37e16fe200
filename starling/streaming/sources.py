"""Streaming reads of Parquet tables and batch-folder outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starling.sources.writers import complete_attempt, list_names, new_attempt

BATCH_COLUMN = "batch_id"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder (or one Parquet file) as they appear."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        # A glob over the single file, since the file source lists a folder.
        return reader.option("basePath", folder).parquet(os.path.join(folder, f"{name[:-1]}[{name[-1]}]"))
    return reader.parquet(path)


def batch_folder(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, f"{BATCH_COLUMN}={batch_id}")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch as a new attempt in its batch folder.

    A replayed batch writes another attempt instead of replacing the first;
    readers take one complete attempt per batch, so a replay never counts twice.
    """
    df.write.mode("errorifexists").parquet(new_attempt(batch_folder(table_dir, batch_id)))


def batch_ids(spark: SparkSession, table_dir: str) -> list[int]:
    """Ids of all batches that have a folder, whether complete or not, in order."""
    return sorted(int(name.split("=", 1)[1]) for name in list_names(spark, table_dir) if name.startswith(f"{BATCH_COLUMN}="))


def latest_attempt(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """Complete attempt of the newest batch that has one, among those ``before`` a batch if given."""
    for batch_id in reversed(batch_ids(spark, table_dir)):
        if before is None or batch_id < before:
            done = complete_attempt(spark, batch_folder(table_dir, batch_id))
            if done is not None:
                return done
    return None


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """One complete attempt of every micro-batch of a table (empty frame if none yet)."""
    attempts = [complete_attempt(spark, batch_folder(table_dir, b)) for b in batch_ids(spark, table_dir)]
    folders = [folder for folder in attempts if folder is not None]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
