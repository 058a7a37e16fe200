"""Typed input tables, read by name from a folder of Parquet files.

A data folder holds one Parquet table per name (``ratings.parquet``,
``catalogue.parquet``, ``rating_lines.parquet``, ``catalogue_lines.parquet``).
Readers select the documented columns with explicit types, so every later
projection is pruned down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

CATALOGUE_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rating log: user_id, item_id, rating, ts."""
    return _typed(spark.read.parquet(table_path(data_dir, "ratings")), RATINGS_SCHEMA)


def read_numbered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rating log that keeps each row's place in it: log_position and the columns of the typed log."""
    schema = T.StructType([T.StructField("log_position", T.LongType()), *RATINGS_SCHEMA.fields])
    return _typed(spark.read.parquet(table_path(data_dir, "numbered_ratings")), schema)


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed item catalogue: item_id, title, genres."""
    return _typed(spark.read.parquet(table_path(data_dir, "catalogue")), CATALOGUE_SCHEMA)


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating log lines, one string column ``line``."""
    return _typed(spark.read.parquet(table_path(data_dir, "rating_lines")), LINES_SCHEMA)


def read_catalogue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue lines, one string column ``line``."""
    return _typed(spark.read.parquet(table_path(data_dir, "catalogue_lines")), LINES_SCHEMA)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one ``line`` per row, read in parallel by split.

    A line feed, a carriage return or the two together end a line.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")
