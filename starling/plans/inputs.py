"""Shared inputs of the analyses: the labelled split and the feature table.

Most analyses start from the same three-way split of the rating log and the
same feature table. Both are computed once per Spark application and data
folder, written to the checkpoint folder, and reused by every later analysis
in that application. The cache key includes the size and modification time
of every input file, so a changed input is never served from the cache.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.features import build_features
from starling.operators.materialize import lasting_root, materialize
from starling.operators.splits import three_way_split
from starling.sources.tables import read_catalogue, read_ratings, table_path
from starling.sources.writers import file_fingerprint

_CACHE: dict[tuple, object] = {}


def _fingerprint(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> tuple:
    return tuple((name, file_fingerprint(spark, table_path(data_dir, name))) for name in names)


def _cached(spark: SparkSession, data_dir: str, what: str, names: tuple[str, ...], build):
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), what,
           _fingerprint(spark, data_dir, names))
    if key not in _CACHE:
        _CACHE[key] = build()
    return _CACHE[key]


def lasting_folder(spark: SparkSession, job: str, data_dir: str, names: tuple[str, ...], *settings) -> str:
    """A job's folder over these input tables and settings, found again by later applications.

    A changed input file gives another one.
    """
    key = hashlib.md5(repr((_fingerprint(spark, data_dir, names), data_dir, settings)).encode()).hexdigest()
    return f"{lasting_root(spark).rstrip('/')}/jobs/{job}-{key}"


@dataclass
class SplitResult:
    labels: DataFrame
    info: dict


def split_of(spark: SparkSession, data_dir: str) -> SplitResult:
    """The three-way split of the folder's ratings (seed 1, 10% per level)."""
    def build():
        labels, info = three_way_split(read_ratings(spark, data_dir))
        return SplitResult(materialize(labels, "three-way-split"), info)
    return _cached(spark, data_dir, "split", ("ratings",), build)


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every model-input row, with ``ts`` and its ``split`` label."""
    def build():
        labels = split_of(spark, data_dir).labels.select("user_id", "item_id", "rating", "ts", "split")
        feats = build_features(labels, read_catalogue(spark, data_dir), keep=("ts", "split"))
        return materialize(feats, "features", ("split",))
    return _cached(spark, data_dir, "features", ("ratings", "catalogue"), build)


def rows_of(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Feature rows of the given split labels (``dev`` means train and test)."""
    wanted = set()
    for s in splits:
        wanted |= {"train", "test"} if s == "dev" else {s}
    return labelled_features(spark, data_dir).filter(F.col("split").isin(sorted(wanted)))


def dev_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development rows (everything but validation) with the feature columns."""
    from starling.operators.features import FEATURE_COLUMNS
    return rows_of(spark, data_dir, "dev").select(*FEATURE_COLUMNS)


def dev_mean(spark: SparkSession, data_dir: str) -> float:
    def build():
        return float(dev_features(spark, data_dir).agg(F.avg("rating")).collect()[0][0])
    return _cached(spark, data_dir, "dev-mean", ("ratings", "catalogue"), build)
