"""Histograms returned as tables: ``bin, lo, hi, n`` with empty bins included.

Two passes over the values: a global min/max aggregate (two scalars to the
driver), then a grouped count per bin (partial aggregation, one row per bin
and partition). The bin list itself is generated with ``range`` and joined to
the counts, so the output has every bin from 0 to the last occupied one.
See ``starling.functions.bins`` for the bin rule.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.bins import EDGE_TOLERANCE, bin_index, bin_origin

SCHEMA = "bin int, lo double, hi double, n bigint"


def _finite(df: DataFrame, col: str) -> DataFrame:
    x = F.col(col)
    return df.select(x.cast("double").alias("_x")).filter(
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def _last_bin(x: float, width: float, origin: float) -> int:
    return max(0, math.ceil((x - origin) / width - EDGE_TOLERANCE) - 1)


def histogram(df: DataFrame, col: str, width: float | None = None, bins: int | None = None,
              log10: bool = False) -> DataFrame:
    """Right-closed bins of fixed ``width``, or ``bins`` bins spanning min..max.

    With ``bins`` the width is (max - min) / (bins - 1); a constant column gives
    one bin 0 of width 0. With ``log10`` the values are binned after taking
    log10 and the edges are reported back on the original scale.
    """
    spark = df.sparkSession
    vals = _finite(df, col)
    if log10:
        vals = vals.select(F.log10("_x").alias("_x")).filter(
            F.col("_x").isNotNull() & (F.abs("_x") != F.lit(float("inf"))))
    stats = vals.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).collect()[0]
    if stats["lo"] is None:
        return spark.createDataFrame([], SCHEMA)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if width is None:
        if bins is None or bins < 2:
            raise ValueError("give a width or at least two bins")
        width = (hi - lo) / (bins - 1)
    back = (lambda c: F.pow(F.lit(10.0), c)) if log10 else (lambda c: c)
    if width == 0:
        n = vals.agg(F.count(F.lit(1)).alias("n"))
        return n.select(F.lit(0).alias("bin"), back(F.lit(lo)).alias("lo"), back(F.lit(lo)).alias("hi"),
                        F.col("n").cast("bigint").alias("n"))
    origin = bin_origin(width, lo)
    last = _last_bin(hi, width, origin)
    counts = vals.groupBy(bin_index(F.col("_x"), width, origin).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(0, last + 1).select(F.col("id").cast("int").alias("bin"))
    edge = F.lit(origin) + F.col("bin").cast("double") * F.lit(width)
    out = all_bins.join(counts, "bin", "left").select(
        "bin", back(edge).alias("lo"), back(edge + F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    return out


def histogram_fixed_origin(df: DataFrame, col: str, width: float, minimum: float) -> DataFrame:
    """As ``histogram`` with a fixed width and bin edges pinned by a known minimum.

    Used where the edges must not depend on the data seen so far (streams).
    """
    spark = df.sparkSession
    vals = _finite(df, col)
    origin = bin_origin(width, minimum)
    counts = vals.groupBy(bin_index(F.col("_x"), width, origin).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts_to_histogram(spark, counts, width, origin)


def counts_to_histogram(spark, counts: DataFrame, width: float, origin: float) -> DataFrame:
    """Complete a ``bin, n`` count table with empty bins and edges."""
    last = counts.agg(F.max("bin").alias("m")).collect()[0]["m"]
    if last is None:
        return spark.createDataFrame([], SCHEMA)
    all_bins = spark.range(0, int(last) + 1).select(F.col("id").cast("int").alias("bin"))
    edge = F.lit(origin) + F.col("bin").cast("double") * F.lit(width)
    return all_bins.join(counts, "bin", "left").select(
        "bin", edge.alias("lo"), (edge + F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
