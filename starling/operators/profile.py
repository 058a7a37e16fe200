"""Profiles of a rating table: counts, missing values, means and marginal effects.

Every profile is a grouped or global aggregate, so Spark aggregates each
partition before the shuffle: one very popular item or a very active user
costs one partial row per partition, not a skewed task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.ranking import global_rank


def distinct_counts(df: DataFrame, cols: Sequence[str] = ("user_id", "item_id"),
                    names: Sequence[str] = ("n_users", "n_items")) -> DataFrame:
    """Exact numbers of distinct values per column, NULL counted as a value, in one row.

    Each count is a distinct aggregate over one column; Spark expands them into
    one shuffle keyed by (column, value) rather than one per column.
    """
    aggs = [(F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).cast("bigint").alias(n)
            for c, n in zip(cols, names)]
    return df.agg(*aggs).select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def null_profile(df: DataFrame, nan_cols: Sequence[str] = ("rating",)) -> DataFrame:
    """Missing values per column (NaN also counts for ``nan_cols``), one row per column."""
    aggs = []
    for c in df.columns:
        missing = F.col(c).isNull()
        if c in nan_cols:
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).cast("bigint").alias(c))
    wide = df.agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing"))
                                for c in df.columns]))
    return wide.select(pairs.alias("p")).select("p.column_name", "p.n_missing")


def global_mean(df: DataFrame, value: str = "rating") -> DataFrame:
    """One row: n rows and the arithmetic mean of ``value``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(value).alias("mean_rating"))


def count_by(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value; repeats count each time."""
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def item_stats(df: DataFrame, key: str = "item_id", value: str = "rating") -> DataFrame:
    """Count and mean value per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                               F.avg(value).alias("mean_rating"))


def items_by_popularity(stats: DataFrame, key: str = "item_id") -> DataFrame:
    """Rank items by count, most rated first; ties go to the smaller key (rank 1, 2, ...)."""
    ranked = global_rank(stats, [F.desc("n"), F.asc(key)], "rank")
    return ranked.select(F.col("rank").cast("bigint"), F.col(key).cast("bigint"),
                         F.col("n").cast("bigint"), "mean_rating")


def marginal_effect(df: DataFrame, key: str, mu: float, value: str = "rating") -> DataFrame:
    """Mean value per key level minus ``mu``; NULL is its own level."""
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                               (F.avg(value) - F.lit(mu)).alias("effect"))


def tag_counts(df: DataFrame, col: str = "genres") -> DataFrame:
    """Rows per single pipe-separated tag; a rating counts once per tag.

    Rows are first counted per whole tag string (a small table), and only
    those counts are exploded and summed, so ratings are never multiplied.
    """
    per_string = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    tags = per_string.select(F.explode_outer(F.split(F.col(col), r"\|", -1)).alias("tag"), "_n")
    return tags.groupBy("tag").agg(F.sum("_n").cast("bigint").alias("n"))


def tag_marginal_effect(df: DataFrame, mu: float, col: str = "genres", value: str = "rating") -> DataFrame:
    """Mean value per single pipe-separated tag minus ``mu``; a row counts once per tag.

    Sums and counts are taken per whole tag string first (a small table), and
    only those partial sums are exploded, so rows are never multiplied.
    """
    per_string = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    tags = per_string.select(F.explode_outer(F.split(F.col(col), r"\|", -1)).alias("tag"), "_n", "_s")
    return tags.groupBy("tag").agg(F.sum("_n").cast("bigint").alias("n"), F.sum("_s").alias("_s")).select(
        "tag", "n", (F.col("_s") / F.col("n") - F.lit(mu)).alias("effect"))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 6) -> DataFrame:
    """First ``n`` rows in the stated order (NULLs first), numbered 1..n.

    ``orderBy().limit()`` plans as a top-k per partition and one merge of k
    rows; numbering then runs over those k rows only.
    """
    order = [F.asc_nulls_first(c) for c in order_by]
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("position", *df.columns)


def rating_scale_by_year(ratings: DataFrame, time_col: str = "ts", value_col: str = "rating") -> DataFrame:
    """Per UTC calendar year of rating: rows, rows on a half step, smallest and
    largest value and the number of distinct values.

    A rating scale that changes over time (whole stars first, half stars
    later) shows up as the year where half steps begin; stratifying on
    quantiles of the value assumes that change is understood. One grouped
    aggregate over a handful of years, partially aggregated per task.
    """
    from starling.functions.timefeatures import utc_year
    v = F.col(value_col)
    half = (v * 2) % 2 == 1
    return ratings.groupBy(utc_year(F.col(time_col)).alias("year_rated")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(half).cast("bigint").alias("n_half_steps"),
        F.min(v).alias("min_rating"), F.max(v).alias("max_rating"),
        F.count_distinct(v).cast("bigint").alias("n_values"))
