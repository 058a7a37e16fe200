"""Approximate summaries of the whole rating log, cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators import approx
from starling.operators.sampling import model_input
from starling.sources.tables import read_ratings


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_counts(read_ratings(spark, data_dir))


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quantiles(model_input(read_ratings(spark, data_dir)), "rating")


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_items(read_ratings(spark, data_dir), "item_id", 100)


# Reference SQL (DuckDB dialect). Only the top-item list has an exact answer:
# its counts are exact, with ties broken by the smaller item id.
APPROX_TOP_ITEMS_SQL = """
SELECT item_id, count(*) AS n_est FROM ratings GROUP BY item_id ORDER BY n_est DESC, item_id LIMIT 100
"""
