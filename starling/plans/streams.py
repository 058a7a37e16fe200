"""Streaming analyses run to completion over a folder's tables.

Each function streams one input table through its Structured Streaming job
with an ``availableNow`` trigger (every file present is processed, in as many
micro-batches as the source chooses), into a fresh folder under the session's
checkpoint folder, and returns the job's result table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starling.operators.materialize import checkpoint_root
from starling.plans.modeling import final_model
from starling.sources.tables import read_catalogue, table_path
from starling.streaming import jobs


def _folders(spark: SparkSession, name: str) -> jobs.StreamFolders:
    root = f"{checkpoint_root(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"
    return jobs.StreamFolders(output=f"{root}/out", checkpoint=f"{root}/progress")


def stream_rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = _folders(spark, "rating-ingest")
    jobs.rating_ingest(spark, table_path(data_dir, "rating_lines"), folders)
    return jobs.read_ingested(spark, folders)


def stream_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = _folders(spark, "item-stats")
    jobs.item_stats(spark, table_path(data_dir, "ratings"), folders)
    return jobs.read_item_stats(spark, folders)


def stream_yearly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = _folders(spark, "yearly-counts")
    jobs.yearly_counts(spark, table_path(data_dir, "ratings"), folders)
    return jobs.read_yearly_counts(spark, folders)


def stream_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = _folders(spark, "rating-histogram")
    jobs.rating_histogram(spark, table_path(data_dir, "ratings"), folders)
    return jobs.read_rating_histogram(spark, folders)


def stream_score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = _folders(spark, "score-ratings")
    model = final_model(spark, data_dir)
    jobs.score_ratings(spark, table_path(data_dir, "rating_lines"), model,
                       read_catalogue(spark, data_dir), folders)
    return jobs.read_scores(spark, folders)


# Reference SQL (DuckDB dialect): each stream's final result equals a batch
# query over the whole input table.

def _stream_sql() -> dict[str, str]:
    from starling.plans.ingest import INGEST_RATING_LINES_SQL, ITEM_FEATURES_CTE, RATING_LINE_PARSE_CTE
    from starling.plans.modeling import _base_sql, _tuned_cte
    model_input = "SELECT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)"
    scored = (_base_sql() + ",\n" + _tuned_cte("tr") + ",\n" + RATING_LINE_PARSE_CTE + """,
    arriving AS (
      SELECT p.user_id, p.item_id, p.ts, p.rating, it.genres, it.year_released,
             year(make_timestamp(p.ts * 1000000)) - it.year_released AS age_at_rating
      FROM parsed p LEFT JOIN items it ON p.item_id = it.item_id WHERE p.reason IS NULL)
    SELECT s.user_id, s.item_id, s.ts, s.rating, m.mu + b1.b + b2.b + b3.b + b4.b + b5.b AS prediction
    FROM arriving s CROSS JOIN fin_mu m
    LEFT JOIN fin_b1 b1 ON b1.item_id IS NOT DISTINCT FROM s.item_id
    LEFT JOIN fin_b2 b2 ON b2.user_id IS NOT DISTINCT FROM s.user_id
    LEFT JOIN fin_b3 b3 ON b3.genres IS NOT DISTINCT FROM s.genres
    LEFT JOIN fin_b4 b4 ON b4.year_released IS NOT DISTINCT FROM s.year_released
    LEFT JOIN fin_b5 b5 ON b5.age_at_rating IS NOT DISTINCT FROM s.age_at_rating
    """)
    return {
        "rating_ingest": INGEST_RATING_LINES_SQL,
        "item_stats": f"SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM ({model_input}) GROUP BY item_id",
        "yearly_counts": "SELECT year(make_timestamp(ts * 1000000)) AS year_rated, rating, count(*) AS n "
                         "FROM ratings GROUP BY ALL",
        "rating_histogram": f"""
            WITH b AS (SELECT CAST(greatest(0, ceil((rating - CAST(0.5 AS DOUBLE)) / CAST(0.2 AS DOUBLE)
                                  - CAST(1e-8 AS DOUBLE)) - 1) AS INTEGER) AS bin FROM ({model_input})),
                 c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
                 a AS (SELECT CAST(generate_series AS INTEGER) AS bin
                       FROM generate_series(0, (SELECT max(bin) FROM c)))
            SELECT a.bin, CAST(0.5 AS DOUBLE) + a.bin * CAST(0.2 AS DOUBLE) AS lo,
                   CAST(0.5 AS DOUBLE) + a.bin * CAST(0.2 AS DOUBLE) + CAST(0.2 AS DOUBLE) AS hi,
                   coalesce(c.n, 0) AS n
            FROM a LEFT JOIN c USING (bin)""",
        "score_ratings": scored,
    }


_SQL = _stream_sql()
STREAM_RATING_INGEST_SQL = _SQL["rating_ingest"]
STREAM_ITEM_STATS_SQL = _SQL["item_stats"]
STREAM_YEARLY_RATING_COUNTS_SQL = _SQL["yearly_counts"]
STREAM_RATING_HISTOGRAM_SQL = _SQL["rating_histogram"]
STREAM_SCORE_RATINGS_SQL = _SQL["score_ratings"]
