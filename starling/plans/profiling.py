"""Profiles of the development ratings (everything but the validation hold-out)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import profile as prof
from starling.operators.features import enrich_ratings, explode_tags as explode
from starling.operators.histograms import histogram
from starling.operators.materialize import materialize
from starling.operators.trend import linear_trend
from starling.plans.inputs import dev_features, dev_mean
from starling.sources.tables import read_catalogue, read_ratings

MARGINAL_KEYS = (("item", "item_id"), ("user", "user_id"), ("release_year", "year_released"),
                 ("age", "age_at_rating"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and items among the development ratings."""
    return prof.distinct_counts(dev_features(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the enriched rating table (NaN counts for rating)."""
    return prof.null_profile(enrich_ratings(read_ratings(spark, data_dir), read_catalogue(spark, data_dir)))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean rating of the development ratings."""
    return prof.global_mean(dev_features(spark, data_dir))


def ratings_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.count_by(dev_features(spark, data_dir), "item_id")


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.count_by(dev_features(spark, data_dir), "user_id")


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.item_stats(dev_features(spark, data_dir))


def items_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.items_by_popularity(item_stats(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First six development rows ordered by user, item, year rated and rating."""
    return prof.preview(dev_features(spark, data_dir), ["user_id", "item_id", "year_rated", "rating"])


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode(dev_features(spark, data_dir))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.tag_counts(dev_features(spark, data_dir))


def distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_counts(spark, data_dir).agg(F.count(F.lit(1)).cast("bigint").alias("n_tags"))


def _marginal(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return prof.marginal_effect(dev_features(spark, data_dir), key, dev_mean(spark, data_dir))


def item_marginal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return _marginal(spark, data_dir, "item_id")


def user_marginal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return _marginal(spark, data_dir, "user_id")


def release_year_marginal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return _marginal(spark, data_dir, "year_released")


def age_marginal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return _marginal(spark, data_dir, "age_at_rating")


def year_rated_marginal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean development rating per calendar year rated minus the overall mean: rating drift over time."""
    return _marginal(spark, data_dir, "year_rated")


def tag_marginal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean development rating per single genre tag minus the overall mean."""
    return prof.tag_marginal_effect(dev_features(spark, data_dir), dev_mean(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings in right-closed bins of width 0.2."""
    return histogram(dev_features(spark, data_dir), "rating", width=0.2)


def marginal_effect_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin distribution of each marginal effect, counting groups."""
    out = None
    for name, key in MARGINAL_KEYS:
        h = histogram(materialize(_marginal(spark, data_dir, key), f"{name}-effects"), "effect", bins=10)
        h = h.select(F.lit(name).alias("key_name"), "bin", "lo", "hi", "n")
        out = h if out is None else out.unionByName(h)
    return out


def item_count_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per item, binned on a log10 scale into 50 bins."""
    return histogram(materialize(ratings_per_item(spark, data_dir), "item-counts"), "n", bins=50, log10=True)


def user_count_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per user, binned on a log10 scale into 50 bins: how activity spreads over users."""
    return histogram(materialize(ratings_per_user(spark, data_dir), "user-counts"), "n", bins=50, log10=True)


def rating_scale_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the rating scale looks in each calendar year, over all usable ratings."""
    from starling.operators.sampling import model_input
    return prof.rating_scale_by_year(model_input(read_ratings(spark, data_dir)))


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of log2(count) on mean rating per item with a 95% band."""
    points = item_stats(spark, data_dir).select("mean_rating", F.log2(F.col("n")).alias("log2_n"))
    return linear_trend(points, "mean_rating", "log2_n")


# Reference SQL (DuckDB dialect, over views named after the input tables).

def _dev_sql() -> str:
    from starling.plans.modeling import _base_sql
    return _base_sql() + ", dmu AS (SELECT avg(rating) AS mu FROM dv)"


def _hist_sql(values: str, width: str, log10: bool = False) -> str:
    """Histogram of column ``x`` of the CTE ``values`` with bin width expression ``width``."""
    back = (lambda e: f"power(10.0, {e})") if log10 else (lambda e: e)
    return f"""
, hv AS (SELECT CAST(x AS DOUBLE) AS x FROM {values} WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))
, hs AS (SELECT min(x) AS lo, max(x) AS hi, {width} AS w FROM hv)
, ho AS (SELECT lo, hi, w, CASE WHEN w > 0 THEN w / 2 + floor((lo - w / 2) / w) * w END AS origin FROM hs)
, hb AS (SELECT CASE WHEN ho.w > 0 THEN CAST(greatest(0, ceil((hv.x - ho.origin) / ho.w - CAST(1e-8 AS DOUBLE)) - 1) AS INTEGER)
                ELSE 0 END AS bin FROM hv, ho)
, hc AS (SELECT bin, count(*) AS n FROM hb GROUP BY bin)
, hall AS (SELECT CAST(g.generate_series AS INTEGER) AS bin FROM generate_series(0, (SELECT max(bin) FROM hc)) AS g)
SELECT hall.bin,
       {back("CASE WHEN ho.w > 0 THEN ho.origin + hall.bin * ho.w ELSE ho.lo END")} AS lo,
       {back("CASE WHEN ho.w > 0 THEN ho.origin + hall.bin * ho.w + ho.w ELSE ho.lo END")} AS hi,
       coalesce(hc.n, 0) AS n
FROM hall CROSS JOIN ho LEFT JOIN hc USING (bin)
"""


DISTINCT_COUNTS_SQL = _dev_sql() + """
SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id FROM dv)) AS n_users,
       (SELECT count(*) FROM (SELECT DISTINCT item_id FROM dv)) AS n_items
"""

NULL_PROFILE_SQL = """
WITH e AS (SELECT r.user_id, r.item_id, r.rating, r.ts, c.title, c.genres
           FROM ratings r LEFT JOIN catalogue c ON r.item_id = c.item_id)
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS n_missing FROM e
UNION ALL SELECT 'item_id', count(*) FILTER (WHERE item_id IS NULL) FROM e
UNION ALL SELECT 'rating', count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) FROM e
UNION ALL SELECT 'ts', count(*) FILTER (WHERE ts IS NULL) FROM e
UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS NULL) FROM e
UNION ALL SELECT 'genres', count(*) FILTER (WHERE genres IS NULL) FROM e
"""

GLOBAL_MEAN_SQL = _dev_sql() + "SELECT count(*) AS n, avg(rating) AS mean_rating FROM dv"

RATINGS_PER_ITEM_SQL = _dev_sql() + "SELECT item_id, count(*) AS n FROM dv GROUP BY item_id"

RATINGS_PER_USER_SQL = _dev_sql() + "SELECT user_id, count(*) AS n FROM dv GROUP BY user_id"

ITEM_STATS_SQL = _dev_sql() + "SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM dv GROUP BY item_id"

ITEMS_BY_POPULARITY_SQL = _dev_sql() + """
, st AS (SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM dv GROUP BY item_id)
SELECT row_number() OVER (ORDER BY n DESC, item_id) AS rank, item_id, n, mean_rating FROM st
"""

PREVIEW_ROWS_SQL = _dev_sql() + """
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS FIRST, item_id NULLS FIRST,
                                     year_rated NULLS FIRST, rating NULLS FIRST) AS INTEGER) AS position,
       user_id, item_id, rating, title, year_released, genres, year_rated, age_at_rating
FROM dv
ORDER BY user_id NULLS FIRST, item_id NULLS FIRST, year_rated NULLS FIRST, rating NULLS FIRST
LIMIT 6
"""

EXPLODE_TAGS_SQL = _dev_sql() + """
SELECT user_id, item_id, rating, title, year_released,
       unnest(CASE WHEN genres IS NULL THEN [CAST(NULL AS VARCHAR)] ELSE string_split(genres, '|') END) AS genres,
       year_rated, age_at_rating, CAST(1.0 AS DOUBLE) AS value
FROM dv
"""

TAG_COUNTS_SQL = "SELECT genres AS tag, count(*) AS n FROM (" + EXPLODE_TAGS_SQL + ") GROUP BY genres"

DISTINCT_TAGS_SQL = "SELECT count(*) AS n_tags FROM (" + TAG_COUNTS_SQL + ")"


def _marginal_sql(key: str) -> str:
    return _dev_sql() + f"SELECT {key}, count(*) AS n, avg(rating) - (SELECT mu FROM dmu) AS effect FROM dv GROUP BY {key}"


ITEM_MARGINAL_EFFECT_SQL = _marginal_sql("item_id")
USER_MARGINAL_EFFECT_SQL = _marginal_sql("user_id")
RELEASE_YEAR_MARGINAL_EFFECT_SQL = _marginal_sql("year_released")
AGE_MARGINAL_EFFECT_SQL = _marginal_sql("age_at_rating")
YEAR_RATED_MARGINAL_EFFECT_SQL = _marginal_sql("year_rated")

RATING_HISTOGRAM_SQL = _dev_sql() + ", hx AS (SELECT rating AS x FROM dv)" + _hist_sql(
    "hx", "CAST(0.2 AS DOUBLE)")

MARGINAL_EFFECT_HISTOGRAMS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS key_name, * FROM ("
    + _dev_sql()
    + f", me AS (SELECT {key}, avg(rating) - (SELECT mu FROM dmu) AS x FROM dv GROUP BY {key})"
    + _hist_sql("me", "(max(x) - min(x)) / 9") + ")"
    for name, key in MARGINAL_KEYS)

ITEM_COUNT_LOG_HISTOGRAM_SQL = (_dev_sql() + ", lx AS (SELECT log10(count(*)) AS x FROM dv GROUP BY item_id)"
                                + _hist_sql("lx", "(max(x) - min(x)) / 49", log10=True))

USER_COUNT_LOG_HISTOGRAM_SQL = (_dev_sql() + ", lx AS (SELECT log10(count(*)) AS x FROM dv GROUP BY user_id)"
                                + _hist_sql("lx", "(max(x) - min(x)) / 49", log10=True))

RATING_SCALE_BY_YEAR_SQL = """
SELECT CAST(year(make_timestamp(CAST(floor(ts / 86400) * 86400 AS BIGINT) * 1000000)) AS INTEGER) AS year_rated,
       count(*) AS n,
       count(*) FILTER (WHERE (rating * 2) % 2 = 1) AS n_half_steps,
       min(rating) AS min_rating, max(rating) AS max_rating,
       count(DISTINCT rating) AS n_values
FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
GROUP BY 1
"""

TAG_MARGINAL_EFFECT_SQL = _dev_sql() + """
, tg AS (SELECT unnest(CASE WHEN genres IS NULL THEN [CAST(NULL AS VARCHAR)] ELSE string_split(genres, '|') END) AS tag,
                rating FROM dv)
SELECT tag, count(*) AS n, avg(rating) - (SELECT mu FROM dmu) AS effect FROM tg GROUP BY tag
"""
