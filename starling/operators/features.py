"""Item and rating features: release year, clean title, year rated, age, tags.

Title parsing runs once per catalogue item, before the join, instead of
once per rating; the rating-side features are a single projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.timefeatures import utc_year
from starling.functions.titles import clean_title, release_year

FEATURE_COLUMNS = ("user_id", "item_id", "rating", "title", "year_released", "genres",
                   "year_rated", "age_at_rating")


def item_features(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows with ``title`` cleaned of its trailing year and ``year_released``."""
    return catalogue.select(
        "item_id",
        clean_title(F.col("title")).alias("title"),
        release_year(F.col("title")).alias("year_released"),
        "genres",
    )


def enrich_ratings(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every rating with the catalogue's title and genres; unknown items keep NULLs."""
    return ratings.join(catalogue.select("item_id", "title", "genres"), "item_id", "left").select(
        "user_id", "item_id", "rating", "ts", "title", "genres")


def build_features(ratings: DataFrame, catalogue: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The one feature job for training and scoring.

    Adds title, year_released and genres from the parsed catalogue, the UTC
    ``year_rated`` and ``age_at_rating = year_rated - year_released`` (negative
    when rated before release, NULL if either year is NULL). ``ts`` is dropped
    unless named in ``keep`` together with any other pass-through columns.
    """
    items = item_features(catalogue)
    joined = ratings.join(items, "item_id", "left")
    year_rated = utc_year(F.col("ts"))
    out = joined.withColumn("year_rated", year_rated).withColumn(
        "age_at_rating", F.col("year_rated") - F.col("year_released"))
    return out.select(*FEATURE_COLUMNS, *keep)


def explode_tags(features: DataFrame, col: str = "genres") -> DataFrame:
    """One row per rating and pipe-separated tag, with ``value`` 1.0.

    Split on ``|`` exactly; a NULL keeps one NULL row and the empty string one
    empty-string row, as ``explode_outer`` of a one-element or NULL array.
    """
    tags = F.explode_outer(F.split(F.col(col), r"\|", -1))
    others = [c for c in features.columns if c != col]
    out = features.select(*others, tags.alias(col))
    return out.select(*features.columns).withColumn("value", F.lit(1.0))
