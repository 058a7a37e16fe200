"""Hold-out analyses: strata, drawn candidates and the labelled splits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import shuffled
from starling.operators.materialize import materialize
from starling.operators.splits import RATING_COLUMNS, leaky_inner_split as leaky_rows
from starling.operators.splits import split_summary as summarize
from starling.plans.inputs import split_of
from starling.sources.tables import read_numbered_ratings

log = logging.getLogger(__name__)


def stratum_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile breaks of the outer (all rows) and inner (dev rows) strata."""
    info = split_of(spark, data_dir).info
    rows = [(level, i, float(v)) for level in ("outer", "inner")
            for i, v in enumerate(info[level]["breaks"])]
    return spark.createDataFrame(rows, "level string, break_index int, value double")


def stratified_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model-input row with its outer candidate flag."""
    labels = split_of(spark, data_dir).labels
    return labels.select(*RATING_COLUMNS, F.col("outer_candidate").alias("candidate"))


def outer_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model-input row labelled dev or validation, written as a table.

    The numbers of candidates drawn and returned to dev are logged.
    """
    labels = split_of(spark, data_dir).labels
    outer = summarize(labels).where("level = 'outer'").first()
    log.info("outer hold-out: %d candidates, %d returned", outer["candidates"], outer["returned"])
    split = F.when(F.col("split") == "validation", F.lit("validation")).otherwise(F.lit("dev"))
    return materialize(labels.select(*RATING_COLUMNS, split.alias("split")), "outer-split")


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model-input row labelled train, test or validation."""
    return split_of(spark, data_dir).labels.select(*RATING_COLUMNS, "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates drawn and returned per level, and rows per set."""
    return summarize(split_of(spark, data_dir).labels)


def shuffled_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out that a sequential seeded shuffle draws from a log with row positions, to compare with older results."""
    return shuffled.shuffled_holdout(read_numbered_ratings(spark, data_dir))


def leaky_inner_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner training set with all inner candidates appended again, plus test."""
    return leaky_rows(split_of(spark, data_dir).labels)


# Reference SQL (DuckDB dialect, over views named after the input tables).
# It draws each stratum's quota with a plain window ranking, which selects
# the same rows as the threshold keys used above.

SPLIT_LABELS_CTE = r"""
mi AS (
  SELECT user_id, item_id, rating, ts FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
), ob AS (
  SELECT list_sort(list_distinct([quantile_cont(rating, 0.0), quantile_cont(rating, 0.25),
         quantile_cont(rating, 0.5), quantile_cont(rating, 0.75), quantile_cont(rating, 1.0)])) AS b
  FROM mi
), o AS (
  SELECT mi.*, len(list_filter(ob.b[2:len(ob.b) - 1], lambda x: x < mi.rating)) AS s,
         md5(concat_ws(':', '1', 'outer', CAST(user_id AS VARCHAR), CAST(item_id AS VARCHAR),
                       COALESCE(CAST(ts AS VARCHAR), ''))) AS d
  FROM mi, ob
), oc AS (
  SELECT *, row_number() OVER (PARTITION BY s ORDER BY d, rating)
            <= (count(*) OVER (PARTITION BY s) + 9) // 10 AS outer_candidate
  FROM o
), ol AS (
  SELECT *, outer_candidate
            AND user_id IN (SELECT user_id FROM oc WHERE NOT outer_candidate)
            AND item_id IN (SELECT item_id FROM oc WHERE NOT outer_candidate) AS held
  FROM oc
), dev AS (
  SELECT user_id, item_id, rating, ts, outer_candidate FROM ol WHERE NOT held
), ib AS (
  SELECT list_sort(list_distinct([quantile_cont(rating, 0.0), quantile_cont(rating, 0.25),
         quantile_cont(rating, 0.5), quantile_cont(rating, 0.75), quantile_cont(rating, 1.0)])) AS b
  FROM dev
), i AS (
  SELECT dev.*, len(list_filter(ib.b[2:len(ib.b) - 1], lambda x: x < dev.rating)) AS s,
         md5(concat_ws(':', '1', 'inner', CAST(user_id AS VARCHAR), CAST(item_id AS VARCHAR),
                       COALESCE(CAST(ts AS VARCHAR), ''))) AS d
  FROM dev, ib
), ic AS (
  SELECT *, row_number() OVER (PARTITION BY s ORDER BY d, rating)
            <= (count(*) OVER (PARTITION BY s) + 9) // 10 AS inner_candidate
  FROM i
), il AS (
  SELECT *, inner_candidate
            AND user_id IN (SELECT user_id FROM ic WHERE NOT inner_candidate)
            AND item_id IN (SELECT item_id FROM ic WHERE NOT inner_candidate) AS held
  FROM ic
), labels AS (
  SELECT user_id, item_id, rating, ts, 'validation' AS split, outer_candidate,
         CAST(NULL AS BOOLEAN) AS inner_candidate
  FROM ol WHERE held
  UNION ALL
  SELECT user_id, item_id, rating, ts, CASE WHEN held THEN 'test' ELSE 'train' END AS split,
         outer_candidate, inner_candidate
  FROM il
)
"""

STRATUM_BREAKS_SQL = "WITH " + SPLIT_LABELS_CTE + """
SELECT 'outer' AS level, CAST(g.i - 1 AS INTEGER) AS break_index, ob.b[g.i] AS value
FROM ob, generate_series(1, 5) AS g(i) WHERE g.i <= len(ob.b)
UNION ALL
SELECT 'inner', CAST(g.i - 1 AS INTEGER), ib.b[g.i]
FROM ib, generate_series(1, 5) AS g(i) WHERE g.i <= len(ib.b)
"""

STRATIFIED_CANDIDATES_SQL = "WITH " + SPLIT_LABELS_CTE + """
SELECT user_id, item_id, rating, ts, outer_candidate AS candidate FROM oc
"""

OUTER_HOLDOUT_SPLIT_SQL = "WITH " + SPLIT_LABELS_CTE + """
SELECT user_id, item_id, rating, ts, CASE WHEN held THEN 'validation' ELSE 'dev' END AS split FROM ol
"""

THREE_WAY_SPLIT_SQL = "WITH " + SPLIT_LABELS_CTE + """
SELECT user_id, item_id, rating, ts, split FROM labels
"""

SPLIT_SUMMARY_SQL = "WITH " + SPLIT_LABELS_CTE + """
, sizes AS (
  SELECT count(*) FILTER (WHERE split = 'train') AS n_train,
         count(*) FILTER (WHERE split = 'test') AS n_test,
         count(*) FILTER (WHERE split = 'validation') AS n_validation FROM labels
)
SELECT 'outer' AS level, (SELECT count(*) FROM oc WHERE outer_candidate) AS candidates,
       (SELECT count(*) FROM ol WHERE outer_candidate AND NOT held) AS returned, sizes.*
FROM sizes
UNION ALL
SELECT 'inner', (SELECT count(*) FROM ic WHERE inner_candidate),
       (SELECT count(*) FROM il WHERE inner_candidate AND NOT held), sizes.*
FROM sizes
"""

LEAKY_INNER_SPLIT_SQL = "WITH " + SPLIT_LABELS_CTE + """
SELECT user_id, item_id, rating, ts, 'train' AS split FROM labels WHERE split = 'train'
UNION ALL
SELECT user_id, item_id, rating, ts, 'train' FROM labels WHERE inner_candidate
UNION ALL
SELECT user_id, item_id, rating, ts, 'test' FROM labels WHERE split = 'test'
"""
