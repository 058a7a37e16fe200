"""Approximate summaries that stay cheap at any scale.

* distinct counts: HyperLogLog++ sketches merged per partition
  (``approx_count_distinct``); rsd 0.01 selects 2^14 registers, a standard
  error of about 0.8%, so an estimate is within 2% in about 98.6% of runs;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) with
  relative rank error 1/accuracy;
* top items: the exact count per item is a partially aggregated group-by
  (one row per item and partition before the shuffle), and the top k is
  taken per partition before one merge of k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.sampling import QUARTILES


def approx_distinct_counts(df: DataFrame, cols: Sequence[str] = ("user_id", "item_id"),
                           names: Sequence[str] = ("n_users", "n_items"), rsd: float = 0.01) -> DataFrame:
    return df.agg(*[F.approx_count_distinct(c, rsd).cast("bigint").alias(n) for c, n in zip(cols, names)])


def approx_quantiles(df: DataFrame, col: str = "rating", probs: Sequence[float] = QUARTILES,
                     accuracy: int = 10_000) -> DataFrame:
    arr = F.percentile_approx(F.col(col), [float(p) for p in probs], accuracy)
    qs = df.agg(arr.alias("v")).select(F.posexplode("v").alias("i", "value"))
    lookup = F.array(*[F.lit(float(p)) for p in probs])
    return qs.select(F.element_at(lookup, F.col("i") + 1).alias("q"), F.col("value").cast("double"))


def top_items(df: DataFrame, key: str = "item_id", k: int = 100) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n_est"))
    return counts.orderBy(F.desc("n_est"), F.asc(key)).limit(k)
