"""What was known before each rating was given.

Training features that summarise a user's or an item's past must stop at the
moment of the rating, or a model learns from its own future. Here every row
gets the number and mean of all strictly earlier ratings: overall, of its user
and of its item. Rows of the same second don't count for each other.

Scale. Running totals over a whole history would put all rows of a popular
item, or of the table, into one task. So time is cut into periods: a window
adds up the rows within one period, and what lies before it comes from a much
smaller table of totals per period. Each of the three pasts moves the rows
once, to the window, and no join moves them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
#: Seconds in a period: of all ratings together, and of those of one user or item.
PERIODS = {"all": DAY, "user": 365 * DAY, "item": 365 * DAY}


def with_earlier(out: DataFrame, ratings: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """``out`` with ``<prefix>_n`` and ``<prefix>_total`` of the ``ratings`` with the same ``keys`` before each row.

    ``out`` holds the rows of ``ratings``, all with a time. NULL and NaN ratings add nothing.
    """
    period = F.floor(F.col("ts") / PERIODS[prefix]).alias("_period")
    rating = F.when(~F.isnan("rating"), F.col("rating"))
    periods = ratings.groupBy(*keys, period).agg(F.count(rating).alias("n"), F.sum(rating).alias("total"))
    earlier = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    # What lies before a period enters its window as a row without a time, which sorts first.
    carried = periods.select(*keys, "_period", *[F.sum(name).over(earlier).alias(f"_{name}") for name in ("n", "total")]).where("_n > 0")

    before = Window.partitionBy(*keys, "_period").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    added = {"n": F.when(rating.isNotNull(), 1), "total": rating}
    sums = [F.coalesce(F.sum(F.coalesce(f"_{name}", c)).over(before), F.lit(0)).alias(f"{prefix}_{name}") for name, c in added.items()]
    return (out.select("*", period).unionByName(carried, allowMissingColumns=True)
            .select(*out.columns, *sums).where("ts IS NOT NULL"))


def point_in_time_features(ratings: DataFrame) -> DataFrame:
    """Every row of ``ratings`` with ``all_``, ``user_`` and ``item_`` ``n`` and ``mean`` of the ratings before it.

    A mean over no rows is NULL. A row without a time has no earlier rows and is earlier than none.
    """
    ratings = ratings.select("user_id", "item_id", "rating", "ts")
    timed = ratings.where("ts IS NOT NULL")
    pasts = {"all": [], "user": ["user_id"], "item": ["item_id"]}
    out = timed
    for prefix, keys in pasts.items():
        out = with_earlier(out, timed, keys, prefix)
    untimed = ratings.where("ts IS NULL").select(
        "*", *[F.lit(0).cast(kind).alias(f"{prefix}_{name}") for prefix in pasts for name, kind in (("n", "long"), ("total", "double"))])
    mean = lambda prefix: F.when(F.col(f"{prefix}_n") > 0, F.col(f"{prefix}_total") / F.col(f"{prefix}_n"))
    return out.unionByName(untimed).select(
        *ratings.columns, *[c for prefix in pasts for c in (F.col(f"{prefix}_n"), mean(prefix).alias(f"{prefix}_mean"))])
