"""Least-squares trend line with a confidence band, as an aggregate.

Fits y on x over all points with Spark's ``regr_*`` aggregates (one pass,
partial sums per partition), then evaluates the fitted line and its band at
evenly spaced x values generated with ``range``::

    se(x) = sqrt(s2 * (1/n + (x - xbar)^2 / Sxx)),  s2 = (Syy - Sxy^2/Sxx) / (n - 2)
    band  = fit -/+ t * se,  t = Student t quantile (1 - (1-level)/2, n - 2 df)

If all x are equal the slope is undefined and every fitted value is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.stats import t_quantile


def linear_trend(points: DataFrame, x: str, y: str, n_points: int = 80,
                 level: float = 0.95, count_name: str = "n_items") -> DataFrame:
    spark = points.sparkSession
    X, Y = F.col(x).cast("double"), F.col(y).cast("double")
    s = points.agg(
        F.count(F.lit(1)).alias("n"), F.min(X).alias("xmin"), F.max(X).alias("xmax"),
        F.regr_slope(Y, X).alias("slope"), F.regr_intercept(Y, X).alias("intercept"),
        F.regr_r2(Y, X).alias("r2"), F.regr_sxx(Y, X).alias("sxx"), F.regr_syy(Y, X).alias("syy"),
        F.regr_sxy(Y, X).alias("sxy"), F.regr_avgx(Y, X).alias("xbar"),
    ).collect()[0]
    n = int(s["n"])
    schema = (f"position int, x double, fit double, lower double, upper double, {count_name} bigint, "
              "slope double, intercept double, r2 double")
    if n == 0:
        return spark.createDataFrame([], schema)
    xmin, xmax = float(s["xmin"]), float(s["xmax"])
    step = (xmax - xmin) / (n_points - 1) if n_points > 1 else 0.0
    pos = spark.range(1, n_points + 1).select(F.col("id").cast("int").alias("position"))
    xs = F.lit(xmin) + (F.col("position") - 1).cast("double") * F.lit(step)
    slope = s["slope"]
    fitted = s["sxx"] is not None and s["sxx"] > 0 and slope is not None
    if not fitted:
        null = F.lit(None).cast("double")
        return pos.select("position", xs.alias("x"), null.alias("fit"), null.alias("lower"),
                          null.alias("upper"), F.lit(n).cast("bigint").alias(count_name),
                          null.alias("slope"), null.alias("intercept"), null.alias("r2"))
    intercept, sxx, syy, sxy, xbar = (float(s[k]) for k in ("intercept", "sxx", "syy", "sxy", "xbar"))
    fit = F.lit(intercept) + F.lit(float(slope)) * F.col("x")
    if n > 2:
        s2 = max(syy - sxy * sxy / sxx, 0.0) / (n - 2)  # rounding can take it below 0 on an exact fit
        t = t_quantile(1 - (1 - level) / 2, n - 2)
        se = F.sqrt(F.lit(s2) * (F.lit(1.0 / n) + F.pow(F.col("x") - F.lit(xbar), 2) / F.lit(sxx)))
        lower, upper = F.col("fit") - F.lit(t) * se, F.col("fit") + F.lit(t) * se
    else:
        lower = upper = F.lit(None).cast("double")
    r2 = F.lit(float(s["r2"])) if s["r2"] is not None else F.lit(None).cast("double")
    return (pos.select("position", xs.alias("x")).withColumn("fit", fit)
            .select("position", "x", "fit", lower.alias("lower"), upper.alias("upper"),
                    F.lit(n).cast("bigint").alias(count_name), F.lit(float(slope)).alias("slope"),
                    F.lit(intercept).alias("intercept"), r2.alias("r2")))
