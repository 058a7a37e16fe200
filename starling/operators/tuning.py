"""Shrinkage tuning: test error over a grid of lambdas, best lambda, final score.

The whole grid is fitted in one pass of the sequential model (one column per
lambda), and mu is computed once for the grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.model import MODEL_KEYS, fit_effects, predict, rmse_columns


def default_lambda_grid() -> tuple[float, ...]:
    """The 33 default shrinkage values: 0 and 0.1; 0.2 to 0.6 by 0.025; 0.62;
    0.825 to 3.825 by 0.25 (rounded to three decimals)."""
    grid = [0.0, 0.1]
    grid += [round(0.2 + 0.025 * k, 3) for k in range(17)]
    grid += [0.62]
    grid += [round(0.825 + 0.25 * k, 3) for k in range(13)]
    return tuple(sorted(grid))


LAMBDA_GRID = default_lambda_grid()
RMSE_TARGET = 0.86490


def lambda_sweep(train: DataFrame, test: DataFrame, grid: Sequence[float] = LAMBDA_GRID,
                 keys: Sequence[str] = MODEL_KEYS, label: str = "rating") -> DataFrame:
    """One row per lambda: test RMSE of the model fitted on ``train`` with it."""
    grid = tuple(float(x) for x in grid)
    model = fit_effects(train, keys, grid, label)
    scored = predict(model, test.select(label, *keys))
    cols = ["prediction"] if len(grid) == 1 else [f"pred_{i}" for i in range(len(grid))]
    aggs = []
    for i, c in enumerate(cols):
        aggs += rmse_columns(F.col(label), F.col(c), suffix=f"_{i}")
    wide = scored.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(lam).alias("lam"), F.col(f"rmse_{i}").alias("rmse"))
                               for i, lam in enumerate(grid)]))
    return wide.select(rows.alias("r")).select(F.col("r.lam").cast("double").alias("lam"),
                                               F.col("r.rmse").cast("double").alias("rmse"))


def best_lambda(curve: DataFrame) -> DataFrame:
    """The row with the smallest non-NULL rmse; a tie goes to the smaller lambda."""
    return curve.filter(F.col("rmse").isNotNull()).orderBy("rmse", "lam").limit(1)


def evaluation_row(scored: DataFrame, lam: float | None, target: float | None = RMSE_TARGET,
                   label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: lam, rmse, n, n_missing and whether rmse is below ``target``."""
    agg = scored.agg(*rmse_columns(F.col(label), F.col(prediction)))
    below = (F.col("rmse") < F.lit(target)) if target is not None else F.lit(None).cast("boolean")
    return agg.select(F.lit(lam).cast("double").alias("lam"), "rmse", F.col("n").cast("bigint"),
                      F.col("n_missing").cast("bigint"), below.alias("below_target"))
