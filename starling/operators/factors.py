"""Rating predictions from learned taste factors: a baseline plus products of user and item factors.

Item and user effects are fitted first, and alternating least squares learns
the factors of what they leave over. Its implementation takes 32-bit ids, so
users and items are numbered first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.materialize import checkpoint_root, materialize
from starling.operators.model import sequential_effects, training_mean
from starling.operators.ranking import global_rank


@dataclass
class FactorModel:
    """The mean, and per user and item an effect and a factor vector (NULL where nothing was learned)."""

    mu: float
    users: DataFrame
    items: DataFrame


def fit_factors(train: DataFrame, rank: int = 8, shrinkage: float = 5.0, penalty: float = 0.1, rounds: int = 10, seed: int = 1) -> FactorModel:
    """Learn a model from user_id, item_id and rating; both tables are written to the checkpoint folder."""
    mu, _ = training_mean(train)
    rows = train.select("user_id", "item_id", (F.col("rating") - F.lit(mu)).alias("residual"))
    item_effects, user_effects = sequential_effects(rows, ("item_id", "user_id"), (shrinkage,))
    sides = {}
    for key, effects in (("user_id", user_effects), ("item_id", item_effects)):
        numbered = global_rank(effects.select(key, F.col("e_0").alias("effect")), [F.col(key)], "number")
        sides[key] = materialize(numbered.withColumn("number", F.col("number").cast("int")), f"numbered-{key}")
    users, items = sides["user_id"], sides["item_id"]
    left = (rows.join(users.toDF("user_id", "user_effect", "user"), "user_id").join(items.toDF("item_id", "item_effect", "item"), "item_id")
            .select("user", "item", (F.col("residual") - F.col("user_effect") - F.col("item_effect")).cast("float").alias("residual")))
    checkpoint_root(train.sparkSession)     # the solver cuts its lineage there
    fitted = ALS(userCol="user", itemCol="item", ratingCol="residual", rank=rank, regParam=penalty, maxIter=rounds, seed=seed).fit(
        materialize(left, "residuals"))
    with_factors = lambda side, factors, name: materialize(
        side.join(factors.toDF("number", "factors"), "number", "left").drop("number"), name)
    return FactorModel(mu, with_factors(users, fitted.userFactors, "user-factors"), with_factors(items, fitted.itemFactors, "item-factors"))


def predict_from_factors(model: FactorModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction``; an unknown user or item adds nothing."""
    users = model.users.select("user_id", F.col("effect").alias("_ue"), F.col("factors").alias("_uf"))
    items = model.items.select("item_id", F.col("effect").alias("_ie"), F.col("factors").alias("_if"))
    products = F.zip_with("_uf", "_if", lambda a, b: a.cast("double") * b)
    taste = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    return rows.join(users, "user_id", "left").join(items, "item_id", "left").select(
        *rows.columns, (F.lit(model.mu) + zero(F.col("_ie")) + zero(F.col("_ue")) + zero(taste)).alias("prediction"))
