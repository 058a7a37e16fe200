"""Recommendations, similarities, ranking accuracy, factors and backtests on small cases. All ratings are made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from starling.operators import model
from starling.operators.factors import fit_factors, predict_from_factors
from starling.operators.model import MODEL_KEYS, fit_effects

RATINGS = "user_id long, item_id long, rating double"


def test_factor_tables_and_unknown_ids(spark):
    big = 1 << 40
    rows = [(big + u, -big + i, float(1 + (u % 2 == i % 2) * 4)) for u in range(12) for i in range(12) if (u + 3 * i) % 7]
    model = fit_factors(spark.createDataFrame(rows, RATINGS), rank=2, shrinkage=1.0, penalty=0.01)
    assert {len(r["factors"]) for r in model.users.union(model.items).collect()} == {2}
    asked = spark.createDataFrame([(big, -big), (big, 1 - big), (5, 5)], "user_id long, item_id long")
    same, other, unknown = [r["prediction"] for r in predict_from_factors(model, asked).orderBy(F.desc("user_id"), "item_id").collect()]
    assert same > 4.5 and other < 1.5 and unknown == pytest.approx(model.mu)
