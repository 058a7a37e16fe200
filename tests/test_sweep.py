"""Fits for several shrinkage values at once. All ratings are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starling.operators import model
from starling.operators.materialize import materialize
from starling.operators.model import fit_effects, predict

KEYS = ("item_id", "user_id", "genres")


def test_scoring_several_values_reads_a_sum_per_item_and_matches_single_fits(spark):
    rows = [(float(k * k % 5), k % 7, k % 11, "ab"[k % 2]) for k in range(200)]
    df = spark.createDataFrame(rows, "rating double, item_id long, user_id long, genres string")
    asked = df.limit(20).unionByName(spark.createDataFrame([(1.0, 99, 1, "a")], df.schema))
    scored = predict(fit_effects(df, KEYS, (0.0, 0.5, 2.0)), asked, unseen="zero")
    plan = scored._jdf.queryExecution().executedPlan().toString()
    items = [line for line in plan.splitlines() if "ReadSchema: struct<item_id" in line]
    assert items and not [line for line in items if "e_0" in line.split("ReadSchema", 1)[1]]
    found = scored.agg(*[F.sum(f"pred_{i}") for i in range(3)]).first()
    for i, lam in enumerate((0.0, 0.5, 2.0)):
        alone = predict(fit_effects(df, KEYS, (lam,)), asked, unseen="zero").agg(F.sum("prediction")).first()[0]
        assert found[i] == pytest.approx(alone)


def test_sums_per_shrinkage_do_not_grow_with_the_key_combinations(spark, monkeypatch):
    written = {}

    def recording(df, label, *args):
        written[label] = materialize(df, label, *args)
        return written[label]
    monkeypatch.setattr(model, "materialize", recording)
    rows = [(i, i % 7, f"g{i % 30}", 1990 + i // 30 % 10, i % 3, float(i % 5)) for i in range(900)]
    train = spark.createDataFrame(rows, "item_id long, user_id long, genres string, year_released int, age_at_rating int, rating double")
    fitted = model.fit_effects(train, lams=(0.0, 1.0, 2.5))
    assert train.select("genres", "year_released", "age_at_rating").distinct().count() > 30 + 10 * 3
    assert written["residual-sums"].count() <= 30 + 10 * 3
    for i, lam in enumerate(fitted.lams):
        alone = model.fit_effects(train, lams=(lam,))
        for key in model.MODEL_KEYS:
            expected = {r[key]: r["effect"] for r in alone.effect_table(key).collect()}
            assert {r[key]: r["effect"] for r in fitted.effect_table(key, i).collect()} == pytest.approx(expected, abs=1e-9)
