"""Analyses without an exact SQL statement, checked against plain Python.

Approximate summaries are held to their error bounds; the per-key error
breakdown and the trend line are recomputed from collected rows.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from starling.functions.stats import t_quantile
from starling.operators.sampling import model_input
from starling.plans import modeling, profiling, summaries
from starling.sources.tables import read_ratings


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_approx_distinct_counts_within_two_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = read_ratings(spark, data_dir).select("user_id", "item_id").collect()
    users = len({r["user_id"] for r in rows})
    items = len({r["item_id"] for r in rows})
    got = summaries.approx_distinct_counts(spark, data_dir).collect()[0]
    assert abs(got["n_users"] - users) <= 0.02 * users
    assert abs(got["n_items"] - items) <= 0.02 * items


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_approx_quartiles_have_ranks_near_their_target(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = np.sort(np.array([r["rating"] for r in
                               model_input(read_ratings(spark, data_dir)).select("rating").collect()]))
    n = len(values)
    got = {r["q"]: r["value"] for r in summaries.approx_rating_quartiles(spark, data_dir).collect()}
    assert sorted(got) == [0.0, 0.25, 0.5, 0.75, 1.0]
    for q, v in got.items():
        first = np.searchsorted(values, v, side="left")      # ranks holding v are first+1 .. last
        last = np.searchsorted(values, v, side="right")
        assert last > first, f"{v} is not an input rating"
        target = q * n
        assert first + 1 - 0.001 * n - 1 <= target <= last + 0.001 * n, (q, v, first, last, n)


def test_holdout_error_by_key_matches_a_plain_loop(spark, tiny):
    scored = modeling.score_validation(spark, tiny).collect()
    got = {(r["key_name"], r["key_value"]): r for r in modeling.holdout_error_by_key(spark, tiny).collect()}
    for key in ("item_id", "user_id", "genres", "year_released", "age_at_rating"):
        groups: dict = {}
        for r in scored:
            level = None if r[key] is None else str(r[key])
            groups.setdefault(level, []).append((r["rating"], r["prediction"]))
        for level, pairs in groups.items():
            row = got[(key, level)]
            missing = sum(1 for _, p in pairs if p is None)
            assert row["n"] == len(pairs) and row["n_missing"] == missing
            if missing:
                assert row["rmse"] is None
            else:
                want = math.sqrt(sum((y - p) ** 2 for y, p in pairs) / len(pairs))
                assert row["rmse"] == pytest.approx(want, rel=1e-9, abs=1e-12)
                assert row["mean_error"] == pytest.approx(sum(y - p for y, p in pairs) / len(pairs),
                                                          rel=1e-9, abs=1e-12)
    assert len(got) == sum(len({None if r[k] is None else str(r[k]) for r in scored})
                           for k in ("item_id", "user_id", "genres", "year_released", "age_at_rating"))


def test_popularity_trend_matches_numpy_least_squares(spark, tiny):
    pts = [(r["mean_rating"], math.log2(r["n"])) for r in profiling.item_stats(spark, tiny).collect()]
    x, y = np.array([p[0] for p in pts]), np.array([p[1] for p in pts])
    slope, intercept = np.polyfit(x, y, 1)
    fit = intercept + slope * x
    r2 = 1 - np.sum((y - fit) ** 2) / np.sum((y - y.mean()) ** 2)
    rows = sorted(profiling.popularity_trend(spark, tiny).collect(), key=lambda r: r["position"])
    assert len(rows) == 80 and rows[0]["x"] == pytest.approx(x.min()) and rows[-1]["x"] == pytest.approx(x.max())
    n = len(x)
    s2 = np.sum((y - fit) ** 2) / (n - 2)
    sxx = np.sum((x - x.mean()) ** 2)
    t = t_quantile(0.975, n - 2)
    for r in rows:
        assert r["n_items"] == n
        assert r["slope"] == pytest.approx(slope, rel=1e-9)
        assert r["intercept"] == pytest.approx(intercept, rel=1e-9)
        assert r["r2"] == pytest.approx(r2, rel=1e-9)
        se = math.sqrt(s2 * (1 / n + (r["x"] - x.mean()) ** 2 / sxx))
        assert r["fit"] == pytest.approx(intercept + slope * r["x"], rel=1e-9)
        assert r["upper"] - r["fit"] == pytest.approx(t * se, rel=1e-9)
        assert r["fit"] - r["lower"] == pytest.approx(t * se, rel=1e-9)


def test_t_quantile_known_values():
    assert t_quantile(0.975, 10) == pytest.approx(2.228138852, rel=1e-8)
    assert t_quantile(0.975, 1) == pytest.approx(12.70620474, rel=1e-8)
    assert t_quantile(0.975, 1000) == pytest.approx(1.962339081, rel=1e-8)


def test_tuned_ladder_ends_at_the_best_sweep_score(spark, tiny):
    best = modeling.best_lambda(spark, tiny).collect()[0]
    rows = {r["step"]: r for r in modeling.tuned_model_scores(spark, tiny).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[6]["lam"] == best["lam"]
    assert rows[6]["rmse"] == pytest.approx(best["rmse"], rel=1e-9)
    zero = {r["step"]: r["rmse"] for r in modeling.model_scores(spark, tiny).collect()}
    assert rows[1]["rmse"] == pytest.approx(zero[1], rel=1e-12)   # the mean is never shrunk
