"""Totals of earlier ratings on small cases. All ratings are made up for the test."""

from __future__ import annotations

from starling.operators.history import DAY, point_in_time_features


def _ratings(spark):
    rows = [(1, 1, 4.0, 10), (1, 2, 2.0, 10), (2, 1, float("nan"), 11), (None, 1, 5.0, 12), (1, 1, 1.0, 800 * DAY),
            (None, 2, None, 800 * DAY + 1), (1, 2, 3.0, None), (1, 1, 3.0, -5)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")


def test_earlier_ratings_count_across_periods_and_missing_keys(spark):
    found = {(r["user_id"], r["item_id"], r["ts"]): tuple(r)[4:] for r in point_in_time_features(_ratings(spark)).collect()}
    assert found == {
        (1, 1, -5): (0, None, 0, None, 0, None),
        (1, 1, 10): (1, 3.0, 1, 3.0, 1, 3.0),
        (1, 2, 10): (1, 3.0, 1, 3.0, 0, None),
        (2, 1, 11): (3, 3.0, 0, None, 2, 3.5),
        (None, 1, 12): (3, 3.0, 0, None, 2, 3.5),
        (1, 1, 800 * DAY): (4, 3.5, 3, 3.0, 3, 4.0),
        (None, 2, 800 * DAY + 1): (5, 3.0, 1, 5.0, 1, 2.0),
        (1, 2, None): (0, None, 0, None, 0, None)}


def test_no_join_moves_the_ratings_again(spark):
    plan = point_in_time_features(_ratings(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
