"""Operator edge cases on small rows built here.

All rows below are made up for the tests; the odd ones (bad numbers, short
lines, quotes, NULLs) are deliberate.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starling.functions.stats import t_quantile
from starling.functions.timefeatures import utc_year
from starling.operators.features import build_features, enrich_ratings, explode_tags, item_features
from starling.operators.histograms import histogram
from starling.operators.joins import rows_not_in
from starling.operators.model import MissingRatingError, fit_effects, predict, rmse
from starling.operators.profile import distinct_counts, null_profile, tag_counts
from starling.operators.tuning import LAMBDA_GRID, best_lambda
from starling.operators.trend import linear_trend
from starling.sources.catalogue_log import parse_catalogue_lines

from tests.conftest import assert_same_rows

RATINGS = "user_id bigint, item_id bigint, rating double, ts bigint"
CATALOGUE = "item_id bigint, title string, genres string"


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_catalogue_lines(spark):
    df = lines_df(spark, ['1::"Quiet" Harbor, The (1978)::Drama', "2::A::B (1999)::X", "3::Short",
                          "x::Bad::Drama", "", "2::A::B (1999)::X", "4::T (2000)::Comedy\r"])
    got = sorted(tuple(r) for r in parse_catalogue_lines(df).collect())
    assert got == [(1, '"Quiet" Harbor, The (1978)', "Drama"), (2, "A", "B (1999)::X"), (3, "Short", ""),
                   (4, "T (2000)", "Comedy")]


def test_titles_and_years(spark):
    cat = spark.createDataFrame([(1, "A (1999) (2001)", "x"), (2, "No year", "x"), (3, "A(1999)", "x"),
                                 (4, "B (1999) ", "x"), (5, "A__B (1990)", "x")], CATALOGUE)
    got = {r["item_id"]: (r["title"], r["year_released"]) for r in item_features(cat).collect()}
    assert got == {1: ("A (1999)", 2001), 2: ("No year", None), 3: ("A(1999)", None),
                   4: ("B (1999) ", None), 5: ("A__B", 1990)}


def test_year_rated_is_utc_and_age_can_be_negative(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 946684799), (1, 1, 4.0, 946684800), (1, 2, 3.0, 800000000),
                                     (1, 9, 3.0, None)], RATINGS)
    cat = spark.createDataFrame([(1, "X (1999)", "a"), (2, "Y (1996)", "b")], CATALOGUE)
    rows = build_features(ratings, cat).collect()
    years = sorted((r["item_id"], r["year_rated"], r["age_at_rating"]) for r in rows if r["year_rated"])
    assert years == [(1, 1999, 0), (1, 2000, 1), (2, 1995, -1)]
    unknown = [r for r in rows if r["item_id"] == 9][0]
    assert unknown["title"] is None and unknown["year_rated"] is None and unknown["age_at_rating"] is None


def test_enrich_keeps_unknown_items(spark):
    ratings = spark.createDataFrame([(1, 7, 4.0, 1)], RATINGS)
    cat = spark.createDataFrame([(1, "X (1999)", "a")], CATALOGUE)
    assert enrich_ratings(ratings, cat).collect()[0]["title"] is None


def test_explode_keeps_null_and_empty(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "a|b"), (4, "(no genres listed)")],
                               "user_id bigint, genres string")
    got = sorted((r["user_id"], r["genres"]) for r in explode_tags(df).collect())
    assert got == [(1, None), (2, ""), (3, "a"), (3, "b"), (4, "(no genres listed)")]
    counts = {r["tag"]: r["n"] for r in tag_counts(df).collect()}
    assert counts == {None: 1, "": 1, "a": 1, "b": 1, "(no genres listed)": 1}


def test_anti_join_matches_nulls(spark):
    left = spark.createDataFrame([(1,), (1,), (None,)], "k bigint")
    right = spark.createDataFrame([(1,), (None,)], "k bigint")
    assert rows_not_in(left, right).count() == 0


def test_distinct_counts_count_null_and_profile_counts_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (None, None), (2, float("nan"))], "user_id bigint, rating double")
    assert distinct_counts(df, ["user_id"], ["n"]).collect()[0]["n"] == 3
    prof = {r["column_name"]: r["n_missing"] for r in null_profile(df).collect()}
    assert prof == {"user_id": 1, "rating": 2}


def test_histogram_bins_are_right_closed(spark):
    df = spark.createDataFrame([(x,) for x in [0.5, 1.0, 1.5, 3.5, 5.0, None, float("nan")]], "x double")
    rows = histogram(df, "x", width=0.2).collect()
    assert len(rows) == 23
    assert {r["bin"] for r in rows if r["n"]} == {0, 2, 4, 14, 22}
    edge = spark.createDataFrame([(0.5,), (0.7,), (0.71,)], "x double")
    assert {r["bin"]: r["n"] for r in histogram(edge, "x", width=0.2).collect()} == {0: 2, 1: 1}
    constant = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert [tuple(r) for r in histogram(constant, "x", bins=10).collect()] == [(0, 2.0, 2.0, 2)]


def test_trend_with_equal_x_has_no_slope(spark):
    pts = spark.createDataFrame([(3.0, 1.0), (3.0, 2.0), (3.0, 5.0)], "x double, y double")
    rows = linear_trend(pts, "x", "y").collect()
    assert len(rows) == 80 and all(r["slope"] is None and r["fit"] is None for r in rows)


def test_trend_band_uses_student_t(spark):
    xs, ys = [1.0, 2.0, 3.0, 4.0], [1.0, 2.5, 2.9, 4.2]
    pts = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    r = linear_trend(pts, "x", "y", n_points=2).collect()[0]
    n, xbar, ybar = 4, sum(xs) / 4, sum(ys) / 4
    sxx = sum((x - xbar) ** 2 for x in xs)
    slope = sum((x - xbar) * (y - ybar) for x, y in zip(xs, ys)) / sxx
    intercept = ybar - slope * xbar
    s2 = sum((y - intercept - slope * x) ** 2 for x, y in zip(xs, ys)) / (n - 2)
    se = math.sqrt(s2 * (1 / n + (xs[0] - xbar) ** 2 / sxx))
    assert r["slope"] == pytest.approx(slope) and r["intercept"] == pytest.approx(intercept)
    assert r["x"] == 1.0 and r["fit"] == pytest.approx(intercept + slope)
    assert (r["upper"] - r["lower"]) / 2 == pytest.approx(t_quantile(0.975, 2) * se, rel=1e-9)
    assert t_quantile(0.975, 2) == pytest.approx(4.302652729749464, rel=1e-12)


def test_best_lambda_skips_missing_and_prefers_smaller(spark):
    curve = spark.createDataFrame([(0.0, None), (1.0, 1.0), (2.0, 1.0)], "lam double, rmse double")
    assert best_lambda(curve).collect()[0]["lam"] == 1.0


def test_grid_has_33_values():
    assert len(LAMBDA_GRID) == 33 and LAMBDA_GRID[:3] == (0.0, 0.1, 0.2)
    assert 0.62 in LAMBDA_GRID and LAMBDA_GRID[-1] == 3.825


HAND_TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 4.0), (3, 10, 3.0)]
HAND_TEST = [(1, 30, 2.5), (2, 20, 3.0)]


@pytest.mark.parametrize("lam,items,users,preds,expected", [
    (0.0, {10: 0.5, 20: 0.0, 30: -1.5}, {1: 0.25, 2: 0.0, 3: -0.25}, [9 / 4, 7 / 2], 0.395285),
    (1.0, {10: 3 / 8, 20: 0.0, 30: -3 / 4}, {1: 5 / 24, 2: -5 / 24, 3: -1 / 8}, [71 / 24, 79 / 24], 0.384148),
])
def test_hand_checked_model(spark, lam, items, users, preds, expected):
    schema = "user_id bigint, item_id bigint, rating double"
    train = spark.createDataFrame(HAND_TRAIN, schema)
    test = spark.createDataFrame(HAND_TEST, schema)
    model = fit_effects(train, ("item_id", "user_id"), (lam,))
    assert model.mu == 3.5
    got_items = {r["item_id"]: r["effect"] for r in model.effect_table("item_id").collect()}
    got_users = {r["user_id"]: r["effect"] for r in model.effect_table("user_id").collect()}
    assert got_items == pytest.approx(items) and got_users == pytest.approx(users)
    scored = predict(model, test)
    assert sorted(r["prediction"] for r in scored.collect()) == pytest.approx(sorted(preds))
    assert rmse(scored).collect()[0]["rmse"] == pytest.approx(expected, abs=1e-6)


def test_multi_lambda_fit_equals_single_fits(spark):
    schema = "user_id bigint, item_id bigint, rating double"
    train = spark.createDataFrame(HAND_TRAIN, schema)
    both = fit_effects(train, ("item_id", "user_id"), (0.0, 1.0))
    for i, lam in enumerate((0.0, 1.0)):
        single = fit_effects(train, ("item_id", "user_id"), (lam,))
        for key in ("item_id", "user_id"):
            a = {r[key]: r["effect"] for r in both.effect_table(key, i).collect()}
            b = {r[key]: r["effect"] for r in single.effect_table(key).collect()}
            assert a == pytest.approx(b)


def test_null_level_and_unseen_values(spark):
    schema = "rating double, year_released int"
    train = spark.createDataFrame([(4.0, None), (2.0, None), (3.0, 1990)], schema)
    model = fit_effects(train, ("year_released",), (0.0,))
    test = spark.createDataFrame([(4.0, None), (3.0, 2000)], schema)
    got = {r["year_released"]: r["prediction"] for r in predict(model, test).collect()}
    assert got[None] == pytest.approx(3.0) and got[2000] is None
    assert rmse(predict(model, test)).collect()[0]["rmse"] is None
    zero = {r["year_released"]: r["prediction"] for r in predict(model, test, unseen="zero").collect()}
    assert zero[2000] == pytest.approx(3.0)


def test_missing_rating_raises(spark):
    train = spark.createDataFrame([(None, 1), (3.0, 1)], "rating double, item_id bigint")
    with pytest.raises(MissingRatingError):
        fit_effects(train, ("item_id",), (0.0,))


def test_fit_without_broadcast_matches_the_broadcast_fit(spark, tiny):
    from starling.operators.model import MODEL_KEYS
    from starling.plans.inputs import rows_of
    train = rows_of(spark, tiny, "train")
    lams = (0.0, 0.5, 3.0)
    expected = fit_effects(train, MODEL_KEYS, lams)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = fit_effects(train, MODEL_KEYS, lams)
        assert not any(shuffled.small)
        for i in range(len(lams)):
            assert_same_rows([tuple(r) for r in shuffled.long_table(i).collect()],
                             [tuple(r) for r in expected.long_table(i).collect()], places=9)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_time_in_microseconds_has_no_year(spark):
    df = spark.createDataFrame([(1199145600000000,), (1199145600,), (None,)], "ts bigint")
    assert [r[0] for r in df.select(utc_year(df["ts"])).collect()] == [None, 2008, None]


def test_band_of_points_on_a_line_is_the_line(spark):
    for step in (0.1, 0.3, 0.7, 1.1):
        points = spark.createDataFrame([(0.1 + step * k, 0.3 * (0.1 + step * k) + 0.7) for k in range(9)], "x double, y double")
        for r in linear_trend(points, "x", "y", n_points=3).collect():
            assert abs(r["lower"] - r["fit"]) < 1e-6 and abs(r["upper"] - r["fit"]) < 1e-6
