"""Model ladder, tuning, final fit and scoring over a folder of input tables.

Training rows, test rows and validation rows come from the three-way split
of the folder's ratings; features come from the catalogue. Fitted models and
the tuned lambda are reused within one Spark application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.materialize import materialize, scratch_path
from starling.operators.model import (
    MODEL_KEYS, EffectsModel, fit_effects, load_model, predict, rmse_columns, save_model,
)
from starling.operators.splits import leaky_inner_split as leaky_rows
from starling.operators.tuning import LAMBDA_GRID, best_lambda as pick_best, evaluation_row, lambda_sweep as sweep
from starling.operators.features import build_features, explode_tags
from starling.plans.inputs import _cached, rows_of, split_of
from starling.sources.tables import read_catalogue

METHODS = ("Naive means", "Movie effects", "User effects", "Genres", "Release year", "Age_at_rating")
SCORE_COLUMNS = ("user_id", "item_id", "rating", "year_released", "age_at_rating", "genres")


def _ladder_step(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    train, test = rows_of(spark, data_dir, "train"), rows_of(spark, data_dir, "test")
    model = fit_effects(train, MODEL_KEYS[:k], (0.0,))
    scored = predict(model, test.select("rating", *MODEL_KEYS))
    return scored.agg(*rmse_columns(F.col("rating"), F.col("prediction"))).select(
        F.lit(METHODS[k]).alias("method"), "rmse", F.col("n").cast("bigint"),
        F.col("n_missing").cast("bigint"))


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of predicting the training mean for every rating."""
    return _ladder_step(spark, data_dir, 0)


def model_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error with the item effect added to the mean."""
    return _ladder_step(spark, data_dir, 1)


def model_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error with item and user effects."""
    return _ladder_step(spark, data_dir, 2)


def model_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error with item, user and whole-genre-string effects."""
    return _ladder_step(spark, data_dir, 3)


def model_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error with the release-year effect added to the previous four terms."""
    return _ladder_step(spark, data_dir, 4)


def model_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error with all five effects."""
    return _ladder_step(spark, data_dir, 5)


def model_year_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error with the calendar year rated added as a sixth effect after age.

    Ratings drift over time; this measures whether a year-rated effect,
    fitted on what the five keys leave, lowers the test error further.
    """
    train, test = rows_of(spark, data_dir, "train"), rows_of(spark, data_dir, "test")
    keys = (*MODEL_KEYS, "year_rated")
    model = fit_effects(train, keys, (0.0,))
    scored = predict(model, test.select("rating", *keys))
    return scored.agg(*rmse_columns(F.col("rating"), F.col("prediction"))).select(
        F.lit("Year rated").alias("method"), "rmse", F.col("n").cast("bigint"),
        F.col("n_missing").cast("bigint"))


def ladder_scores(train: DataFrame, test: DataFrame, lam: float = 0.0) -> DataFrame:
    """Six-row comparison of test error as each effect is added (shrinkage ``lam``).

    The k-key model is the first k stages of the five-key fit, so one fit and
    one scoring pass give all six errors in a single aggregate.
    """
    model = fit_effects(train, MODEL_KEYS, (float(lam),))
    scored = predict(model, test.select("rating", *MODEL_KEYS), prefix_lengths=range(6))
    aggs = []
    for k in range(6):
        aggs += rmse_columns(F.col("rating"), F.col(f"pred_k{k}"), suffix=f"_{k}")
    wide = scored.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(k + 1).alias("step"), F.lit(METHODS[k]).alias("method"),
                                        F.col(f"rmse_{k}").alias("rmse"), F.col(f"n_{k}").alias("n"),
                                        F.col(f"n_missing_{k}").alias("n_missing")) for k in range(6)]))
    return wide.select(rows.alias("r")).select(
        F.col("r.step").cast("int").alias("step"), "r.method", "r.rmse",
        F.col("r.n").cast("bigint").alias("n"), F.col("r.n_missing").cast("bigint").alias("n_missing"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-row comparison of test error as each effect is added to the model."""
    return ladder_scores(rows_of(spark, data_dir, "train"), rows_of(spark, data_dir, "test"))


def tuned_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-step test-error comparison at the tuned shrinkage instead of zero.

    Set beside ``model_scores`` it shows what shrinkage adds at each step.
    """
    lam = tuned_lambda(spark, data_dir)
    scores = ladder_scores(rows_of(spark, data_dir, "train"), rows_of(spark, data_dir, "test"), lam)
    return scores.select("step", "method", F.lit(lam).cast("double").alias("lam"), "rmse", "n", "n_missing")


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the five-effect model for each of the 33 default lambdas."""
    def build():
        curve = sweep(rows_of(spark, data_dir, "train"), rows_of(spark, data_dir, "test"), LAMBDA_GRID)
        rows = curve.collect()
        return spark.createDataFrame([(r["lam"], r["rmse"]) for r in rows], "lam double, rmse double")
    return _cached(spark, data_dir, "sweep", ("ratings", "catalogue"), build)


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shrinkage with the lowest test error (smaller lambda on ties)."""
    return pick_best(lambda_sweep(spark, data_dir))


def tuned_lambda(spark: SparkSession, data_dir: str) -> float:
    """The best shrinkage, or none (0) where no value of the grid has a test error."""
    row = best_lambda(spark, data_dir).collect()
    return float(row[0]["lam"]) if row else 0.0


def final_model(spark: SparkSession, data_dir: str) -> EffectsModel:
    """Five-effect model refitted on all development rows at the tuned lambda, written and read back."""
    def build():
        lam = tuned_lambda(spark, data_dir)
        folder = scratch_path(spark, "model")
        save_model(fit_effects(rows_of(spark, data_dir, "dev"), MODEL_KEYS, (lam,)), folder)
        return load_model(spark, folder)
    return _cached(spark, data_dir, "final-model", ("ratings", "catalogue"), build)


def fit_effects_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model as one table: mu (stage 0) and every key level's effect."""
    return final_model(spark, data_dir).long_table()


def _score(spark: SparkSession, data_dir: str, unseen: str) -> DataFrame:
    model = final_model(spark, data_dir)
    val = rows_of(spark, data_dir, "validation").select(*SCORE_COLUMNS)
    return predict(model, val, unseen=unseen).select(*SCORE_COLUMNS, "prediction")


def score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation rating with the final model's prediction (NULL if a key is unseen), written once as a table."""
    return _cached(spark, data_dir, "predictions", ("ratings", "catalogue"),
                   lambda: materialize(_score(spark, data_dir, "null"), "predictions"))


def score_unseen_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``score_validation`` but an unseen key value adds no effect."""
    return _score(spark, data_dir, "zero")


def final_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the final model, with lambda and the target comparison."""
    return evaluation_row(score_validation(spark, data_dir), tuned_lambda(spark, data_dir))


def _leaky_sets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    def build():
        leaky = leaky_rows(split_of(spark, data_dir).labels)
        return materialize(build_features(leaky, read_catalogue(spark, data_dir), keep=("split",)), "leaky-features", ("split",))
    feats = _cached(spark, data_dir, "leaky-features", ("ratings", "catalogue"), build)
    return feats.filter(F.col("split") == "train"), feats.filter(F.col("split") == "test")


def leaky_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-step comparison on the leaky split, where test rows also sit in training."""
    train, test = _leaky_sets(spark, data_dir)
    return ladder_scores(train, test)


def leaky_final_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error when lambda is tuned on the leaky inner split; refit on dev."""
    train, test = _leaky_sets(spark, data_dir)
    curve = sweep(train, test, LAMBDA_GRID)
    row = pick_best(curve).collect()
    lam = float(row[0]["lam"]) if row else 0.0
    model = fit_effects(rows_of(spark, data_dir, "dev"), MODEL_KEYS, (lam,))
    val = rows_of(spark, data_dir, "validation").select(*SCORE_COLUMNS)
    return evaluation_row(predict(model, val), lam)


def holdout_error_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of the final model per level of each model key.

    One row per key and level: validation rows, missing predictions, RMSE
    (NULL if any prediction is missing) and mean error (rating - prediction).
    """
    scored = score_validation(spark, data_dir)
    parts = []
    for key in MODEL_KEYS:
        err = F.col("rating") - F.col("prediction")
        g = scored.groupBy(F.col(key).cast("string").alias("key_value")).agg(
            *rmse_columns(F.col("rating"), F.col("prediction")), F.avg(err).alias("mean_error"))
        parts.append(g.select(F.lit(key).alias("key_name"), "key_value", F.col("n").cast("bigint"),
                              F.col("n_missing").cast("bigint"), "rmse", "mean_error"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of the final model by how active each user is in training.

    A user's activity is their number of development rows (the final model's
    training set); band k holds users with 2^k to 2^(k+1) - 1 of them. One row
    per band: users, validation rows, missing predictions and RMSE (NULL if a
    prediction is missing). The activity counts are one grouped aggregate,
    joined to the validation rows by user.
    """
    activity = rows_of(spark, data_dir, "dev").groupBy("user_id").agg(F.count(F.lit(1)).alias("_act"))
    scored = score_validation(spark, data_dir).join(activity, "user_id", "left")
    band = F.floor(F.log2(F.col("_act"))).cast("int")
    g = scored.groupBy(band.alias("band")).agg(
        F.count_distinct("user_id").cast("bigint").alias("n_users"),
        *rmse_columns(F.col("rating"), F.col("prediction")))
    return g.select("band", F.pow(F.lit(2), F.col("band")).cast("bigint").alias("min_ratings"),
                    (F.pow(F.lit(2), F.col("band") + 1).cast("bigint") - 1).alias("max_ratings"),
                    "n_users", F.col("n").cast("bigint"), F.col("n_missing").cast("bigint"), "rmse")


def user_tag_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each user likes each genre tag beyond what the final model explains.

    One row per user and tag among the development rows: the number of rows
    and the sum of their residuals (rating - prediction), shrunk like the
    model's effects. A rating counts once for each of its item's tags.
    """
    dev = rows_of(spark, data_dir, "dev").select(*SCORE_COLUMNS)
    residuals = predict(final_model(spark, data_dir), dev).select(
        "user_id", "genres", (F.col("rating") - F.col("prediction")).alias("residual"))
    shrunk = F.sum("residual") / (F.count("*") + F.lit(tuned_lambda(spark, data_dir)))
    return explode_tags(residuals).groupBy("user_id", F.col("genres").alias("tag")).agg(
        F.count("*").alias("n"), F.round(shrunk, 6).alias("preference"))


def unseen_keys_in_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows whose key value never occurs in the matching training rows.

    Test is checked against train, validation against dev (train and test).
    All checks come from one count of rows per key value and part.
    """
    rows = rows_of(spark, data_dir, "train", "test", "validation")
    values = rows.select("split", F.explode(F.array(*[
        F.struct(F.lit(key).alias("key_name"), F.col(key).cast("string").alias("value")) for key in MODEL_KEYS])).alias("key")).select("split", "key.*")
    in_part = lambda part: F.count(F.when(F.col("split") == part, 1)).alias(part)
    counts = values.groupBy("key_name", "value").agg(*map(in_part, ("train", "test", "validation")))
    known = {"test": F.col("train") > 0, "validation": F.col("train") + F.col("test") > 0}
    total = lambda holdout, key, rows: F.coalesce(F.sum(F.when((F.col("key_name") == key) & rows, F.col(holdout))), F.lit(0)).cast("bigint")
    checks = [F.struct(F.lit(holdout).alias("holdout"), F.lit(key).alias("key_name"),
                       total(holdout, key, ~seen).alias("n_unseen"), total(holdout, key, F.lit(True)).alias("n_rows"))
              for holdout, seen in known.items() for key in MODEL_KEYS]
    return counts.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


# Reference SQL (DuckDB dialect, over views named after the input tables).
# The sequential fit is written out key by key with the shrinkage values as a
# table, so one statement fits every lambda.

def _model_cte(p: str, train: str, test: str, lams: str,
               keys: tuple[str, ...] = MODEL_KEYS) -> str:
    """CTEs ``{p}b1..{p}bK`` (effects per lambda) and ``{p}sc`` (scored test rows, p0..pK)."""
    parts = [f"{p}mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM {train})",
             f"{p}t0 AS (SELECT t.*, l.lam, t.rating - m.mu AS r0 FROM {train} t, {lams} l, {p}mu m)"]
    for j, k in enumerate(keys, start=1):
        parts.append(f"{p}b{j} AS (SELECT lam, {k}, count(*) AS n, sum(r{j - 1}) / (count(*) + lam) AS b "
                     f"FROM {p}t{j - 1} GROUP BY lam, {k})")
        if j < len(keys):
            parts.append(f"{p}t{j} AS (SELECT t.*, t.r{j - 1} - b.b AS r{j} FROM {p}t{j - 1} t JOIN {p}b{j} b "
                         f"ON t.lam = b.lam AND t.{k} IS NOT DISTINCT FROM b.{k})")
    joins = " ".join(f"LEFT JOIN {p}b{j} b{j} ON b{j}.lam = l.lam AND b{j}.{k} IS NOT DISTINCT FROM s.{k}"
                     for j, k in enumerate(keys, start=1))
    preds = ", ".join(["m.mu AS p0"] + [
        "m.mu + " + " + ".join(f"b{i}.b" for i in range(1, j + 1)) + f" AS p{j}"
        for j in range(1, len(keys) + 1)])
    parts.append(f"{p}sc AS (SELECT s.*, l.lam, {preds} "
                 f"FROM {test} s CROSS JOIN {lams} l CROSS JOIN {p}mu m {joins})")
    return ",\n".join(parts)


def _rmse_sql(pred: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE {pred} IS NULL) = 0 AND count(*) > 0 "
            f"THEN sqrt(avg(power(rating - {pred}, 2))) END")


def _methods_cte() -> str:
    rows = ", ".join(f"({k + 1}, '{m}')" for k, m in enumerate(METHODS))
    return f"methods AS (SELECT * FROM (VALUES {rows}) AS v(step, method))"


def _grid_values() -> str:
    return ", ".join(f"({lam!r})" for lam in LAMBDA_GRID)


_FEATURES_CTE = (
    "feat AS (SELECT l.user_id, l.item_id, l.rating, l.ts, l.split, l.inner_candidate, it.title, "
    "it.year_released, it.genres, year(make_timestamp(l.ts * 1000000)) AS year_rated, "
    "year(make_timestamp(l.ts * 1000000)) - it.year_released AS age_at_rating "
    "FROM labels l LEFT JOIN items it ON l.item_id = it.item_id)")

_SETS_CTE = (
    "tr AS (SELECT * FROM feat WHERE split = 'train'), "
    "te AS (SELECT * FROM feat WHERE split = 'test'), "
    "dv AS (SELECT * FROM feat WHERE split <> 'validation'), "
    "va AS (SELECT * FROM feat WHERE split = 'validation'), "
    "lk AS (SELECT * FROM feat WHERE split = 'train' UNION ALL "
    "SELECT * FROM feat WHERE inner_candidate), "
    "zero AS (SELECT CAST(0.0 AS DOUBLE) AS lam), "
    f"grid AS (SELECT CAST(lam AS DOUBLE) AS lam FROM (VALUES {_grid_values()}) AS g(lam))")


def _base_sql() -> str:
    from starling.plans.ingest import ITEM_FEATURES_CTE
    from starling.plans.splitting import SPLIT_LABELS_CTE
    return ("WITH " + SPLIT_LABELS_CTE + ", " + ITEM_FEATURES_CTE + ", " + _FEATURES_CTE + ", "
            + _SETS_CTE + ", " + _methods_cte())


def _ladder_steps(p: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {k + 1} AS step, {_rmse_sql(f'p{k}')} AS rmse, count(*) AS n, "
        f"count(*) FILTER (WHERE p{k} IS NULL) AS n_missing FROM {p}sc" for k in range(6))


def _ladder_sql(train: str, test: str) -> str:
    return (_base_sql() + ",\n" + _model_cte("lad_", train, test, "zero")
            + f",\nladder AS ({_ladder_steps('lad_')})\n"
            "SELECT CAST(l.step AS INTEGER) AS step, m.method, l.rmse, l.n, l.n_missing "
            "FROM ladder l JOIN methods m USING (step)")


MODEL_SCORES_SQL = _ladder_sql("tr", "te")
LEAKY_MODEL_SCORES_SQL = _ladder_sql("lk", "te")


def _one_step_sql(k: int) -> str:
    return (f"SELECT method, rmse, n, n_missing FROM ({MODEL_SCORES_SQL}) AS s WHERE step = {k + 1}")


MODEL_YEAR_RATED_SQL = (
    _base_sql() + ",\n" + _model_cte("yr_", "tr", "te", "zero", (*MODEL_KEYS, "year_rated"))
    + f"\nSELECT 'Year rated' AS method, {_rmse_sql('p6')} AS rmse, count(*) AS n, "
    "count(*) FILTER (WHERE p6 IS NULL) AS n_missing FROM yr_sc")

MODEL_MEAN_SQL = _one_step_sql(0)
MODEL_ITEM_SQL = _one_step_sql(1)
MODEL_USER_SQL = _one_step_sql(2)
MODEL_GENRES_SQL = _one_step_sql(3)
MODEL_RELEASE_YEAR_SQL = _one_step_sql(4)
MODEL_AGE_SQL = _one_step_sql(5)


def _tuned_cte(train: str) -> str:
    return (_model_cte("sw_", train, "te", "grid") + ",\n"
            f"curve AS (SELECT lam, {_rmse_sql('p5')} AS rmse FROM sw_sc GROUP BY lam),\n"
            "best AS (SELECT lam, rmse FROM curve WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1),\n"
            "chosen AS (SELECT lam FROM best),\n"
            + _model_cte("fin_", "dv", "va", "chosen"))


LAMBDA_SWEEP_SQL = _base_sql() + ",\n" + _tuned_cte("tr") + "\nSELECT lam, rmse FROM curve"

BEST_LAMBDA_SQL = _base_sql() + ",\n" + _tuned_cte("tr") + "\nSELECT lam, rmse FROM best"


def _effects_sql(p: str) -> str:
    return f"""
SELECT 0 AS stage, 'mu' AS key_name, CAST(NULL AS VARCHAR) AS key_value, n, mu AS effect FROM {p}mu
UNION ALL SELECT 1, 'item_id', CAST(item_id AS VARCHAR), n, b FROM {p}b1
UNION ALL SELECT 2, 'user_id', CAST(user_id AS VARCHAR), n, b FROM {p}b2
UNION ALL SELECT 3, 'genres', genres, n, b FROM {p}b3
UNION ALL SELECT 4, 'year_released', CAST(year_released AS VARCHAR), n, b FROM {p}b4
UNION ALL SELECT 5, 'age_at_rating', CAST(age_at_rating AS VARCHAR), n, b FROM {p}b5
"""


FIT_EFFECTS_SQL = _base_sql() + ",\n" + _tuned_cte("tr") + _effects_sql("fin_")

SCORE_VALIDATION_SQL = _base_sql() + ",\n" + _tuned_cte("tr") + """
SELECT user_id, item_id, rating, year_released, age_at_rating, genres, p5 AS prediction FROM fin_sc
"""

SCORE_UNSEEN_AS_ZERO_SQL = _base_sql() + ",\n" + _tuned_cte("tr") + """
SELECT s.user_id, s.item_id, s.rating, s.year_released, s.age_at_rating, s.genres,
       m.mu + coalesce(b1.b, 0) + coalesce(b2.b, 0) + coalesce(b3.b, 0) + coalesce(b4.b, 0)
            + coalesce(b5.b, 0) AS prediction
FROM va s CROSS JOIN chosen l CROSS JOIN fin_mu m
LEFT JOIN fin_b1 b1 ON b1.item_id IS NOT DISTINCT FROM s.item_id
LEFT JOIN fin_b2 b2 ON b2.user_id IS NOT DISTINCT FROM s.user_id
LEFT JOIN fin_b3 b3 ON b3.genres IS NOT DISTINCT FROM s.genres
LEFT JOIN fin_b4 b4 ON b4.year_released IS NOT DISTINCT FROM s.year_released
LEFT JOIN fin_b5 b5 ON b5.age_at_rating IS NOT DISTINCT FROM s.age_at_rating
"""


def _evaluation_sql(train: str) -> str:
    return (_base_sql() + ",\n" + _tuned_cte(train) + "\n"
            f"SELECT (SELECT lam FROM chosen) AS lam, {_rmse_sql('p5')} AS rmse, count(*) AS n, "
            "count(*) FILTER (WHERE p5 IS NULL) AS n_missing, "
            f"{_rmse_sql('p5')} < 0.86490 AS below_target FROM fin_sc")


FINAL_EVALUATION_SQL = _evaluation_sql("tr")
LEAKY_FINAL_EVALUATION_SQL = _evaluation_sql("lk")

UNSEEN_KEYS_IN_HOLDOUT_SQL = _base_sql() + "\n" + " UNION ALL ".join(
    f"SELECT '{h}' AS holdout, '{k}' AS key_name, "
    f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {t} x WHERE x.{k} IS NOT DISTINCT FROM s.{k})) "
    f"AS n_unseen, count(*) AS n_rows FROM {s} s"
    for h, s, t in (("test", "te", "tr"), ("validation", "va", "dv"))
    for k in ("item_id", "user_id", "genres", "year_released", "age_at_rating"))

ERROR_BY_USER_ACTIVITY_SQL = _base_sql() + ",\n" + _tuned_cte("tr") + """,
act AS (SELECT user_id, count(*) AS a FROM dv GROUP BY user_id),
banded AS (SELECT s.user_id, s.rating, s.p5 AS prediction, CAST(floor(log2(act.a)) AS INTEGER) AS band
           FROM fin_sc s LEFT JOIN act ON s.user_id = act.user_id)
SELECT band, CAST(power(2, band) AS BIGINT) AS min_ratings, CAST(power(2, band + 1) - 1 AS BIGINT) AS max_ratings,
       count(DISTINCT user_id) AS n_users, count(*) AS n, count(*) FILTER (WHERE prediction IS NULL) AS n_missing,
       """ + _rmse_sql("prediction") + """ AS rmse
FROM banded GROUP BY band
"""

USER_TAG_PREFERENCES_SQL = _base_sql() + ",\n" + _tuned_cte("tr") + """
SELECT user_id, tag, count(*) AS n, round(sum(residual) / (count(*) + any_value(lam)), 6) AS preference
FROM (SELECT t.user_id, t.lam, t.r4 - b.b AS residual,
             unnest(CASE WHEN t.genres IS NULL THEN [CAST(NULL AS VARCHAR)] ELSE string_split(t.genres, '|') END) AS tag
      FROM fin_t4 t JOIN fin_b5 b ON t.age_at_rating IS NOT DISTINCT FROM b.age_at_rating)
GROUP BY user_id, tag
"""

TUNED_MODEL_SCORES_SQL = (
    _base_sql() + ",\n" + _tuned_cte("tr") + ",\n"
    "tuned AS (SELECT coalesce((SELECT lam FROM chosen), CAST(0.0 AS DOUBLE)) AS lam),\n"
    + _model_cte("tl_", "tr", "te", "tuned")
    + f",\nladder AS ({_ladder_steps('tl_')})\n"
    "SELECT CAST(l.step AS INTEGER) AS step, m.method, (SELECT lam FROM tuned) AS lam, l.rmse, l.n, l.n_missing "
    "FROM ladder l JOIN methods m USING (step)")
