"""The whole job: ingest, merge, split, profile, tune, refit, score and report.

Every stage writes its table under a work folder and marks it complete; a
rerun with the same work folder reads the complete stages back and continues
from the first incomplete one, so a job stopped at any point resumes without
redoing or doubling work.

Stages (table names under the work folder):

1. ``log_ratings`` and ``log_quarantine``: the raw rating lines parsed;
2. ``ratings``: the rating history plus the log rows it does not hold yet;
3. ``catalogue_items``, ``catalogue_quarantine`` and ``catalogue``: the raw
   catalogue lines parsed and added to the typed catalogue;
4. ``split_labels``: train / test / validation labels;
5. ``features``: features of every labelled row;
6. ``item_stats``: the per-item profile of the development rows;
7. ``model_scores`` and ``tuning_curve``: the effect ladder and the sweep;
8. ``model``: mu, lambda and the five effect tables refitted on dev;
9. ``predictions`` and ``evaluation``: validation predictions and the score.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.features import build_features
from starling.operators.incremental import incremental_load
from starling.operators.materialize import lasting_root
from starling.operators.model import MODEL_KEYS, fit_effects, load_model, predict, save_model
from starling.operators.profile import item_stats
from starling.operators.splits import three_way_split
from starling.operators.tuning import LAMBDA_GRID, RMSE_TARGET, best_lambda, evaluation_row, lambda_sweep
from starling.plans.modeling import SCORE_COLUMNS, ladder_scores
from starling.sources import catalogue_log, rating_log
from starling.sources.tables import read_catalogue, read_catalogue_lines, read_rating_lines, read_ratings, table_path
from starling.sources.writers import complete_attempt, file_fingerprint, new_attempt, stage

INPUTS = ("ratings", "rating_lines", "catalogue", "catalogue_lines")
#: To be raised whenever a stage's result changes, so that tables of older code are not taken up again.
STAGES_VERSION = 1


def run_training_job(spark: SparkSession, data_dir: str, work_dir: str,
                     grid=LAMBDA_GRID, target: float = RMSE_TARGET) -> DataFrame:
    """Run (or resume) the whole job; returns the one-row evaluation table."""
    w = work_dir.rstrip("/")
    lines = read_rating_lines(spark, data_dir)
    log_rows = stage(spark, f"{w}/log_ratings", lambda: rating_log.parse_rating_lines(lines))
    stage(spark, f"{w}/log_quarantine", lambda: rating_log.quarantine_rating_lines(lines))
    ratings = stage(spark, f"{w}/ratings", lambda: incremental_load(read_ratings(spark, data_dir), log_rows))

    cat_lines = read_catalogue_lines(spark, data_dir)
    items = stage(spark, f"{w}/catalogue_items", lambda: catalogue_log.parse_catalogue_lines(cat_lines))
    stage(spark, f"{w}/catalogue_quarantine", lambda: catalogue_log.quarantine_catalogue_lines(cat_lines))
    catalogue = stage(spark, f"{w}/catalogue",
                      lambda: catalogue_log.combine_catalogues(read_catalogue(spark, data_dir), items))

    labels = stage(spark, f"{w}/split_labels", lambda: three_way_split(ratings)[0])
    feats = stage(spark, f"{w}/features", lambda: build_features(
        labels.select("user_id", "item_id", "rating", "ts", "split"), catalogue, keep=("ts", "split")))
    train = feats.filter(F.col("split") == "train")
    test = feats.filter(F.col("split") == "test")
    dev = feats.filter(F.col("split") != "validation")
    validation = feats.filter(F.col("split") == "validation")

    stage(spark, f"{w}/item_stats", lambda: item_stats(dev))
    stage(spark, f"{w}/model_scores", lambda: ladder_scores(train, test))
    curve = stage(spark, f"{w}/tuning_curve", lambda: lambda_sweep(train, test, grid))
    best = best_lambda(curve).collect()
    lam = float(best[0]["lam"]) if best else 0.0

    model_dir = complete_attempt(spark, f"{w}/model", marker="params")
    if model_dir is None:
        model = fit_effects(dev, MODEL_KEYS, (lam,))
        model_dir = new_attempt(f"{w}/model")
        save_model(model, model_dir)
    model = load_model(spark, model_dir)

    preds = stage(spark, f"{w}/predictions",
                  lambda: predict(model, validation.select(*SCORE_COLUMNS)).select(*SCORE_COLUMNS, "prediction"))
    return stage(spark, f"{w}/evaluation", lambda: evaluation_row(preds, lam, target))


def work_folder(spark: SparkSession, data_dir: str, grid=LAMBDA_GRID, target: float = RMSE_TARGET) -> str:
    """The folder of the job over these inputs, grid and target; a changed input file gives another one."""
    inputs = [(path, file_fingerprint(spark, path)) for path in (table_path(data_dir, name) for name in INPUTS)]
    key = hashlib.md5(repr((STAGES_VERSION, inputs, tuple(map(float, grid)), target)).encode()).hexdigest()
    return f"{lasting_root(spark).rstrip('/')}/jobs/train-and-evaluate-{key}"


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job; after a stop, also of the application, it resumes from the stages that are complete."""
    return run_training_job(spark, data_dir, work_folder(spark, data_dir))


# Reference SQL (DuckDB dialect): the final evaluation with the rating and
# catalogue views replaced by the merged tables (CTEs shadowing the views).

def _train_and_evaluate_sql() -> str:
    from starling.plans.ingest import CATALOGUE_LINE_PARSE_SQL, RATING_LINE_PARSE_SQL
    from starling.plans.modeling import FINAL_EVALUATION_SQL
    merged_ratings = RATING_LINE_PARSE_SQL + """
    SELECT user_id, item_id, rating, ts FROM main.ratings
    UNION ALL
    SELECT p.user_id, p.item_id, p.rating, p.ts FROM parsed p
    WHERE p.reason IS NULL AND NOT EXISTS (
      SELECT 1 FROM main.ratings r
      WHERE r.user_id IS NOT DISTINCT FROM p.user_id AND r.item_id IS NOT DISTINCT FROM p.item_id
        AND r.rating IS NOT DISTINCT FROM p.rating AND r.ts IS NOT DISTINCT FROM p.ts)
    """
    merged_catalogue = CATALOGUE_LINE_PARSE_SQL + """
    SELECT item_id, title, genres FROM main.catalogue
    UNION ALL
    SELECT DISTINCT item_id, title, genres FROM parsed WHERE NOT blank AND item_id IS NOT NULL
    """
    rest = FINAL_EVALUATION_SQL.lstrip()
    assert rest.startswith("WITH ")
    return (f"WITH ratings AS ({merged_ratings}), catalogue AS ({merged_catalogue}), "
            + rest[len("WITH "):])


TRAIN_AND_EVALUATE_SQL = _train_and_evaluate_sql()
