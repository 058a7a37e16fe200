"""Writing jobs: tables are written, and a rerun resumes from complete stages."""

from __future__ import annotations

import os
import shutil
from starling.plans import modeling
from starling.plans.training_job import run_training_job, train_and_evaluate, work_folder
from starling.sources.catalogue_log import ingest_catalogue_log
from starling.sources.tables import read_catalogue_lines
from starling.sources.writers import complete_attempt
from tests.conftest import assert_same_rows


def test_catalogue_log_ingest(spark, odd, scratch_dir):
    counts = ingest_catalogue_log(spark, read_catalogue_lines(spark, odd),
                                  os.path.join(scratch_dir, "i"), os.path.join(scratch_dir, "q"))
    assert counts["items"] > 0


def test_the_fitted_model_is_written_with_mu_and_lambda(spark, tiny):
    model = modeling.final_model(spark, tiny)
    folder = os.path.dirname(os.path.dirname(model.effects[0].inputFiles()[0]))
    params = spark.read.parquet(f"{folder}/params").first()
    assert params["mu"] == model.mu and params["lams"] == [modeling.tuned_lambda(spark, tiny)]


def test_training_job_resumes_after_a_stop(spark, tiny, scratch_dir):
    work = os.path.join(scratch_dir, "job")
    first = run_training_job(spark, tiny, work).collect()
    # Pretend the job stopped after the split: later stages are gone, and the
    # feature table was cut off before its write finished.
    for name in ("model_scores", "tuning_curve", "model", "predictions", "evaluation"):
        shutil.rmtree(os.path.join(work, name), ignore_errors=True)
    cut_features = complete_attempt(spark, os.path.join(work, "features"))
    os.remove(os.path.join(cut_features, "_SUCCESS"))
    labels = complete_attempt(spark, os.path.join(work, "split_labels"))
    labels_before = os.path.getmtime(os.path.join(labels, "_SUCCESS"))
    second = run_training_job(spark, tiny, work).collect()
    assert complete_attempt(spark, os.path.join(work, "split_labels")) == labels
    assert os.path.getmtime(os.path.join(labels, "_SUCCESS")) == labels_before
    # The cut-off attempt is left in place, untouched; a new attempt replaced it as the stage's table.
    assert os.path.isdir(cut_features)
    assert complete_attempt(spark, os.path.join(work, "features")) not in (None, cut_features)
    assert_same_rows(second, first)
    assert set(os.listdir(work)) >= {"log_ratings", "log_quarantine", "ratings", "catalogue", "split_labels",
                                     "features", "model_scores", "tuning_curve", "model", "predictions",
                                     "evaluation"}


def test_a_second_call_of_the_job_reuses_its_stages(spark, tiny, odd):
    first = train_and_evaluate(spark, tiny).collect()
    work = work_folder(spark, tiny)
    tables = {name: os.listdir(os.path.join(work, name)) for name in os.listdir(work)}
    assert train_and_evaluate(spark, tiny).collect() == first
    assert {name: os.listdir(os.path.join(work, name)) for name in os.listdir(work)} == tables
    assert len({work, work_folder(spark, odd), work_folder(spark, tiny, grid=(0.0, 1.0)),
                work_folder(spark, tiny, target=1.0)}) == 4


def test_a_complete_stage_is_never_rewritten(spark, scratch_dir):
    from starling.sources.writers import stage
    path = os.path.join(scratch_dir, "t")
    first = stage(spark, path, lambda: spark.range(3)).collect()
    again = stage(spark, path, lambda: spark.range(100)).collect()
    assert sorted(first) == sorted(again) and len(os.listdir(path)) == 1


def test_file_fingerprint_sees_a_rewritten_table(spark, scratch_dir):
    from starling.sources.writers import file_fingerprint
    path = os.path.join(scratch_dir, "t")
    assert file_fingerprint(spark, path) == ()
    spark.range(5).write.parquet(path)
    first = file_fingerprint(spark, path)
    assert first[0] > 0 and first[1] > 0 and file_fingerprint(spark, path) == first
    spark.range(50).write.mode("overwrite").parquet(path)
    assert file_fingerprint(spark, path) != first
