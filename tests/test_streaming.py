"""Streaming jobs: many micro-batches, stops and restarts give the batch result."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from starling.operators.histograms import histogram_fixed_origin
from starling.operators.sampling import model_input
from starling.sources.tables import read_ratings
from starling.streaming import jobs
from tests.conftest import assert_same_rows


def _split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files, each in its own staging folder."""
    paths = []
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for i, chunk in enumerate(chunks):
        stage = os.path.join(folder, f"stage-{i}")
        chunk.coalesce(1).write.parquet(stage)
        paths.append(next(os.path.join(stage, f) for f in os.listdir(stage) if f.endswith(".parquet")))
    return paths


def _release(paths: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(source, os.path.basename(p)))


def _forget_last_commit(checkpoint: str) -> None:
    """Remove the newest commit entry, as if the job stopped before committing it."""
    commits = os.path.join(checkpoint, "commits")
    newest = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, newest))
    crc = os.path.join(commits, f".{newest}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture
def folders(scratch_dir):
    return jobs.StreamFolders(output=os.path.join(scratch_dir, "out"),
                              checkpoint=os.path.join(scratch_dir, "progress"))


def test_item_stats_count_late_rows_once(spark, odd, scratch_dir, folders):
    ratings = read_ratings(spark, odd)
    files = _split_into_files(ratings, scratch_dir, 3)
    source = os.path.join(scratch_dir, "source")
    _release(files[:1], source)
    jobs.item_stats(spark, source, folders)
    _release(files[1:], source)
    jobs.item_stats(spark, source, folders, max_files_per_trigger=1)
    _forget_last_commit(os.path.join(folders.checkpoint, "item-stats"))
    jobs.item_stats(spark, source, folders)
    expected = model_input(ratings).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    assert_same_rows(jobs.read_item_stats(spark, folders).collect(), expected.collect())


def test_yearly_counts_and_histogram_over_batches(spark, odd, scratch_dir, folders):
    ratings = read_ratings(spark, odd)
    files = _split_into_files(ratings, scratch_dir, 3)
    source = os.path.join(scratch_dir, "source")
    _release(files, source)
    jobs.yearly_counts(spark, source, folders, max_files_per_trigger=1)
    jobs.rating_histogram(spark, source, folders, max_files_per_trigger=1)
    year = F.year(F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")))
    expected = ratings.groupBy(year.alias("year_rated"), "rating").agg(F.count(F.lit(1)).alias("n"))
    assert_same_rows(jobs.read_yearly_counts(spark, folders).collect(), expected.collect())
    hist = histogram_fixed_origin(model_input(ratings), "rating", 0.2, 0.5)
    assert_same_rows(jobs.read_rating_histogram(spark, folders).collect(), hist.collect())


def test_a_replayed_batch_counts_once(spark, scratch_dir):
    from starling.streaming.sources import read_batches, write_batch
    table = os.path.join(scratch_dir, "partials")
    schema = "item_id bigint, n bigint"
    write_batch(spark.createDataFrame([(1, 2)], schema), table, 0)
    write_batch(spark.createDataFrame([(1, 2)], schema), table, 0)   # the same batch, replayed
    write_batch(spark.createDataFrame([(2, 5)], schema), table, 1)
    got = sorted(tuple(r) for r in read_batches(spark, table, spark.createDataFrame([], schema).schema).collect())
    assert got == [(1, 2), (2, 5)]


def test_scoring_with_large_effect_tables_matches_broadcast_scoring(spark, tiny, scratch_dir):
    from starling.operators.model import EffectsModel
    from starling.plans import modeling, streams
    from starling.sources.tables import read_catalogue, table_path
    model = modeling.final_model(spark, tiny)
    large = EffectsModel(mu=model.mu, n_train=model.n_train, lams=model.lams, keys=model.keys,
                         effects=list(model.effects), small=[False] * len(model.keys))
    folders = jobs.StreamFolders(output=os.path.join(scratch_dir, "out"),
                                 checkpoint=os.path.join(scratch_dir, "progress"))
    jobs.score_ratings(spark, table_path(tiny, "rating_lines"), large, read_catalogue(spark, tiny), folders)
    got = [tuple(r) for r in jobs.read_scores(spark, folders).collect()]
    want = [tuple(r) for r in streams.stream_score_ratings(spark, tiny).collect()]
    assert len(got) == len(want) > 0
    assert_same_rows(got, want)
