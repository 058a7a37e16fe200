"""Streaming jobs over rating logs.

* ``rating_ingest``      -- parse raw lines into typed rows and a quarantine;
* ``item_stats``         -- per-item count and mean, updated per micro-batch;
* ``yearly_counts``      -- ratings per UTC year and star value;
* ``rating_histogram``   -- width-0.2 rating bins with fixed edges;
* ``score_ratings``      -- predictions of a fitted model for arriving lines.

Running totals whose keys grow with the data (items) are kept in a table: each
micro-batch adds its sums to the table of the batch before it, so late rows
simply add to their key and no state is held in memory. Aggregates over a
small fixed key space (years x stars, bins) use Spark's stateful streaming
aggregation in complete mode. Both write one table per batch; the newest is the
result.
No watermark is set: late rows are never dropped.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.bins import bin_index, bin_origin
from starling.functions.timefeatures import utc_year
from starling.operators.features import item_features
from starling.operators.histograms import counts_to_histogram
from starling.operators.joins import join_null_safe
from starling.operators.model import EffectsModel, predict
from starling.operators.sampling import model_input
from starling.sources.rating_log import RATING_COLUMNS, classify_rating_lines
from starling.sources.tables import LINES_SCHEMA, RATINGS_SCHEMA
from starling.streaming.sources import latest_attempt, read_batches, read_stream, write_batch


@dataclass
class StreamFolders:
    """Where a streaming job keeps its outputs and its progress."""

    output: str
    checkpoint: str

    def table(self, name: str) -> str:
        return os.path.join(self.output, name)


def _run(writer, available_now: bool, processing_time: str | None):
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# --- ingest -----------------------------------------------------------------

ACCEPTED, QUARANTINE = "ratings", "quarantine"
QUARANTINE_SCHEMA = T.StructType([T.StructField("line", T.StringType()),
                                   T.StructField("reason", T.StringType())])


def rating_ingest(spark: SparkSession, source: str, folders: StreamFolders,
                  available_now: bool = True, max_files_per_trigger: int | None = None,
                  processing_time: str | None = None):
    """Parse arriving raw rating lines; accepted rows and rejects go to two tables."""
    lines = read_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = classify_rating_lines(batch).persist()
        write_batch(parsed.filter(F.col("reason").isNull()).select(*RATING_COLUMNS),
                    folders.table(ACCEPTED), batch_id)
        write_batch(parsed.filter(F.col("reason").isNotNull()).select("line", "reason"),
                    folders.table(QUARANTINE), batch_id)
        parsed.unpersist()

    writer = lines.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", os.path.join(folders.checkpoint, "rating-ingest"))
    return _run(writer, available_now, processing_time)


def read_ingested(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_batches(spark, folders.table(ACCEPTED), RATINGS_SCHEMA).select(*RATING_COLUMNS)


def read_quarantine(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_batches(spark, folders.table(QUARANTINE), QUARANTINE_SCHEMA).select("line", "reason")


# --- per-item running statistics ----------------------------------------------

ITEM_TOTALS = "item_totals"
TOTALS_SCHEMA = T.StructType([T.StructField("item_id", T.LongType()),
                              T.StructField("n", T.LongType()),
                              T.StructField("total", T.DoubleType())])


def item_stats(spark: SparkSession, source: str, folders: StreamFolders,
               available_now: bool = True, max_files_per_trigger: int | None = None,
               processing_time: str | None = None):
    """Per-item rating count and sum over all batches so far, as one table that every batch writes anew.

    A batch adds its own sums to the table of the batch before it, so a replayed
    batch gives the same table again. Tables of earlier batches are left in place,
    for readers that are still at work; all but the newest two may be deleted.
    """
    ratings = model_input(read_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
        before = read_latest_snapshot(batch.sparkSession, folders, ITEM_TOTALS, TOTALS_SCHEMA, before=batch_id)
        totals = before.unionByName(added).groupBy("item_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        write_batch(totals, folders.table(ITEM_TOTALS), batch_id)

    writer = ratings.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", os.path.join(folders.checkpoint, "item-stats"))
    return _run(writer, available_now, processing_time)


def read_item_stats(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current per-item count and mean, read from the newest table."""
    totals = read_latest_snapshot(spark, folders, ITEM_TOTALS, TOTALS_SCHEMA)
    return totals.select("item_id", "n", (F.col("total") / F.col("n")).alias("mean_rating"))


# --- small fixed key spaces: stateful aggregation, one snapshot per batch -------

def _snapshot_writer(folders: StreamFolders, name: str):
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folders.table(name), batch_id)
    return per_batch


def read_latest_snapshot(spark: SparkSession, folders: StreamFolders, name: str,
                         schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest batch's table, or the newest of the batches ``before`` one; empty if there is none."""
    done = latest_attempt(spark, folders.table(name), before)
    if done is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(done)


YEARLY = "yearly_counts"
YEARLY_SCHEMA = T.StructType([T.StructField("year_rated", T.IntegerType()),
                              T.StructField("rating", T.DoubleType()),
                              T.StructField("n", T.LongType())])


def yearly_counts(spark: SparkSession, source: str, folders: StreamFolders,
                  available_now: bool = True, max_files_per_trigger: int | None = None,
                  processing_time: str | None = None):
    """Ratings per UTC year of ts and star value; NULL ts, NULL and NaN ratings are their own keys."""
    ratings = read_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    counts = ratings.groupBy(utc_year(F.col("ts")).alias("year_rated"), F.col("rating")).agg(
        F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(folders, YEARLY)).option(
        "checkpointLocation", os.path.join(folders.checkpoint, "yearly-counts"))
    return _run(writer, available_now, processing_time)


def read_yearly_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_latest_snapshot(spark, folders, YEARLY, YEARLY_SCHEMA)


HISTOGRAM = "rating_bins"
BIN_SCHEMA = T.StructType([T.StructField("bin", T.IntegerType()), T.StructField("n", T.LongType())])
STREAM_BIN_WIDTH = 0.2
STREAM_BIN_MINIMUM = 0.5


def rating_histogram(spark: SparkSession, source: str, folders: StreamFolders,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     processing_time: str | None = None, width: float = STREAM_BIN_WIDTH,
                     minimum: float = STREAM_BIN_MINIMUM):
    """Rating counts per right-closed bin, with edges fixed by a known minimum."""
    ratings = model_input(read_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger))
    origin = bin_origin(width, minimum)
    counts = ratings.groupBy(bin_index(F.col("rating"), width, origin).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(folders, HISTOGRAM)).option(
        "checkpointLocation", os.path.join(folders.checkpoint, "rating-histogram"))
    return _run(writer, available_now, processing_time)


def read_rating_histogram(spark: SparkSession, folders: StreamFolders, width: float = STREAM_BIN_WIDTH,
                          minimum: float = STREAM_BIN_MINIMUM) -> DataFrame:
    counts = read_latest_snapshot(spark, folders, HISTOGRAM, BIN_SCHEMA)
    return counts_to_histogram(spark, counts, width, bin_origin(width, minimum))


# --- scoring ---------------------------------------------------------------------

SCORES = "scores"
SCORE_COLUMNS = ("user_id", "item_id", "ts", "rating", "prediction")


def _effects_for_batch(model: EffectsModel, batch: DataFrame) -> EffectsModel:
    """The model with each effect table too large to broadcast cut down to the
    key values that occur in ``batch`` (a semi join against the batch's
    distinct keys, which scans the large table once instead of shuffling it)."""
    effects = []
    for key, e, small in zip(model.keys, model.effects, model.small):
        effects.append(e if small else join_null_safe(e, batch.select(key).distinct(), [key], "left_semi"))
    return EffectsModel(mu=model.mu, n_train=model.n_train, lams=model.lams, keys=model.keys,
                        effects=effects, small=list(model.small))


def score_ratings(spark: SparkSession, source: str, model: EffectsModel, catalogue: DataFrame,
                  folders: StreamFolders, available_now: bool = True,
                  max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Predict arriving raw rating lines with a fitted model (NULL for an unseen key value).

    The catalogue's item features are the static side of a stream-static join.
    Each micro-batch is scored against the model's effect tables: small ones
    are broadcast, and large ones (users or items at scale) are first cut down
    to the batch's own key values, so a batch never shuffles a whole effect
    table. Each batch is written as a new attempt of its batch folder.
    """
    lines = read_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    parsed = classify_rating_lines(lines).filter(F.col("reason").isNull()).select(*RATING_COLUMNS)
    feats = parsed.join(item_features(catalogue).select("item_id", "genres", "year_released"), "item_id", "left")
    feats = feats.withColumn("year_rated", utc_year(F.col("ts"))).withColumn(
        "age_at_rating", F.col("year_rated") - F.col("year_released"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        scored = predict(_effects_for_batch(model, batch), batch).select(*SCORE_COLUMNS)
        write_batch(scored, folders.table(SCORES), batch_id)

    writer = feats.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", os.path.join(folders.checkpoint, "score-ratings"))
    return _run(writer, available_now, processing_time)


SCORE_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
                             T.StructField("ts", T.LongType()), T.StructField("rating", T.DoubleType()),
                             T.StructField("prediction", T.DoubleType())])


def read_scores(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_batches(spark, folders.table(SCORES), SCORE_SCHEMA).select(*SCORE_COLUMNS)
