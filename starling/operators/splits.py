"""Outer and inner hold-outs: dev / validation, then train / test within dev.

``three_way_split`` labels every model-input row ``train``, ``test`` or
``validation``. Validation is drawn from all rows (salt ``outer``); test is
drawn from the dev rows with their own quantile breaks (salt ``inner``).
The three sets are disjoint and together hold each input row exactly once.
Both draws are exact per stratum and depend only on row values, so labels
are stable across reruns and partitionings (identical rows are
interchangeable).

The input is written to the checkpoint folder once, with its row ids (so ids
stay fixed across the passes that read it) and the first characters of its
digests. Labels follow from the columns of that table and a few small ones, so
no level writes the rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.materialize import materialize, spread
from starling.operators.sampling import ROW_ID, hold_out_known, model_input, stratified_flag, with_leads, with_row_id

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")
KEYS = ("user_id", "item_id")


def outer_split(ratings: DataFrame, p: float = 0.1, seed: int = 1) -> tuple[DataFrame, dict]:
    """Model-input rows labelled ``dev`` or ``validation`` (plus ``outer_candidate``, row ids and digest leads)."""
    base = with_leads(with_row_id(spread(model_input(ratings).select(*RATING_COLUMNS))), ("outer", "inner"), seed=seed)
    base = materialize(base, "model-input")
    flagged, info = stratified_flag(base, p=p, seed=seed, salt="outer", flag_col="outer_candidate")
    labelled = hold_out_known(flagged, KEYS, "outer_candidate", "_held")
    return labelled.withColumn("split", F.when(F.col("_held"), F.lit("validation")).otherwise(F.lit("dev"))).drop("_held"), info


def three_way_split(ratings: DataFrame, p: float = 0.1, seed: int = 1) -> tuple[DataFrame, dict]:
    """Every model-input row labelled ``train``, ``test`` or ``validation``.

    Columns: user_id, item_id, rating, ts, split, outer_candidate and
    inner_candidate (NULL on validation rows). Returns the labels, which are
    not written yet, and a summary with each level's breaks, sizes and quotas.
    """
    outer, outer_info = outer_split(ratings, p, seed)
    validation = outer.filter("split = 'validation'").withColumn("inner_candidate", F.lit(None).cast("boolean"))
    dev, inner_info = stratified_flag(outer.filter("split = 'dev'"), p=p, seed=seed, salt="inner", flag_col="inner_candidate")
    inner = hold_out_known(dev, KEYS, "inner_candidate", "_held")
    inner = inner.withColumn("split", F.when(F.col("_held"), F.lit("test")).otherwise(F.lit("train")))
    cols = [*RATING_COLUMNS, "split", "outer_candidate", "inner_candidate"]
    labels = validation.select(*cols).unionByName(inner.select(*cols))
    return labels, {"outer": outer_info, "inner": inner_info}


def split_summary(labels: DataFrame) -> DataFrame:
    """Candidates drawn and returned at each level, and rows per set.

    One aggregate over the labels; the two rows are unpivoted from it.
    """
    agg = labels.agg(
        F.count_if(F.col("outer_candidate")).alias("outer_candidates"),
        F.count_if(F.col("outer_candidate") & (F.col("split") != "validation")).alias("outer_returned"),
        F.count_if(F.col("inner_candidate")).alias("inner_candidates"),
        F.count_if(F.col("inner_candidate") & (F.col("split") == "train")).alias("inner_returned"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.count_if(F.col("split") == "validation").alias("n_validation"),
    )
    levels = F.explode(F.array(
        F.struct(F.lit("outer").alias("level"), F.col("outer_candidates").alias("candidates"),
                 F.col("outer_returned").alias("returned")),
        F.struct(F.lit("inner").alias("level"), F.col("inner_candidates").alias("candidates"),
                 F.col("inner_returned").alias("returned")),
    ))
    return agg.select(levels.alias("l"), "n_train", "n_test", "n_validation").select(
        "l.level", F.col("l.candidates").cast("bigint").alias("candidates"),
        F.col("l.returned").cast("bigint").alias("returned"),
        F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"),
        F.col("n_validation").cast("bigint"))


def leaky_inner_split(labels: DataFrame) -> DataFrame:
    """A deliberately leaky training set, to measure what a test leak does.

    Train rows plus every inner candidate appended again, so test rows also
    sit in training and returned candidates appear twice. Test rows are
    labelled ``test``; validation is left out. Comparing scores on this split
    with the disjoint one shows how much a leak flatters test error and how it
    moves the tuned lambda."""
    train = labels.filter(F.col("split") == "train").select(*RATING_COLUMNS)
    again = labels.filter(F.col("inner_candidate")).select(*RATING_COLUMNS)
    test = labels.filter(F.col("split") == "test").select(*RATING_COLUMNS)
    return (train.unionByName(again).withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test"))))


__all__ = ["outer_split", "three_way_split", "split_summary", "leaky_inner_split", "ROW_ID"]
