"""Hold-out draws: exact quotas, threshold keys, repeats and properties."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from starling.functions.hashing import sample_digest
from starling.operators import sampling, splits
from starling.operators.materialize import materialize
from starling.operators.sampling import quota, stratified_flag, with_row_id
from starling.operators.splits import three_way_split
from starling.sources.tables import read_ratings

COLS = ["user_id", "item_id", "rating", "ts"]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def _flags(df):
    return _sorted(df.select(*COLS, "candidate").collect())


def test_quota_is_exact_decimal():
    assert quota(30, 0.1) == 3 and quota(31, 0.1) == 4 and quota(0, 0.1) == 0


def test_digest_is_the_md5_of_the_row_text(spark):
    df = spark.createDataFrame([(1, 2, 3), (4, 5, None)], "user_id bigint, item_id bigint, ts bigint")
    texts = ["1:outer:1:2:3", "1:outer:4:5:"]
    got = [r[0] for r in df.orderBy("user_id").select(sample_digest(1, "outer", "user_id", "item_id", "ts")).collect()]
    assert got == [hashlib.md5(t.encode()).hexdigest() for t in texts]


def _ranked(rows, breaks, quotas):
    """The drawn rows by plain sorting on the driver."""
    drawn = []
    for s, n in quotas.items():
        own = [r for r in rows if sum(r[2] > b for b in breaks[1:-1]) == s]
        text = lambda r: f"1:outer:{r[0]}:{r[1]}:{'' if r[3] is None else r[3]}"
        drawn += sorted(own, key=lambda r: (hashlib.md5(text(r).encode()).hexdigest(), r[2]))[:n]
    return _sorted(drawn)


def test_threshold_draws_the_same_rows_as_sorting(spark, tiny):
    base = materialize(with_row_id(read_ratings(spark, tiny).filter("rating IS NOT NULL AND NOT isnan(rating)")),
                       "test-input")
    flagged, info = stratified_flag(base)
    rows = [tuple(r) for r in base.select(*COLS).collect()]
    assert _sorted(flagged.filter("candidate").select(*COLS).collect()) == _ranked(rows, info["breaks"], info["quotas"])


def test_a_huge_group_of_copies_gets_an_exact_quota(spark):
    # Made-up rows: one repeated row holds a third of the table.
    rows = [(1, 1, 4.0, 100)] * 400 + [(u, u % 7, 1.0 + u % 5, u) for u in range(2, 802)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts bigint")
    flagged, info = stratified_flag(materialize(with_row_id(df.repartition(5)), "copies"))
    assert _sorted(flagged.filter("candidate").select(*COLS).collect()) == _ranked(rows, info["breaks"], info["quotas"])


def test_rows_that_differ_only_in_rating_keep_their_labels_in_any_order(spark):
    # Made-up rows: groups of ten with one digest each and ratings within one band.
    rows = [(u, 1, 4.0 + k / 20, 7) for u in range(30) for k in range(10)] + [(99, 2, 1.0, 5)] * 300
    drawn = []
    for ordered in (rows, rows[::-1]):
        df = spark.createDataFrame(ordered, "user_id bigint, item_id bigint, rating double, ts bigint").coalesce(1)
        flagged, _ = stratified_flag(materialize(with_row_id(df), "ties"), p=0.15)
        drawn.append(_flags(flagged))
    assert drawn[0] == drawn[1]


def test_split_properties(spark, odd):
    ratings = read_ratings(spark, odd)
    labels, info = three_way_split(ratings)
    model_rows = ratings.filter("rating IS NOT NULL AND NOT isnan(rating)")
    # Every model-input row exactly once.
    assert _sorted(labels.select(*COLS).collect()) == _sorted(model_rows.collect())
    # Held-out users and items are all seen in training.
    train = labels.filter("split = 'train'")
    dev = labels.filter("split <> 'validation'")
    for holdout, seen in (("test", train), ("validation", dev)):
        rows = labels.filter(F.col("split") == holdout)
        for key in ("user_id", "item_id"):
            assert rows.join(seen.select(key).distinct(), key, "left_anti").count() == 0
    # Labels do not depend on partitioning.
    again, _ = three_way_split(ratings.repartition(13, "user_id"))
    assert _sorted(again.select(*COLS, "split").collect()) == _sorted(labels.select(*COLS, "split").collect())
    assert info["outer"]["breaks"] == sorted(info["outer"]["breaks"])


def test_a_split_writes_its_rows_once(spark, tiny, monkeypatch):
    sizes = {}

    def counted(df, label, write=materialize):
        written = write(df, label)
        sizes[label] = written.count()
        return written
    for module in (sampling, splits):
        monkeypatch.setattr(module, "materialize", counted)
    labels, _ = three_way_split(read_ratings(spark, tiny))
    assert labels.count() == sizes.pop("model-input")
    assert sizes and max(sizes.values()) < labels.count() / 10


def test_any_rating_can_be_split(spark):
    values = [1.0, 4.5, -3.0, 1e13, -1e300, float("inf"), float("-inf")]
    rows = [(u, i, values[(u * i) % 7], None) for u in range(30) for i in range(10)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    labels, _ = three_way_split(ratings)
    again, _ = three_way_split(ratings.repartition(7))
    found = sorted((tuple(r)[:5] for r in labels.collect()), key=repr)
    assert found == sorted((tuple(r)[:5] for r in again.collect()), key=repr)
    assert sorted((r[:4] for r in found), key=repr) == sorted(rows, key=repr) and {r[4] for r in found} == {"train", "test", "validation"}
