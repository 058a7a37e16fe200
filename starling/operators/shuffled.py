"""The hold-out draw of a sequential shuffle, spread over many tasks.

Statistics packages often sample by a partial Fisher-Yates shuffle: from a list of
``m`` rows the one at place ``floor(m * u)`` is taken, the last row moves to its
place, and the next draw sees a list of ``m - 1``. To reproduce such a sample
every draw seems to need the whole list as the draws before it left it.

It doesn't. What lies at a place is either its first row or whatever the latest
earlier draw at this place moved there, and that came from the end of the list,
where the same question arises. So each draw points to at most one earlier
draw, and all chains of pointers are followed at once, doubling the distance
with every join. Rows are never listed: a row is known by its place.

The random numbers do come from one sequence (MT19937, seeded as R's ``set.seed(1)``
does). The driver runs the generator ahead without keeping numbers, and notes its
state every ``SLICE`` draws (2.5 kB each); tasks produce the numbers from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators.materialize import materialize
from starling.operators.ranking import global_rank
from starling.operators.sampling import breaks_and_sizes, hold_out_known, model_input, quota, stratum_of

SLICE = 1 << 22
CHUNK = 1 << 18
STATE_WORDS = 624


def seeded_generator(seed: int = 1) -> np.random.MT19937:
    """The generator whose state words follow from ``seed`` by the step ``69069 x + 1``, 51 steps skipped."""
    words, x = [], seed
    for _ in range(51 + STATE_WORDS):
        x = (69069 * x + 1) % 2**32
        words.append(x)
    return _restored(np.array(words[51:], dtype=np.uint32), STATE_WORDS)


def _restored(words: np.ndarray, position: int) -> np.random.MT19937:
    generator = np.random.MT19937()
    generator.state = {"bit_generator": "MT19937", "state": {"key": words, "pos": position}}
    return generator


def drawn_places(spark: SparkSession, sizes: list[int], p: float, seed: int = 1, slice_size: int = SLICE) -> DataFrame:
    """``draw, place, end``: the place of every draw, list after list, and the list's last place at that time.

    Places of a list start where those of the list before it end. A list of one row takes no number.
    """
    generator, slices, start, draw = seeded_generator(seed), [], 0, 0
    for size in sizes:
        for done in range(0, quota(size, p) if size > 1 else 0, slice_size):
            count = min(slice_size, quota(size, p) - done)
            state = generator.state["state"]
            slices.append((draw, count, start, size - done, state["key"].tobytes(), int(state["pos"])))
            generator.random_raw(count, output=False)
            draw += count
        start += size

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                numbers = _restored(np.frombuffer(s.words, dtype=np.uint32), s.position)
                for done in range(0, s.count, CHUNK):
                    at = np.arange(done, min(done + CHUNK, s.count))
                    left = s.left - at
                    place = np.floor(left * (numbers.random_raw(len(at)) / 2**32)).astype(np.int64)
                    yield pd.DataFrame({"draw": s.first + at, "place": s.start + place, "end": s.start + left - 1})

    schema = "first bigint, count bigint, start bigint, left bigint, words binary, position int"
    table = spark.createDataFrame(slices, schema).repartition(max(len(slices), 1), "first")
    return table.mapInPandas(places, "draw bigint, place bigint, end bigint")


def taken_places(draws: DataFrame) -> DataFrame:
    """``place``: where each row taken by ``draws`` was in its list before the first draw."""
    # At every draw two places matter: the drawn one, and the end, whose row moves there.
    events = draws.select("draw", F.explode(F.array(
        F.struct(F.lit(0).alias("drawn"), F.col("end").alias("at")),
        F.struct(F.lit(1).alias("drawn"), F.col("place").alias("at")))).alias("e")).select("draw", "e.*")
    earlier = Window.partitionBy("at").orderBy("draw", "drawn").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last(F.when(F.col("drawn") == 1, F.col("draw")), ignorenulls=True).over(earlier)
    events = materialize(events.select("draw", "drawn", "at", latest.alias("from")), "shuffle-events")

    moved = events.filter("drawn = 0").select("draw", "at", "from")
    while not moved.filter("`from` IS NOT NULL").isEmpty():
        source = moved.select(F.col("draw").alias("_d"), F.col("at").alias("_at"), F.col("from").alias("_from"))
        followed = moved.filter("`from` IS NOT NULL").join(source, F.col("from") == F.col("_d")).select(
            "draw", F.col("_at").alias("at"), F.col("_from").alias("from"))
        moved = materialize(moved.filter("`from` IS NULL").unionByName(followed), "shuffle-moves")
    source = moved.select(F.col("draw").alias("_d"), F.col("at").alias("_at"))
    return (events.filter("drawn = 1").join(source, F.col("from") == F.col("_d"), "left")
            .select(F.coalesce("_at", "at").alias("place")))


def shuffled_holdout(ratings: DataFrame, position: str = "log_position", p: float = 0.1, seed: int = 1) -> DataFrame:
    """``ratings`` that have a rating, labelled ``dev`` or ``validation`` in ``split``.

    Each band of ratings is a list in the order of ``position``, which must be unique; ``ceil(p * n)`` of
    its rows are drawn, lowest band first. Drawn rows whose user or item is in no other row stay in dev.
    """
    rows = model_input(ratings)
    breaks, by_stratum = breaks_and_sizes(rows)
    sizes = [by_stratum[s] for s in sorted(by_stratum)]
    ranked = global_rank(rows.withColumn("_stratum", stratum_of(F.col("rating"), breaks)),
                         [F.col("_stratum"), F.col(position)], "_place").withColumn("_place", F.col("_place") - 1)
    single = [sum(sizes[:i]) for i, size in enumerate(sizes) if size == 1]
    taken = taken_places(drawn_places(ratings.sparkSession, sizes, p, seed)).withColumn("_taken", F.lit(True))
    flagged = ranked.join(taken.withColumnRenamed("place", "_place"), "_place", "left").withColumn(
        "_drawn", F.coalesce("_taken", F.col("_place").isin(single)))
    flagged = materialize(flagged.select(*ratings.columns, "_drawn"), "shuffled-candidates")
    held = hold_out_known(flagged, ("user_id", "item_id"), "_drawn", "_held")
    return held.select(*ratings.columns, F.when(F.col("_held"), "validation").otherwise("dev").alias("split"))
