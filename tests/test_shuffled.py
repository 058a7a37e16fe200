"""The distributed shuffle draw against a plain shuffle of whole lists."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.operators.shuffled import drawn_places, seeded_generator, shuffled_holdout, taken_places
from starling.plans.splitting import shuffled_holdout as holdout_of
from starling.sources.tables import read_numbered_ratings


def _plain_generator():
    """Python's own Mersenne Twister in the same state."""
    x, words = 1, []
    for i in range(51 + 624):
        x = (69069 * x + 1) % 2**32
        if i >= 51:
            words.append(x)
    generator = random.Random()
    generator.setstate((3, (*words, 624), None))
    return lambda: generator.getrandbits(32) / 2**32


def _plain_draw(lists: list[list], p: float) -> list:
    uniform, taken = _plain_generator(), []
    for rows in map(list, lists):
        if len(rows) == 1:
            taken += rows
            continue
        for _ in range(math.ceil(round(p * len(rows), 6))):
            place = math.floor(len(rows) * uniform())
            taken.append(rows[place])
            rows[place] = rows[-1]
            rows.pop()
    return taken


def test_numbers_are_those_of_seed_one():
    # The first values of R's runif() after set.seed(1), as printed there.
    assert np.round(seeded_generator().random_raw(3) / 2**32, 7).tolist() == [0.2655087, 0.3721239, 0.5728534]


@pytest.mark.parametrize("p", [0.1, 0.9, 1.0])
def test_draws_equal_a_plain_shuffle(spark, p):
    sizes = [700, 2, 1, 1203]
    starts = [0, 700, 702, 703]
    lists = [list(range(a, a + n)) for a, n in zip(starts, sizes)]
    draws = drawn_places(spark, sizes, p, slice_size=100)
    got = [r["place"] for r in taken_places(draws).collect()]
    assert sorted([*got, 702]) == sorted(_plain_draw(lists, p))


def _expected(rows) -> dict[int, str]:
    rows = sorted((r for r in rows if r["rating"] is not None and not math.isnan(r["rating"])), key=lambda r: r["log_position"])
    breaks = sorted(set(np.quantile([r["rating"] for r in rows], [0, 0.25, 0.5, 0.75, 1])))[1:-1]
    bands: dict[int, list] = {}
    for r in rows:
        bands.setdefault(sum(r["rating"] > b for b in breaks), []).append(r)
    drawn = {r["log_position"] for r in _plain_draw([bands[b] for b in sorted(bands)], 0.1)}
    users = {r["user_id"] for r in rows if r["log_position"] not in drawn}
    items = {r["item_id"] for r in rows if r["log_position"] not in drawn}
    held = lambda r: r["log_position"] in drawn and r["user_id"] in users and r["item_id"] in items
    return {r["log_position"]: "validation" if held(r) else "dev" for r in rows}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_holdout_equals_a_plain_one(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = holdout_of(spark, data_dir).collect()
    want = _expected(read_numbered_ratings(spark, data_dir).collect())
    assert len(got) == len(want) and {r["log_position"]: r["split"] for r in got} == want


def test_empty_log_and_single_rows(spark, tiny):
    rows = read_numbered_ratings(spark, tiny)
    assert shuffled_holdout(rows.limit(0)).count() == 0
    one = shuffled_holdout(rows.filter(F.col("log_position") == 1)).collect()
    assert [r["split"] for r in one] == ["dev"]
