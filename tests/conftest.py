"""Shared fixtures: one local Spark session and the folder of test tables.

The test tables live in ``$TEST_DATA_DIR/sf0.001``, ``sf0.01`` and ``sf0.1``
(plus ``odd``, a small copy with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starling-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starling-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        # A non-UTC zone shows that time features do not depend on it.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="starling-test-")


def normalise(rows, places: int = 6):
    """Rows as sortable tuples: doubles rounded, negative zero cleared, NaN named."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                if math.isnan(v):
                    vals.append(("nan",))
                    continue
                v = round(v, places) + 0.0
            vals.append((0, v) if v is not None else (-1, None))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same_rows(actual, expected, places: int = 6):
    a, e = normalise(actual, places), normalise(expected, places)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if x != y]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
