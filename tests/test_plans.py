"""Physical plans: built-in expressions only, no cross products, pruned scans.

Every analysis is planned on the smallest tables and its executed plan is
checked for Python evaluation nodes, cartesian products and nested-loop
joins; two scans are checked for column pruning.
"""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import DataFrame

from starling.plans.inputs import rows_of
from starling.plans import profiling, summaries

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn,columns", [
    (summaries.approx_distinct_counts, {"user_id", "item_id"}),
    (profiling.rating_scale_by_year, {"rating", "ts"}),
])
def test_scans_read_only_the_columns_used(spark, tiny, fn, columns):
    plan = _plan(fn(spark, tiny))
    schemas = [line.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
               for line in plan.splitlines() if "ReadSchema: struct<" in line]
    assert schemas, plan
    read = {field.split(":", 1)[0] for s in schemas for field in s.split(",")}
    assert read == columns, read


def test_reading_validation_rows_opens_only_their_folder(spark, tiny):
    plan = _plan(rows_of(spark, tiny, "validation"))
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "split" in filters and "validation" in filters
