"""Join helpers in which a missing key value is a level of its own.

The analyses treat NULL as a key value (a NULL release year is a group with
its own effect, and a NULL in a hold-out key matches a NULL in training), so
lookups use null-safe equality. Spark still plans these as hash or sort-merge
equi-joins: the optimizer rewrites ``<=>`` into a coalesced key plus a null
flag. Which physical join runs is left to the optimizer and AQE, which
broadcast a side only when its measured size is under the configured limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the right side's key columns are dropped."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how not in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        out = out.drop(*[f"__r_{k}" for k in keys])
    return out


def keep_known(df: DataFrame, reference: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose value of each key occurs somewhere in ``reference``.

    Each key is checked on its own (user seen and item seen, not the pair),
    with one semi join against that key's distinct values.
    """
    out = df
    for k in keys:
        out = join_null_safe(out, reference.select(k).distinct(), [k], "left_semi")
    return out


def rows_not_in(df: DataFrame, other: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` equal to no row of ``other`` on ``cols`` (NULL = NULL, NaN = NaN).

    Every copy of a matched row is dropped; unmatched repeats are all kept.
    Spark orders NaN equal to NaN, and null-safe equality matches NULLs. An
    anti join needs no distinct right side, so ``other`` is shuffled once at most.
    """
    cols = list(cols or df.columns)
    return join_null_safe(df, other.select(*cols), cols, "left_anti")
