"""Seeded row digests used to draw reproducible samples.

A row's digest is the lower-case hex MD5 of ``seed:salt:user:item:ts`` with
a NULL time written as the empty string. The text is built from the row's own
values only, so the digest (and therefore the sample) does not depend on
partitioning, file order or the number of executors, and any SQL engine with
``md5`` reproduces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def sample_digest(seed: int, salt: str, *id_cols: str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), F.concat_ws(":", *[_text(F.col(c)) for c in id_cols])))
