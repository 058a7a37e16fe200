"""Seeded stratified hold-outs with an exact quota per stratum.

Strata. The distinct values among the 0, 25, 50, 75 and 100% quantiles of
the value column (interpolated linearly at position 1 + q(n-1)) bound at
most four right-closed bands, the first including the minimum; a row's
stratum is the number of interior breaks strictly below its value.

Quota. In a stratum of n_s rows exactly ceil(p * n_s) rows are drawn: those
with the smallest seeded digest (see ``starling.functions.hashing``). Rows
with equal digests are ordered by their value, and identical rows by a per-row
id, so the draw is exact even when one group of copies holds a large share of
a stratum, and does not depend on the order of the input.

No stratum is sorted. Each row's key is a text that is unique to it, and the
key at which a stratum's quota is full is found by reading keys from the left:
one aggregate counts the rows per next few characters, and only the rows that
share the characters around the quota are written apart and counted further.
The drawn rows are those with a key below that threshold, with no window and
no shuffle of the table. The first characters of a digest can be stored with
the rows: they settle all rows but the few around the quota, which are looked
up by their row id.

Hold-out. A drawn row is held out only if its user and its item both occur
among the rows not drawn (checked once, not iterated); the other drawn rows
return to training. No row is lost or doubled.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions.hashing import sample_digest
from starling.operators.joins import join_null_safe
from starling.operators.materialize import materialize

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
ROW_ID = "_row_id"
KEY_CHUNK = 3            # hex characters per descent level: 4096-way fan-out
AFTER = "~"              # sorts behind every hex digit


def with_row_id(df: DataFrame) -> DataFrame:
    """Attach a unique 64-bit id to each row (stable once the frame is materialised)."""
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def model_input(ratings: DataFrame, value_col: str = "rating") -> DataFrame:
    """Rows whose value is neither NULL nor NaN; repeated rows stay separate."""
    v = F.col(value_col)
    return ratings.filter(v.isNotNull() & ~F.isnan(v))


def _interpolated_quantile(values: list[float], cum: list[int], n: int, q: float) -> float:
    """Type-7 quantile (position 1 + q(n-1)) from sorted distinct values and cumulative counts."""
    h = q * (n - 1)
    lo = math.floor(h)
    frac = h - lo

    def order_stat(k: int) -> float:  # 0-based k-th smallest
        return values[bisect.bisect_right(cum, k)]

    a = order_stat(lo)
    b = order_stat(min(lo + 1, n - 1))
    return a if frac == 0 or a == b else a + frac * (b - a)


def breaks_and_sizes(df: DataFrame, value_col: str = "rating",
                     probs: Sequence[float] = QUARTILES) -> tuple[list[float], dict[int, int]]:
    """Exact quantile breaks and stratum sizes, from one count per distinct value.

    The column must be a rating scale: its distinct values, one row each, go to the driver.
    """
    counts = df.groupBy(F.col(value_col).alias("v")).agg(F.count(F.lit(1)).alias("n")).collect()
    pairs = sorted((float(r["v"]), int(r["n"])) for r in counts)
    if not pairs:
        return [], {}
    values = [v for v, _ in pairs]
    cum = list(accumulate(n for _, n in pairs))
    brk = sorted({_interpolated_quantile(values, cum, cum[-1], float(q)) for q in probs})
    sizes: dict[int, int] = {}
    for v, n in pairs:
        st = sum(v > b for b in brk[1:-1])
        sizes[st] = sizes.get(st, 0) + n
    return brk, sizes


def stratum_of(value: Column, breaks: Sequence[float]) -> Column:
    """Number of interior breaks strictly below the value."""
    interior = list(breaks[1:-1])
    expr = F.lit(0)
    for b in interior:
        expr = expr + F.when(value > F.lit(b), 1).otherwise(0)
    return expr.cast("int")


def quota(n: int, p: float) -> int:
    """ceil(p * n) in exact decimal arithmetic (p is read as written, e.g. 0.1)."""
    return math.ceil(Fraction(str(p)) * n)


def _sample_key(seed: int, salt: str, id_cols: Sequence[str], value_col: str) -> Column:
    """Digest, value and row id as fixed-width text: unique per row and ordered in that sequence.

    Values beyond a trillion, infinite ones included, are ordered by a checksum.
    """
    within = F.greatest(F.least(F.col(value_col).cast("double"), F.lit(1e12)), F.lit(-1e12))
    micros = F.round(within * 1_000_000).cast("long") + F.lit(1 << 62)
    return F.concat(sample_digest(seed, salt, *id_cols), F.lpad(F.hex(micros), 16, "0"),
                    F.lpad(F.hex(F.crc32(F.col(value_col).cast("string"))), 8, "0"), F.lpad(F.hex(F.col(ROW_ID)), 16, "0"))


def with_leads(df: DataFrame, salts: Sequence[str], id_cols: Sequence[str] = ("user_id", "item_id", "ts"), seed: int = 1) -> DataFrame:
    """Attach the first characters of each row's digests, one column per salt, for draws that read the table several times."""
    return df.withColumns({f"_lead_{salt}": F.substring(sample_digest(seed, salt, *id_cols), 1, KEY_CHUNK) for salt in salts})


def _fill(counts: list, found: dict[int, str], prefix: dict[int, str], rem: dict[int, int]) -> None:
    """Take chunks in order until the next one would exceed a stratum's quota; that one is added to ``prefix``.

    A stratum whose quota is full at the end of a chunk gets its threshold in ``found``.
    """
    full = set()
    for s, chunk, n in sorted(tuple(r) for r in counts):
        if s in full:
            continue
        if n <= rem[s]:
            rem[s] -= n
            if not rem[s]:
                found[s] = prefix[s] + chunk + AFTER
                full.add(s)
        else:
            prefix[s] += chunk
            full.add(s)


def _threshold_keys(keyed: DataFrame, prefix: dict[int, str], rem: dict[int, int]) -> dict[int, str]:
    """Per stratum the text that lies just above the keys of exactly ``rem`` of its rows, whose keys start with ``prefix``.

    Every level reads ``KEY_CHUNK`` more characters of the keys that share the
    boundary prefix, and sends at most 4096 counts per stratum to the driver.
    """
    found: dict[int, str] = {}
    left = dict(prefix)
    while left:
        at = len(next(iter(left.values())))
        shares_prefix = F.lit(False)
        for s, pre in left.items():
            shares_prefix = shares_prefix | ((F.col("_stratum") == s) & F.col("_key").startswith(pre))
        counts = keyed.filter(shares_prefix).groupBy("_stratum", F.substring("_key", at + 1, KEY_CHUNK).alias("_chunk")).count().collect()
        _fill(counts, found, left, rem)
        left = {s: pre for s, pre in left.items() if s not in found}
    return found


def _by_stratum(stratum: Column, texts: dict[int, str]) -> Column:
    """The text of a row's stratum, or an empty one."""
    found = F.lit("")
    for s, text in texts.items():
        found = F.when(stratum == s, F.lit(text)).otherwise(found)
    return found


def stratified_flag(df: DataFrame, value_col: str = "rating",
                    id_cols: Sequence[str] = ("user_id", "item_id", "ts"),
                    p: float = 0.1, seed: int = 1, salt: str = "outer",
                    flag_col: str = "candidate") -> tuple[DataFrame, dict]:
    """Add a boolean ``flag_col`` marking an exact seeded stratified sample.

    ``df`` must carry a unique ``_row_id`` (see ``with_row_id``) and should come
    from a written table, since it is scanned once per pass. Returns the flagged
    frame and a summary with the breaks, stratum sizes and quotas.
    """
    breaks, sizes = breaks_and_sizes(df, value_col)
    quotas = {s: quota(n, p) for s, n in sizes.items()}
    stratum, lead = stratum_of(F.col(value_col), breaks), F.col(f"_lead_{salt}")
    led = df if f"_lead_{salt}" in df.columns else with_leads(df, [salt], id_cols, seed)
    rem = {s: q for s, q in quotas.items() if q > 0}
    full, last = {}, dict.fromkeys(rem, "")
    counts = led.groupBy(stratum.alias("_stratum"), lead.alias("_chunk")).count().collect()
    _fill([r for r in counts if r["_stratum"] in rem], full, last, rem)
    last |= full
    around = led.filter(lead == _by_stratum(stratum, last)).select(ROW_ID, stratum.alias("_stratum"), _sample_key(seed, salt, id_cols, value_col).alias("_key"))
    around = materialize(around, "around-quotas")
    thresholds = _threshold_keys(around, {s: text for s, text in last.items() if s not in full}, rem)
    taken = around.filter(F.col("_key") < _by_stratum(F.col("_stratum"), thresholds)).select(ROW_ID, F.lit(True).alias("_taken"))
    drawn = (lead < _by_stratum(stratum, last)) | F.col("_taken").isNotNull()
    return led.join(taken, ROW_ID, "left").select(*df.columns, drawn.alias(flag_col)), {"breaks": breaks, "sizes": sizes, "quotas": quotas}


def hold_out_known(flagged: DataFrame, keys: Sequence[str], flag_col: str, held_col: str) -> DataFrame:
    """``flagged`` with ``held_col``: drawn by ``flag_col``, and every key value occurs among the rows not drawn.

    The key values of which every row is
    drawn, few as a rule, are written as a table, and the rows look them up.
    """
    out, held = flagged, F.col(flag_col)
    for k in keys:
        lost = flagged.groupBy(k).agg(F.bool_and(flag_col).alias(f"_lost_{k}")).where(f"_lost_{k}")
        out = join_null_safe(out, materialize(lost, f"all-drawn-{k}"), [k], "left")
        held = held & F.col(f"_lost_{k}").isNull()
    return out.select(*flagged.columns, F.coalesce(held, F.lit(False)).alias(held_col))
