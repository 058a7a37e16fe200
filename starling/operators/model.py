"""Sequential shrunken additive-effects rating model.

Keys are fitted one at a time, in order, on the running residual::

    mu      = mean(rating) over the training rows (never shrunk)
    r_0     = rating - mu
    b_j(v)  = sum(r_{j-1}) / (n_v + lambda)   over training rows whose key j is v
    r_j     = r_{j-1} - b_j(key_j)
    predict = mu + b_1 + ... + b_k

This is a one-pass backfitting of the baseline predictors in Koren, "Factor
in the Neighbors" (TKDD 2010), extended to any number of keys; it is not a
joint ridge regression, so MLlib's estimators would give other numbers.
NULL is a key value with its own effect. A key value unseen in training
gives a NULL prediction, or adds nothing with ``unseen="zero"``.

Several shrinkage values are fitted in one pass: lambda is carried as one
column per value (``e_0 .. e_{L-1}``), so each stage is a single grouped
aggregate with L sums, and rows are never multiplied by the grid size.

Scale. The training rows are read twice, whatever the number of keys: once
for the first effect and once for the second. From then on only sums matter,
so the rows are added up per combination of the remaining keys (genres,
release year, age), and the other effects are fitted on these sums. With many
shrinkage values these would be wide, and only their totals per key are kept.
Effect tables are written to the checkpoint folder and joined without hints:
Spark broadcasts one whose written size is within the session's threshold, and
otherwise shuffles, with AQE splitting the partitions of hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.joins import join_null_safe
from starling.operators.materialize import fits_broadcast, materialize

MODEL_KEYS = ("item_id", "user_id", "genres", "year_released", "age_at_rating")


class MissingRatingError(ValueError):
    pass


@dataclass
class EffectsModel:
    """mu, the shrinkage values and one effect table per key, in fitting order.

    Each effect table has the key column, ``n`` (training rows) and one
    effect column per shrinkage value, ``e_0`` .. ``e_{L-1}``.
    """

    mu: float
    n_train: int
    lams: tuple[float, ...]
    keys: tuple[str, ...]
    effects: list[DataFrame] = field(default_factory=list)
    small: list[bool] = field(default_factory=list)

    def effect_table(self, key: str, lam_index: int = 0) -> DataFrame:
        """``key, n, effect`` for one shrinkage value."""
        e = self.effects[self.keys.index(key)]
        return e.select(key, "n", F.col(f"e_{lam_index}").alias("effect"))

    def long_table(self, lam_index: int = 0) -> DataFrame:
        """All effects in one table: stage, key_name, key_value (text), n, effect."""
        spark = self.effects[0].sparkSession if self.effects else None
        parts = []
        for j, key in enumerate(self.keys, start=1):
            e = self.effects[j - 1]
            parts.append(e.select(
                F.lit(j).alias("stage"), F.lit(key).alias("key_name"),
                F.col(key).cast("string").alias("key_value"), F.col("n").cast("bigint").alias("n"),
                F.col(f"e_{lam_index}").alias("effect")))
        head = spark.createDataFrame(
            [(0, "mu", None, self.n_train, self.mu)],
            "stage int, key_name string, key_value string, n bigint, effect double")
        out = head
        for p in parts:
            out = out.unionByName(p)
        return out


def training_mean(train: DataFrame, label: str = "rating") -> tuple[float, int]:
    """mu and the row count; raises when a label is missing (a mean would be undefined)."""
    row = train.agg(F.avg(label).alias("mu"), F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col(label).isNull() | F.isnan(F.col(label))).alias("bad")).collect()[0]
    if row["bad"]:
        raise MissingRatingError(f"{row['bad']} training rows have no {label}")
    if not row["n"]:
        raise MissingRatingError("no training rows")
    return float(row["mu"]), int(row["n"])


def _later_effects(rows: DataFrame, residuals: DataFrame, keys: Sequence[str], lams: Sequence[float], by: Sequence[str]) -> list[DataFrame]:
    """Effect tables of ``keys``, in order, from the residuals ``_r0 ..`` (one per shrinkage value) that the keys before them leave.

    Combinations of the keys can be nearly as many as rows, so they are only
    counted. Residuals are added up for the first key and for the others
    together, and what an effect takes from a later key's sums follows from the counts.
    """
    each = range(len(lams))
    cells = materialize(rows.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_n")), "key-counts")
    sets = [[*by, keys[0]], *([[*by, *keys[1:]]] if keys[1:] else [])]
    sums = materialize(residuals.groupingSets(sets, *by, *keys).agg(
        F.grouping(keys[0]).alias("_later"), *[F.sum(f"_r{i}").alias(f"_r{i}") for i in each]), "residual-sums")
    tables: list[DataFrame] = []
    taken = [F.lit(0.0)] * len(lams)
    for j, key in enumerate(keys):
        own = sums.where(F.col("_later") == min(j, 1)).groupBy(*by, key).agg(*[F.sum(f"_r{i}").alias(f"_r{i}") for i in each])
        counts = cells.groupBy(*by, key).agg(F.sum("_n").alias("n"), *[F.sum(F.col("_n") * t).alias(f"_t{i}") for i, t in enumerate(taken)])
        effects = [((F.col(f"_r{i}") - F.col(f"_t{i}")) / (F.col("n") + F.lit(lam))).alias(f"e_{i}") for i, lam in enumerate(lams)]
        tables.append(materialize(join_null_safe(own, counts, [*by, key], "inner").select(*by, key, "n", *effects), f"effects-{key}"))
        if j < len(keys) - 1:
            effects = tables[j].select(*by, key, *[F.col(f"e_{i}").alias(f"_b{j}_{i}") for i in each])
            cells = join_null_safe(cells, effects, [*by, key], "inner")
            taken = [t + F.col(f"_b{j}_{i}") for i, t in enumerate(taken)]
    return tables


def sequential_effects(rows: DataFrame, keys: Sequence[str], lams: Sequence[float],
                       residual: str = "residual", by: Sequence[str] = ()) -> list[DataFrame]:
    """One effect table per key: ``*by, key, n, e_0 ..``, fitted in order on what the keys before it leave.

    ``residual`` is the rating minus the mean. With ``by``, every combination
    of these columns has effects of its own.
    """
    tables: list[DataFrame] = []
    cur = rows.select(*by, *keys, F.col(residual).alias("_r"))
    left, count = [F.col("_r")] * len(lams), F.count(F.lit(1))
    for j, key in enumerate(keys):
        sums = [F.sum("_r").alias("_s")] if j == 0 else [F.sum(r).alias(f"_s{i}") for i, r in enumerate(left)]
        # Rows are dealt by key first: sums per task would send a number per shrinkage value for almost every row.
        dealt = cur.repartition(*by, key) if j == 1 and len(lams) > 1 else cur
        agg = dealt.groupBy(*by, key).agg(count.cast("bigint").alias("n"), *sums)
        effect = [F.col("_s" if j == 0 else f"_s{i}") / (F.col("n") + F.lit(lam)) for i, lam in enumerate(lams)]
        table = agg.select(*by, key, "n", *(["_s"] if j == 0 else []), *[e.alias(f"e_{i}") for i, e in enumerate(effect)])
        tables.append(materialize(table, f"effects-{key}"))
        if j == len(keys) - 1:
            break
        if j == 0:
            # The first effect follows from a group's sum and size for any shrinkage, so rows
            # carry these two numbers into the next shuffle instead of one residual per value.
            sizes = tables[0].select(*by, key, "_s", F.col("n").alias("_n1"))
            cur = join_null_safe(cur, sizes, [*by, key], "inner").select(*by, *keys[1:], "_r", "_s", "_n1")
            left = [F.col("_r") - F.col("_s") / (F.col("_n1") + F.lit(lam)) for lam in lams]
            continue
        joined = join_null_safe(cur, tables[j].drop("n"), [*by, key], "inner")
        size = F.lit(1) if j == 1 else F.col("_n")
        rest = [(r - size * F.col(f"e_{i}")).alias(f"_r{i}") for i, r in enumerate(left)]
        if j == 1 and len(lams) > 1 and len(keys) > 2:
            return tables + _later_effects(cur, joined.select(*by, *keys[2:], *rest), keys[2:], lams, by)
        if j == 1:
            joined = joined.select(*by, *keys[2:], *rest).groupBy(*by, *keys[2:]).agg(
                F.count(F.lit(1)).alias("_n"), *[F.sum(f"_r{i}").alias(f"_r{i}") for i in range(len(lams))])
            cur = materialize(joined, "residual-sums")
        else:
            cur = joined.select(*by, *keys[j + 1:], "_n", *rest)
        left, count = [F.col(f"_r{i}") for i in range(len(lams))], F.sum("_n")
    return tables


def fit_effects(train: DataFrame, keys: Sequence[str] = MODEL_KEYS,
                lams: Sequence[float] = (0.0,), label: str = "rating",
                mu: tuple[float, int] | None = None) -> EffectsModel:
    """Fit the sequential effects for every shrinkage value in ``lams`` at once."""
    keys = tuple(keys)
    lams = tuple(float(x) for x in lams)
    mu_value, n_train = mu if mu is not None else training_mean(train, label)
    model = EffectsModel(mu=mu_value, n_train=n_train, lams=lams, keys=keys)
    rows = train.select(*keys, (F.col(label) - F.lit(mu_value)).alias("residual"))
    model.effects = sequential_effects(rows, keys, lams)
    model.small = [fits_broadcast(e) for e in model.effects]
    return model


def predict(model: EffectsModel, df: DataFrame, unseen: str = "null",
            prefix_lengths: Sequence[int] | None = None,
            lam_indexes: Sequence[int] | None = None) -> DataFrame:
    """Add prediction columns to ``df``.

    By default one column ``prediction`` per shrinkage value (``prediction`` for
    a single value, ``pred_<i>`` for several). ``prefix_lengths`` instead scores
    the model truncated to its first k keys, as ``pred_k<k>`` (first value only).
    Predictions are not clipped to the rating range.
    """
    if unseen not in ("null", "zero"):
        raise ValueError("unseen must be 'null' or 'zero'")
    lam_indexes = list(range(len(model.lams))) if lam_indexes is None else list(lam_indexes)
    out, summed = df, {}
    for j, key in enumerate(model.keys):
        e = model.effects[j]
        from_sums = "_s" in e.columns and len(lam_indexes) > 1
        # A sum and a size give the effect for any shrinkage, so rows carry these two into the next join.
        e = e.select(key, F.col("_s").alias(f"_s{j}"), F.col("n").alias(f"_n{j}")) if from_sums else e.select(
            key, *[F.col(f"e_{i}").alias(f"_b{j}_{i}") for i in lam_indexes])
        out = join_null_safe(out, e, [key], "left")
        summed[j] = from_sums

    def term(j: int, i: int) -> Column:
        c = F.col(f"_s{j}") / (F.col(f"_n{j}") + F.lit(model.lams[i])) if summed[j] else F.col(f"_b{j}_{i}")
        return F.coalesce(c, F.lit(0.0)) if unseen == "zero" else c

    def total(k: int, i: int) -> Column:
        expr = F.lit(model.mu)
        for j in range(k):
            expr = expr + term(j, i)
        return expr

    n_keys = len(model.keys)
    if prefix_lengths is not None:
        i0 = lam_indexes[0]
        cols = [total(k, i0).alias(f"pred_k{k}") for k in prefix_lengths]
    elif len(lam_indexes) == 1:
        cols = [total(n_keys, lam_indexes[0]).alias("prediction")]
    else:
        cols = [total(n_keys, i).alias(f"pred_{i}") for i in lam_indexes]
    return out.select(*df.columns, *cols)


def rmse_columns(label: Column, prediction: Column, suffix: str = "") -> list[Column]:
    """Aggregates giving n, n_missing and the RMSE (NULL if any prediction is NULL)."""
    sq = F.pow(label - prediction, 2)
    n = F.count(F.lit(1))
    missing = F.count_if(prediction.isNull())
    rmse = F.when((missing == 0) & (n > 0), F.sqrt(F.sum(sq) / n))
    return [rmse.alias(f"rmse{suffix}"), n.alias(f"n{suffix}"), missing.alias(f"n_missing{suffix}")]


def rmse(df: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: rmse, n scored rows, n_missing predictions."""
    return df.agg(*rmse_columns(F.col(label), F.col(prediction)))


def save_model(model: EffectsModel, folder: str) -> None:
    """Write each typed effect table, then mu and the shrinkage values, under ``folder``.

    ``params`` is written last, so its ``_SUCCESS`` marks a whole model. An
    existing folder is never replaced: the write fails instead.
    """
    spark = model.effects[0].sparkSession if model.effects else None
    if spark is None:
        raise ValueError("a model without keys has nothing to save beyond mu")
    params = spark.createDataFrame(
        [(float(model.mu), int(model.n_train), [float(x) for x in model.lams], list(model.keys))],
        "mu double, n_train bigint, lams array<double>, keys array<string>")
    for key, e in zip(model.keys, model.effects):
        e.write.mode("errorifexists").parquet(f"{folder}/effects_{key}")
    params.write.mode("errorifexists").parquet(f"{folder}/params")


def load_model(spark, folder: str) -> EffectsModel:
    """Read a model written by ``save_model``."""
    p = spark.read.parquet(f"{folder}/params").collect()[0]
    model = EffectsModel(mu=float(p["mu"]), n_train=int(p["n_train"]), lams=tuple(p["lams"]),
                         keys=tuple(p["keys"]))
    for key in model.keys:
        e = spark.read.parquet(f"{folder}/effects_{key}")
        model.effects.append(e)
        model.small.append(fits_broadcast(e))
    return model
