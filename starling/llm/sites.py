"""Document quality judged by its text and by the sites it comes from.

A classifier fitted on labelled documents gives the odds that a document is
poor or toxic. Summed over hosts and over paths within hosts, these
probabilities give each site a rate of bad documents. Rates are posteriors: a
path is drawn towards its host and a host towards the whole corpus, the more
so the fewer documents it has. How strongly is estimated from how much the
sites really differ. A document's final odds combine its own with its path's.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.texts import read_table, slices, text_bytes
from starling.operators.materialize import materialize

#: Labelled documents that the classifier is fitted on, at most; taken in the order of a hash of their ids.
FIT_DOCS = 20_000
N_FEATURES = 1 << 18
MIN_CHI2 = 20.0
SYMBOLS = b"#*$%&|<>"
#: Letters in lower case, ASCII punctuation and symbols as spaces, all else as it is.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def features(text: bytes) -> np.ndarray:
    """Hashed distinct words, and classes of the text's length, repetition, symbols and word length."""
    words = text.translate(PLAIN).split()
    distinct = set(words)
    n = len(words)
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    shape = (b"words %d" % n.bit_length(),
             b"distinct %d of %d" % (10 * len(distinct) // max(n, 1), n.bit_length() // 2),
             b"stutter %d" % (8 * sum(map(eq, words, words[1:])) // max(n, 1)),
             b"symbols %d" % (200 * symbols // max(len(text), 1)).bit_length(),
             b"length %d" % (2 * sum(map(len, words)) // max(n, 1)))
    return np.unique(np.fromiter(map(zlib.crc32, (*distinct, *shape)), "i8") % N_FEATURES)


def telling_features(rows: list[np.ndarray], bad: np.ndarray) -> np.ndarray:
    """Marks the features whose share of bad documents differs from the others' beyond chance.

    Most words occur in a handful of documents; weights for them would only remember the sample.
    """
    count = lambda of: np.bincount(np.concatenate([np.empty(0, "i8"), *of]), minlength=N_FEATURES)
    n, n_bad = count(rows), count([r for r, is_bad in zip(rows, bad) if is_bad])
    rate = np.clip(bad.mean(), 1e-3, 1 - 1e-3)
    return (n_bad - n * rate) ** 2 > MIN_CHI2 * np.maximum(n * rate * (1 - rate), 1)


def fit_weights(rows: list[np.ndarray], bad: np.ndarray, epochs: int = 20, rate: float = 0.3, batch: int = 64) -> np.ndarray:
    """Logistic regression weights of the telling features with the intercept last, by gradient steps scaled per feature."""
    weights, squares = np.zeros(N_FEATURES + 1), np.full(N_FEATURES + 1, 1e-4)
    telling = telling_features(rows, bad)
    rows = [np.append(r[telling[r]], N_FEATURES) for r in rows]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        shuffled = order.permutation(len(rows))
        for at in (shuffled[i:i + batch] for i in range(0, len(rows), batch)):
            sizes = [len(rows[i]) for i in at]
            used = np.concatenate([rows[i] for i in at])
            odds = np.add.reduceat(weights[used], np.cumsum([0, *sizes[:-1]]))
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - bad[at]
            touched, where = np.unique(used, return_inverse=True)
            step = np.bincount(where, np.repeat(error, sizes)) / len(at) + 1e-5 * weights[touched]
            squares[touched] += step**2
            weights[touched] -= rate * step / np.sqrt(squares[touched])
    return weights


def fit_classifier(docs: DataFrame, labels: DataFrame, n_docs: int = FIT_DOCS) -> np.ndarray:
    """Weights for bad documents: those labelled as of no quality or as toxic. Without labels all are zero."""
    sample = (labels.select(F.col("doc_id").alias("labelled"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
              .where("labelled is not null and bad is not null").orderBy(F.xxhash64("labelled"), "labelled").limit(n_docs))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [features(text).astype("i4").tobytes() for text in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("bad"), pa.array(found, pa.binary())], ["bad", "found"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))  # n_docs rows at most
            .select("bad", "text").mapInArrow(collect, "bad boolean, found binary").collect())
    if not rows:
        return np.zeros(N_FEATURES + 1)
    rows.sort(key=lambda r: bytes(r["found"]))
    return fit_weights([np.frombuffer(r["found"], "i4") for r in rows], np.array([r["bad"] for r in rows], float))


def document_odds(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, host, path, odds): log odds that each row of ``docs`` (doc_id, text, host, path) is bad."""
    held = docs.sparkSession.sparkContext.broadcast(weights)  # N_FEATURES numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = held.value
            odds = pa.array([w[features(text)].sum() + w[-1] for text in text_bytes(batch)], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "host", "path")), odds],
                                             ["doc_id", "host", "path", "odds"])

    return docs.mapInArrow(score, "doc_id long, host string, path string, odds double")


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, towards: Column) -> Column:
    """Each group's rate drawn towards ``towards``, by as many documents as fit the spread between groups.

    ``groups`` has n and bad. The spread of rates beyond what chance gives
    groups of these sizes sets the weight of the prior, between 10 and 10,000 documents.
    """
    rate = F.col("bad") / F.col("n")
    mean, between, chance = (groups.withColumn("prior", towards).agg(
        F.sum("bad") / F.sum("n"), F.sum(F.col("n") * (rate - F.col("prior")) ** 2) / F.sum("n"),
        F.sum(F.col("prior") * (1 - F.col("prior"))) / F.sum("n")).first())
    if mean is None:
        return towards
    weight = min(max(mean * (1 - mean) / max(between - chance, 1e-9), 10.0), 10_000.0)
    return (F.col("bad") + weight * towards) / (F.col("n") + weight)


def judge_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """(doc_id, text_odds, host_rate, path_rate, p_bad, kept) for every row of ``docs`` (doc_id, text, host, path).

    ``labels`` has doc_id, quality and toxic (0 or 1). ``kept`` is false where
    the combined probability of a bad document is a half or more. NULL texts
    count as empty; NULL hosts and paths are groups of their own.
    """
    weights = fit_classifier(docs, labels)
    odds = materialize(document_odds(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(host).cast("string").alias("host"),
        F.col(path).cast("string").alias("path")), weights), "document-odds")
    paths = materialize(odds.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum(1 / (1 + F.exp(-F.col("odds")))).alias("bad")), "path-rates")
    overall = paths.agg(F.sum("bad") / F.sum("n")).first()[0]
    overall = min(max(overall if overall is not None else 0.5, 1e-6), 1 - 1e-6)

    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    hosts = hosts.select(F.col("host").alias("h"), _shrunk(hosts, F.lit(overall)).alias("host_rate"))
    paths = materialize(paths.join(hosts, F.col("host").eqNullSafe(F.col("h"))).drop("h"), "host-rates")
    paths = paths.select(F.col("host").alias("h"), F.col("path").alias("p"), "host_rate",
                         _shrunk(paths, F.col("host_rate")).alias("path_rate"))
    combined = F.col("odds") + _logit(F.col("path_rate")) - _logit(F.lit(overall))
    return (odds.join(paths, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
            .select("doc_id", F.col("odds").alias("text_odds"), "host_rate", "path_rate",
                    (1 / (1 + F.exp(-combined))).alias("p_bad"), (combined < 0).alias("kept")))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    return judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
