"""Exact token totals for every context limit, from one length histogram.

Documents are counted by encoded length. From sums over the longer lengths
follow, for each length taken as a context limit: how many documents exceed
it, how many tokens remain when longer documents are truncated to it, and the
share of documents that fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.texts import read_table, slices, texts
from starling.llm.tokens import encoder, tokenizer_folder
from starling.operators.materialize import materialize

BLOCK = 1024


def length_histogram(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """(n_tokens, n_docs) over all rows of ``docs``; a NULL or empty text has 0 tokens."""
    folder = folder or tokenizer_folder()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([len(encode(t)) // 4 for t in texts(batch)], pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(measure, "n_tokens long").groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """Per occurring length, taken as the context limit ``n_tokens``.

    * ``n_docs``: documents of exactly this length
    * ``n_longer``: documents that the limit truncates
    * ``truncated_tokens``: tokens left with every document cut to the limit
    * ``total_tokens``: tokens of all documents
    * ``quantile``: share of documents no longer than the limit

    Sums run within blocks of lengths and then over the blocks' totals, so no
    window holds more than a block or the list of blocks. An empty histogram
    gives no rows.
    """
    blocked = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn(
        "tokens", F.col("n_tokens") * F.col("n_docs"))
    later = Window.partitionBy(F.lit(0)).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    blocks = (blocked.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
              .select("block",
                      F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_after"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_after"),
                      F.sum("d").over(everything).alias("all_docs"),
                      F.sum("t").over(everything).alias("total_tokens")))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    n_longer = F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_after")
    tokens_longer = F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_after")
    return (blocked.join(blocks, "block")
            .withColumn("n_longer", n_longer).withColumn("tokens_longer", tokens_longer)
            .select("n_tokens", "n_docs", "n_longer",
                    (F.col("total_tokens") - F.col("tokens_longer") + F.col("n_longer") * F.col("n_tokens")).alias("truncated_tokens"),
                    "total_tokens", (1 - F.col("n_longer") / F.col("all_docs")).alias("quantile")))


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """The columns of ``limit_totals`` for each of ``limits``, whether or not a document is exactly that long."""
    limit, n = F.col("limit"), F.col("n_docs")
    longer = F.sum(F.when(F.col("n_tokens") > limit, n).otherwise(0))
    return (histogram.withColumn("limit", F.explode(F.array(*map(F.lit, sorted(set(limits)))).cast("array<bigint>")))
            .groupBy("limit").agg(
                F.sum(F.when(F.col("n_tokens") == limit, n).otherwise(0)).alias("n_docs"), longer.alias("n_longer"),
                F.sum(F.least("n_tokens", limit) * n).alias("truncated_tokens"),
                F.sum(F.col("n_tokens") * n).alias("total_tokens"), (1 - longer / F.sum(n)).alias("quantile"))
            .withColumnRenamed("limit", "n_tokens"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    histogram = length_histogram(read_table(spark, folder, "documents"))
    return limit_totals(materialize(histogram, "length-histogram"))  # used twice; written so that texts are encoded once
