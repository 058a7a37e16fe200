"""From raw documents to packed training sequences.

Each stage takes what the one before kept. All but the last return documents
(doc_id, text, lang, source, n_chars); the last returns packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.leaks import benchmark_leaks
from starling.llm.lines import dedup_lines
from starling.llm.packing import pack_documents
from starling.llm.simhash import near_duplicates
from starling.llm.sites import judge_documents
from starling.llm.texts import read_table
from starling.operators.materialize import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _without(docs, judge_documents(docs, read_table(spark, folder, "labels")).where("not kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return (dedup_lines(docs).select("doc.*", "text").withColumn("n_chars", F.length("text").cast("long"))
            .select(*COLUMNS))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _without(docs, benchmark_leaks(docs, read_table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality classifier", reject_poor_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
