"""Removal of lines that many documents share, reversible as documents come and go.

The exact state is a table with the number of documents that hold each line
key. Documents are added or deleted by adding or subtracting their keys'
counts, so deleting what was added restores the table. Keys that reach the
threshold are also held in cuckoo filters, one per shard of keys, which are
updated in place: keys that cross the threshold are inserted or deleted.

The filters answer for every line of a document without moving any text. A
filter may also answer yes for a key below the threshold. The count table lists
every key there is, so these few false hits are found beforehand and passed
along, and the answers are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.texts import read_table, slices, text_bytes
from starling.operators.materialize import materialize

MIN_DOCS = 10
SLOTS = 4
#: Keys planned per shard, and bytes of filters that a task holds at a time.
SHARD_KEYS = 1 << 18
FILTER_BYTES = 64 << 20


class CuckooFilter:
    """32-bit marks of 128-bit keys in buckets of four; a key has two buckets and can be deleted again.

    Equal marks are kept as often as they were added, up to eight times.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells.reshape(-1, SLOTS)

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        buckets = 1 << max(0, int(np.ceil(np.log2(max(1, len(keys)) / (SLOTS * 0.8)))))
        while not (found := cls(np.zeros(buckets * SLOTS, "u4"))).add(keys):
            buckets *= 2
        return found

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (keys[:, 0] >> np.uint64(32)).astype("u4") | np.uint32(1)
        first = (keys[:, 0] & np.uint64(len(self.cells) - 1)).astype("i8")
        return mark, first, self.other(first, mark)

    def other(self, bucket, mark):
        return bucket ^ (np.asarray(mark, "i8") * 0x5BD1E995 >> 7 & len(self.cells) - 1)

    def __contains__(self, key) -> bool:
        return bool(self.hits(np.array([key], "u8"))[0])

    def hits(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self.places(keys)
        return ((self.cells[first] == mark[:, None]) | (self.cells[second] == mark[:, None])).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """False when a key found no place; the filter is then to be built anew from the exact table."""
        for mark, *buckets in zip(*(x.tolist() for x in self.places(keys))):
            for step in range(500):
                bucket = buckets[step] if step < 2 else int(self.other(bucket, mark))
                free = np.flatnonzero(self.cells[bucket] == 0)
                if len(free):
                    self.cells[bucket, free[0]] = mark
                    break
                if step:
                    slot = step % SLOTS
                    mark, self.cells[bucket, slot] = int(self.cells[bucket, slot]), mark
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        for mark, *buckets in zip(*(x.tolist() for x in self.places(keys))):
            for bucket in buckets:
                found = np.flatnonzero(self.cells[bucket] == mark)
                if len(found):
                    self.cells[bucket, found[0]] = 0
                    break


def line_key(line: bytes) -> bytes:
    """The line without ASCII white space at its ends, ASCII letters lower-cased."""
    return line.strip().lower()


def key_hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def key_shard(b, n_shards: int):
    return b % n_shards


def line_references(docs: DataFrame) -> DataFrame:
    """(a, b, n_docs): the number of rows of ``docs`` (text) that hold each non-empty line key, hashed to 128 bits."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [key for text in text_bytes(batch) for key in set(map(line_key, text.split(b"\n"))) if key]
            a, b = key_hashes(found).view("i8").T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return docs.select("text").mapInArrow(keys, "a long, b long").groupBy("a", "b").agg(F.count("*").alias("n_docs"))


def changed_references(references: DataFrame, added: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The count table after documents are added or deleted; keys that no document holds any more go."""
    changes = references
    if added is not None:
        changes = changes.unionByName(line_references(added))
    if deleted is not None:
        changes = changes.unionByName(line_references(deleted).withColumn("n_docs", -F.col("n_docs")))
    return changes.groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs")).where("n_docs > 0")


def _keys(rows: pd.DataFrame) -> np.ndarray:
    return rows[["a", "b"]].to_numpy("i8").view("u8").reshape(-1, 2)


def build_filters(references: DataFrame, min_docs: int = MIN_DOCS, n_shards: int | None = None) -> DataFrame:
    """(shard, n_shards, cells): cuckoo filters of the keys that at least ``min_docs`` documents hold."""
    shared = references.where(F.col("n_docs") >= min_docs)
    n_shards = n_shards or 1 + shared.count() // SHARD_KEYS

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        cells = CuckooFilter.holding(_keys(rows)).cells
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "n_shards": [n_shards], "cells": [cells.tobytes()]})

    return (shared.withColumn("shard", F.pmod("b", F.lit(n_shards)))
            .groupBy("shard").applyInPandas(build, "shard long, n_shards long, cells binary"))


def updated_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``filters`` with the keys inserted or deleted that cross the threshold between two states of the count table.

    A shard that overflows is built anew from the keys that now belong to it.
    """
    n_shards = filters.agg(F.max("n_shards")).first()[0] or 1
    is_shared = lambda n: F.coalesce(F.col(n) >= min_docs, F.lit(False))
    state = (before.withColumnRenamed("n_docs", "was").join(after.withColumnRenamed("n_docs", "now"), ["a", "b"], "full")
             .select("a", "b", is_shared("was").alias("was"), is_shared("now").alias("now"))
             .where("was or now").withColumn("shard", F.pmod("b", F.lit(n_shards))))

    def change(old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        shard = old["shard"].iloc[0] if len(old) else rows["shard"].iloc[0]
        now = _keys(rows[rows["now"]])
        if len(old):
            cuckoo = CuckooFilter(np.frombuffer(old["cells"].iloc[0], "u4").copy())
            cuckoo.remove(_keys(rows[rows["was"] & ~rows["now"]]))
            if not cuckoo.add(_keys(rows[rows["now"] & ~rows["was"]])):
                cuckoo = CuckooFilter.holding(now)
        else:
            cuckoo = CuckooFilter.holding(now)
        return pd.DataFrame({"shard": [shard], "n_shards": [n_shards], "cells": [cuckoo.cells.tobytes()]})

    return (filters.groupBy("shard").cogroup(state.groupBy("shard"))
            .applyInPandas(change, "shard long, n_shards long, cells binary"))


def _hits(keys: np.ndarray, filters: dict[int, np.ndarray], n_shards: int) -> np.ndarray:
    found = np.zeros(len(keys), bool)
    shard = (keys[:, 1].view("i8") % n_shards)
    for s, cells in filters.items():
        at = np.flatnonzero(shard == s)
        found[at] = CuckooFilter(cells).hits(keys[at])
    return found


def drop_shared_lines(docs: DataFrame, references: DataFrame, filters: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc, text, n_lines, n_dropped) for every row of ``docs`` (text and more), which ``references`` must count.

    ``doc`` holds the row's other columns, so their names can't clash with the new ones.
    Lines whose key at least ``min_docs`` documents hold are dropped; the
    others stay as they are, joined by line feeds. Blank lines always stay. A
    NULL or empty text is one empty line. Filters larger than ``FILTER_BYTES``
    together are applied in several passes over the documents.
    """
    spark = docs.sparkSession
    sizes = filters.select("shard", "n_shards", F.length("cells").alias("size")).orderBy("shard").collect()
    n_shards = sizes[0]["n_shards"] if sizes else 1
    passes: list[list[int]] = [[]]
    room = FILTER_BYTES
    for row in sizes:
        if row["size"] > room and passes[-1]:
            passes.append([])
            room = FILTER_BYTES
        passes[-1].append(row["shard"])
        room -= row["size"]

    kept = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "text", F.lit(None).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    for shards in passes:
        cells = {r["shard"]: np.frombuffer(r["cells"], "u4") for r in filters.where(F.col("shard").isin(shards)).collect()}
        held = spark.sparkContext.broadcast(cells)  # at most FILTER_BYTES, or one shard

        def false_hits(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = np.column_stack([batch.column(c).to_numpy() for c in "ab"]).astype("i8").view("u8")
                yield batch.filter(pa.array(_hits(keys, held.value, n_shards)))

        wrong = references.where(F.col("n_docs") < min_docs).select("a", "b").mapInArrow(false_hits, "a long, b long")
        spared = spark.sparkContext.broadcast({(r["a"], r["b"]) for r in wrong.collect()})  # about one key in 500 million

        def drop(batches: Iterator[pa.RecordBatch], held=held, spared=spared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                lines = [text.split(b"\n") for text in text_bytes(batch)]
                keys = [line_key(line) for own in lines for line in own]
                hashes = key_hashes(keys)
                shared = _hits(hashes, held.value, n_shards) & np.fromiter(map(bool, keys), bool, len(keys))
                if spared.value:
                    shared &= [tuple(x) not in spared.value for x in hashes.view("i8").tolist()]
                stays = iter((~shared).tolist())
                left = [[line for line in own if next(stays)] for own in lines]
                had = [a if b is None else b for a, b in zip(map(len, lines), batch.column("n_lines").to_pylist())]
                dropped = [n + len(a) - len(b) for n, a, b in zip(batch.column("n_dropped").to_pylist(), lines, left)]
                text = pa.array([b"\n".join(x) for x in left], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc"), text, pa.array(had, pa.int64()), pa.array(dropped, pa.int64())],
                                                 ["doc", "text", "n_lines", "n_dropped"])

        kept = kept.mapInArrow(drop, kept.schema)
        if len(passes) > 1:
            kept = materialize(kept, "kept-lines")
    return kept


def dedup_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Count the lines of ``docs``, build their filters and drop the shared lines."""
    references = materialize(line_references(docs), "line-references")
    filters = materialize(build_filters(references, min_docs), "line-filters")
    return drop_shared_lines(docs, references, filters, min_docs)


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    return (dedup_lines(read_table(spark, folder, "documents"))
            .select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
