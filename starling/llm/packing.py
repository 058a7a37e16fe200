"""Best-fit packing of documents into fixed-length training sequences.

Only a document longer than a sequence is cut, and its first piece takes the
remainder, so all its other pieces fill a sequence. How well pieces share
sequences depends on nothing but their lengths, of which there are at most
``capacity`` different ones. The plan is therefore made on the length
histogram, with equal lengths handled in runs:

1. Pieces above a third of the capacity are large. At most two of them fit
   beside each other with room to spare, so they are matched greedily: the
   longest one left takes the longest partner that fits.
2. Smaller pieces follow in descending length, each into the smallest gap that
   holds it, or into a new sequence.

The plan's size is bounded by the capacity, not by the corpus. Every piece
then finds its place from its length and its rank among equal lengths. Ranks
are counted within slices of bounded size, so a length shared by most of the
corpus spreads over many tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.texts import read_table, slices, texts
from starling.llm.tokens import encoder, tokenizer_folder
from starling.operators.materialize import materialize

CAPACITY = 1024
END_ID = 2
SLICE_ROWS = 100_000


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, folder: str | None = None) -> DataFrame:
    """Token pieces of every row of ``docs`` (doc_id, text): their place in the document, length and checksum.

    A NULL or empty text is the end id alone. Repeated rows are separate
    documents; columns other than the two named are ignored.
    """
    folder = folder or tokenizer_folder()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(folder), end_id.to_bytes(4, "little")
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                ids = encode(text) + end
                n = len(ids) // 4
                first = n % capacity or capacity
                bounds = [0, *range(first, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length.

    Returns runs ``(length, first rank, first sequence, pieces per sequence,
    offset)``: pieces of this length from this rank on go side by side into
    consecutive sequences, until the next run of the same length begins.
    """
    left = {length: n for length, n in counts.items() if n}
    rank: dict[int, int] = defaultdict(int)
    open_bins: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> (first sequence, how many)
    gaps: list[int] = []
    runs, used = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if n and gap:
            if not open_bins[gap]:
                insort(gaps, gap)
            open_bins[gap].append((first, n))

    def place(length: int, first: int, bins: int, per_bin: int, gap: int) -> None:
        runs.append((length, rank[length], first, per_bin, capacity - gap))
        rank[length] += bins * per_bin

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        partner = bisect_left(large, capacity - length + 1) - 1
        if partner < 0 or large[partner] == length and left[length] == 1:
            partner -= 1
        if partner < 0:
            bins, other = left[length], 0
        elif large[partner] == length:
            bins, other = left[length] // 2, length
        else:
            bins, other = min(left[length], left[large[partner]]), large[partner]
        if other == length:
            place(length, used, bins, 2, capacity)
        else:
            place(length, used, bins, 1, capacity)
            if other:
                place(other, used, bins, 1, capacity - length)
        leave(capacity - length - other, used, bins)
        used += bins
        for taken in (length, other):
            if taken:
                left[taken] -= bins
        large = [x for x in large if left[x]]

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        n = left[length]
        while n:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, bins = open_bins[gap].pop()
                if not open_bins[gap]:
                    gaps.pop(at)
            else:
                gap, first, bins = capacity, used, -(-n // (capacity // length))
                used += bins
            per_bin = min(gap // length, n)
            filled = min(bins, n // per_bin)
            place(length, first, filled, per_bin, gap)
            leave(gap - per_bin * length, first, filled)
            leave(gap, first + filled, bins - filled)
            n -= filled * per_bin
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length and more) with their ``sequence_id`` and ``offset``.

    Lengths run from 1 to ``capacity``. Sequences are filled from offset 0
    without holes; their number is as low as best fit gets it.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    runs = np.array(sorted(plan_sequences(counts, capacity)) or np.empty((0, 5)), "i8")
    plan = spark.sparkContext.broadcast(runs)  # bounded by the capacity
    n_slices = 1 + sum(counts.values()) // SLICE_ROWS

    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy("length", "slice").agg(F.count("*").alias("n"))
              .select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slice_start")))
    in_slice = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    ranked = (sliced.withColumn("rank", F.row_number().over(in_slice) - 1)
              .join(starts, ["length", "slice"])
              .withColumn("rank", F.col("rank") + F.col("slice_start"))
              .drop("slice", "slice_start"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, first, per_bin, offset = plan.value.T
        key = (length << 48) + first_rank
        for batch in batches:
            of, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype("i8") for c in ("length", "rank"))
            run = np.searchsorted(key, (of << 48) + rank, "right") - 1
            step = rank - first_rank[run]
            places = [first[run] + step // per_bin[run], offset[run] + step % per_bin[run] * of]
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(x) for x in places],
                                             [*kept, "sequence_id", "offset"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(locate, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` and pack all their pieces; one row per piece."""
    return pack(materialize(token_pieces(docs, capacity), "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read_table(spark, folder, "documents"))
