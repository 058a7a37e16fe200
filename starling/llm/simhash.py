"""SimHash near-duplicate groups over whole documents.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles. Two fingerprints link when few bits differ, and linked
documents form groups.

Equal fingerprints are merged first, so thousands of copies count once. With
the bits dealt into ``max_bits + 2`` blocks, two linked fingerprints agree in
at least two whole blocks; those that share a pair of blocks meet. Where they
meet, the Hamming distances of each fingerprint to a fixed set of reference
fingerprints (pivots) are laid out in a table. By the triangle inequality the
distance of two fingerprints is at least their largest difference in any of
its columns, so most pairs are discarded there and only the rest compared.
Each place of meeting returns links to the smallest member of each group it
finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.components import component_roots
from starling.llm.texts import read_table, slices, text_bytes
from starling.operators.materialize import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
N_PIVOTS = 16
#: Fingerprints compared with each other in one group; larger groups are compared part by part.
PART = 10_000


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of the text's word shingles, repeats included; 0 without words."""
    found = text.lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), "i8", len(found))
    ends = np.cumsum(lengths + 1) - 1
    span = min(words, len(found))
    shingles = [joined[a:b] for a, b in zip((ends - lengths).tolist(), ends[span - 1:].tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype="i8") > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row of ``docs`` (doc_id, text); ``fp`` holds the 64 bits as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(text, words) for text in text_bytes(batch)], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fp long")


def block_masks(max_bits: int) -> list[int]:
    """Masks of all pairs of blocks, as signed longs; fingerprints within ``max_bits`` agree under one of them."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in (x | y for x, y in combinations(blocks, 2))]


def pivots(n: int = N_PIVOTS) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(str(i).encode()) for i in range(n)], "u8")


def close_groups(fps: np.ndarray, max_bits: int, references: np.ndarray) -> np.ndarray:
    """For each fingerprint the index of the first member of its group, linking within ``max_bits``."""
    table = np.bitwise_count(fps[:, None] ^ references).astype("i1")
    group, left = np.arange(len(fps)), np.arange(len(fps))
    while len(left) > 1:
        first, left = left[0], left[1:]
        reach = [first]
        while reach and len(left):
            at = reach.pop()
            maybe = np.flatnonzero(np.abs(table[left] - table[at]).max(1) <= max_bits)
            near = maybe[np.bitwise_count(fps[left[maybe]] ^ fps[at]) <= max_bits]
            group[left[near]] = first
            reach += left[near].tolist()
            left = np.delete(left, near)
    return group


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (node, fp) within ``max_bits``, directly or in steps."""
    keys = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fp").bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(block_masks(max_bits))])
    meeting = nodes.select("node", "fp", F.explode(keys).alias("k")).select("node", "fp", "k.*")
    parts = (meeting.groupBy("blocks", "bits").agg(F.count("*").alias("n")).where("n > 1")
             .select("blocks", "bits", F.ceil(F.col("n") / PART).alias("parts")))
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    groups = (meeting.join(parts, ["blocks", "bits"])
              .select("blocks", "bits", "node", "fp", own.alias("own"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
              .groupBy("blocks", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.collect_list("node").alias("nodes"), F.collect_list("fp").alias("fps")))
    references = pivots()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ends: list[tuple[np.ndarray, np.ndarray]] = []
            for nodes, fps in zip(batch.column("nodes"), batch.column("fps")):
                ids = nodes.values.to_numpy()
                order = np.argsort(ids)
                ids, values = ids[order], fps.values.to_numpy()[order].view("u8")
                group = close_groups(values, max_bits, references)
                tied = np.flatnonzero(group != np.arange(len(ids)))
                if len(tied):
                    ends.append((ids[tied], ids[group[tied]]))
            if ends:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*ends)], ["a", "b"])

    return groups.select("nodes", "fps").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included. Texts without words (NULL too) have fingerprint
    zero and link like any other. Rows with a NULL doc_id get a fingerprint
    but form no group of their own: their component is that of the documents
    with the same fingerprint, or NULL.
    """
    fps = materialize(fingerprints(docs, words), "fingerprints")
    nodes = materialize(fps.groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    roots = component_roots(fingerprint_links(nodes.where("node is not null"), max_bits))
    groups = materialize(nodes.join(roots, "node", "left")
                         .select("fp", F.coalesce("root", "node").alias("component_id")), "fingerprint-groups")
    return (fps.join(groups, "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read_table(spark, folder, "documents"))
