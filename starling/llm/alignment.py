"""How the tokens of two vocabularies line up in the same texts.

Both vocabularies cut a text's bytes into tokens. Two tokens are linked where
their bytes overlap, and bytes at which tokens of both end cut the text into
groups that can be exchanged for one another. How often two ids are linked in
the whole corpus tells which id of one vocabulary stands for one of the other.

Texts are encoded once and kept as ids, in two bytes each. A block is a run of
documents in one task, so a first pass over the written ids aligns the blocks and
counts each one's pairs of ids without a shuffle.
The distinct pairs get a minimal perfect hash, so that the counts of all blocks
are dense vectors, which are summed as a tree. Then each block gets the counts
of its own pairs, and a second pass aligns its documents again and looks their
links up. No task holds the counts of the whole corpus: they are divided by the
second vocabulary's ids, so a shard's size is bounded by the vocabularies.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.texts import read_table, slices, texts
from starling.llm.tokens import SPLIT, VOCABULARY, tokenizer_folder
from starling.operators.materialize import materialize

PIECES = "piece_bpe_32k"
BLOCK_BYTES = 4 << 20    # text per block of documents
SHARDS = 256             # shards of the pair counts
FAN_IN = 64              # blocks, then vectors, that one task adds up
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


class Vocabularies(NamedTuple):
    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    a_lengths: np.ndarray
    b_bytes: list[bytes]
    b_lengths: np.ndarray
    written: dict[str, np.ndarray]      # every id as text, followed by the sign


class Alignment(NamedTuple):
    """Token ids with the byte offsets at which they end, and for each linked pair the places of its two tokens."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    pairs: np.ndarray        # id of b << 16 | id of a, one per link


NOTHING = Alignment(*[np.zeros(0, np.int64)] * 5)


@cache
def vocabularies(folder: str) -> Vocabularies:
    """Both vocabularies, loaded once per Python worker."""
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    a = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, f"{PIECES}.model"))
    a_lengths = np.zeros(1 + max(ranks.values()), np.int64)
    a_lengths[list(ranks.values())] = [len(token) for token in ranks]
    b_bytes = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
               for k in range(b.get_piece_size())]
    written = {sign: np.array([f"{k}{sign}" for k in range(max(len(a_lengths), len(b_bytes)))], object) for sign in ",|;"}
    return Vocabularies(a, b, a_lengths, b_bytes, np.array([len(token) for token in b_bytes]), written)


def encode(text: str, known: Vocabularies) -> tuple[bytes, bytes]:
    """Ids of a space and the text in both vocabularies; none if the text is empty or the second vocabulary changes it."""
    b_ids = known.b.encode(text)
    if not text or b"".join([known.b_bytes[k] for k in b_ids]) != b" " + text.encode():
        return b"", b""
    return tuple(np.array(ids, np.uint16).tobytes() for ids in (known.a.encode_ordinary(f" {text}"), b_ids))


def align(a: bytes, b: bytes, known: Vocabularies) -> Alignment:
    """The tokens of one text, from its ids in both vocabularies."""
    a_ids, b_ids = np.frombuffer(a, np.uint16).astype(np.int64), np.frombuffer(b, np.uint16).astype(np.int64)
    if not len(a_ids):
        return NOTHING
    a_ends, b_ends = known.a_lengths[a_ids].cumsum(), known.b_lengths[b_ids].cumsum()
    # Between two neighbouring ends, of whichever vocabulary, lie the bytes that one pair of tokens shares.
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    ends = ends[np.append(ends[1:] != ends[:-1], True)]
    pairs = b_ids[np.searchsorted(b_ends, ends)] << 16 | a_ids[np.searchsorted(a_ends, ends)]
    return Alignment(a_ids, b_ids, a_ends, b_ends, pairs)


def groups_text(found: Alignment, known: Vocabularies) -> tuple[int, str]:
    """Number of groups, and their ids written as ``a1,a2|b1;a3|b2,b3``."""
    cuts = np.intersect1d(found.a_ends, found.b_ends, assume_unique=True)
    tokens, places = [], []
    for side, (ids, ends, sign) in enumerate(((found.a_ids, found.a_ends, "|"), (found.b_ids, found.b_ends, ";"))):
        group = np.searchsorted(cuts, ends)
        closes = np.append(group[1:] != group[:-1], True)
        tokens.append(np.where(closes, known.written[sign][ids], known.written[","][ids]))
        places.append(2 * group + side)
    order = np.argsort(np.concatenate(places), kind="stable")
    return len(cuts), "".join(np.concatenate(tokens)[order].tolist())[:-1]


def _places(pairs: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (pairs.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def perfect_hash(pairs: np.ndarray) -> list[bytes]:
    """Levels of bits that give each of the distinct ``pairs`` a number of its own below their count.

    A level has two bits or more per pair. A pair alone on its bit sets it, and the others go on to the next level.
    """
    levels = []
    while len(pairs):
        size = 8 * (len(pairs) // 4 + 1)
        places = _places(pairs, len(levels), size)
        taken = np.bincount(places, minlength=size)
        levels.append(np.packbits(taken == 1).tobytes())
        pairs = pairs[taken[places] > 1]
    return levels


def slots(levels: list[bytes], pairs: np.ndarray) -> np.ndarray:
    """Each pair's number: how many bits are set before its own."""
    found, left, before = np.zeros(len(pairs), np.int64), np.arange(len(pairs)), 0
    for level, packed in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        rank = np.cumsum(bits, dtype=np.int64)
        places = _places(pairs[left], level, len(bits))
        here = bits[places] == 1
        found[left[here]] = before + rank[places[here]] - 1
        left, before = left[~here], before + int(rank[-1])
    return found


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _vector(table: pa.Table, name: str) -> np.ndarray:
    """The array in the table's only row."""
    return table.column(name).combine_chunks().flatten().to_numpy()


def _row(*values: object, names: str) -> pa.Table:
    return pa.table({name: [value] for name, value in zip(names.split(), values)})


def _encode_texts(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of all texts; ``block`` becomes the task's number followed by that of the block within the task."""
    known, size = vocabularies(folder), 0
    for batch in slices(batches, 200):
        found = texts(batch)
        a, b = zip(*[encode(text, known) for text in found])
        *before, size = accumulate(map(len, found), initial=size)
        block = [task << 32 | start // BLOCK_BYTES for task, start in zip(batch.column("block").to_pylist(), before)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(block, pa.int64()), pa.array(a, pa.binary()), pa.array(b, pa.binary())],
                                         names=["doc_id", "block", "a", "b"])


def _alignments(docs: pa.Table | pa.RecordBatch, known: Vocabularies) -> Iterator[Alignment]:
    for a, b in zip(docs.column("a"), docs.column("b")):
        yield align(a.as_py(), b.as_py(), known)


def _block_counts(block: int, found: list[np.ndarray]) -> pa.RecordBatch:
    pairs, counts = np.unique(np.concatenate(found), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(counts)], names=["block", "pair", "n"])


def _count_pairs(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, pair, n) for each run of documents of one block; a block read by two tasks has two counts of a pair."""
    known, current, found = vocabularies(folder), None, []
    for batch in batches:
        for block, alignment in zip(batch.column("block").to_pylist(), _alignments(batch, known)):
            if block != current and found:
                yield _block_counts(current, found)
                found = []
            current = block
            found.append(alignment.pairs)
    if found:
        yield _block_counts(current, found)


def _hash_shard(distinct: pa.Table) -> pa.Table:
    pairs = _column(distinct, "pair")
    levels, keys = perfect_hash(pairs), np.empty_like(pairs)
    keys[slots(levels, pairs)] = pairs
    return _row(distinct.column("shard")[0].as_py(), levels, keys, names="shard levels keys")


def _count_vector(counted: pa.Table, hashed: pa.Table) -> pa.Table:
    keys, pairs = _vector(hashed, "keys"), _column(counted, "pair")
    vector = np.zeros(len(keys), np.int64)
    np.add.at(vector, slots(hashed.column("levels")[0].as_py(), pairs), _column(counted, "n"))
    return _row(hashed.column("shard")[0].as_py(), hashed.column("part")[0].as_py(), vector, names="shard part counts")


def _add_vectors(vectors: pa.Table) -> pa.Table:
    total = np.sum([v.values.to_numpy() for v in vectors.column("counts")], axis=0)
    return _row(vectors.column("shard")[0].as_py(), vectors.column("part")[0].as_py() // FAN_IN, total, names="shard part counts")


def _look_up(counted: pa.Table, hashed: pa.Table) -> pa.Table:
    """Each block's pairs with their corpus-wide count, and whether no other pair with the same id of b has a higher one."""
    keys, counts, pairs = _vector(hashed, "keys"), _vector(hashed, "counts"), _column(counted, "pair")
    found = slots(hashed.column("levels")[0].as_py(), pairs)
    if not np.array_equal(keys[found], pairs):
        raise ValueError("a pair of token ids is missing from the counts")
    highest = np.zeros(1 << 16, np.int64)
    np.maximum.at(highest, keys >> 16, counts)
    return pa.table({"block": counted.column("block"), "pair": pairs, "count": counts[found], "best": counts[found] == highest[pairs >> 16]})


def _measure(folder: str, docs: pa.Table, counted: pa.Table) -> pa.Table:
    known, order = vocabularies(folder), np.argsort(_column(counted, "pair"))
    pairs, counts, best = (_column(counted, name)[order] for name in ("pair", "count", "best"))
    rows = []
    for doc_id, found in zip(docs.column("doc_id").to_pylist(), _alignments(docs, known)):
        if not len(found.pairs):
            rows.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        at = np.searchsorted(pairs, found.pairs)
        n_groups, groups = groups_text(found, known)
        rows.append((doc_id, len(found.a_ids), len(found.b_ids), n_groups, len(at), int(best[at].sum()), int(counts[at].sum()),
                     hashlib.sha256(groups.encode()).hexdigest()))
    names = [field.split()[0] for field in RESULT.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)


def align_vocabularies(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), repeated rows included.

    Numbers of tokens in both vocabularies, of groups and of links; ``n_best``
    counts the links whose pair is the most frequent one of its id in the
    second vocabulary, ties included; ``count_sum`` adds up the corpus-wide
    counts of the links; ``groups_sha256`` is a digest of the groups' ids. A
    NULL or empty text, and one that the second vocabulary normalises, has no
    tokens: its numbers are 0 and its digest is empty. Long texts are aligned
    whole. ``folder`` holds the vocabulary files.
    """
    folder = folder or tokenizer_folder()
    blocked = materialize(docs.select("doc_id", "text", F.spark_partition_id().cast("long").alias("block")).mapInArrow(
        lambda batches: _encode_texts(folder, batches), "doc_id long, block long, a binary, b binary"), "token-ids")

    counted = materialize(blocked.mapInArrow(lambda batches: _count_pairs(folder, batches), "block long, pair long, n long"), "pair-counts")
    parts = 1 + blocked.agg(F.count_distinct("block")).first()[0] // FAN_IN
    counted = counted.withColumn("shard", F.shiftright("pair", 16) % SHARDS).withColumn("part", F.expr(f"pmod(xxhash64(block), {parts})"))
    hashed = materialize(counted.select("shard", "pair").distinct().groupBy("shard").applyInArrow(
        _hash_shard, "shard long, levels array<binary>, keys array<long>"), "pair-hashes")
    every_part = docs.sparkSession.range(parts).select(F.col("id").alias("part"))

    by_part = counted.groupBy("shard", "part")
    vectors = by_part.cogroup(hashed.crossJoin(every_part).groupBy("shard", "part")).applyInArrow(
        _count_vector, "shard long, part long, counts array<long>")
    while parts > 1:
        vectors = vectors.groupBy("shard", F.expr(f"part DIV {FAN_IN}")).applyInArrow(_add_vectors, vectors.schema)
        parts = 1 + (parts - 1) // FAN_IN
    summed = materialize(hashed.join(vectors.drop("part"), "shard"), "pair-totals")

    totals = by_part.cogroup(summed.crossJoin(every_part).groupBy("shard", "part")).applyInArrow(
        _look_up, "block long, pair long, count long, best boolean")
    return blocked.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        lambda ids, counts: _measure(folder, ids, counts), RESULT)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of the whole documents table in ``folder``."""
    return align_vocabularies(read_table(spark, folder, "documents"))
