"""Removal of long passages that occur more than once, by a distributed suffix sort.

Every window of ``length`` bytes contains the same anchor wherever it occurs:
the place whose next 32 bytes have the lowest hash. Only suffixes that start at
anchors are sorted, about one in 185, and of these only the ones whose first
32 bytes occur elsewhere.

Tasks sort their suffixes and write them as runs in which each entry stores
only what follows the prefix it shares with the entry before. A loser tree
merges the runs of a shard. It knows how far each candidate agrees with the last
suffix put out, so two candidates are compared only from there on, and the
merged order comes with the common prefix of all neighbours.

In that order, suffixes that agree for at least so many bytes lie side by side.
Each entry also carries the bytes before its anchor. Growing the sets of
neighbours from the longest common prefix down, and keeping each set ordered by
these bytes, yields how far every occurrence agrees with another to the left
and to the right. Where both reaches add up to ``length``, the bytes between
them are repeated.

A set of neighbours has to fit in one task. The surroundings of anchors that
occur very often are left out of the shards. Spark counts digests of the
stretches around these anchors instead, which it can spread over all tasks, and
cuts only those finer that agree with others in part.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.texts import read_table, slices, text_bytes
from starling.operators.materialize import materialize

LENGTH = 400
ANCHOR_BYTES = 32
#: Suffixes planned per shard.
SHARD_SUFFIXES = 50_000
#: Occurrences of an anchor up to which its surroundings are sorted in one task.
MANY_OCCURRENCES = 5_000
#: Neighbouring starts of passages around a frequent anchor that are compared together, from coarse to fine.
STRETCH_STARTS = (64, 8, 1)
#: Positions handled at once when anchors are looked for.
STRETCH = 1 << 18
#: Never part of UTF-8: fills up what a text's end or start cuts off.
PAD = b"\xff"
BYTE_HASHES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], "u8")


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows of ``length`` bytes."""
    if len(text) < length:
        return np.empty(0, "i8"), np.empty(0, "i8")
    hashes, span = BYTE_HASHES[np.frombuffer(text, "u1")], 1
    while span < ANCHOR_BYTES:
        hashes = hashes[:-span] * np.uint64(0x9E3779B97F4A7C15 + 2 * span) + hashes[span:]
        span *= 2
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    width, found = length - ANCHOR_BYTES + 1, []
    low = np.uint64(2 * STRETCH - 1)
    for start in range(0, len(hashes) - width + 1, STRETCH):
        part = hashes[start:start + STRETCH + width - 1]
        least, reach = part & ~low | np.arange(len(part), dtype="u8"), 1  # ties go to the first place
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[:reach - width], least[width - reach:])
        places = (least & low).astype("i8")
        found.append(places[np.diff(places, prepend=-1) != 0] + start)
    places = np.unique(np.concatenate(found))
    return places, hashes[places].view("i8")


def anchor_runs(text: bytes, places: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring anchors with equal surroundings, as in one character repeated."""
    starts, at = np.ones(len(places), bool), places.tolist()
    for i in np.flatnonzero(hashes[1:] == hashes[:-1]).tolist():
        one, other = (text[max(0, place - length + ANCHOR_BYTES):place + length] for place in at[i:i + 2])
        starts[i + 1] = one != other
    first = np.flatnonzero(starts)
    return first, np.append(first[1:], len(places)) - 1


def suffix_entry(text: bytes, place: int, length: int) -> bytes:
    """What follows the anchor, filled up to ``length``, and then what precedes it, backwards."""
    before = text[max(0, place - length + ANCHOR_BYTES):place][::-1]
    return text[place:place + length].ljust(length, PAD) + before + PAD


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in the first ``known`` bytes."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[known:n], "little") ^ int.from_bytes(b[known:n], "little")
    return known + ((differing & -differing).bit_length() - 1 >> 3) if differing else n


def write_run(entries: list[bytes]) -> bytes:
    """Sorted entries, each as the length it shares with the one before, whether it occurs repeatedly, and its rest."""
    entries.sort()
    parts, before, i = [], b"", 0
    while i < len(entries):
        entry, first = entries[i], i
        while i < len(entries) and entries[i] == entry:
            i += 1
        shared = common_prefix(before, entry)
        parts += [struct.pack("<I?I", shared, i - first > 1, len(entry) - shared), entry[shared:]]
        before = entry
    return b"".join(parts)


def read_run(run: bytes) -> Iterator[tuple[int, bool, bytes]]:
    at, entry = 0, b""
    while at < len(run):
        shared, repeated, rest = struct.unpack_from("<I?I", run, at)
        at += 9 + rest
        entry = entry[:shared] + run[at - rest:at]
        yield shared, repeated, entry


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, bool, bytes]]:
    """All entries of the runs in order, as ``read_run`` gives those of one; equal entries come separately."""
    streams = [read_run(run) for run in runs]
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[tuple[int, bool, bytes] | None] = [next(s, None) for s in streams] + [None] * (size - len(runs))
    agrees = [0] * size  # of each head with the entry that last beat it, or was put out

    def play(a: int, b: int) -> tuple[int, int]:
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if agrees[a] != agrees[b]:
            return (a, b) if agrees[a] > agrees[b] else (b, a)
        one, other = heads[a][2], heads[b][2]
        shared = common_prefix(one, other, agrees[a])
        winner, loser = (a, b) if one[shared:shared + 1] <= other[shared:shared + 1] else (b, a)
        agrees[loser] = shared
        return winner, loser

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if size > 1 else 0
    while heads[winner] is not None:
        yield agrees[winner], *heads[winner][1:]
        heads[winner] = following = next(streams[winner], None)
        agrees[winner] = following[0] if following else 0
        node = winner + size >> 1
        while node:
            winner, losers[node] = play(losers[node], winner)
            node >>= 1


def reaches(entries: list[bytes], shared: list[int], repeated: list[bool], length: int) -> list[tuple[int, int]]:
    """Bytes to the left and right of each entry's anchor that are repeated; entries are distinct and in order.

    ``shared[i]`` is the common prefix of entries i and i + 1.
    """
    after = [len(e[:length].rstrip(PAD)) for e in entries]
    before = [e[length:-1] for e in entries]
    best = [(len(b), a) if again else (0, 0) for b, a, again in zip(before, after, repeated)]
    sets: dict[int, list[tuple[bytes, int]]] = {i: [(b, i)] for i, b in enumerate(before)}
    owner = list(range(len(entries)))

    def find(i: int) -> int:
        while owner[i] != i:
            owner[i] = i = owner[owner[i]]
        return i

    for level, i in sorted(((min(n, after[i], after[i + 1]), i) for i, n in enumerate(shared)), reverse=True):
        small, large = sorted((find(i), find(i + 1)), key=lambda k: len(sets[k]))
        ordered = sets[large]
        for item in sets.pop(small):
            at = bisect_left(ordered, item)
            for neighbour in ordered[max(0, at - 1):at + 1]:
                left = common_prefix(item[0], neighbour[0])
                if left + level >= length:
                    for k in (item[1], neighbour[1]):
                        best[k] = max(best[k][0], left), max(best[k][1], level)
            ordered.insert(at, item)
        owner[small] = large
    return best


def repeated_reaches(runs: list[bytes], length: int) -> Iterator[tuple[bytes, int, int]]:
    """Digest and reaches of every entry in the runs that is part of a repeated passage."""
    entries: list[bytes] = []
    shared: list[int] = []
    repeated: list[bool] = []

    def settle() -> Iterator[tuple[bytes, int, int]]:
        if len(entries) > 1 or any(repeated):
            for entry, (left, right) in zip(entries, reaches(entries, shared[1:], repeated, length)):
                if right:
                    yield xxhash.xxh3_128_digest(entry), left, right

    for agrees, again, entry in merge_runs(runs):
        if entries and entry == entries[-1]:
            repeated[-1] = True
            continue
        if agrees < ANCHOR_BYTES:
            yield from settle()
            entries, shared, repeated = [], [], []
        entries.append(entry)
        shared.append(agrees)
        repeated.append(again)
    yield from settle()


def stretches(entry: bytes, length: int, bands: list[dict], width: int) -> Iterator[tuple[int, int, int, bytes, bytes]]:
    """The passages around an anchor in stretches of up to ``width`` neighbouring starts: (low, high, n, stretch, core).

    A start is the number of bytes before the anchor. ``bands`` are the ranges of
    starts to look at (low, high, n). ``stretch`` is the digest of all bytes that
    the passages cover, ``core`` that of the bytes in every passage that can
    start there.
    """
    after, before = entry[:length].rstrip(PAD), entry[length:-1]
    text, at = before[::-1] + after, len(before)
    for low, high, n in map(dict.values, bands):
        for first in range(low - low % width, high + 1, width):
            a, b = max(low, first), min(high, first + width - 1)
            core = text[at - first:max(0, at - first - width + 1 + length)]
            yield a, b, n, xxhash.xxh3_128_digest(text[at - b:at - a + length], a), xxhash.xxh3_128_digest(core, first)


def frequent_reaches(runs: DataFrame, length: int) -> DataFrame:
    """(entry, left, right) as ``repeated_reaches`` gives them, over all of ``runs`` (run), whatever number of entries share an anchor.

    A stretch that occurs twice repeats all its passages, so it is settled.
    One that occurs once is cut into shorter ones if another stretch has the
    same core. Each distinct stretch is cut once, however many entries have it.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column("run"):
                rows = [(xxhash.xxh3_128_digest(entry), entry, max(0, length - len(entry[:length].rstrip(PAD))), len(entry) - length - 1, 1 + again)
                        for _, again, entry in read_run(run.as_py())]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["entry", "around", "low", "high", "n"])

    def cut(width: int):
        def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows = [(r["entry"], *part) for r in batch.to_pylist() for part in stretches(r["around"], length, r["bands"], width)]
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["entry", "low", "high", "n", "stretch", "core"])
        return cut_batches

    entries = materialize(runs.mapInArrow(unpack, "entry binary, around binary, low long, high long, n long")
                          .groupBy("entry").agg(*[F.any_value(c).alias(c) for c in ("around", "low", "high")], F.sum("n").alias("n")), "frequent-anchors")
    reached = entries.where("n > 1").select("entry", "low", "high")
    bands = entries.select("entry", "around", F.array(F.struct("low", "high", "n")).alias("bands"))
    for width in STRETCH_STARTS:
        parts = materialize(bands.mapInArrow(cut(width), "entry binary, low long, high long, n long, stretch binary, core binary"), "stretches")
        distinct = materialize(parts.groupBy("stretch").agg(F.min(F.struct("entry", "low", "high", "core")).alias("of"), F.sum("n").alias("n"))
                               .select("stretch", "of.*", "n"), "distinct-stretches")
        reached = reached.union(parts.where("n = 1").join(distinct.where("n > 1").select("stretch"), "stretch").select("entry", "low", "high"))
        unsettled = distinct.groupBy("core").agg(F.count("*").alias("held"), F.min("n").alias("least")).where("held > 1 and least = 1").select("core")
        again = distinct.join(unsettled, "core").groupBy("entry").agg(F.collect_list(F.struct("low", "high", "n")).alias("bands"))
        bands = entries.select("entry", "around").join(again, "entry")
    return reached.groupBy("entry").agg(F.max("high").alias("left"), (length - F.min("low")).alias("right"))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(digest, spans) of the texts with bytes in a passage of ``length`` bytes that also starts elsewhere.

    ``texts`` has one row per document: text (binary) and its digest. Spans
    are (start, end) byte ranges in any order and may overlap.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for digest, text in zip(batch.column("digest"), text_bytes(batch)):
                places, hashes = anchors(text, length)
                if len(places):
                    first, last = anchor_runs(text, places, hashes, length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([digest.as_py()] * len(first), pa.binary()), *map(pa.array, (places[first], places[last], hashes[first]))],
                        ["digest", "place", "last", "hash"])

    found = materialize(texts.mapInArrow(find, "digest binary, place long, last long, hash long"), "anchors")
    again = materialize(found.groupBy("hash").agg(F.sum(F.when(F.col("last") > F.col("place"), 2).otherwise(1)).alias("n")).where("n > 1")
                        .select("hash", (F.col("n") > MANY_OCCURRENCES).alias("frequent")), "repeated-hashes")
    candidates = materialize(found.join(again, "hash").groupBy("digest").agg(F.collect_set(F.struct("place", "last", "frequent")).alias("places")), "repeated-anchors")
    n_shards = 1 + (candidates.agg(F.sum(F.size("places"))).first()[0] or 0) // SHARD_SUFFIXES

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            shards: dict[int | None, list[bytes]] = {}  # frequent anchors have no shard
            rows = []
            for digest, text, places in zip(batch.column("digest").to_pylist(), text_bytes(batch), batch.column("places").to_pylist()):
                for place, last, frequent in map(dict.values, places):
                    entry = suffix_entry(text, place, length)
                    shard = None if frequent else xxhash.xxh32_intdigest(entry[:ANCHOR_BYTES]) % n_shards
                    shards.setdefault(shard, []).extend([entry] * (1 + (last > place)))
                    rows.append((None, None, digest, place, last, xxhash.xxh3_128_digest(entry)))
            rows += [(shard, write_run(entries), None, None, None, None) for shard, entries in shards.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.binary()))],
                ["shard", "run", "digest", "place", "last", "entry"])

    written = materialize(texts.join(candidates, "digest").select("digest", "text", "places")
                          .mapInArrow(sort, "shard long, run binary, digest binary, place long, last long, entry binary"), "suffix-runs")

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(repeated_reaches(rows["run"].tolist(), length), columns=["entry", "left", "right"])

    reached = (written.where("shard is not null").select("shard", "run").groupBy("shard")
               .applyInPandas(merge, "entry binary, left long, right long"))
    if not again.where("frequent").isEmpty():
        reached = reached.union(frequent_reaches(written.where("shard is null and run is not null").select("run"), length))
    span = F.struct((F.col("place") - F.col("left")).alias("start"), (F.col("last") + F.col("right")).alias("end"))
    return (written.where("entry is not null").select("digest", "place", "last", "entry").join(reached, "entry")
            .groupBy("digest").agg(F.collect_set(span).alias("spans")))


def cut_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row of ``docs`` (doc_id, text).

    Removes each byte that lies in a string of ``length`` bytes which also
    starts anywhere else, in the same document or another. ``kept`` is binary,
    since a cut may fall inside a character. A NULL text is empty; repeated
    rows are separate documents with the same text. A very long text is handled
    in one task, which holds it several times over.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.md5("text")))
    spans = materialize(repeated_spans(texts.select("digest", "text"), length), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, own in zip(batch.column("doc_id").to_pylist(), text_bytes(batch), batch.column("spans").to_pylist()):
                kept, at, n_spans = [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in own or ()):
                    if start > at or not n_spans:
                        kept.append(text[at:start])
                        n_spans += 1
                    at = max(at, end)
                kept = b"".join([*kept, text[at:]])
                rows.append((doc_id, kept, len(text), len(text) - len(kept), n_spans))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (texts.join(spans, "digest", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def kept_passages(spark: SparkSession, folder: str) -> DataFrame:
    return (cut_repeated_passages(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
