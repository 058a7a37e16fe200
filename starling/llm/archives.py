"""WARC archives of crawled pages, and an audit that finds where two replicas differ.

Each record is a gzip member of its own, and its stored bytes are hashed. A
damaged member is reported where it lies, and reading goes on at the next one.

The hashes of neighbouring records are combined into nodes over ranges of file
offsets, sixteen ranges to a wider one, up to one root per archive. Two
replicas with equal roots hold the same bytes. Where roots differ, only the
differing nodes are followed down, so the work after the roots grows with the
damage and not with the archives. A lost record moves all later ones of its
archive; in the ranges that differ, records are matched by their ids and hashes.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.texts import slices, text_bytes
from starling.operators.materialize import materialize

#: Pages in one archive file on average; files are read whole, so this bounds a task's memory.
ARCHIVE_PAGES = 2_000
#: Bytes of an archive under one lowest node, and nodes under one parent.
RANGE_BYTES = 1 << 16
FANOUT = 16
SEPARATOR = "\r\n\r\n"
MAGIC = b"\x1f\x8b\x08"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
#: Bytes given to the decompressor at once.
STEP = 1 << 14


def gzip_record(record: bytes) -> bytes:
    """``record`` as a gzip member, which ends in a zero byte unless it holds 16 MB or more; an empty member follows then."""
    member = gzip.compress(record, mtime=0)
    return member if member.endswith(b"\0") else member + EMPTY_MEMBER


def page_records(pages: DataFrame, archive_pages: int = ARCHIVE_PAGES, date: datetime | None = None) -> DataFrame:
    """(archive, place, record) for every row of ``pages`` (page_id, url, html): gzipped WARC resource records dealt over archives.

    NULL urls and bodies are written as empty ones. ``date`` is when the pages
    were fetched, by default the present time.
    """
    date = (date or datetime.now(timezone.utc)).astimezone(timezone.utc)
    n_archives = 1 + pages.count() // archive_pages
    body = F.coalesce("html", F.lit(""))
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit(SEPARATOR), body, F.lit(SEPARATOR))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            members = pa.array(map(gzip_record, text_bytes(batch, "record")), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("archive"), batch.column("place"), members], ["archive", "place", "record"])

    return (pages.select(F.pmod(F.xxhash64("page_id"), F.lit(n_archives)).alias("archive"), F.col("page_id").cast("long").alias("place"), record.alias("record"))
            .mapInArrow(compress, "archive long, place long, record binary"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write ``records`` (archive, place, record) as one gzipped WARC file per archive, ordered by place, under the new folder ``path``.

    The text writer puts the zero byte in which every gzipped record ends.
    """
    (records.repartition("archive").sortWithinPartitions("archive", "place", "record")
     .select("archive", F.expr("substr(record, 1, length(record) - 1)").cast("string").alias("record"))
     .write.partitionBy("archive").option("lineSep", "\0").text(path))


def parse_archive(content: bytes) -> Iterator[tuple[int, str, bytes]]:
    """Offset, record id and bytes of each record. What can't be read as a record up to the end is one last record without an id."""
    at = 0
    while at < len(content):
        head_end = content.find(b"\r\n\r\n", at)
        fields = dict(line.split(b": ", 1) for line in content[at:max(head_end, at)].split(b"\r\n") if b": " in line)
        length = fields.get(b"Content-Length", b"")
        end = head_end + 4 + int(length) if length.isdigit() else len(content) + 1
        if not content.startswith(b"WARC/", at) or content[end:end + 4] != b"\r\n\r\n":
            yield at, "", content[at:]
            return
        yield at, fields.get(b"WARC-Record-ID", b"").decode(errors="replace"), content[at:end]
        at = end + 4


def unpack_member(content: bytes, at: int) -> tuple[bytes, int] | None:
    """What the gzip member at ``at`` holds, and where it ends; None if it is damaged or cut off."""
    unpacker, parts = zlib.decompressobj(31), []
    end = at
    try:
        while not unpacker.eof and end < len(content):
            parts.append(unpacker.decompress(content[end:end + STEP]))
            end = min(end + STEP, len(content))
    except zlib.error:
        return None
    return (b"".join(parts), end - len(unpacker.unused_data)) if unpacker.eof else None


def next_member(content: bytes, at: int) -> int:
    """Where the first gzip member from ``at`` on starts that begins like a record, or the end."""
    while (at := content.find(MAGIC, at)) >= 0:
        try:
            if zlib.decompressobj(31).decompress(content[at:at + STEP], 5) == b"WARC/":
                return at
        except zlib.error:
            pass
        at += 1
    return len(content)


def stored_records(content: bytes) -> Iterator[tuple[int, str, bytes]]:
    """Offset, record id and stored bytes of each record of a gzipped archive. The id is empty where no whole record can be read."""
    at = 0
    while at < len(content):
        member = unpack_member(content, at)
        if member:
            record_id, end = next((r[1] for r in parse_archive(member[0])), ""), member[1]
            if content.startswith(EMPTY_MEMBER, end):
                end += len(EMPTY_MEMBER)
        else:
            record_id, end = "", next_member(content, at + 1)
        yield at, record_id, content[at:end]
        at = end


def archive_records(spark: SparkSession, path: str) -> DataFrame:
    """(archive, offset, record_id, digest) of every record in the gzipped WARC files under ``path``, by the SHA-256 of its stored bytes.

    A record that can't be read has an empty id.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("archive").to_pylist(), batch.column("content")):
                rows = [(name, at, record_id, sha256(record).digest()) for at, record_id, record in stored_records(content.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["archive", "offset", "record_id", "digest"])

    name = F.regexp_extract("path", r"archive=([^/]+)/", 1)
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select(name.alias("archive"), "content").mapInArrow(read, "archive string, offset long, record_id string, digest binary"))


def _combined(rows: DataFrame, width: int, place: str) -> DataFrame:
    """One node per archive and ``width`` of ``place``: the hash of the places and digests in it, in order."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct(F.col(place).alias("at"), "digest"))),
                        lambda part: F.concat(F.hex(part["at"]), F.lit(":"), F.hex(part["digest"])))
    return (rows.groupBy("archive", F.floor(F.col(place) / width).alias("node"))
            .agg(F.unhex(F.sha2(F.array_join(parts, " "), 256)).alias("digest")))


def hash_tree(records: DataFrame, n_levels: int) -> list[DataFrame]:
    """Levels of nodes (archive, node, digest) over ``records`` (archive, offset, digest), from offset ranges up."""
    levels = [materialize(_combined(records, RANGE_BYTES, "offset"), "hash-tree")]
    while len(levels) < n_levels:
        levels.append(materialize(_combined(levels[-1], FANOUT, "node"), "hash-tree"))
    return levels


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    return (a.withColumnRenamed("digest", "one").join(b.withColumnRenamed("digest", "other"), keys, "full")
            .where(~F.col("one").eqNullSafe(F.col("other"))))


def damaged_records(a: DataFrame, b: DataFrame) -> DataFrame:
    """(archive, offset, record_id, state) of the records in which two replicas differ.

    ``a`` and ``b`` have archive, offset, record_id and digest. ``state`` is
    "damaged in first", "damaged in second" or "damaged in both" where a record
    can't be read, even if both replicas hold the same bytes. Otherwise it is
    "changed" where both have a record of that id, else "only in first" or
    "only in second". A record that only lies elsewhere in its archive is no
    difference. An unreadable record is matched with the one at its offset; if
    others before it were lost, both are reported. Where an archive holds a
    record several times, its copies are matched in order. Equal replicas of
    whole records, empty ones too, give no rows.
    """
    last = a.select("offset").union(b.select("offset")).agg(F.max("offset")).first()[0] or 0
    n_levels = 1
    while last >= RANGE_BYTES * FANOUT ** (n_levels - 1):
        n_levels += 1
    trees = [hash_tree(records, n_levels) for records in (a, b)]
    suspects = None
    for level in reversed(range(n_levels)):
        below = [tree[level] for tree in trees]
        if suspects is not None:
            parents = suspects.select("archive", F.col("node").alias("parent"))
            below = [nodes.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["archive", "parent"], "left_semi").drop("parent")
                     for nodes in below]
        suspects = materialize(_differing(*below, ["archive", "node"]).select("archive", "node"), "differing-ranges")
    place = F.floor(F.col("offset") / RANGE_BYTES).alias("node")
    for records in (a, b):
        suspects = suspects.union(records.where("record_id = ''").select("archive", place))
    sides = [records.select("archive", "offset", "record_id", "digest", place, F.lit(side).alias("side")).join(suspects, ["archive", "node"], "left_semi")
             for side, records in enumerate((a, b))]
    return _unmatched(sides[0].unionByName(sides[1]))


def _unmatched(records: DataFrame) -> DataFrame:
    """Differences among ``records`` (archive, offset, record_id, digest, side) of two replicas, whatever their offsets."""
    unreadable = F.col("record_id") == ""
    alike = Window.partitionBy("archive", "record_id", "digest")
    copy = lambda *keys: F.row_number().over(Window.partitionBy("archive", "side", *keys).orderBy("offset"))
    fewest = F.least(F.count(F.when(F.col("side") == 0, 1)).over(alike), F.count(F.when(F.col("side") == 1, 1)).over(alike))
    left = records.withColumn("copy", copy("record_id", "digest")).withColumn("fewest", fewest).where(unreadable | (F.col("copy") > F.col("fewest")))

    by_offset = F.max(unreadable).over(Window.partitionBy("archive", "offset"))
    left = left.withColumn("at", F.when(by_offset, F.col("offset")))
    left = left.withColumn("id", F.when(F.col("at").isNull(), F.col("record_id"))).withColumn("copy", copy("at", "id"))
    of = lambda column, side: F.min(F.when(F.col("side") == side, F.col(column)))
    one, other = F.col("one"), F.col("other")
    state = (F.when((one == "") & (other == ""), "damaged in both").when(one == "", "damaged in first").when(other == "", "damaged in second")
             .when(other.isNull(), "only in first").when(one.isNull(), "only in second").otherwise("changed"))
    return (left.groupBy("archive", "at", "id", "copy")
            .agg(F.coalesce(of("offset", 0), of("offset", 1)).alias("offset"), of("record_id", 0).alias("one"), of("record_id", 1).alias("other"))
            .select("archive", "offset", F.coalesce(F.nullif(one, F.lit("")), other, F.lit("")).alias("record_id"), state.alias("state")))
