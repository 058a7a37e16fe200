"""Site quality, benchmark leaks, the archive audit and the pipeline on made-up rows."""

from __future__ import annotations

import gzip
import os
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starling.llm import archives, leaks, sites
from starling.operators.materialize import scratch_path

LABELS = "doc_id bigint, quality int, toxic int"


def test_held_out_accuracy_of_site_quality(spark):
    # Made-up documents: one in four carries an invented insult.
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for i in range(1200):
        own = rng.choices(words, k=rng.randint(30, 120))
        if i % 4 == 0:
            own[3:3] = [rng.choice(["blorgface", "zwonk"]), "snarfing"]
        rows.append((i, " ".join(own), None if i % 50 == 1 else f"host{i % 5}", "en"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 1200) if i % 3], LABELS)
    found = {r["doc_id"]: r for r in sites.judge_documents(docs, labels).collect()}
    held = [i for i in range(0, 1200, 3)]
    assert len(found) == 1200
    assert sum(found[i]["kept"] == (i % 4 > 0) for i in held) >= 0.98 * len(held)


def test_sparse_sites_lie_near_the_rate_above_them(spark):
    # A made-up corpus of two full sites and one with a single bad document.
    groups = spark.createDataFrame([("a", 5000, 100.0), ("b", 5000, 4000.0), ("c", 1, 1.0)], "host string, n long, bad double")
    rates = {r[0]: r[1] for r in groups.select("host", sites._shrunk(groups, F.lit(0.41))).collect()}
    assert rates["a"] < 0.05 and rates["b"] > 0.75 and rates["c"] < 0.5


def test_odd_rows_and_empty_tables_of_site_quality(spark, docs, nothing, texts):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, None, None), (None, 0, 1), (10**9, 0, 0)], LABELS)
    assert sites.judge_documents(docs, labels).count() == len(texts)
    assert sites.judge_documents(nothing, labels.where("false")).count() == 0


def test_leaks_with_replaced_words_are_found(spark):
    rng = random.Random(7)
    items = [[f"q{i}x{k}" for k in range(n)] for i, n in enumerate((15, 20, 33, 59))]
    rows, planted = [], set()
    for i, item in enumerate(items):
        for trial in range(15):
            own = list(item)
            for block in range(0, len(own) - len(own) % 5, 5):  # one word in five
                own[block + rng.randrange(5)] = "other"
            before = ["w"] * rng.randrange(40)
            planted.add((len(rows), i))
            rows.append((len(rows), " ".join([*before, *own, "after,"]).upper()))
    for i, item in enumerate(items):  # scattered words are no leak
        rows.append((len(rows), " ".join(w for pair in zip(item, ["and"] * len(item)) for w in pair)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (None, "q1x1 q1x2")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x) + ".") for i, x in enumerate(items)] + [(9, None), (10, ""), (11, "too short")],
                                      "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in leaks.benchmark_leaks(docs, benchmark).collect()} == planted
    assert leaks.benchmark_leaks(docs, benchmark.where("false")).count() == 0


def test_short_items_are_found_wherever_enough_words_agree(spark):
    rng = random.Random(9)
    items = {n: [f"s{n}x{k}" for k in range(n)] for n in range(1, 9)}
    rows, expected = [], set()
    for n, item in items.items():
        for replaced in ([], *([k] for k in range(n)), *([k, (k + 1) % n] for k in range(n) if n > 1)):
            own = ["other" if k in replaced else word for k, word in enumerate(item)]
            if n - len(replaced) >= 0.8 * n:
                expected.add((len(rows), n))
            rows.append((len(rows), " ".join(["w"] * rng.randrange(4) + own + ["w"] * rng.randrange(4))))
    rows.append((len(rows), " ".join(items[3] * 50_000)))  # a very long text
    expected.add((len(rows) - 1, 3))
    found = leaks.benchmark_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                  spark.createDataFrame([(n, " ".join(x)) for n, x in items.items()], "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_archives_round_trip_and_damage_is_located(spark):
    rows = [(i, f"http://x/{i}", f"<p>{'é' * (i * 37 % 900)}\r\n\r\nWARC/1.0\r\n</p>") for i in range(300)] + [(300, None, None), (301, "", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    records = archives.page_records(pages, archive_pages=60)
    path = scratch_path(spark, "test-archive")
    archives.write_archives(records, path)
    first = archives.archive_records(spark, path).persist()
    assert {r["record_id"] for r in first.collect()} == {f"<urn:page:{i}>" for i in range(302)}
    assert archives.damaged_records(first, first).count() == 0
    assert archives.damaged_records(first.where("false"), first.where("false")).count() == 0

    damaged = first.where("record_id <> '<urn:page:77>'").withColumn(
        "digest", F.when(F.col("record_id") == "<urn:page:123>", F.lit(b"?")).otherwise(F.col("digest")))
    found = {(r["record_id"], r["state"]) for r in archives.damaged_records(first, damaged).collect()}
    assert found == {("<urn:page:77>", "only in first"), ("<urn:page:123>", "changed")}


def test_lost_and_added_records_are_one_row_each(spark):
    rows = [(i, f"http://x/{i}", " ".join(str(i * k) for k in range(i % 50 * 40))) for i in range(200)]
    rows += [(7, "http://x/7", "again")] * 3

    def stored(kept):
        path = scratch_path(spark, "test-archive")
        archives.write_archives(archives.page_records(spark.createDataFrame(kept, "page_id bigint, url string, html string"), date=datetime(2020, 1, 2)), path)
        return archives.archive_records(spark, path).persist()

    whole = stored(rows)
    lost = stored([r for r in rows if r[0] not in (3, 150)][:-1])
    changed = stored([(r[0], r[1], "new") if r[0] == 60 else r for r in rows if r[0] != 20])
    differences = lambda *pair: sorted((r["record_id"], r["state"]) for r in archives.damaged_records(*pair).collect())
    assert differences(whole, lost) == [(f"<urn:page:{i}>", "only in first") for i in (150, 3, 7)]
    assert differences(lost, whole) == [(f"<urn:page:{i}>", "only in second") for i in (150, 3, 7)]
    assert differences(whole, changed) == [("<urn:page:20>", "only in first"), ("<urn:page:60>", "changed")]


def test_damaged_bytes_on_disk_are_located(spark, tmp_path):
    rows = [(i, f"http://x/{i}", " ".join(str(i * k) for k in range(200))) for i in range(40)]
    path = scratch_path(spark, "test-archive")
    archives.write_archives(archives.page_records(spark.createDataFrame(rows, "page_id bigint, url string, html string")), path)
    [stored] = Path(path.removeprefix("file:")).glob("archive=0/part-*")
    content = stored.read_bytes()
    assert gzip.decompress(content).count(b"WARC/1.0") == 40
    members = list(archives.stored_records(content))
    first = archives.archive_records(spark, path)

    def audit(name, damaged):
        (tmp_path / name / "archive=0").mkdir(parents=True)
        (tmp_path / name / "archive=0" / "part-0").write_bytes(damaged)
        return archives.archive_records(spark, str(tmp_path / name))

    # Deliberately corrupted copies: a byte flipped in the header, data and checksum of one record each, and a file cut off.
    flipped = bytearray(content)
    for place in (members[5][0], members[11][0] + 300, members[20][0] - 6):
        flipped[place] ^= 0x10
    flipped = audit("flipped", bytes(flipped))
    expected = {(members[k][0], members[k][1]) for k in (5, 11, 19)}
    for pair, state in (((first, flipped), "damaged in second"), ((flipped, first), "damaged in first")):
        assert {tuple(r) for r in archives.damaged_records(*pair).collect()} == {("0", *x, state) for x in expected}
    assert {(r["offset"], r["state"]) for r in archives.damaged_records(flipped, flipped).collect()} == {(x[0], "damaged in both") for x in expected}
    cut = audit("cut", content[:members[37][0] + 50])
    assert {(r["record_id"], r["state"]) for r in archives.damaged_records(first, cut).collect()} == {
        (members[37][1], "damaged in second"), (members[38][1], "only in first"), (members[39][1], "only in first")}


def test_records_of_any_size_are_one_row():
    record = b"WARC/1.0\r\nWARC-Record-ID: <a>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    whole = [archives.gzip_record(record % (n, b"x" * n)) for n in (3, 1 << 24, 5)]
    assert all(x.endswith(b"\0") for x in whole)
    assert [r[1:] for r in archives.stored_records(b"".join(whole))] == [("<a>", x) for x in whole]


def test_a_cut_off_archive_ends_in_one_record_without_id():
    whole = b"WARC/1.0\r\nWARC-Record-ID: <a>\r\nContent-Length: 3\r\n\r\nxyz\r\n\r\n"
    assert [r[:2] for r in archives.parse_archive(whole + whole[:-6])] == [(0, "<a>"), (len(whole), "")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_stages_keep_the_columns_of_documents(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    packed = corpus_pipeline.run(spark, path)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    assert 0.4 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.join(docs, "doc_id", "left_anti").count() == 0
