"""Corpus operators against brute force over the made-up documents of conftest."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from starling.llm import lengths, lines, packing, passages, rules, simhash
from starling.llm import texts as text_batches
from starling.llm.tokens import tokenizer_folder

WORD = re.compile("[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder()}/byte_bpe_50k.json")
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_groups_of_near_duplicates(docs, texts):
    def bits(text):
        words = WORD.findall(lower(text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    expected = [bits(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(expected):
            group[i] = min(group[j] for j, b in enumerate(expected) if (a ^ b).bit_count() <= 4)
    found = by_id(simhash.near_duplicates(docs))
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{x:016x}" for x in expected]
    assert [found[i]["component_id"] for i in range(len(texts))] == group


def test_any_two_close_fingerprints_share_a_key():
    rng = np.random.default_rng(0)
    masks = simhash.block_masks(4)
    for _ in range(500):
        changed = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(changed & mask % 2**64 == 0 for mask in masks)


def test_packed_pieces_hold_every_token_once(docs, token_ids):
    rows = packing.pack_documents(docs, capacity=64).collect()
    ids = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(ids) == len(rows)
    for doc_id, own in enumerate([*t, packing.END_ID] for t in token_ids):
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert sum(r["length"] for r in pieces) == len(own) and (len(pieces) == 1 or len(own) > 64)
        for r in pieces:
            part = np.array(own[r["start"]:r["start"] + r["length"]], "<u4")
            assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
    places = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert places.get(r["sequence_id"], 0) == r["offset"]
        places[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(places.values()) <= 64


def test_plan_needs_few_more_sequences_than_tokens_fill():
    rng = np.random.default_rng(1)
    for longest in (30, 60, 100):
        sizes = Counter(rng.integers(1, longest + 1, 3000).tolist())
        runs = sorted(packing.plan_sequences(sizes, 100))
        filled = Counter()
        for (length, rank, first, per_bin, _), after in zip(runs, [*runs[1:], (0,) * 5]):
            end = after[1] if after[0] == length else sizes[length]
            for k in range(end - rank):
                filled[first + k // per_bin] += length
        tokens = sum(n * length for length, n in sizes.items())
        assert sum(filled.values()) == tokens and max(filled.values()) <= 100
        assert len(filled) <= 1.02 * tokens / 100 + 1


def test_length_totals(docs, token_ids):
    sizes = [len(t) for t in token_ids]
    rows = {r["n_tokens"]: r for r in lengths.limit_totals(lengths.length_histogram(docs)).collect()}
    assert set(rows) == set(sizes)
    for limit, r in rows.items():
        assert (r["n_docs"], r["n_longer"], r["truncated_tokens"], r["total_tokens"]) == (
            sizes.count(limit), sum(n > limit for n in sizes), sum(min(n, limit) for n in sizes), sum(sizes))
        assert r["quantile"] == pytest.approx(sum(n <= limit for n in sizes) / len(sizes))


def test_totals_at_limits_that_no_document_has(spark):
    sizes = [0, 3, 3, 10, 5000]
    histogram = spark.createDataFrame([(n, sizes.count(n)) for n in set(sizes)], "n_tokens long, n_docs long")
    limits = [0, 2, 3, 4096, 4096, 9000]
    rows = lengths.totals_at(histogram, limits).collect()
    assert sorted(tuple(r)[:5] for r in rows) == [
        (limit, sizes.count(limit), sum(n > limit for n in sizes), sum(min(n, limit) for n in sizes), sum(sizes)) for limit in sorted(set(limits))]
    assert {r["n_tokens"]: r["quantile"] for r in rows}[4096] == pytest.approx(0.8)
    known = {r["n_tokens"]: r for r in lengths.limit_totals(histogram).collect()}
    assert all(r == known[r["n_tokens"]] for r in rows if r["n_tokens"] in known)
    assert lengths.totals_at(histogram, []).count() == 0


def test_base_counts_of_quality_rules(docs, texts):
    found = by_id(rules.apply_rules(docs))
    for i, text in enumerate(t or "" for t in texts):
        words, own = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k:k + 3])] > 1}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(own) - len(set(own)), len(repeated))
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_quality_bounds_follow_language_and_source(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        source = "common" if i % 3 else f"rare {i % 7}"
        words = ["".join(rng.choices("abcdefgh", k=rng.choice([3, 4, 9 if source == "common" else 5]))) for _ in range(60)]
        rows.append((i, " ".join(words + ["#%" * rng.choice([0, 0, 1, 30])]), [None, "en"][i % 2], source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = by_id(rules.apply_rules(docs))
    assert found == by_id(rules.apply_rules(docs.repartition(7, "text")))  # however rows are spread

    def quantile(values, q, least):
        value = sorted(values)[math.ceil(q * len(values)) - 1]
        return math.expm1(math.floor(math.log1p(value / least) * rules.BINS + 0.5) / rules.BINS) * least

    for m, least in rules.MEASURES.items():
        for r in found.values():
            language = [x[m] for x in found.values() if x["lang"] == r["lang"]]
            group = [x[m] for x in found.values() if (x["lang"], x["source"]) == (r["lang"], r["source"])]
            own = len(group) / (len(group) + rules.LANGUAGE_DOCS)
            low, middle = (own * quantile(group, q, least) + (1 - own) * quantile(language, q, least) for q in (0.25, 0.5))
            reach = rules.REACH * max(middle - low, least)
            assert (m in r["failed"]) == (not middle - reach <= r[m] <= middle + reach)
    assert all(r["kept"] == (not r["base_failed"] and not r["failed"]) for r in found.values())
    assert 0 < sum(r["kept"] for r in found.values()) < len(rows)


def test_shared_lines_go(docs, texts, monkeypatch):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    expected = {i: [x for x in (t or "").split("\n") if not key(x) or holders[key(x)] < 10] for i, t in enumerate(texts)}
    references = lines.line_references(docs)
    for shards, room in ((1, lines.FILTER_BYTES), (3, 1)):  # in one pass, and shard by shard
        monkeypatch.setattr(lines, "FILTER_BYTES", room)
        rows = lines.drop_shared_lines(docs, references, lines.build_filters(references, n_shards=shards)).collect()
        assert len(rows) == len(texts)
        for r in rows:
            i = r["doc"]["doc_id"]
            assert r["text"] == "\n".join(expected[i])
            assert (r["n_lines"], r["n_dropped"]) == (len((texts[i] or "").split("\n")), len((texts[i] or "").split("\n")) - len(expected[i]))


def test_adding_and_deleting_documents_is_reversible(docs):
    some, rest = docs.where("doc_id % 4 > 0"), docs.where("doc_id % 4 = 0")
    before = lines.line_references(some)
    more = lines.changed_references(before, added=rest)
    assert sorted(more.collect()) == sorted(lines.line_references(docs).collect())
    assert sorted(lines.changed_references(more, deleted=rest).collect()) == sorted(before.collect())
    filters = lines.build_filters(before, 3, n_shards=2)
    grown = lines.updated_filters(filters, before, more, 3)

    def agree(filters, references):
        cells = {r["shard"]: np.frombuffer(r["cells"], "u4") for r in filters.collect()}
        rows = references.collect()
        keys = np.array([[r["a"], r["b"]] for r in rows], "i8").view("u8").reshape(-1, 2)
        return lines._hits(keys, cells, 2).tolist() == [r["n_docs"] >= 3 for r in rows]

    assert agree(grown, more)
    assert agree(lines.updated_filters(grown, more, before, 3), before)


def test_repeated_passages_are_cut(docs, texts):
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    found = by_id(passages.cut_repeated_passages(docs))
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 399):
            if windows[d[k:k + 400]] > 1:
                gone[k:k + 400] = True
        r = found[i]
        assert bytes(r["kept"]) == bytes(c for c, g in zip(d, gone) if not g)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(d), gone.sum(), (gone[:-1] & ~np.roll(gone, 1)[:-1]).sum())
    assert sum(r["n_removed"] > 0 for r in found.values()) > 10


def test_passages_around_frequent_anchors_are_cut_alike(docs, monkeypatch):
    cut = lambda: sorted(tuple(r) for r in passages.cut_repeated_passages(docs).collect())
    expected = cut()
    monkeypatch.setattr(passages, "MANY_OCCURRENCES", 3)  # some anchors in one task, some over all tasks
    assert cut() == expected
    monkeypatch.setattr(passages, "MANY_OCCURRENCES", 1)
    monkeypatch.setattr(passages, "repeated_reaches", lambda runs, length: 1 / 0)  # no group of surroundings is held in one task
    assert cut() == expected


def test_very_long_and_periodic_texts_are_cut(spark):
    rng = np.random.default_rng(4)
    once = "".join(map(chr, rng.integers(97, 123, 700)))
    rows = ["a" * 10_000_000, once + "ab-" * 300_000 + once[::-1], "c" * 400, "d" * 401, once[::-1][:399] + "a" * 399]
    found = by_id(passages.cut_repeated_passages(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [(found[i]["n_removed"], found[i]["n_spans"]) for i in (0, 2, 3)] == [(10_000_000, 1), (0, 0), (401, 1)]
    assert bytes(found[1]["kept"]).decode() == once + once[::-1]
    assert found[4]["n_removed"] == 0


def test_slices_are_bounded_in_rows_and_bytes(monkeypatch):
    monkeypatch.setattr(text_batches, "SLICE_BYTES", 1000)
    own = ["x" * n for n in (10, 5000, 1, 600, 600, 0, 3)] + ["y"] * 50
    parts = list(text_batches.slices([pa.record_batch({"text": own})], rows=20))
    assert [t for p in parts for t in p.column("text").to_pylist()] == own
    assert all(p.num_rows <= 20 and (p.num_rows == 1 or p.nbytes <= 1000) for p in parts)


def test_merged_runs_keep_order_and_common_prefixes():
    rng = np.random.default_rng(2)
    entries = [bytes(rng.integers(97, 99, rng.integers(1, 12)).tolist()) for _ in range(200)]
    for n in (1, 2, 3, 7):
        merged = list(passages.merge_runs([passages.write_run(entries[k::n]) for k in range(n)]))
        assert sorted({e for _, _, e in merged}) == sorted(set(entries)) == list(dict.fromkeys(e for _, _, e in merged))
        for (_, _, a), (shared, _, b) in zip(merged, merged[1:]):
            assert shared == passages.common_prefix(a, b)
