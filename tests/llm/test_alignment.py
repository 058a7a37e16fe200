"""Tokenizer alignment against a byte-by-byte reading of both tokenizers' output."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starling.llm import alignment
from starling.llm.tokens import tokenizer_folder
from tests.llm.conftest import as_table


def token_bytes(texts):
    """Per text the (id, bytes) tokens of both vocabularies, or None if they do not spell a space and the text."""
    byte_level = Tokenizer.from_file(f"{tokenizer_folder()}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizer_folder()}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    spell = lambda k: (bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
                       else pieces.id_to_piece(k).replace("▁", " ").encode())
    for text in texts:
        a = [(k, bytes(byte_of[c] for c in byte_level.id_to_token(k)))
             for k in byte_level.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(k, spell(k)) for k in pieces.encode(text or "")]
        whole = f" {text}".encode()
        yield (a, b) if text and all(b"".join(t for _, t in side) == whole for side in (a, b)) else None


def expected_rows(texts):
    tokens, links = list(token_bytes(texts)), []
    for sides in tokens:
        owners = [[k for k, (_, t) in enumerate(side) for _ in t] for side in sides or ([], [])]
        links.append([(sides[0][i][0], sides[1][j][0]) for i, j in sorted(set(zip(*owners)))])
    count = Counter(link for own in links for link in own)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    rows = []
    for doc_id, (sides, own) in enumerate(zip(tokens, links)):
        if not sides:
            rows.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        groups, waiting, read = [([], [])], [iter(side) for side in sides], [0, 0]
        n_bytes = sum(len(t) for _, t in sides[0])
        while min(read) < n_bytes:
            if read[0] == read[1] and groups[-1][0]:
                groups.append(([], []))
            behind = int(read[1] < read[0])
            token, spelled = next(waiting[behind])
            groups[-1][behind].append(str(token))
            read[behind] += len(spelled)
        text = ";".join(f"{','.join(a)}|{','.join(b)}" for a, b in groups)
        rows.append((doc_id, len(sides[0]), len(sides[1]), len(groups), len(own), sum(count[x] == best[x[1]] for x in own),
                     sum(count[x] for x in own), hashlib.sha256(text.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block_bytes", [200, 4 << 20])
def test_every_link_and_group(spark, docs, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)     # many blocks need several rounds of sums
    assert sorted(tuple(r) for r in alignment.align_vocabularies(docs).collect()) == expected_rows(texts)


def test_pairs_are_counted_without_a_shuffle_of_the_ids(spark, docs, monkeypatch):
    plans = {}
    monkeypatch.setattr(alignment, "materialize", lambda df, label, write=alignment.materialize: (
        plans.update({label: df._jdf.queryExecution().executedPlan().toString()}), write(df, label))[1])
    alignment.align_vocabularies(docs)
    assert "Exchange" not in plans["pair-counts"] and "InArrow" in plans["pair-counts"]


def test_odd_texts(spark):
    odd = ["\u2581", "a\u2581b", "ﬁne  ①", "e\u0301", "\x00\x7f", "👩‍👩‍👧", "<0x41> <s> <unk>", " ", "x" * 5000, "один два " * 100_000]
    assert sorted(tuple(r) for r in alignment.align_vocabularies(as_table(spark, odd)).collect()) == expected_rows(odd)


def test_texts_without_tokens(spark, nothing):
    assert alignment.align_vocabularies(nothing).count() == 0
    assert {tuple(r)[1:] for r in alignment.align_vocabularies(as_table(spark, ["", None])).collect()} == {(0, 0, 0, 0, 0, 0, "")}


def test_hash_numbers_every_pair_once():
    pairs = np.random.default_rng(2).choice(1 << 31, 20_000, replace=False)
    levels = alignment.perfect_hash(pairs)
    assert sorted(alignment.slots(levels, pairs)) == list(range(len(pairs)))
    assert 8 * sum(map(len, levels)) < 5 * len(pairs)
