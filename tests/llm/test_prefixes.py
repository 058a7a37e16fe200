"""The conversation trie against brute force. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from starling.llm import prefixes

TURNS = "conv_id long, turn int, role string, text string, depth int, node string, weight string, key int"


def as_turns(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", "y", 2) for row in rows], TURNS)


def expected_nodes(rows, ids=()):
    """Every prefix with its members, by direct listing."""
    turns = defaultdict(list, {c: [] for c in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple(t[2:] for t in sorted(own)) for conv, own in turns.items()}
    members = defaultdict(list)
    for conv, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, convs in members.items():
        words = len(re.findall("[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(convs) - 1) * words
    ends = lambda p: ",".join(map(str, sorted(c for c in members[p] if talks[c] == p)))
    return sorted((min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), children[p], leaves[p], saved[p],
                   hashlib.sha256(ends(p).encode()).hexdigest()) for p, convs in members.items())


def found_nodes(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(5)
    rows = []
    for conv in range(-3, 150):
        for turn in range(rng.choice([1, 2, 3, 8])):
            text = rng.choice(["a b", "a  c\n", "", None, "d"]) if turn < 3 else f"w{rng.randrange(3)}"
            rows.append((conv * 5000, turn, rng.choice(["u", None]), text))
    rows += [(7, None, "u", "first"), (7, 1, "u", "b"), (7, 1, "u", "a"), (7, 1, "u", "a"), (None, 0, "u", "lost")]
    rows += [(8, turn, "u", "x") for turn in range(300)] + [(9, turn, "u", "x") for turn in range(250)]
    return rows + [(10, 0, "u", "word " * 200_000)]


@pytest.mark.parametrize("task_nodes", [1, 40, 10_000])
def test_every_prefix_with_its_totals(spark, talks, monkeypatch, task_nodes):
    monkeypatch.setattr(prefixes, "TASK_NODES", task_nodes)
    ids = spark.createDataFrame([(11,), (7,), (None,)], "conv_id long")
    found = prefixes.conversation_trie(as_turns(spark, talks).repartition(5), ids)
    assert found_nodes(found) == expected_nodes(talks, [11])


def test_conversations_without_turns(spark):
    none = as_turns(spark, [(1, 0, "u", "x")]).where("false")
    assert found_nodes(prefixes.conversation_trie(none)) == []
    ids = spark.createDataFrame([(5,), (3,)], "conv_id long")
    assert found_nodes(prefixes.conversation_trie(none, ids)) == expected_nodes([], [3, 5])
