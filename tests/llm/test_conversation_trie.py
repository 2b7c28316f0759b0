"""The prefix trie against a plain one built from whole conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from basketlake.llm import conversation_trie as module
from basketlake.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn int, role string, text string"


def plain_trie(said):
    members, ends = defaultdict(set), defaultdict(list)
    for own, turns in said.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(own)
        ends[turns].append(own)
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        listed = ",".join(map(str, sorted(ends.get(path, []))))
        rows.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children), len(leaves), saved,
                     hashlib.sha256(listed.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("size, turns", [(4096, 65536), (7, 65536), (4096, 5)])
def test_trie(spark, monkeypatch, size, turns):
    monkeypatch.setattr(module, "SHARD_CONVERSATIONS", size)
    monkeypatch.setattr(module, "SHARD_TURNS", turns)
    draw = random.Random(2)
    # Made-up turns, few enough to be shared often.
    texts = [None, "", "hello there", "a\tb  c", "é x", "1:x"]
    rows = [(own, k, draw.choice(["user", None, "user1"]), draw.choice(texts)) for own in range(120) for k in range(draw.randint(1, 6))]
    rows += [(own, k, "user", "copy") for own in range(200, 240) for k in range(2)]
    rows += [(300, None, "first", "null turn"), (300, 0, "then", "x"), (-5, 0, "user", "copy")] + [(301, k, "user", "long") for k in range(60)]
    said = defaultdict(tuple, {400: (), 401: ()})
    for own, _, role, text in rows:
        said[own] += ((role or "", text or ""),)
    table = spark.createDataFrame(draw.sample(rows, len(rows)) + [(None, 0, "user", "of none")], TURNS).selectExpr("*", "'own' key", "1 words")
    got = conversation_trie(table, spark.createDataFrame([(400,), (401,), (3,), (None,)], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(said)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
