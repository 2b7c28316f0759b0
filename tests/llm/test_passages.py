"""Repeated passages against brute force, on small made-up texts."""

from __future__ import annotations

import random

import pytest

from basketlake.llm import passage_dedup
from basketlake.llm.passage_dedup import drop_repeated_passages

LAST = float("inf")


def expected(rows, words):
    first = {}
    for own, text in rows:
        said = (text or "").encode().split()
        for k in range(len(said) - words + 1):
            run = tuple(said[k:k + words])
            first[run] = min(first.get(run, LAST), LAST if own is None else own)
    results = []
    for own, text in rows:
        said, gone = (text or "").encode().split(), set()
        for k in range(len(said) - words + 1):
            if first[tuple(said[k:k + words])] < (LAST if own is None else own):
                gone.update(range(k, k + words))
        results.append((own, len(said), len(gone), b" ".join(w for k, w in enumerate(said) if k not in gone).decode()))
    return sorted(results, key=str)


@pytest.mark.parametrize("words", [4, 13])
@pytest.mark.parametrize("chunk, part", [(8 << 20, 16 << 20), (1500, 1000)])
def test_repeated_passages(spark, monkeypatch, words, chunk, part):
    monkeypatch.setattr(passage_dedup, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(passage_dedup, "PART_BYTES", part)
    draw = random.Random(1)
    shared = [" ".join(draw.choices("abcdefgh", k=30)) for _ in range(5)]
    rows = [(k, " ".join(draw.choices(["a", "B", "é", "\n", " x"], k=20)) + " " + draw.choice(shared) + "\t"
             + " ".join(draw.choices("xyzw", k=15))) for k in range(150)]
    rows += [(None, shared[0]), (500, None), (501, ""), (502, "x"), (3, shared[1]), (7, shared[2]), (7, shared[2])]
    rows += [(-1, "q " * 3000), (503, " ".join(shared) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "'own' n_words", "'own' chunk", "2 id")
    got = drop_repeated_passages(docs, words=words).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.text) for r in got], key=str) == expected(rows, words)
    assert all(r.chunk == "own" and r.id == 2 and sum(s.length for s in r.removed) == r.n_removed for r in got)


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
