"""Aligned tokens against a plain alignment of whole texts by the tokenizer libraries."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from basketlake.llm import token_alignment
from basketlake.llm.token_alignment import align_tokens
from basketlake.llm.tokens import byte_signs

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = Path(FOLDER, "byte_bpe_50k.json").read_text(encoding="utf-8"), Path(FOLDER, "piece_bpe_32k.model").read_bytes()


def plain_alignment(texts):
    a, b, signs = Tokenizer.from_str(A), sentencepiece.SentencePieceProcessor(model_proto=B), byte_signs()
    a.encode_special_tokens = True

    def a_bytes(k):
        return bytes(signs[c] for c in a.id_to_token(k))

    def b_bytes(k):
        piece = b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(k) else piece.replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
        said = [[a_bytes(k) for k in ids[0]], [b_bytes(k) for k in ids[1]]]
        if {b"".join(s) for s in said} != {(" " + text).encode()}:
            return []
        found, left, sizes = [], [[], []], [0, 0]
        ids, said = [i[::-1] for i in ids], [s[::-1] for s in said]
        while ids[0] or ids[1]:
            side = 0 if ids[0] and (sizes[0] <= sizes[1] or not ids[1]) else 1
            left[side].append(ids[side].pop())
            sizes[side] += len(said[side].pop())
            if sizes[0] == sizes[1]:
                found.append(left)
                left = [[], []]
        return found

    grouped = [groups(t) for t in texts]
    linked = [[(x, y) for g in found for x in g[0] for y in g[1]] for found in grouped]
    held = Counter(pair for pairs in linked for pair in set(pairs))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(n, best.get(x, 0))
    return [(sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), len(pairs),
             sum(held[p] == best[p[0]] for p in pairs), sum(held[p] for p in pairs),
             ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in found))
            for found, pairs in zip(grouped, linked)]


@pytest.mark.parametrize("chunk", [8 << 20, 3000])
def test_alignment(spark, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", chunk)
    draw = random.Random(5)
    # Made up: texts with odd spaces, control strings, many-byte characters and bytes that no piece covers.
    parts = ["the", "Étude", "über", "😀", "👩‍👩‍👧", " ", "  ", "\n", "\t", "a", "<s>", "<|endoftext|>", "<0x0A>", "漢字", "ﬁ", " ", "\x1c",
             "1234567", "don't", "...", "\r\n", " ", "ZZZZZZ", "é", "͸"]
    texts = [None, "", " ", "▁", "a ▁ b", "x" * 3000, "\n", "the the the", "the  the ", "\0 a"]
    texts += ["".join(draw.choice(parts) + draw.choice(["", " ", " "]) for _ in range(draw.randint(1, 25))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id", "text", "'own' n_a", "'own' chunk")
    got = align_tokens(docs, A, B).orderBy("doc_id").collect()
    for text, row, want in zip(texts, got, plain_alignment(texts), strict=True):
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups) == want, repr(text)
        assert (row.text, row.chunk) == (text, "own")


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), A, B).count() == 0
