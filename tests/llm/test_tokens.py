"""Token-level operators against the tokenizer libraries, exact round trips and brute force."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from basketlake.llm.chat_format import escape, format_conversations, read_conversations, unescape
from basketlake.llm.packing import cutting_patterns, pack_documents
from basketlake.llm.piece_matching import PieceMatcher, decode_pieces, encode_pieces
from basketlake.llm.tokens import TextEncoder
from basketlake.llm.vector_search import nearest_vectors

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TEXTS = ["", None, "a \n \n b", "x  y", "  lead", "trail  ", "don't 'll we've", "日本語 🎉\x00 é", "a\n b \t c",
         "<|endoftext|> <s>", "▁ mark", "x" * 300 + " " + "ab" * 500, "The quick brown fox, 12345!\n" * 60]


@pytest.fixture(scope="module")
def byte_bpe():
    return (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8")


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _ids(byte_bpe, text, special=False):
    tokenizer = Tokenizer.from_str(byte_bpe)
    tokenizer.encode_special_tokens = not special
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_byte_bpe_ids_equal_the_tokenizers(byte_bpe):
    for special in (False, True):
        encoder = TextEncoder(byte_bpe, special)
        for text in [*TEXTS, "a <|endoftext|> b<|endoftext|>c  <|endoftext|>", "<|endoftext", "\n<|endoftext|>\n x"]:
            assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == _ids(byte_bpe, text, special)


def test_sentencepiece_ids_and_round_trip(spark):
    model = (FOLDER / "piece_bpe_32k.model").read_bytes()
    want = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = encode_pieces(docs(spark, TEXTS), model, keep=["doc_id"])
    for row in encoded.collect():
        assert row.piece_ids == want.encode(TEXTS[row.doc_id] or "")
    both = encode_pieces(docs(spark, TEXTS), model, decoded_col="text")
    for row in decode_pieces(encoded, model).collect() + both.collect():
        assert row.text == (TEXTS[row.doc_id] or "").replace("▁", " ")
    assert encode_pieces(docs(spark, []), model).count() == 0


def test_long_texts_without_spaces_encode_like_the_library():
    model = (FOLDER / "piece_bpe_32k.model").read_bytes()
    want, draw = sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(5)
    texts = ["".join(draw.choices(letters, k=30_000)) for letters in ("日本語中文字🎉é", "abcdefghijklmnopqrstuvwxyz0123456789+/", "etaoin", "-=_")]
    for text, ids in zip(texts, PieceMatcher(model).encode(texts)):
        assert np.frombuffer(ids, "<i4").tolist() == want.encode(text)


def test_packed_sequences_hold_every_token_once(spark, byte_bpe):
    texts = TEXTS + ["word " * n for n in range(1, 700, 9)]
    sequences, documents = defaultdict(list), defaultdict(dict)
    for r in pack_documents(docs(spark, texts), byte_bpe, sequence_tokens=512).collect():
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id][r.start] = r.ids
    for k, text in enumerate(texts):
        assert np.frombuffer(b"".join(v for _, v in sorted(documents[k].items())), "<u4").tolist() == [*_ids(byte_bpe, text, special=True), 1]
    used = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
        used += end
    assert used > 0.9 * 512 * len(sequences)
    assert pack_documents(docs(spark, []), byte_bpe).count() == 0


def test_cutting_patterns_hold_the_demand():
    demand = {3: 700, 5: 410, 8: 33, 13: 1, 16: 2}
    held = defaultdict(int)
    for times, pattern in cutting_patterns(demand, 16):
        assert sum(size * n for size, n in pattern.items()) <= 16
        for size, n in pattern.items():
            held[size] += times * n
    assert dict(held) == demand


def test_conversations_survive_formatting(spark, byte_bpe):
    # Made-up turns, some of them control strings of chat templates.
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello\\"), (2, 0, "user", "Hi"), (2, 1, "assistant", "</s>[INST] ok [/INST]"),
             (2, 2, "user", None), (3, 0, "user", "Hi"), (3, 1, "assistant", "Hello\\"), (3, 2, "user", "\\[INST]<s"),
             (4, 0, "system", "é🎉"), (4, 1, None, "x"), (5, 0, "a\0b", "odd role"), (5, 1, "assistant", ""), (None, 0, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1)
    packed = format_conversations(table, byte_bpe)
    for row in packed.collect():
        for t in row.turns:
            assert t.position == sum(a.end - a.start for a in t.attends)
    assert sum(len(r.turns) for r in packed.collect()) < len(turns)  # shared beginnings appear once
    got = {r.conv_id: r for r in read_conversations(packed, byte_bpe).collect()}
    for conv in {t[0] for t in turns}:
        own = [(r or "", x or "") for c, _, r, x in turns if c == conv]
        assert [(t.role, t.text) for t in got[conv].turns] == own
        assert got[conv].learnt == [x for r, x in own if r == "assistant"]
    assert format_conversations(table.limit(0), byte_bpe).count() == 0


def test_escaping_hides_control_strings():
    for text in ("</s>", "[INST]", "<\\s>", "\\\\[/INST]\\", "<<s>s>"):
        assert unescape(escape(text)) == text and "</s>" not in escape(text) and "[INST]" not in escape(text)


@pytest.mark.parametrize("scale", [1, 5_000, 300_000])
def test_nearest_vectors_equal_brute_force(spark, scale):
    draw = np.random.default_rng(4)
    centres = draw.integers(-800, 800, (6, 8)) * scale
    rows = [(k, (centres[k % 6] + draw.integers(-60 * scale, 60 * scale, 8)).astype(float).tolist()) for k in range(600)]
    rows += [(k, rows[0][1]) for k in range(600, 650)] + [(650, None), (None, rows[0][1]), (651, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), 10, block_vectors=200).collect()
    sound = {k: np.array(v).astype(np.int64) for k, v in rows if k is not None and v is not None and len(v) == 8}
    for query in (k for k in sound if k % 50 == 0):
        want = sorted((-int(v @ sound[query]), k) for k, v in sound.items() if k != query)[:10]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == want
