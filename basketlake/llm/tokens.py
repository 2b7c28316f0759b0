"""Byte-level BPE token ids of whole texts.

Words repeat, so a worker keeps the ids of the space-separated pieces it has
met.  A piece starts at a single space after a non-space; such places always
separate tokens, so joined pieces give the ids of the whole text.  Texts with
longer runs of white space around a space are encoded in one go.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

REMEMBERED = 500_000
# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space within or at the end of a run of white space.
UNSAFE_SPACE = re.compile(r"\s (?:\s|\Z)")


def byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _merge_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Every token's bytes and id; ids must follow the order of the merges."""
    model, signs = json.loads(tokenizer_json)["model"], byte_signs()
    ranks = {bytes(map(signs.__getitem__, token)): k for token, k in model["vocab"].items() if not token.startswith("<|")}
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids are not in merge order")
    return ranks


class PieceIds(dict):
    """Maps a piece to its ids as little-endian 32-bit integers."""

    def __init__(self, encoding: tiktoken.Encoding, before: str):
        super().__init__()
        self.encoding, self.before = encoding, before

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(self.before + piece), "<u4").tobytes()
        if len(piece) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Ids of texts under a byte-level BPE tokenizer, given as its JSON file's content.

    Strings of special tokens in a text are ordinary text, unless ``special``
    is set; then they become those tokens.
    """

    def __init__(self, tokenizer_json: str, special: bool = False):
        named = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]} if special else {}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=_merge_ranks(tokenizer_json), special_tokens=named)
        self.special = list(named)
        self.first, self.later = PieceIds(self.encoding, ""), PieceIds(self.encoding, " ")

    def encode(self, text: str) -> bytes:
        if any(name in text for name in self.special):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        if UNSAFE_SPACE.search(text):
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        head, *rest = text.split(" ")
        return self.first[head] + b"".join(map(self.later.__getitem__, rest))

    def decode(self, ids: list[int]) -> str:
        return self.encoding.decode(ids)


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str, special: bool = False) -> TextEncoder:
    """The worker's encoder, kept between tasks."""
    return TextEncoder(tokenizer_json, special)
