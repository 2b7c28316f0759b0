"""Which tokens of two tokenizers say the same part of a text.

A text is encoded by a byte-level BPE tokenizer (A) and by a SentencePiece
model with byte fallback (B).  The places where a token of A and a token of B
both end cut the text into groups; all tokens of A in a group are linked to all
of B in it.  Over the corpus, the number of documents that hold a link tells
which token of B usually stands for a token of A.

The tokenizers' own spans give the places where tokens end: character offsets
of A, byte spans of B.  Only where several tokens share one character do the
decoded bytes of the tokens decide.  No token of either kind crosses a single
space between two other characters, so every distinct word of a chunk of
documents is encoded and aligned once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from basketlake.llm.chunks import from_bytes, merged, pack, pack_pairs, text_chunks, to_bytes, unpack, unpack_pairs
from basketlake.llm.shared_tables import stored
from basketlake.llm.tokens import byte_signs

# Links are counted in this many parts, by token of A.
PARTS = 64
CHUNK_BYTES = 2 << 20
WORDS_TOGETHER = 4_000
REMEMBERED = 250_000
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
OTHER_SPACE = re.compile(r"\s | \s|\A\s|\s\Z")
PIECE_SPACE = "▁"
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
BLOCK = "part int, chunk long, block binary"


def _flat(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for every start, ``size`` numbers each, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class Aligned(NamedTuple):
    """The tokens of many words: how many each has, and all in a row, as ``id * 2 + 1`` where a group ends and ``id * 2`` elsewhere.

    A word that a tokenizer does not give back exactly has no tokens.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    a: np.ndarray
    b: np.ndarray

    def take(self, words: np.ndarray) -> Aligned:
        n_a, n_b = self.n_a[words], self.n_b[words]
        return Aligned(n_a, n_b, self.a[_flat((np.cumsum(self.n_a) - self.n_a)[words], n_a)],
                       self.b[_flat((np.cumsum(self.n_b) - self.n_b)[words], n_b)])

    def group_counts(self) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(self.a & 1))[np.append(0, np.cumsum(self.n_a))])

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(per word, codes, times)``: the pairs of tokens that share a group, and how often each occurs there."""
        sides = []
        for tokens in (self.a, self.b):
            last = tokens & 1
            keys = ((np.cumsum(last) - last) << 32 | tokens >> 1).astype(np.uint64)
            sides.append(merged(keys, np.ones(len(keys), np.int64), np.add))
        (a, a_times), (b, b_times) = ((keys.astype(np.int64), times) for keys, times in sides)
        starts = np.searchsorted(b >> 32, a >> 32)
        sizes = np.searchsorted(b >> 32, a >> 32, "right") - starts
        partner, group = _flat(starts, sizes), np.repeat(a >> 32, sizes)
        per_word = np.diff(np.searchsorted(group, np.append(0, np.cumsum(self.group_counts()))))
        return per_word, np.repeat((a & 0xFFFFFFFF) << 32, sizes) | (b[partner] & 0xFFFFFFFF), np.repeat(a_times, sizes) * b_times[partner]

    def told(self) -> list[str]:
        """Each word's groups as text."""
        sides, numbers = [], [str(k) for k in range(max(self.a.max(initial=0), self.b.max(initial=0)) // 2 + 1)]
        for tokens in (self.a, self.b):
            names, ends = list(map(numbers.__getitem__, (tokens >> 1).tolist())), (np.flatnonzero(tokens & 1) + 1).tolist()
            sides.append([names[i] if j == i + 1 else ",".join(names[i:j]) for i, j in zip([0, *ends], ends)])
        groups = list(map("|".join, zip(*sides)))
        ends = np.cumsum(self.group_counts()).tolist()
        return [";".join(groups[i:j]) for i, j in zip([0, *ends], ends)]


class Aligner:
    """Aligns the tokens of single words under both tokenizers."""

    def __init__(self, a_json: str, b_model: bytes):
        self.a = Tokenizer.from_str(a_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        signs = byte_signs()
        vocab = json.loads(a_json)["model"]["vocab"]
        self.a_bytes = [b""] * (max(vocab.values()) + 1)
        for token, k in vocab.items():
            self.a_bytes[k] = bytes(signs.get(c, 0) for c in token)
        self.b_bytes = [bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k)
                        else self.b.id_to_piece(k).replace(PIECE_SPACE, " ").encode() for k in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        self.numbers = WordNumbers()
        self.known = Aligned(*[np.zeros(0, np.int32)] * 4)

    def _a_tokens(self, text: str, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        encoding = self.a.encode(text, add_special_tokens=False)
        ids = np.array(encoding.ids)
        spans = np.fromiter(chain.from_iterable(encoding.offsets), np.int64, 2 * len(ids)).reshape(-1, 2)
        at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        shared = np.append(spans[1:, 0] < spans[:-1, 1], False)
        return ids, np.where(shared, np.cumsum(self.a_sizes[ids]), at[spans[:, 1]])

    def _b_tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        pieces = list(self.b.encode(text, return_type="proto").pieces)
        ids, ends = (np.fromiter(map(attrgetter(name), pieces), np.int64, len(pieces)) for name in ("id", "end"))
        # A span starts where the one before it ends; tokens that share a character leave all but one span empty.
        # Spans count from the text's first byte; the tokens also hold the space put before it.
        return ids, np.where(np.diff(ends, prepend=0) == 0, np.cumsum(self.b_sizes[ids]), ends + 1)

    def align(self, words: list[str]) -> Aligned:
        text = " ".join(words)
        data = np.frombuffer((" " + text).encode(), np.uint8)
        (a, a_ends), (b, b_ends) = self._a_tokens(" " + text, data), self._b_tokens(text)
        if b"".join(map(self.a_bytes.__getitem__, a.tolist())) != data.tobytes() or \
                b"".join(map(self.b_bytes.__getitem__, b.tolist())) != data.tobytes():
            if len(words) == 1:
                return Aligned(np.zeros(1, np.int64), np.zeros(1, np.int64), a[:0], b[:0])
            half = len(words) // 2
            return _joined([self.align(words[:half]), self.align(words[half:])])
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        ending = np.zeros((2, len(data) + 1), np.int64)
        ending[0, a_ends] = ending[1, b_ends] = 1
        return Aligned(np.diff(np.searchsorted(a_ends, word_ends, "right"), prepend=0), np.diff(np.searchsorted(b_ends, word_ends, "right"), prepend=0),
                       a << 1 | ending[1, a_ends], b << 1 | ending[0, b_ends])

    def look_up(self, words: list[str]) -> Aligned:
        """``align`` for many words; those not met before are aligned some at a time."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        before = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = list(islice(self.numbers, before, None)) if len(self.numbers) > before else []
        # Words with white space at an end go alone: next to others, they would be cut elsewhere.
        alone = [k for k, w in enumerate(new) if w[0].isspace() or w[-1].isspace()]
        found, start = [self.known], 0
        for stop in [*alone, len(new)]:
            found += [self.align(new[k:min(k + WORDS_TOGETHER, stop)]) for k in range(start, stop, WORDS_TOGETHER)]
            found += [self.align([new[stop]])] if stop < len(new) else []
            start = stop + 1
        self.known = Aligned(*[column.astype(np.int32) for column in _joined(found)])
        return Aligned(*[column.astype(np.int64) for column in self.known.take(numbers)])


def _joined(parts: list[Aligned]) -> Aligned:
    return Aligned(*map(np.concatenate, zip(*parts)))


@lru_cache(maxsize=2)
def aligner(a_json: str, b_model: bytes) -> Aligner:
    """The worker's aligner, kept between tasks."""
    return Aligner(a_json, b_model)


class WordNumbers(dict):
    """Numbers words in the order in which they are met."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def split_words(text: str) -> list[str]:
    """Parts of a text that no token of either tokenizer crosses."""
    return WORD_GAP.split(text) if OTHER_SPACE.search(text) else text.split(" ")


def _totals(best: bool):
    """Add up the counts of one part's links; ``best`` marks the commonest links of each token of A."""
    def add(part: pa.Table) -> pa.Table:
        blocks = [unpack_pairs(block) for block in part.column("block").to_pylist()]
        keys, counts = merged(np.concatenate([k for k, _ in blocks]), np.concatenate([c for _, c in blocks]), np.add)
        if best and len(keys):
            token = keys >> np.uint64(32)
            heads = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
            highest = np.repeat(np.maximum.reduceat(counts, heads), np.diff(np.append(heads, len(keys))))
            counts = counts * 2 + (counts == highest)
        return pa.table({"part": part.column("part")[:1], "chunk": part.column("chunk")[:1], "block": pa.array([pack_pairs(keys, counts)], pa.binary())})
    return add


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The corpus-wide figures of each block's own links."""
    known, keys, counts = None, None, None
    for batch in batches:
        for chunk, block, part, totals in zip(*[batch.column(k).to_pylist() for k in range(3)], batch.column(3)):
            if part != known:
                known, (keys, counts) = part, unpack_pairs(totals.as_py())
            own = unpack_pairs(block)[0]
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([pack_pairs(own, counts[np.searchsorted(keys, own)])], pa.binary())],
                                             names=["chunk", "block"])


def align_tokens(docs: DataFrame, a_json: str, b_model: bytes, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the aligned tokens of each text under tokenizers A and B.

    ``a_json`` is the content of a byte-level BPE file, ``b_model`` that of a
    SentencePiece model that puts a space before the text; A gets that space too.
    Strings of special tokens are ordinary text.  ``keep`` lists the columns of
    ``docs`` to return (default: all).  Adds, in place of columns so named:

    * ``groups``: the groups in order, as ``a1,a2|b1;a3|b2,b3`` with ids of A and B,
    * ``n_a``, ``n_b``, ``n_groups``: tokens and groups,
    * ``n_links``: pairs of tokens that share a group,
    * ``n_best``: links that no other link of the same token of A beats in documents,
    * ``count_sum``: summed over the links, the documents that hold each.

    A null or empty text, and one that either tokenizer does not give back
    exactly, has no tokens.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in (*COUNTS, "groups")]
    texts = docs.select(F.col(text_col).alias("text"), F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(kept)]).alias("kept"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_json, b_model)
        for number, rows in text_chunks(batches, 0, CHUNK_BYTES):
            index = WordNumbers()
            said = [np.fromiter(map(index.__getitem__, split_words(t)), np.int64) if t else np.zeros(0, np.int64)
                    for t in rows.column("text").to_pylist()]
            words = align.look_up(list(index))
            said = [own if words.n_a[own].all() else own[:0] for own in said]
            sizes, links, _ = words.links()
            starts, codes = np.cumsum(sizes) - sizes, _distinct(links)
            place, held = np.searchsorted(codes, links), np.zeros(len(codes), np.int64)
            for own in map(_distinct, said):
                held[_distinct(place[_flat(starts[own], sizes[own])])] += 1
            codes, held = codes[held > 0].astype(np.uint64), held[held > 0]
            part = (codes >> np.uint64(32)) % np.uint64(PARTS)
            blocks = [{"part": int(p), "block": pack_pairs(codes[part == p], held[part == p])} for p in _distinct(part)]
            columns = [np.array([len(own) for own in said]), np.concatenate(said), *words]
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([to_bytes(rows.select(["kept"]))], pa.binary()),
                                              pa.array([list(map(pack, columns))], pa.list_(pa.binary())),
                                              pa.array([blocks], pa.list_(pa.struct([("part", pa.int32()), ("block", pa.binary())])))],
                                             names=["chunk", "kept", "words", "blocks"])
            pa.default_memory_pool().release_unused()

    chunks = stored(texts.mapInArrow(encoded, "chunk long, kept binary, words array<binary>, blocks array<struct<part: int, block: binary>>"), "aligned-chunks")
    blocks = chunks.select("chunk", F.explode("blocks").alias("of")).select("of.part", "chunk", "of.block")
    copies = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // PARTS + 1
    blocks = blocks.withColumn("copy", F.pmod(F.xxhash64("chunk"), F.lit(copies)).cast("int"))
    totals = (blocks.groupBy("part", "copy").applyInArrow(_totals(False), BLOCK)
              .groupBy("part").applyInArrow(_totals(True), BLOCK))
    totals = totals.select("part", F.col("block").alias("totals"), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    answers = (blocks.join(totals, ["part", "copy"])
               .select("chunk", "block", "part", "totals").mapInArrow(_answers, "chunk long, block binary"))

    result = T.StructType([texts.schema["kept"], T.StructField("groups", T.StringType()), *[T.StructField(c, T.LongType()) for c in COUNTS]])

    def told(chunk: pa.Table, known: pa.Table) -> pa.Table:
        aligner.cache_clear()  # this worker may have encoded before; the words it met are not needed any more
        kept = from_bytes(chunk.column("kept")[0]).column("kept").combine_chunks()
        lengths, said, *tokens = (unpack(column).view(np.int64) for column in chunk.column("words")[0].as_py())
        words = Aligned(*tokens)
        pairs = [unpack_pairs(block) for block in known.column("block").to_pylist()]
        keys = np.concatenate([np.zeros(0, np.uint64), *[k for k, _ in pairs]])
        order = np.argsort(keys)
        # Links that only texts without tokens hold are not counted; nothing adds up their figures.
        figures = np.append(np.concatenate([np.zeros(0, np.int64), *[c for _, c in pairs]])[order], 0)
        sizes, links, times = words.links()
        figures = figures[np.searchsorted(keys[order], links.astype(np.uint64))]
        edges = np.append(0, np.cumsum(sizes))
        per_word = [words.n_a, words.n_b, words.group_counts(),
                    *[np.diff(np.append(0, np.cumsum(column))[edges]) for column in (times, times * (figures & 1), times * (figures >> 1))]]
        ends = np.cumsum(lengths)
        totals = [pa.array(np.diff(np.append(0, np.cumsum(column[said]))[np.append(0, ends)])) for column in per_word]
        names = words.told()
        groups = pa.array((";".join(map(names.__getitem__, said[a:b].tolist())) for a, b in zip([0, *ends.tolist()], ends.tolist())), pa.string())
        return pa.table([kept, groups, *totals], names=result.names)

    aligned = chunks.select("chunk", "kept", "words").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(told, result)
    return aligned.select(*[F.col(f"kept.c{k}").alias(c) for k, c in enumerate(kept)], "groups", *COUNTS)
