"""SentencePiece encoding and decoding of whole texts by suffix-array matching.

The distinct words of a batch are joined into one text and its suffixes
sorted.  A binary search finds the range of suffixes that start with each
vocabulary piece, which gives every place where the piece could lie: an edge
from its start to its end.  Edges are sorted by position and relaxed from left
to right.  For a model trained by pair merges, the best way to reach a
position ends in the one piece that merging would leave next to the piece
before it; so each place keeps a single edge, and the path back from the end
is the encoding.  Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Bytes that UTF-8 never uses stand for the space mark, the end of a word and a zero byte.
SPACE_BYTE, END_BYTE, ZERO_BYTE = b"\xff", b"\xfe", b"\xc0"
WORD_END = END_BYTE.decode("utf-8", "surrogateescape")
# Characters of words remembered by a worker, of texts encoded together and of words matched
# at once; a word counts some more, for what it takes besides its characters.
REMEMBERED_CHARS = 4_000_000
GROUP_CHARS = 500_000
MATCHED_CHARS = 250_000
WORD_CHARS = 8
PAIR_SLOTS = 1 << 21
# Longer runs without a space are cut where no merge can cross.
LONG_WORD = 64


def _plain(text: str) -> bytes:
    return text.encode("utf-8", "surrogateescape").replace(SPACE.encode(), SPACE_BYTE).replace(b"\0", ZERO_BYTE)


class PieceMatcher:
    """Encodes words under a pair-merge model with byte fallback."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.strings = [self.model.id_to_piece(k) for k in ids]
        self.bytes = {int(self.strings[k][1:-1], 16): k for k in ids if self.model.is_byte(k)}
        normal = [k for k in ids if not (self.model.is_byte(k) or self.model.is_control(k)
                                         or self.model.is_unknown(k) or self.model.is_unused(k))]
        if len(self.bytes) < 256 or any(re.search(f"[^{SPACE}]{SPACE}", self.strings[k]) for k in normal):
            raise ValueError("the model must have byte pieces, and no piece may span two words")
        self.scores = {self.strings[k]: self.model.get_score(k) for k in normal}
        # Characters that stand side by side in some piece; no merge joins any others.
        self.neighbours = {piece[k:k + 2] for piece in self.scores for k in range(len(piece) - 1)}
        order = sorted(normal, key=lambda k: _plain(self.strings[k]))
        self.pieces = np.array([_plain(self.strings[k]) for k in order])
        self.sizes, self.ids = np.char.str_len(self.pieces), np.array(order)
        self.width = int(self.sizes.max())
        self.last = np.array([_plain(self.strings[k]).ljust(self.width, b"\xff") for k in order])
        self.single = {p for p, k in zip(self.pieces.tolist(), order) if len(self.strings[k]) == 1}
        self.slots, self.allowed = np.full(PAIR_SLOTS, -1), np.zeros(PAIR_SLOTS, bool)
        self.words: dict[str, bytes] = {}
        self.remembered = 0
        self._learn_merges(normal)

    def _learn_merges(self, normal: list[int]) -> None:
        """Note which merge makes every piece, and which pieces meet in it."""
        number = {self.strings[k]: k for k in normal}
        for character in {c for piece in self.scores for c in piece}:
            number.setdefault(character, len(self.strings) + len(number))
        count = max(number.values()) + 1
        # Place of a piece's merge in the order of merges (-1: a character), and the parts it joins.
        self.made, self.heads, self.tails = np.full(count, -1), np.zeros(count, np.int64), np.zeros(count, np.int64)
        joins = {}
        for turn, piece in enumerate(sorted(self.scores, key=lambda p: -self.scores[p])):
            for cut in range(1, len(piece)):
                if piece[:cut] in number and piece[cut:] in number:
                    joins[number[piece[:cut]] * count + number[piece[cut:]]] = turn
            if len(piece) > 1:
                k, parts = number[piece], self._merged(piece, 2)
                if len(parts) > 2:
                    raise ValueError(f"no merges lead to the piece {piece!r}")
                self.made[k], self.heads[k], self.tails[k] = turn, number[parts[0]], number[parts[1]]
        # Pieces with a part that merges later than they do: merging does not go by turns there.
        self.uneven = np.zeros(count, bool)
        for piece in sorted(number, key=len):
            k = number[piece]
            parts = [self.heads[k], self.tails[k]]
            self.uneven[k] = self.made[k] >= 0 and (self.uneven[parts].any() or self.made[parts].max() >= self.made[k])
        self.count, self.joins = count, np.array(sorted(joins))
        self.turns = np.array([joins[k] for k in self.joins.tolist()])

    def _merged(self, text: str, until: int = 1) -> list[str]:
        """The pieces, at least ``until``, that merging the best pair again and again leaves of a short text."""
        parts = list(text)
        while len(parts) > until:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _adjacent(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging leaves the two pieces side by side; a character outside the vocabulary (-1) joins nothing."""
        result = np.ones(len(after), bool)
        normal = np.flatnonzero((before >= 0) & (after >= 0))
        pairs = before[normal] * len(self.strings) + after[normal]
        at = (pairs * 0x9E3779B1 >> 16) % PAIR_SLOTS
        result[normal] = self.allowed[at]
        missed = np.flatnonzero(self.slots[at] != pairs)
        if len(missed):
            told = self._stay_apart(before[normal[missed]], after[normal[missed]])
            result[normal[missed]] = told
            # Of pairs that share a slot, both arrays keep the last.
            self.slots[at[missed]], self.allowed[at[missed]] = pairs[missed], told
        return result

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge crosses from the left pieces to the right ones.

        The merges that made the two are undone from the last one on.  The parts
        that then touch would have merged first if their merge comes earlier, or
        is the same one further left.
        """
        apart, uneven = np.ones(len(left), bool), self.uneven[left] | self.uneven[right]
        for k in np.flatnonzero(uneven).tolist():
            parts = [self.strings[left[k]], self.strings[right[k]]]
            apart[k] = self._merged("".join(parts)) == parts
        open_ = np.flatnonzero(~uneven)
        left, right, limit = left[open_], right[open_], np.full(len(open_), len(self.made))
        while len(open_):
            pairs = left * self.count + right
            at = np.minimum(np.searchsorted(self.joins, pairs), len(self.joins) - 1)
            crossed = (self.joins[at] == pairs) & (self.turns[at] < limit)
            apart[open_[crossed]] = False
            more = ~crossed & ((self.made[left] >= 0) | (self.made[right] >= 0))
            open_, left, right = open_[more], left[more], right[more]
            last_right = self.made[right] >= self.made[left]
            limit = np.where(last_right, self.made[right] + 1, self.made[left])
            left, right = np.where(last_right, left, self.tails[left]), np.where(last_right, self.heads[right], right)
        return apart

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, size and id of every piece found in ``text``; -1 for characters that are no piece."""
        padded = np.concatenate([text, np.zeros(max(self.width, 8), np.uint8)])
        suffixes = np.ndarray((len(text),), f"S{self.width}", padded, strides=(1,))
        # Sort by the first eight bytes as one number, then order suffixes that share them.
        heads = np.ndarray((len(text),), ">u8", padded, strides=(1,)).astype(np.uint64)
        order = np.argsort(heads)
        heads = heads[order]
        same = heads[1:] == heads[:-1]
        alike = np.flatnonzero(np.append(same, False) | np.append(False, same))
        order[alike] = order[alike][np.argsort(suffixes[order[alike]])]
        ordered = suffixes[order]
        low, high = np.searchsorted(ordered, self.pieces), np.searchsorted(ordered, self.last, "right")
        counts = high - low
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = order[np.repeat(low, counts) + inner]
        sizes, ids = np.repeat(self.sizes, counts), np.repeat(self.ids, counts)

        breaks = np.flatnonzero((text & 0xC0) != 0x80)
        length = np.zeros(len(text), np.int64)
        length[breaks] = np.diff(breaks, append=len(text))
        length[text == END_BYTE[0]] = 0
        bare = length > 0
        bare[starts[sizes == length[starts]]] = False
        bare = np.flatnonzero(bare)
        return (np.concatenate([starts, bare]), np.concatenate([sizes, length[bare]]),
                np.concatenate([ids, np.full(len(bare), -1)]))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of every word as little-endian 32-bit integers."""
        text = np.frombuffer(_plain(WORD_END.join(words)) + END_BYTE, np.uint8)
        word_ends = np.flatnonzero(text == END_BYTE[0])
        word_starts = np.concatenate([[0], word_ends[:-1] + 1])
        starts, sizes, ids = self._edges(text)
        ends = starts + sizes
        first = np.repeat(word_starts, word_ends + 1 - word_starts)[starts]
        reach = ends - first
        order = np.argsort(reach.astype(np.uint16) if reach.max(initial=0) < 1 << 16 else reach, kind="stable")
        starts, ends, ids, first = starts[order], ends[order], ids[order], first[order]

        # Piece that ends at each place, and where it starts; -2 marks a word's start.
        piece, origin = np.full(len(text) + 1, -3), np.full(len(text) + 1, -1)
        piece[word_starts] = -2
        steps = np.flatnonzero(np.diff((ends - first), prepend=-1))
        for a, b in zip(steps, np.append(steps[1:], len(ends))):
            good = self._adjacent(np.where(starts[a:b] == first[a:b], -2, piece[starts[a:b]]), ids[a:b])
            at = ends[a:b][good]
            piece[at], origin[at] = ids[a:b][good], starts[a:b][good]

        places, found, word, at = [], [], np.arange(len(words)), word_ends
        while True:
            open_ = at > word_starts[word]
            word, at = word[open_], at[open_]
            if not len(at):
                break
            before, ids = origin[at], piece[at]
            normal = ids >= 0
            places.append(before[normal])
            found.append(ids[normal])
            for a, b in zip(before[~normal].tolist(), at[~normal].tolist()):
                places.append(np.arange(a, b))
                found.append(np.array([self.bytes[0 if v == ZERO_BYTE[0] else v] for v in text[a:b].tolist()]))
            at = before
        if not places:
            return [b""] * len(words)
        places, found = np.concatenate(places), np.concatenate(found)
        order = np.argsort(places)
        data = found[order].astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(places[order], np.append(word_starts, len(text)))).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _split(self, text: str) -> list[str]:
        """Parts of a text that are encoded on their own."""
        parts = []
        for word in WORD.findall(self.model.normalize(text)):
            if len(word) > LONG_WORD:
                cuts = [k for k in range(1, len(word)) if word[k - 1:k + 1] not in self.neighbours]
                parts += [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]
            else:
                parts.append(word)
        return parts

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of texts; words met before are looked up."""
        split = list(map(self._split, texts))
        if self.remembered > REMEMBERED_CHARS:
            self.words.clear()
            self.remembered = 0
        part, size = [], 0
        for word in set().union(*split) - self.words.keys():
            part.append(word)
            size += len(word) + WORD_CHARS
            if size >= MATCHED_CHARS:
                self._remember(part, size)
                part, size = [], 0
        self._remember(part, size)
        for words in split:
            yield b"".join(map(self.words.__getitem__, words))

    def _remember(self, words: list[str], size: int) -> None:
        if words:
            self.words.update(zip(words, self.encode_words(words)))
            self.remembered += size


class PieceTexts:
    """What every id spells."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts = [bytes([int(t[1:-1], 16)]) if pieces.is_byte(k) else t.encode()
                      for k, t in ((k, pieces.id_to_piece(k)) for k in range(pieces.get_piece_size()))]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts first."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def piece_texts(model: bytes) -> PieceTexts:
    """The worker's table of pieces, kept between tasks."""
    return PieceTexts(model)


@lru_cache(maxsize=2)
def piece_matcher(model: bytes) -> PieceMatcher:
    """The worker's matcher, kept between tasks."""
    return PieceMatcher(model)


def _groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts with some characters together (or one longer text), each with the row it starts at."""
    start, group, size = 0, [], 0
    for row, text in enumerate(column):
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield start, group
            start, group, size = row + 1, [], 0
    if group:
        yield start, group


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", keep: list[str] | None = None,
                  decoded_col: str | None = None) -> DataFrame:
    """Add ``piece_ids``, the SentencePiece ids of whole texts.

    A null or empty text has no pieces.  ``decoded_col`` names a column for the
    text that the ids spell, decoded in the same pass.  Columns of those names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    new = [T.StructField("piece_ids", T.ArrayType(T.IntegerType()))]
    new += [T.StructField(decoded_col, T.StringType())] if decoded_col else []
    kept = [c for c in (docs.columns if keep is None else keep) if c not in [f.name for f in new]]
    schema = T.StructType([*[docs.schema[c] for c in kept], *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _groups(batch.column(len(kept))):
                parts = list(piece_matcher(shared.value).encode(texts))
                bounds = np.cumsum([0, *map(len, parts)]) // 4
                ids = np.frombuffer(b"".join(parts), np.int32)
                columns = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))]
                if decoded_col:
                    spelt = piece_texts(shared.value)
                    columns.append(pa.array([spelt.decode(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.string()))
                rows = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *columns], names=schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("__text")).mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace ``piece_ids`` by the ``text`` that they spell."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    others = [f for f in encoded.schema.fields if f.name not in ("piece_ids", "text")]
    schema = T.StructType([*others, T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = piece_texts(shared.value)
            texts = [pieces.decode(ids.values.to_pylist()) for ids in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(*[F.col(f"`{f.name}`") for f in others], "piece_ids").mapInArrow(run, schema)
