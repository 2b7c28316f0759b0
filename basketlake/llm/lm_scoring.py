"""Cross-entropy difference between a target and a background language model.

Both models are interpolated bigram models of the same order, smoothing and
vocabulary.  Every different word and word pair of the corpus has its own
count, under a 64-bit hash.  Documents are read in chunks of bounded size.  A
chunk sends its sorted hashes and counts as one compact block to each range of
hashes; the task of a range adds them up over all chunks and returns the totals
in the same order.  So no task needs a whole model.  A document's score is the
mean difference of its words' losses under the two models; lower means closer
to the target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake.llm.chunks import CHUNK_BYTES, from_bytes, pack, text_chunks, to_bytes, unpack
from basketlake.llm.shared_tables import stored
from basketlake.llm.text_arrays import THIRD, mix, slices, sums, word_codes, word_hashes

PAIR_WEIGHT = 0.6
# Words of text for every range of hashes.
PART_WORDS = 2_000_000
PAIR = np.uint64(1)


class _Ngrams:
    """Different words and pairs of some texts, and where they stand.

    ``keys`` are sorted hashes; the lowest bit tells pairs from single words.
    """

    def __init__(self, column: pa.Array):
        hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, text, offsets in slices(column):
            words, firsts = word_hashes(text, offsets, word_codes())
            hashes.append(words)
            sizes.append(np.diff(firsts))
        words, self.sizes = np.concatenate(hashes), np.concatenate(sizes)
        self.ends = np.cumsum(self.sizes)
        follows = np.ones(len(words), bool)
        follows[(self.ends - self.sizes)[self.sizes > 0]] = False
        self.second = np.flatnonzero(follows)
        pairs = mix(words[self.second - 1] * THIRD + words[self.second]) | PAIR
        self.keys, at = np.unique(np.concatenate([words & ~PAIR, pairs]), return_inverse=True)
        self.word_at, self.pair_at = at[:len(words)], at[len(words):]

    def counts(self, wanted: np.ndarray) -> list[np.ndarray]:
        """How often each key occurs in the wanted texts, and in all."""
        member = np.repeat(wanted, self.sizes)
        inside = np.concatenate([self.word_at[member], self.pair_at[member[self.second]]])
        return [np.bincount(at, minlength=len(self.keys)) for at in (inside, np.concatenate([self.word_at, self.pair_at]))]

    def losses(self, counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
        """Loss of every word under one interpolated bigram model, given the corpus-wide counts of the keys."""
        # The same prior weight relative to its size for every model.
        prior = 0.1 * max(total, 1) / max(vocabulary, 1)
        words = counts[self.word_at]
        chance = (words + prior) / (total + prior * vocabulary)
        context, alone = words[self.second - 1], chance[self.second]
        follows = counts[self.pair_at] / np.maximum(context, 1)
        chance[self.second] = np.where(context > 0, PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * alone, alone)
        return -np.log(chance)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts, marks of target texts and further columns in chunks, with the number of words in target texts and in all."""
    for number, rows in text_chunks(batches, 0, CHUNK_BYTES):
        sizes = np.concatenate([np.zeros(0, np.int64), *[np.diff(word_hashes(text, offsets, word_codes())[1])
                                                         for _, text, offsets in slices(rows.column("text"))]])
        totals = [int(sizes[rows.column("target").to_numpy()].sum()), int(sizes.sum())]
        yield pa.RecordBatch.from_arrays([pa.array([number]), *[pa.array([n]) for n in totals], pa.array([to_bytes(rows)], pa.binary())],
                                         names=["chunk", "target", "background", "rows"])


def _blocks(parts: int):
    """The counts of every chunk, one block for each range of hashes."""
    edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = from_bytes(data)
                own = _Ngrams(rows.column("text"))
                cuts = np.searchsorted(own.keys, edges)
                columns = [np.split(c, cuts) for c in (np.diff(own.keys, prepend=np.uint64(0)), *own.counts(rows.column("target").to_numpy()))]
                # Each block starts from its first key itself, not from the last one of the block before.
                for part, keys in enumerate(np.split(own.keys, cuts)):
                    columns[0][part][:1] = keys[:1]
                found = [k for k in range(parts) if len(columns[0][k])]
                yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(found), pa.int64()), pa.array(found, pa.int32()),
                                                  *[pa.array([pack(c[k]) for k in found], pa.binary()) for c in columns]],
                                                 names=["chunk", "part", "keys", "target", "background"])

    return run


def _added_up(part: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Keys of one range with their totals; for every key of every block its place, and where blocks end."""
    blocks = [np.cumsum(unpack(block), dtype=np.uint64) for block in part.column("keys").to_pylist()]
    keys, at = np.unique(np.concatenate(blocks), return_inverse=True)
    totals = [np.bincount(at, weights=np.concatenate([unpack(block) for block in part.column(name).to_pylist()])).astype(np.int64)
              for name in ("target", "background")]
    return keys, at, totals, np.cumsum([len(block) for block in blocks])[:-1]


def _answers(part: pa.Table) -> pa.Table:
    """For every chunk the totals of its own keys, in their order; the first row also has the number of different words."""
    keys, at, totals, ends = _added_up(part)
    words = np.zeros(len(part), np.int64)
    words[0] = np.count_nonzero(keys & PAIR == 0)
    return pa.table([part.column("chunk"), part.column("part"), pa.array(words),
                     *[pa.array([pack(own) for own in np.split(total[at], ends)], pa.binary()) for total in totals]],
                    names=["chunk", "part", "words", "target", "background"])


def _table(part: pa.Table) -> pa.Table:
    keys, _, totals, _ = _added_up(part)
    return pa.table([pa.array((keys & PAIR).astype(np.int32) + 1), pa.array(keys.view(np.int64)), *map(pa.array, totals)],
                    names=["length", "ngram", "target", "background"])


def _counted(docs: DataFrame, text_col: str, target_col: str, kept: list[str]) -> tuple[DataFrame, list[int], DataFrame]:
    """Documents in chunks, the words in target documents and in all, and the chunks' blocks of counts."""
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(kept)])
    rows = docs.select(F.col(f"`{text_col}`").alias("text"), F.coalesce(F.col(f"`{target_col}`"), F.lit(False)).alias("target"), others.alias("kept"))
    chunks = stored(rows.mapInArrow(_chunks, "chunk long, target long, background long, rows binary"), "scoring-chunks")
    totals = [n or 0 for n in chunks.agg(F.sum("target"), F.sum("background")).first()]
    blocks = chunks.select("chunk", "rows").mapInArrow(_blocks(totals[1] // PART_WORDS + 1),
                                                       "chunk long, part int, keys binary, target binary, background binary")
    return chunks.select("chunk", "rows"), totals, blocks


def count_ngrams(docs: DataFrame, text_col: str = "text", target_col: str = "target") -> DataFrame:
    """``length, ngram, target, background``: counts over target documents and over all documents.

    ``length`` is 1 for single words and 2 for pairs, ``ngram`` a hash of the words.
    """
    return _counted(docs, text_col, target_col, [])[2].groupBy("part").applyInArrow(
        _table, "length int, ngram long, target long, background long")


def score_documents(docs: DataFrame, text_col: str = "text", target_col: str = "target",
                    keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``target_loss``, ``background_loss`` (nats per word) and their difference ``score``.

    The background model counts all documents, the target model those with a
    true ``target_col`` (null counts as false).  A text without words, or null,
    has null losses and score.  Columns of the same names are replaced.
    """
    new = T.StructType.fromDDL("n_words long, target_loss double, background_loss double, score double")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    chunks, totals, blocks = _counted(docs, text_col, target_col, kept)
    answers = stored(blocks.groupBy("part").applyInArrow(_answers, "chunk long, part int, words long, target binary, background binary"), "ngram-counts")
    vocabulary = answers.agg(F.sum("words")).first()[0] or 0
    others = T.StructType([T.StructField("_", T.IntegerType(), False), *[T.StructField(f"c{k}", docs.schema[c].dataType) for k, c in enumerate(kept)]])
    result = T.StructType([T.StructField("kept", others), *new.fields])

    def score(chunk: pa.Table, known: pa.Table) -> pa.Table:
        rows = from_bytes(chunk.column("rows")[0])
        own, known = _Ngrams(rows.column("text")), known.sort_by("part")
        losses = []
        for name, total in zip(("target", "background"), totals):
            counts = np.concatenate([np.zeros(0, np.uint64), *map(unpack, known.column(name).to_pylist())]).view(np.int64)
            losses.append(sums(own.losses(counts, total, vocabulary), own.ends - own.sizes, own.ends) / np.maximum(own.sizes, 1))
        empty = own.sizes == 0
        columns = [pa.array(x.round(9), mask=empty) for x in (*losses, losses[0] - losses[1])]
        return pa.table([rows.column("kept"), pa.array(own.sizes), *columns], names=result.names)

    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, result)
    return scored.select(*[F.col(f"kept.c{k}").alias(c) for k, c in enumerate(kept)], *new.names)
