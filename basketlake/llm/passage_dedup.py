"""Drop passages that another document with a smaller id also holds.

Every word of the corpus starts a suffix, and the suffix tree over all of them
shows the repeats: a node at a depth of ``words`` or more with several leaves.
The tree is built in parts that each fit one task.  A suffix goes to the part
of its first words, and common beginnings are followed to more words than rare
ones, so that parts are of similar size.  Within a part the suffixes are sorted
by their first ``words`` words; equal neighbours are the leaves of one deep
node.  Repeats that continue over several suffixes join to one passage.

Suffixes travel as 64-bit hashes, in sorted blocks of one per document chunk
and part, each distinct one once.  Two different passages are confused only if
they share part and hash, about once in 10^13 words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake.llm.chunks import CHUNK_BYTES, from_bytes, merged, pack_pairs, text_chunks, to_bytes, unpack_pairs
from basketlake.llm.shared_tables import stored
from basketlake.llm.text_arrays import THIRD, mix, slices, word_codes, word_hashes

WORDS = 13
PART_BYTES = 16 << 20
SAMPLED_PER_PART = 32
# Depth in words of a suffix's upper tree levels, and the bits each gives to its path.
LEVELS = ((1, 16), (2, 12), (4, 12), (8, 12))
NO_ID = np.iinfo(np.int64).max
NEW = ("n_words", "n_removed", "removed")


def suffixes(hashes: np.ndarray, firsts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(places, keys, paths)`` of all suffixes of at least ``words`` words.

    A key stands for the suffix's first ``words`` words.  Paths order the
    suffixes by their way down the tree, shorter beginnings first.
    """
    if len(hashes) < words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    count = len(hashes) - words + 1
    bits = dict(LEVELS)
    run, path, free = hashes[:count].copy(), np.zeros(count, np.uint64), 64
    for depth in range(1, words + 1):
        if depth > 1:
            run = run * THIRD + hashes[depth - 1:depth - 1 + count]
        if depth in bits and depth < words:
            free -= bits[depth]
            path |= (mix(run) >> np.uint64(64 - bits[depth])) << np.uint64(free)
    keys = mix(run)
    path |= keys >> np.uint64(64 - free)
    places = np.arange(count)
    whole = places + words <= firsts[np.searchsorted(firsts, places, "right")]
    return places[whole], keys[whole], path[whole]


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return pc.fill_null(column, int(NO_ID)).to_numpy()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, rows in text_chunks(batches, 1, CHUNK_BYTES):
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([to_bytes(rows)], pa.binary())], names=["chunk", "rows"])


def _part_bounds(texts: DataFrame, words: int) -> np.ndarray:
    """The paths at which the tree is cut: one for every ``PART_BYTES`` of text, from a sample of suffixes."""
    rows, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    parts = (size or 0) // PART_BYTES + 1
    if parts == 1:
        return np.zeros(0, np.uint64)
    codes = word_codes(lower=False)
    share = min(1.0, 4 * SAMPLED_PER_PART * parts / rows)
    taken = 8 * SAMPLED_PER_PART * parts / (size * share)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(1)
        for batch in batches:
            for _, text, offsets in slices(batch.column(0)):
                paths = suffixes(*word_hashes(text, offsets, codes), words)[2]
                paths = paths[draw.random(len(paths)) < taken]
                yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64))], names=["path"])

    drawn = texts.select("text").sample(share, seed=1).mapInArrow(sampled, "path long").toArrow().column(0)
    paths = np.sort(drawn.to_numpy().view(np.uint64))
    return np.unique(paths[np.arange(1, parts) * len(paths) // parts]) if len(paths) else paths


def _deep_nodes(part: pa.Table) -> pa.Table:
    """The repeats of one part of the tree: for every chunk, its suffixes that a smaller id also holds."""
    chunks = part.column("chunk").to_pylist()
    blocks = [unpack_pairs(block) for block in part.column("block").to_pylist()]
    keys, ids = merged(np.concatenate([k for k, _ in blocks]), np.concatenate([i for _, i in blocks]), np.minimum)
    answers = []
    for own_keys, own_ids in blocks:
        first = ids[np.searchsorted(keys, own_keys)]
        earlier = first < own_ids
        answers.append(pack_pairs(own_keys[earlier], first[earlier]))
    return pa.table({"chunk": pa.array(chunks, pa.int64()), "block": pa.array(answers, pa.binary())})


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """All rows and columns of ``docs``, without words that lie in a passage repeated from a smaller id.

    A passage is a run of ``words`` or more words; words are separated by
    ASCII white space.  The words that stay are joined by single spaces in
    ``text_col``.  Adds ``n_words`` (before), ``n_removed`` and ``removed``
    (places and lengths of the passages taken out, in words), in place of
    columns so named.  Passages are judged on the texts as given.  A null text
    has no words and becomes empty.  Rows that share an id take nothing from
    each other; a null id counts as the largest.
    """
    names = [c for c in docs.columns if c not in NEW]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names)
                                                       if c != text_col]).alias("others"))
    bounds, codes = _part_bounds(texts, words), word_codes(lower=False)
    chunked = stored(texts.mapInArrow(_chunks, "chunk long, rows binary"), "passage-chunks")

    def blocks_of(chunk: int, held: list) -> pa.RecordBatch:
        keys, parts, ids = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(parts, kind="stable")
        edges = np.searchsorted(parts[order], np.arange(len(bounds) + 2))
        found = [k for k in range(len(bounds) + 1) if edges[k] < edges[k + 1]]
        blocks = [pack_pairs(*merged(keys[rows], ids[rows], np.minimum)) for rows in (order[edges[k]:edges[k + 1]] for k in found)]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array([chunk] * len(found), pa.int64()),
                                           pa.array(blocks, pa.binary())], names=["part", "chunk", "block"])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = from_bytes(data), []
                ids = _ids(rows.column("id"))
                for row, text, offsets in slices(rows.column("text")):
                    hashes, firsts = word_hashes(text, offsets, codes)
                    places, keys, paths = suffixes(hashes, firsts, words)
                    owners = np.searchsorted(firsts, places, "right") - 1 + row
                    held.append((keys, np.searchsorted(bounds, paths, "right").astype(np.int32), ids[owners]))
                yield blocks_of(chunk, held)

    blocks = chunked.mapInArrow(dealt, "part int, chunk long, block binary")
    repeats = blocks.groupBy("part").applyInArrow(_deep_nodes, "chunk long, block binary")

    new = T.StructType.fromDDL("text string, n_words long, n_removed long, removed array<struct<start: long, length: long>>")
    result = T.StructType([texts.schema["others"], *new.fields])

    def cut(chunk: pa.Table, found: pa.Table) -> pa.Table:
        rows = from_bytes(chunk.column("rows")[0])
        ids = _ids(rows.column("id"))
        known = [unpack_pairs(block) for block in found.column("block").to_pylist()]
        hashed = []
        for row, text, offsets in slices(rows.column("text")):
            hashes, firsts = word_hashes(text, offsets, codes)
            places, keys, _ = suffixes(hashes, firsts, words)
            hashed.append((row, text, offsets, firsts, places, keys, ids[np.searchsorted(firsts, places, "right") - 1 + row]))
        keys, first = merged(np.concatenate([k for k, _ in known] + [h[5] for h in hashed]),
                                np.concatenate([i for _, i in known] + [h[6] for h in hashed]), np.minimum)
        texts, totals, gone, spans = [], [], [], []
        for row, text, offsets, firsts, places, own, owners in hashed:
            change = np.zeros(firsts[-1] + 1, np.int64)
            starts = places[first[np.searchsorted(keys, own)] < owners]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + words, -1)
            stays = np.cumsum(change)[:-1] == 0
            data = text.tobytes()
            for k in range(len(offsets) - 1):
                said, keep = data[offsets[k]:offsets[k + 1]].split(), stays[firsts[k]:firsts[k + 1]]
                totals.append(len(said))
                gone.append(len(said) - int(keep.sum()))
                edges = np.flatnonzero(np.diff(np.concatenate([[True], keep, [True]]))).tolist() if gone[-1] else []
                spans.append([{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2])])
                texts.append(b" ".join(compress(said, keep.tolist()) if gone[-1] else said).decode())
        return pa.table([rows.column("others"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()),
                         pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))], names=result.names)

    cleaned = chunked.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(cut, result)
    kept = [F.col("text").alias(c) if c == text_col else F.col(f"others.c{k}").alias(c) for k, c in enumerate(names)]
    return cleaned.select(*kept, *NEW)
