"""Texts of an Arrow batch as flat byte arrays, with vectorised word hashes.

Operators that must look at every character of a corpus read the UTF-8
bytes of a whole slice of texts at once instead of looping over characters.
A slice holds at most ``SLICE_BYTES`` of text (or one longer text), so the
working memory of a task does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Compute = Callable[[pa.Array], "Sequence[np.ndarray | pa.Array]"]

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
FIRST, SECOND, THIRD = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93))

# ASCII white space that separates words: space and tab to carriage return.
WORD_SPACE = b" \t\n\x0b\x0c\r"

_powers: dict[str, np.ndarray] = {}


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive rows; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    rows = len(column)
    if not rows:
        return
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + rows + 1]
    text = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        yield start, text[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * FIRST
    values = (values ^ (values >> np.uint64(27))) * SECOND
    return values ^ (values >> np.uint64(31))


def _table(name: str, base: int, size: int) -> np.ndarray:
    """Powers of an odd base modulo 2^64."""
    if name not in _powers or len(_powers[name]) < size:
        steps = np.full(max(size, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name]


def word_codes(lower: bool = True) -> np.ndarray:
    """Per byte its value plus one, zero for white space; A-Z as a-z if ``lower``."""
    codes = np.arange(1, 257, dtype=np.uint64)
    if lower:
        codes[ord("A"):ord("Z") + 1] += np.uint64(32)
    codes[list(WORD_SPACE)] = 0
    return codes


def word_hashes(text: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and where each text's words start among them.

    A word is a run of bytes with a non-zero code within one text.  Its hash
    is a polynomial over the run, so equal words hash alike wherever they are.
    """
    if not len(text):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    values = codes[text]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), firsts
    inverse = pow(int(BASE), -1, 1 << 64)
    sums = np.add.reduceat(values * _table("up", int(BASE), len(text))[:len(text)], starts)
    return mix(sums * _table("down", inverse, len(text))[starts]), firsts


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        runs = runs * THIRD + words[k:len(words) - size + 1 + k]
    return np.unique(mix(runs + np.uint64(size)))


def with_text_columns(docs: DataFrame, text_col: str, fields: str, compute: Compute,
                      keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with columns computed from whole texts, batch by batch on the executors.

    ``compute`` gets the text column of a batch and returns one array per
    field.  ``keep`` lists the columns of ``docs`` to return (default: all);
    a column named like a new field is replaced.
    """
    new = T.StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    schema = T.StructType([docs.schema[c] for c in kept] + new.fields)
    text_at = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(k) for k in range(text_at)]
            columns += [pa.array(values) if not isinstance(values, pa.Array) else values
                        for values in compute(batch.column(text_at))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("__text")).mapInArrow(run, schema)


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values[start:end]`` for many ranges at once; an empty range sums to 0."""
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return totals[np.maximum(ends, starts)] - totals[starts]
