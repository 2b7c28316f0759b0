"""Documents in compressed chunks, and sorted whole numbers as compact blocks.

Operators that count over the whole corpus treat some megabytes of text at a
time.  A chunk is one row of a table: its documents, as a compressed Arrow
stream.  What chunks tell each other travels as blocks of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

CHUNK_BYTES = 8 << 20


def text_chunks(batches: Iterator[pa.RecordBatch], column: int, limit: int) -> Iterator[tuple[int, pa.Table]]:
    """Numbered runs of rows with about ``limit`` bytes in a text column; a longer text is a chunk of its own."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        start = 0
        for row, length in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
            if size and size + length > limit:
                held.append(batch.slice(start, row - start))
                yield number, pa.Table.from_batches(held).combine_chunks()
                number, held, size, start = number + 1, [], 0, row
            size += length
        held.append(batch.slice(start))
    if held:
        yield number, pa.Table.from_batches(held).combine_chunks()


def to_bytes(table: pa.Table) -> bytes:
    """A table as a compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(data: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(data.as_buffer()).read_all().combine_chunks()


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers as compressed planes of equal-weight bytes; small numbers take little room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given, as unsigned ones."""
    count = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], count * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel()


def pack_pairs(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Sorted unsigned keys, each with a signed number, as one block."""
    lowest = values.min() if len(values) else np.int64(0)
    head = pack(np.diff(keys, prepend=np.uint64(0)))
    return (len(head).to_bytes(8, "little") + int(lowest).to_bytes(8, "little", signed=True) + head
            + pack(values.view(np.uint64) - lowest.astype(np.int64).view(np.uint64)))


def unpack_pairs(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    size, lowest = int.from_bytes(block[:8], "little"), np.int64(int.from_bytes(block[8:16], "little", signed=True))
    return (np.cumsum(unpack(block[16:16 + size]), dtype=np.uint64),
            (unpack(block[16 + size:]) + lowest.view(np.uint64)).view(np.int64))


def merged(keys: np.ndarray, values: np.ndarray, how: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, with the values of each put together by ``how``."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[heads], how.reduceat(values, heads)
