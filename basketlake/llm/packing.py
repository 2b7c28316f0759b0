"""Pack tokenised documents into training sequences with little padding.

Documents longer than a sequence fill whole sequences; what is left of them,
and all shorter documents, are cut-stock items.  A histogram of their lengths
in ``UNIT``-token steps, counted over all documents, gives a linear program:
use as few sequences as possible.  Its columns are patterns (how many items
of each length share a sequence), generated on demand by a knapsack dynamic
program on the current prices.  Patterns are rounded down, the few items left
over are packed first-fit, and documents take the places of their length by
rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.shared_tables import stored
from basketlake.llm.tokens import text_encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
UNIT = 8
RANK_GROUPS = 64
MAX_PIVOTS = 4000


def cut_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
               sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """Every document's ids, ended by ``END_ID``, cut at multiples of ``sequence_tokens``.

    A row per piece: ``doc_id, start, length, ids_crc32, doc_tokens`` and the
    ids as little-endian 32-bit integers, or null without ``keep_ids``.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(model.value, special=True), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                data = encoder.encode(text.as_py() or "") + end
                for start in range(0, len(data), 4 * sequence_tokens):
                    part = data[start:start + 4 * sequence_tokens]
                    rows.append(row)
                    pieces.append((start // 4, len(part) // 4, zlib.crc32(part), len(data) // 4, part if keep_ids else None))
            columns = list(zip(*pieces))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *[pa.array(c, pa.int64()) for c in columns[:4]],
                 pa.array(columns[4], pa.binary())] if rows else [batch.column(0), *[pa.array([], pa.int64())] * 4, pa.array([], pa.binary())],
                names=names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How many items of each size to take so that their prices add up to the most."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = np.searchsorted(sizes, room, "right")
        if fits:
            values = prices[:fits] + best[room - sizes[:fits]]
            k = int(values.argmax())
            if values[k] > best[room] + 1e-12:
                best[room], chosen[room] = values[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return pattern


def cutting_patterns(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(times, {size: items})`` that together hold exactly the demanded items."""
    sizes = np.array(sorted(s for s in demand if demand[s] > 0), int)
    wanted = np.array([demand[s] for s in sizes], float)
    if not len(sizes):
        return []
    columns = np.diag(capacity // sizes).astype(float)
    inverse, amounts = np.diag(1 / np.diag(columns)), wanted / np.diag(columns)
    for _ in range(MAX_PIVOTS):
        prices = inverse.sum(axis=0)
        pattern = _best_pattern(prices, sizes, capacity)
        if prices @ pattern <= 1 + 1e-7:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        amounts = np.maximum(amounts - ratios[leaving] * change, 0)
        amounts[leaving] = ratios[leaving]
        inverse[leaving] /= change[leaving]
        others = np.arange(len(sizes)) != leaving
        inverse[others] -= change[others, None] * inverse[leaving]
        columns[:, leaving] = pattern

    left, patterns = wanted.astype(int), []
    for k in np.argsort(-amounts):
        used = np.flatnonzero(columns[:, k])
        items = columns[used, k].astype(int)
        times = min(int(amounts[k] + 1e-6), int((left[used] // items).min()))
        if times:
            left[used] -= times * items
            patterns.append((times, dict(zip(sizes[used].tolist(), items.tolist()))))
    while left.any():
        room, items = capacity, {}
        for k in range(len(sizes) - 1, -1, -1):
            count = min(int(left[k]), room // int(sizes[k]))
            if count:
                items[int(sizes[k])] = count
                left[k] -= count
                room -= count * int(sizes[k])
        patterns.append((1, items))
    return patterns


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """The pieces of :func:`cut_tokens` with their ``sequence_id`` and gapless ``offset`` there.

    Only documents longer than a sequence are cut.  A null or empty text is
    the end id alone.  Repeated rows and ids are packed as rows of their own.
    """
    spark = docs.sparkSession
    pieces = stored(cut_tokens(docs, tokenizer_json, id_col, text_col, sequence_tokens, keep_ids)
                    .withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    whole = F.col("length") == sequence_tokens
    items = pieces.filter(~whole).select("piece", "length", F.ceil(F.col("length") / UNIT).cast("int").alias("size"),
                                         F.pmod(F.xxhash64("piece"), F.lit(RANK_GROUPS)).alias("part"))
    counts = items.groupBy("size", "part").agg(F.count("*").alias("items"))
    demand = {r["size"]: r["items"] for r in counts.groupBy("size").agg(F.sum("items").alias("items")).collect()}

    places, sequences, taken = [], 0, dict.fromkeys(demand, 0)
    for times, pattern in cutting_patterns(demand, sequence_tokens // UNIT):
        for size, each in pattern.items():
            places.append((size, taken[size], taken[size] + times * each, each, sequences))
            taken[size] += times * each
        sequences += times
    slots = spark.createDataFrame(places, "size int, from_rank long, to_rank long, each long, first_sequence long")

    before = F.sum("items").over(Window.partitionBy("size").orderBy("part")) - F.col("items")
    ranked = (items.withColumn("own", F.row_number().over(Window.partitionBy("size", "part").orderBy("piece")) - 1)
              .join(counts.select("size", "part", before.alias("before")), ["size", "part"])
              .withColumn("rank", F.col("own") + F.col("before")))
    # One row per pattern and length: bounded by the histogram, not by the documents.
    placed = (ranked.join(F.broadcast(slots), "size").filter("rank >= from_rank and rank < to_rank")
              .withColumn("sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("each"))))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece")
    offsets = placed.select("piece", "sequence_id", (F.sum("length").over(order) - F.col("length")).alias("offset"))
    alone = pieces.filter(whole).select("piece", (F.col("piece") + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return pieces.join(offsets.union(alone), "piece").drop("piece")
