"""Near-duplicate documents by an LSH forest.

A document is its set of word shingles.  ``TREES`` trees each sort the
documents by another rotation of their MinHash signature; documents with a
common prefix of ``DEPTHS[0]`` values form a region.  Inside a region every
document is compared on its full set with those not linked yet, so no pair
list is ever written.  Equal sets are merged before, and regions with the same
members are compared once.

A region that holds too much for one task is settled in two steps.  Longer
prefixes cut it into small regions, which quickly link most of its near copies.
Then every document outside the region's largest linked group meets all others
of the region, block by block, so no pair of the region is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.shared_tables import stored
from basketlake.llm.text_arrays import FIRST, SECOND, mix, shingle_set, slices, with_text_columns, word_codes, word_hashes
from basketlake.operators.components import smallest_linked

TREES, VALUES = 16, 8
DEPTHS = (4, 6, 8, 12, 16, 32, 64, TREES * VALUES)
REGION_DOCUMENTS = 4096
REGION_SHINGLES = 2_000_000
MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, TREES * VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The shingle set of every text, in order."""
    for _, text, offsets in slices(column):
        hashes, firsts = word_hashes(text, offsets, word_codes())
        for start, end in zip(firsts[:-1], firsts[1:]):
            yield shingle_set(hashes[start:end], words)


def _signature(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (MULTIPLIERS[:, None] * shingles[None, start:start + 4096]).min(axis=1))
    return (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketches(docs: DataFrame, text_col: str, words: int) -> DataFrame:
    """Set size, a 128-bit print of the whole set and the MinHash signature per document."""
    def compute(column: pa.Array) -> list:
        sizes, prints, signatures = [], [], []
        for shingles in _sets(column, words):
            sizes.append(len(shingles))
            prints.append((mix(shingles * FIRST).sum(), mix(shingles * SECOND).sum()))
            signatures.append(_signature(shingles))
        a, b = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64).T
        flat = np.concatenate([np.zeros(0, np.int32), *signatures])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * len(MULTIPLIERS)), pa.array(flat))
        return [np.array(sizes, np.int64), a, b, lists]

    return with_text_columns(docs, text_col, "n_shingles long, print_a long, print_b long, signature array<int>", compute, ["id"])


def _regions(sketches: DataFrame, max_documents: int, max_shingles: int) -> tuple[DataFrame, DataFrame | None]:
    """``(region, id)``: documents to compare with each other, at the least depth that fits.

    The second table, ``(region, id, n_shingles)``, has the regions of the
    first depth that hold too much; it is None if all fit.
    """
    turned = F.concat("signature", "signature")
    chosen, crowded, whole = None, None, None
    for depth in DEPTHS:
        keys = F.array(*[F.xxhash64(F.lit(t), F.lit(depth), F.slice(turned, t * VALUES + 1, depth)) for t in range(TREES)])
        placed = sketches.select("id", "n_shingles", F.posexplode(keys).alias("tree", "region"))
        if crowded is not None:
            placed = placed.join(crowded.select("id", "tree"), ["id", "tree"], "left_semi")
        members = F.struct(*[F.bit_xor(F.xxhash64(F.lit(seed), "id")) for seed in (1, 2)])
        sizes = placed.groupBy("region").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"), members.alias("members"))
        sizes = stored(sizes.filter("n > 1"), "region-sizes")
        fits = (F.col("n") == 2) | (F.col("n") <= max_documents) & (F.col("weight") <= max_shingles)
        once = sizes.filter(fits).groupBy("n", "members").agg(F.min("region").alias("region")).select("region")
        found = placed.join(once, "region").select("region", "id")
        chosen = found if chosen is None else chosen.union(found)
        large = sizes.filter(~fits)
        if large.isEmpty():
            break
        crowded = stored(placed.join(large.select("region"), "region").select("id", "n_shingles", "tree", "region"), "crowded-regions")
        whole = crowded if whole is None else whole
    return chosen, None if whole is None else whole.select("region", "id", "n_shingles")


def _blocks(crowded: DataFrame, labels: DataFrame, max_documents: int, max_shingles: int) -> DataFrame:
    """``(region, id, known)``: blocks in which all pairs of crowded regions meet that are not linked yet.

    ``labels`` names the linked group of each linked document.  A region's
    largest group and the rest are dealt into parts of half a task each.  Every
    part of the rest meets every other part; parts of the largest group do not
    meet each other.
    """
    def parts(n: str, weight: str) -> Column:
        return F.ceil(F.greatest(2 * F.col(n) / max_documents, 2 * F.col(weight) / max_shingles))

    known = stored(crowded.hint("merge").join(labels.withColumnRenamed("node", "id"), "id", "left")
                   .select("region", "id", "n_shingles", F.coalesce("label", "id").alias("known")), "known-groups")
    groups = known.groupBy("region", "known").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"))
    regions = (groups.groupBy("region").agg(F.max(F.struct("n", "weight", "known")).alias("most"), F.sum("n").alias("n"),
                                            F.sum("weight").alias("weight"))
               .select("region", F.col("most.known").alias("main"), F.col("most.n").alias("main_n"), F.col("most.weight").alias("main_weight"),
                       (F.col("n") - F.col("most.n")).alias("rest_n"), (F.col("weight") - F.col("most.weight")).alias("rest_weight"))
               .filter("rest_n > 0")
               .select("region", "main", parts("main_n", "main_weight").alias("mains"), parts("rest_n", "rest_weight").alias("rests")))
    # Each of these regions holds more than a task, so they are few.
    dealt = known.join(F.broadcast(regions), "region")
    draw, in_main = F.xxhash64("id", "region"), F.col("known") == F.col("main")
    dealt = dealt.withColumn("part", F.when(in_main, F.col("rests") + F.pmod(draw, "mains")).otherwise(F.pmod(draw, "rests")))
    others = F.sequence(F.lit(0).cast("long"), F.when(in_main, F.col("rests")).otherwise(F.col("rests") + F.col("mains")) - 1)
    return (dealt.withColumn("other", F.explode(others)).filter("other != part")
            .select(F.xxhash64("region", F.least("part", "other"), F.greatest("part", "other")).alias("region"), "id", "known"))


def link_sets(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """``(member, first member)`` of every group of sets linked by ``percent`` Jaccard similarity.

    Each set met is compared with all sets not reached yet, so the groups are
    those of all pairs.  Sets with the same number in ``known`` are linked
    already: they are not compared, and get no link of their own.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    bounds = np.cumsum([0, *sizes])
    marked = np.zeros(flat.max() + 1 if len(flat) else 0, np.int32)
    left, links = np.arange(len(sets)), []
    known = left if known is None else known
    values = flat
    while len(left) > 1:
        first, queue = left[0], [left[0]]
        left = left[1:]
        values = values[sizes[first]:]
        reached = known[left] == known[first]
        while True:
            if reached.any():
                queue += list(left[reached])
                values = values[np.repeat(~reached, sizes[left])]
                left = left[~reached]
            if not queue or not len(left):
                break
            own = flat[bounds[queue[-1]]:bounds[queue[-1] + 1]]
            size = sizes[queue.pop()]
            marked[own] = 1
            common = np.add.reduceat(marked[values], np.cumsum(sizes[left]) - sizes[left])
            marked[own] = 0
            reached = 100 * common >= percent * (size + sizes[left] - common)
            if reached.any():
                links += [(k, first) for k in left[reached]]
                reached = np.isin(known[left], known[left[reached]])
    return links


def _links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within regions, from rows ``(region, id, known, text)``; rows with the same ``known`` are linked already."""
    id_type = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, ids, sets, groups = None, [], [], []

        def linked() -> Iterator[pa.RecordBatch]:
            pairs = link_sets(sets, percent, np.unique(groups, return_inverse=True)[1]) if len(sets) > 1 else []
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array([ids[k] for k in side], kind) for side in zip(*pairs)], names=["a", "b"])

        for batch in batches:
            kind = batch.column(1).type
            for key, id_, group, shingles in zip(*[batch.column(k).to_pylist() for k in range(3)], _sets(batch.column(3), words)):
                if key != region:
                    yield from linked()
                    region, ids, sets, groups = key, [], [], []
                ids.append(id_)
                sets.append(shingles)
                groups.append(group)
        yield from linked()

    return (texts.repartition("region").sortWithinPartitions("region")
            .mapInArrow(run, f"a {id_type}, b {id_type}"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
                    max_documents: int = REGION_DOCUMENTS, max_shingles: int = REGION_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Words are split at ASCII white space and compared with A-Z in lower case;
    a text of fewer than ``words`` words is one shingle.  Documents are linked
    when their sets' Jaccard similarity is ``percent`` or more, and
    ``component_id`` is the smallest id reachable over links.  Texts without
    words (null, empty, white space) are linked with nothing.  Rows sharing an
    id count as one document; rows without an id are never linked and kept.
    """
    whole = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(whole, "text", words), "sketches")
    usable = sketches.filter("n_shingles > 0 and id is not null")
    same = ["print_a", "print_b", "n_shingles"]
    classes = stored(usable.groupBy(*same).agg(F.min("id").alias("first")), "equal-sets")

    # Merge joins at every size: both sides grow with the documents.
    firsts = usable.join(classes.select(F.col("first").alias("id")).hint("merge"), "id", "left_semi")
    regions, crowded = _regions(firsts, max_documents, max_shingles)

    def linked(regions: DataFrame) -> DataFrame:
        texts = stored(regions.distinct(), "regions").hint("merge").join(whole, "id").select("region", "id", "known", "text")
        return stored(_links(texts, words, percent), "near-links")

    labels = smallest_linked(linked(regions.withColumn("known", F.col("id"))), "a", "b")
    if crowded is not None:
        more = linked(_blocks(crowded, labels, max_documents, max_shingles))
        labels = smallest_linked(labels.toDF("a", "b").union(more), "a", "b")
    labels = labels.select(F.col("node").alias("first"), "label")

    known = classes.join(labels, "first", "left").select(*same, F.coalesce("label", "first").alias("label"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("label", "id"))
    return (sketches.select("id", *same).join(known, same, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
