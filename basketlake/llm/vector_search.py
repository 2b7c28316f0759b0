"""Exact top-k inner products by dual-tree search over cover trees.

Vectors are dealt into blocks and queries into groups, and every block meets
every group in one task.  There both are indexed as cover trees: a node's
children are centres picked farthest-first, so they are at least as far apart
as any point is from its centre.  The two trees are descended together: a pair
of nodes is left out once the best score that their covering radii allow is
below the worst k-th score of the node's queries.  Blocks' winners are then
ranked together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 16_384
GROUP_QUERIES = 2_048
LEAF, CHILDREN = 128, 16


@dataclass
class Node:
    """Points within ``radius`` of ``centre``; ``members`` are row numbers, given at leaves."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, members: np.ndarray | None = None, leaf: int = LEAF) -> Node:
    """Index the rows of ``points``."""
    members = np.arange(len(points)) if members is None else members
    own = points[members]
    gaps = np.linalg.norm(own - own[0], axis=1)
    node = Node(own[0], float(gaps.max()), members)
    if len(members) <= leaf or node.radius == 0:
        return node
    nearest = np.zeros(len(members), int)
    for k in range(1, CHILDREN):
        far = int(gaps.argmax())
        if gaps[far] == 0:
            break
        distance = np.linalg.norm(own - own[far], axis=1)
        closer = distance < gaps
        nearest[closer], gaps[closer] = k, distance[closer]
    node.children = [cover_tree(points, members[nearest == k], leaf) for k in range(nearest.max() + 1) if (nearest == k).any()]
    return node


def _reachable(a: Node, b: Node) -> float:
    """No inner product between the two nodes' points is above this."""
    long_a, long_b = float(np.linalg.norm(a.centre)), float(np.linalg.norm(b.centre))
    furthest = (long_a + a.radius) * (long_b + b.radius)
    # The last terms cover rounding.
    return float(a.centre @ b.centre) + furthest - long_a * long_b + 0.5 + 1e-12 * furthest


def best_matches(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of each query's ``k`` best vectors, ties to the smaller row; row -1 where there are fewer."""
    scores, rows = np.full((len(queries), k), np.iinfo(np.int64).min), np.full((len(queries), k), -1)
    # Floating-point products are exact, and fast, as long as no sum exceeds 53 bits.
    largest = np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
    asked, data = (x.astype(np.float64 if largest < 1 << 52 else np.int64) for x in (queries, vectors))

    def compare(group: np.ndarray, members: np.ndarray) -> None:
        found = (asked[group] @ data[members].T).astype(np.int64)
        better = (found >= scores[group, :1]).any(axis=1)
        group, found = group[better], found[better]
        all_scores = np.concatenate([scores[group], found], axis=1)
        all_rows = np.concatenate([rows[group], np.broadcast_to(members, found.shape)], axis=1)
        best = np.lexsort((-all_rows, all_scores), axis=1)[:, -k:]
        scores[group], rows[group] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_rows, best, 1)

    def visit(group: Node, node: Node) -> None:
        """Compare two nodes' points, unless none can reach the worst k-th score of the group's queries."""
        if _reachable(group, node) < scores[group.members, 0].min():
            return
        if group.children and (not node.children or group.radius >= node.radius):
            for child in group.children:
                visit(child, node)
        elif node.children:
            for child in sorted(node.children, key=lambda child: -_reachable(group, child)):
                visit(group, child)
        else:
            compare(group.members, node.members)

    visit(cover_tree(queries, leaf=32), cover_tree(vectors))
    return rows, scores


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Components as ``floor(scale * x)``; null if the vector or any component is null or not finite."""
    numbers = F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, numbers)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` highest integer inner products.

    Both tables are ``(vec_id, vector)`` with whole-number components.  Ties go
    to the smaller id; a vector never matches a query of its own id.  Rows with
    a null id or vector take no part, vectors meet only those of their length,
    and of rows sharing an id the largest vector counts.
    """
    def sound(df: DataFrame) -> DataFrame:
        return (df.filter("vec_id is not null and size(vector) > 0").groupBy("vec_id").agg(F.max("vector").alias("vector"))
                .withColumn("width", F.size("vector")))

    vectors, queries = sound(vectors), sound(queries)
    blocks = vectors.count() // block_vectors + 1
    groups = queries.count() // GROUP_QUERIES + 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("part", spread(groups))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("block", spread(blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        right = right.sort_by("vec_id")
        own, ids = (t["vec_id"].to_numpy() for t in (left, right))
        rows = [np.stack(t["vector"].to_numpy()) for t in (left, right)]
        found, scores = best_matches(*rows, k + 1)
        asked_by = np.repeat(own, k + 1)
        matched = ids[found.ravel()]
        keep = (found.ravel() >= 0) & (matched != asked_by)
        return pa.table([asked_by[keep], matched[keep], scores.ravel()[keep]], names=names)

    keys = ["width", "block", "part"]
    best = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
