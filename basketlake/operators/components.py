"""Connected components of links, each named by its smallest node.

Links are rewired towards smaller nodes until every node is linked to the
smallest one of its component: in turn, a node's larger neighbours are linked
to its smallest neighbour, and its smaller neighbours too.  This takes about
as many rounds as the logarithm of the longest chain.  Every round is written
as a reliable checkpoint in the session's checkpoint folder, so lineage stays
short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.session import checkpoint_root


def smallest_linked(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, label)`` for every linked node; ``label`` is the smallest node it can reach.

    Links with a null end, and of a node to itself, say nothing.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("label")).distinct().checkpoint())
    mark = _mark(edges)
    while True:
        both = edges.union(edges.select("label", "node"))
        lowest = both.groupBy("node").agg(F.min("label").alias("low")).select("node", F.least("node", "low").alias("low"))
        upward = (both.filter("label > node").join(lowest, "node")
                  .select(F.col("label").alias("node"), F.col("low").alias("label")).distinct())
        lowest = upward.groupBy("node").agg(F.min("label").alias("low"))
        downward = upward.join(lowest, "node").filter("label != low").select(F.col("label").alias("node"), F.col("low").alias("label"))
        edges = downward.union(lowest).distinct().checkpoint()
        before, mark = mark, _mark(edges)
        if mark == before:
            return edges


def _mark(edges: DataFrame) -> tuple:
    """A digest of all links, to see whether a round changed any."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first())


def connected_components(nodes: DataFrame, links: DataFrame, node: str, via: str) -> DataFrame:
    """``(node, label)`` for every node, linked to others through shared ``via`` values.

    ``label`` is the smallest node of its component.
    """
    first = links.groupBy(via).agg(F.min(node).alias("__first"))
    labels = smallest_linked(links.join(first, via), node, "__first").withColumnRenamed("node", node)
    return (nodes.select(node).join(labels, node, "left")
            .select(node, F.coalesce("label", node).alias("label")))
