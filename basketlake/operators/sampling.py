"""Sampling rows of a parent table and Bernoulli samples.

``dense_index`` numbers the rows of a table 0..n-1 by key without a global
sort in one task: keys are hashed into a fixed number of buckets, rows are
numbered by key within each bucket, and each bucket is offset by the sizes
of the buckets before it (one small row per bucket).  The numbering depends
only on the keys, never on partitioning.

``pick_parents`` gives every child row one uniformly drawn parent, with
replacement: the child draws an index in [0, n) and joins the indexed
parent on it (an equi-join, no cartesian product).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.operators.ranking import attach_single_row

_BUCKETS = 1024


def key_bucket(key: Column, buckets: int = _BUCKETS) -> Column:
    """Stable bucket of a key from its MD5 (same in any engine)."""
    return F.pmod(F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def dense_index(df: DataFrame, key: str, index_col: str = "idx", buckets: int = _BUCKETS) -> DataFrame:
    """Add ``index_col`` = position of the row in (bucket, key) order, from 0."""
    b = df.withColumn("__bucket", key_bucket(F.col(key), buckets))
    local = b.withColumn("__local", F.row_number().over(Window.partitionBy("__bucket").orderBy(key)) - 1)
    sizes = b.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__size").over(
        Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    return (local.join(F.broadcast(offsets), "__bucket")
            .withColumn(index_col, (F.col("__local") + F.col("__offset")).cast("bigint"))
            .drop("__bucket", "__local", "__offset"))


def pick_parents(children: DataFrame, draw_col: str, parents: DataFrame, key: str,
                 carry: list[str]) -> DataFrame:
    """Join each child to the parent at index ``draw mod parent_count``."""
    indexed = dense_index(parents.select(key, *carry), key, "__pidx")
    count = parents.agg(F.count(F.lit(1)).alias("__parents"))
    with_count = attach_single_row(children, count)
    chosen = with_count.withColumn("__pidx", F.pmod(F.col(draw_col), F.col("__parents")))
    return chosen.join(indexed, "__pidx").drop("__pidx", "__parents")


def bernoulli(h: Column, fraction: float) -> Column:
    """True with probability ``fraction`` for a 60-bit draw ``h``."""
    return (h.cast("double") / float(1 << 60)) < F.lit(fraction)
