"""Ranking without funnelling a large table through one task.

``top_ranked`` keeps the rows ranked at most ``k`` within each group, ties
included (SQL ``rank()``).  Spark plans a partial per-group limit before the
shuffle (``WindowGroupLimit``), so even a group holding most rows ships only
its local top ``k`` (plus ties) per map task.

``count_below`` gives, for every value of a column, how many rows hold a
strictly smaller value (or strictly larger, ``descending=True``), exactly.
A global ``rank()`` would sort the whole table in one task; instead rows are
first collapsed to distinct values with their counts, the distinct values
are cut into ranges by approximate quantiles (a handful of split points
reach the driver), and prefix sums run per range plus a small per-range
offset.  Range boundaries are literals, so recomputing a lost partition
gives the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGES = 64


def top_ranked(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
               rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)


def _split_points(values: DataFrame, col: str, ranges: int) -> list[float]:
    probs = [i / ranges for i in range(1, ranges)]
    points = values.select(F.col(col).cast("double").alias(col)).approxQuantile(col, probs, 0.001)
    return sorted(set(p for p in points if p is not None))


def count_below(df: DataFrame, value: str, descending: bool = False, ranges: int = _RANGES) -> DataFrame:
    """Distinct ``value`` with ``n_at`` rows and ``n_before`` rows strictly before it.

    "Before" means smaller, or larger when ``descending``.  Nulls are ignored.
    With one range the distinct values are sorted together, which suits columns
    that take few of them.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n_at"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    if ranges == 1:
        earlier = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return counts.select(value, "n_at", F.coalesce(F.sum("n_at").over(earlier), F.lit(0)).alias("n_before"))
    key = F.col(value).cast("double")
    if descending:
        key = -key
    counts = counts.withColumn("__key", key)
    points = _split_points(counts, "__key", ranges)
    bucket = F.lit(0)
    for p in points:
        bucket = bucket + F.when(F.col("__key") > F.lit(p), 1).otherwise(0)
    counts = counts.withColumn("__range", bucket)
    per_range = counts.groupBy("__range").agg(F.sum("n_at").alias("__range_rows"))
    offsets = per_range.select(
        "__range",
        F.coalesce(F.sum("__range_rows").over(
            Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("__local", F.coalesce(F.sum("n_at").over(within), F.lit(0)))
    return (local.join(F.broadcast(offsets), "__range")
            .select(value, F.col("n_at").cast("bigint").alias("n_at"),
                    (F.col("__local") + F.col("__offset")).cast("bigint").alias("n_before")))


def attach_single_row(df: DataFrame, single: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (such as a total) to every row.

    Each column becomes a scalar subquery: Spark computes the aggregate once
    and uses its value as a constant, with no join at all.
    """
    out = df
    for name in single.columns:
        out = out.withColumn(name, single.select(name).scalar())
    return out
