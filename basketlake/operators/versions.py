"""Pick one version per business key.

Loads deliver repeats and corrections of the same key.  The current version
is the one from the highest load (``batch_id``), then the latest
``loaded_at``; the first arrival is the reverse.  Any tie left after that is
broken by the remaining columns so that a rerun gives the same rows.

The plan is one hash shuffle on the key followed by a sort within each
partition.  The first row of a key is the one with no row before it; a filter
on row numbers would make Spark sort all rows before the shuffle too, which
drops next to nothing, as keys are near-unique business ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BEFORE = "__version_before"


def _order(df: DataFrame, keys: Sequence[str], first: Sequence[Column]) -> list[Column]:
    used = set(keys) | {"batch_id", "loaded_at"}
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in used]
    return [*first, *rest]


def pick_version(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (then all other columns)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*_order(df, keys, order))
    return df.withColumn(_BEFORE, F.lag(F.lit(True)).over(w)).filter(F.col(_BEFORE).isNull()).drop(_BEFORE)


def latest_version(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Highest ``batch_id``, then latest ``loaded_at`` wins."""
    return pick_version(df, keys, [F.col("batch_id").desc_nulls_last(),
                                   F.col("loaded_at").desc_nulls_last()])


def first_arrival(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Lowest ``batch_id``, then earliest ``loaded_at`` wins."""
    return pick_version(df, keys, [F.col("batch_id").asc_nulls_last(),
                                   F.col("loaded_at").asc_nulls_last()])
