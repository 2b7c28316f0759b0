"""Which version of each row counts, kept in Spark's state store as a stream brings new ones.

Sums over current versions stay right without reading old rows again: when a
version takes the place of another one, the stream gives back the old one with
sign -1 and the new one with sign 1, to be taken off the totals and added to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_LAST = 2 ** 63 - 1


def use_state_store(spark: SparkSession) -> None:
    """Keep state on the executors' disks, not in their memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def earliest() -> list[Column]:
    """Leading columns with which the first arrival of a row counts."""
    return [F.coalesce(F.col("batch_id").cast("long"), F.lit(_LAST)).alias("load"),
            F.coalesce(F.unix_micros("loaded_at"), F.lit(_LAST)).alias("landed")]


def latest() -> list[Column]:
    """Leading columns with which the version of the highest load, then the latest landed, counts."""
    return [F.coalesce(-F.col("batch_id").cast("long"), F.lit(_LAST)).alias("load"),
            F.coalesce(-F.unix_micros("loaded_at"), F.lit(_LAST)).alias("landed")]


def version_changes(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Versions that start (``sign`` 1) or cease (-1) to count with each micro-batch of a stream.

    Of all versions of a key so far, the smallest one counts, compared column
    by column in the order of ``versions``, nulls first.  Write the stream in
    update mode.  All rows of a micro-batch carry its time, which the
    checkpoint keeps, so a repeated micro-batch gives the same changes.
    """
    version = F.struct(*[c for c in versions.columns if c not in keys], "arrived")
    seen = (versions.withColumn("arrived", F.current_timestamp()).groupBy(*keys).agg(F.collect_list(version).alias("seen"))
            .withColumn("now", F.current_timestamp()))
    told = seen.select(*keys, F.array_min("seen").alias("new"),
                       F.array_min(F.filter("seen", lambda v: v["arrived"] != F.col("now"))).alias("old"))
    both = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("version")),
                   F.struct(F.lit(1).alias("sign"), F.col("new").alias("version")))
    return (told.filter(~F.col("old").eqNullSafe(F.col("new"))).select(*keys, F.inline(both))
            .filter(F.col("version").isNotNull()).select(*keys, "sign", "version.*").drop("load", "landed", "arrived"))
