"""Intermediate tables in the session's shared folder.

Every executor can read them again after another one is lost, and later
steps start from the written rows instead of repeating the work before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from basketlake.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
