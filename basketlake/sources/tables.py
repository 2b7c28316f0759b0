"""Published tables: each write is a new, complete version of the table.

A table lives at ``<warehouse>/<name>/`` and every publication writes a new
version folder ``v<millis>-<id>`` with Spark's committer, which marks it
complete with ``_SUCCESS``.  Readers take the newest complete version, so a
table is replaced atomically: a reader sees either the old or the new rows,
never a mix, and a failed write leaves the previous version current.  Old
versions are kept for time travel and rollback; retention is up to the
operator.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketlake.session import scratch_path


def warehouse(spark: SparkSession) -> str:
    """Default warehouse: ``tables`` below the session's checkpoint folder."""
    return scratch_path(spark, "tables")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(name)
    return sorted(out)


def publish(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = (),
            fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name``; return its folder."""
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}/{version}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    return path


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    versions = _complete_versions(spark, f"{root.rstrip('/')}/{name}")
    return f"{root.rstrip('/')}/{name}/{versions[-1]}" if versions else None


def read_table(spark: SparkSession, root: str, name: str, schema=None, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """The newest complete version of a published table."""
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name!r} under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def publish_and_read(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` and return the written version with ``df``'s columns and types."""
    path = publish(df, root, name, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
