"""Tables made of partition folders that later versions can keep using.

A run writes anew only the partitions it touches, into folders of its own.
The ``snapshot`` table then lists, for every table, which folder holds each
partition, and up to which load every source was taken in.  Publishing that
small table is the last step of a run and makes all its tables current at
once; a run that stops before leaves the earlier state as it was.  Partitions
follow the calendar, so the list stays short however large the tables are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.rules import FAILED
from basketlake.sources.tables import current_version, publish

LIST = "kind string, name string, part string, path string, rows bigint"
WHOLE = "all"
# Tables and steps are written once and read a few times, so size counts for more than speed.
PACKED = {"compression": "zstd"}


class Snapshot:
    """The tables below ``root`` as of its last complete run, and those that a new run writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.run = f"{self.root}/runs/{uuid.uuid4().hex}"
        path = current_version(spark, self.root, "snapshot")
        listed = spark.read.schema(LIST).parquet(path).collect() if path else []
        self.taken = {r.name: r.rows for r in listed if r.kind == "load"}
        self.parts: dict[str, dict[str, tuple[str, int]]] = {}
        for r in listed:
            if r.kind == "table":
                self.parts.setdefault(r.name, {})[r.part] = (r.path, r.rows)

    def rows(self, name: str) -> int:
        """Valid rows of a table."""
        return sum(rows for _, rows in self.parts.get(name, {}).values())

    def read(self, name: str, like: DataFrame, parts: list[str] | None = None) -> DataFrame:
        """A table, or some of its partitions, with the columns and types of ``like``."""
        found = self.parts.get(name, {})
        paths = [path for part, (path, _) in found.items() if parts is None or part in parts]
        return self.spark.read.schema(like.schema).parquet(*paths) if paths else like.filter(F.lit(False))

    def step(self, rows: DataFrame) -> DataFrame:
        """``rows`` written for the rest of this run, outside all tables."""
        return self.spark.read.schema(rows.schema).parquet(publish(rows, self.run, "steps", options=PACKED))

    def replace(self, name: str, rows: DataFrame, part: Column | None = None, parts: list[str] | None = None) -> None:
        """Write ``rows`` in place of the listed partitions (default: of the whole table)."""
        valid = F.count_if(F.size(FAILED) == 0) if FAILED in rows.columns else F.count(F.lit(1))
        if part is None:
            path = publish(rows, self.run, name, options=PACKED)
            self.parts[name] = {WHOLE: (path, self.spark.read.schema(rows.schema).parquet(path).agg(valid).first()[0])}
            return
        spread = rows.withColumn("part", part)
        # Each partition gets few files, and a heavy one still spreads over tasks; ranges would need the rows worked out twice.
        path = publish(spread.hint("rebalance", F.col("part")), self.run, name, ["part"], options=PACKED)
        written = self.spark.read.schema(spread.schema).parquet(path).groupBy("part").agg(valid.alias("rows")).collect()
        kept = {k: v for k, v in self.parts.get(name, {}).items() if parts is not None and k not in parts}
        self.parts[name] = kept | {r.part: (f"{path}/part={r.part}", r.rows) for r in written}

    def append(self, name: str, rows: DataFrame) -> None:
        """Add ``rows`` as a partition of their own."""
        path = publish(rows, self.run, name, options=PACKED)
        count = self.spark.read.schema(rows.schema).parquet(path).count()
        if count:
            self.parts.setdefault(name, {})[path] = (path, count)

    def complete(self) -> None:
        """Make all tables written by this run current."""
        rows = [("table", name, part, path, count) for name, parts in self.parts.items() for part, (path, count) in parts.items()]
        rows += [("load", name, None, None, load) for name, load in self.taken.items()]
        publish(self.spark.createDataFrame(rows, LIST).coalesce(1), self.root, "snapshot")
