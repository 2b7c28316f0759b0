"""CSV folders with a header: the hand-over format of generated tables.

Readers bind columns by header name (a file may put the key first or last)
and cast them to the table's types.  Writers never delete: each write is a
new complete version below the folder (see ``sources.tables``), which
replaces earlier output for every reader, and reports the number of rows
written, counted while writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlake.sources.tables import current_version, publish


def _split(path: str) -> tuple[str, str]:
    root, _, name = path.rstrip("/").rpartition("/")
    return root, name


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of the CSV folder ``path``, with header.

    Returns the number of rows written (observed during the write, no
    second pass over the data).
    """
    obs = Observation("rows_written")
    root, name = _split(path)
    publish(df.observe(obs, F.count(F.lit(1)).alias("rows")), root, name, fmt="csv", options={"header": "true"})
    return int(obs.get["rows"])


def csv_location(spark: SparkSession, path: str) -> str:
    """The newest complete version below ``path``, or ``path`` itself."""
    root, name = _split(path)
    return current_version(spark, root, name) or path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder with header, binding columns by header name.

    All fields are read as text and then selected by name and cast to
    ``schema``; a missing column is an error, extra columns are ignored.
    The CSV reader takes the header of the folder's first file, so this
    binds by name whenever the files of one folder share a header, as every
    folder written by ``write_csv`` does.
    """
    path = csv_location(spark, path)
    raw = spark.read.option("header", "true").option("enforceSchema", "false").csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
