"""Drop lines that many documents share.

Lines are known by 128-bit hashes of their trimmed, lower-cased text.  How
many documents hold a line is kept in sorted runs: each batch of documents
leaves out the lines already known as repeated (an anti-join with the runs)
and adds a run of its own counts; when a level holds ``FAN`` runs they are
merged into one run of the next level.  A line is repeated once its count
over all runs reaches the limit, and then goes from every document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.shared_tables import stored

BATCHES = 4
FAN = 2
MIN_DOCUMENTS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINE_SPACE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _lower_ascii(text: Column) -> Column:
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def line_hashes(text: Column) -> Column:
    """One hash per line; null for a line of white space only."""
    trimmed = F.transform(_lines(text), lambda line: F.btrim(line, F.lit(LINE_SPACE)))
    return F.transform(trimmed, lambda key: F.when(F.octet_length(key) > 0, F.unhex(F.md5(_lower_ascii(key)))))


class LineRuns:
    """Document counts of lines in levels of sorted runs."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS, fan: int = FAN):
        self.min_documents, self.fan = min_documents, fan
        self.levels: list[list[DataFrame]] = [[]]
        self.settled: list[DataFrame] = []

    def add(self, batch: DataFrame) -> None:
        """Count a batch's ``line`` column (one row per line and document) as a new run."""
        for run in self.settled:
            batch = batch.join(run.select("line"), "line", "left_anti")
        self._place(batch.groupBy("line").agg(F.count("*").alias("documents")), 0)

    def _place(self, counts: DataFrame, level: int) -> None:
        run = stored(counts.sortWithinPartitions("line"), f"line-run-{level}")
        self.settled.append(run.filter(F.col("documents") >= self.min_documents))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run.filter(F.col("documents") < self.min_documents))
        if len(self.levels[level]) == self.fan:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._place(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("line").agg(F.sum("documents").alias("documents"))

    def repeated(self) -> DataFrame:
        """Lines found in at least ``min_documents`` documents, each once."""
        open_runs = [run for level in self.levels for run in level]
        if len(open_runs) > 1:
            self.levels = [[] for _ in self.levels]
            self._place(self._merged(open_runs), len(self.levels))
        return reduce(DataFrame.union, self.settled).select("line")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """All rows and columns of ``docs`` with repeated lines taken out of ``text_col``.

    Adds ``n_lines`` (lines before) and ``n_dropped``, in place of columns so
    named.  A null or empty text is one empty line and stays an empty text;
    lines of white space only are never dropped.  Repeated rows each count as
    a document.  Ids may be null or repeated.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = [F.col(id_col).alias("__id"), F.xxhash64(text).alias("__print"), F.octet_length(text).alias("__bytes")]
    hashed = stored(docs.select(*keys, line_hashes(text).alias("lines")).withColumn(
        "batch", F.pmod(F.xxhash64("__id", "__print"), F.lit(batches))), "line-hashes")

    runs = LineRuns(min_documents)
    for batch in range(batches):
        distinct = F.array_compact(F.array_distinct("lines"))
        runs.add(hashed.filter(F.col("batch") == batch).select(F.explode(distinct).alias("line")))
    repeated = runs.repeated().withColumn("found", F.lit(True))

    lines = hashed.select("__id", "__print", "__bytes", F.posexplode("lines").alias("position", "line"))
    marks = (lines.join(repeated, "line", "left")
             .groupBy("__id", "__print", "__bytes")
             .agg(F.sort_array(F.collect_set(F.struct("position", F.col("found").isNotNull().alias("drop")))).alias("__marks")))

    found = docs.drop("n_lines", "n_dropped").withColumns({
        "__key": F.col(id_col), "__own": F.xxhash64(text), "__size": F.octet_length(text)}).join(
        marks, F.col("__key").eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__print"))
        & (F.col("__size") == F.col("__bytes")))
    kept = F.filter(_lines(text), lambda _, k: ~F.get(F.col("__marks"), k)["drop"])
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return found.select(*[F.array_join(kept, "\n").alias(c) if c == text_col else F.col(f"`{c}`") for c in names],
                        F.size("__marks").cast("long").alias("n_lines"),
                        F.size(F.filter("__marks", lambda m: m["drop"])).cast("long").alias("n_dropped"))
