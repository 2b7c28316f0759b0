"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each is a function of (session, the
documents the step before it kept, landing folder) and returns the documents
it keeps, with their columns; the last returns the packed pieces.  ``run``
writes each step's result as Parquet in the session's shared folder and starts
the next one from there, so a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm import language_id, quality
from basketlake.llm.line_dedup import drop_repeated_lines
from basketlake.llm.near_dedup import near_duplicates
from basketlake.llm.packing import pack_documents
from basketlake.llm.queries import byte_bpe
from basketlake.llm.shared_tables import stored


def _whole_rows(docs: DataFrame) -> DataFrame:
    """All columns as one, so that columns a step adds cannot replace any."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality ranking, learnt from ``labels``, calls good."""
    model = quality.learn(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = quality.score_quality(_whole_rows(docs), model, keep=["document"])
    return scored.filter("predicted = 1").select("document.*")


def known_language_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the classifier recognises with enough certainty."""
    model = language_id.train(language_id.labelled_sample(docs))
    named = language_id.identify_languages(_whole_rows(docs), model, keep=["document"])
    return named.filter("not rejected").select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; ``n_chars`` follows the text."""
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")
    cleaned = drop_repeated_lines(docs.select("doc_id", "text", others))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType if "n_chars" in docs.columns else "long")}
    return cleaned.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, whether or not rows share an id."""
    rows = docs.withColumn("__row", F.monotonically_increasing_id())
    dropped = near_duplicates(rows.select("__row", "text"), id_col="__row").filter("not kept").select(F.col("doc_id").alias("__row"))
    return rows.join(dropped.hint("merge"), "__row", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(docs, byte_bpe(), keep_ids=False).drop("ids")


STAGES = [
    ("quality classifier", good_documents),
    ("language identification", known_language_documents),
    ("line deduplication", without_repeated_lines),
    ("near deduplication", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, from the folder's ``documents`` table to packed sequences."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
