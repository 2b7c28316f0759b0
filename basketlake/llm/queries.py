"""The text operators applied to whole tables of a landing folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm import language_id, lm_scoring, quality
from basketlake.llm.chat_format import format_conversations, read_conversations
from basketlake.llm.exact_dedup import exact_duplicates
from basketlake.llm.line_dedup import drop_repeated_lines
from basketlake.llm.near_dedup import near_duplicates
from basketlake.llm.packing import pack_documents
from basketlake.llm.passage_dedup import drop_repeated_passages
from basketlake.llm.piece_matching import encode_pieces
from basketlake.llm.token_alignment import COUNTS, align_tokens
from basketlake.llm.vector_search import nearest_vectors, whole_numbers


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(_documents(spark, root))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before, lines dropped and a digest of the text left, per document."""
    return drop_repeated_lines(_documents(spark, root)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet")


def _fold(of: int) -> Column:
    """Which of ``of`` folds a document belongs to, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is never learnt from."""
    docs = _documents(spark, root)
    model = language_id.train(language_id.labelled_sample(docs.filter(_fold(4) != 2)))
    return (language_id.identify_languages(docs, model, keep=["doc_id"])
            .withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; fold 1 of 3 is never learnt from."""
    docs = _documents(spark, root)
    model = quality.learn(docs, _labels(spark, root).filter(_fold(3) != 1))
    return (quality.score_quality(docs, model, keep=["doc_id"])
            .withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False))))


def document_lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much closer each document is to well-rated documents than to the whole corpus."""
    good = (_labels(spark, root).filter("doc_id is not null").groupBy("doc_id")
            .agg((F.min("quality") == 1).alias("target")))
    # A merge join at every size: labels grow with the documents.
    docs = _documents(spark, root).select("doc_id", "text").join(good.hint("merge"), "doc_id", "left")
    return lm_scoring.score_documents(docs, keep=["doc_id"])


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe() -> str:
    """The byte-level BPE tokenizer, as its JSON text."""
    return Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(_documents(spark, root), byte_bpe(), keep_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and learnt texts, read back from the training sequences."""
    read = read_conversations(format_conversations(conversations, byte_bpe()), byte_bpe())
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates (3-word shingles, 85 % alike)."""
    return near_duplicates(_documents(spark, root), words=3, percent=85)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words before, words dropped and a digest of the words left, per document."""
    return drop_repeated_passages(_documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"), 10)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and a digest of the text they decode to."""
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    encoded = encode_pieces(_documents(spark, root), model, keep=["doc_id"], decoded_col="decoded")
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer match, per document."""
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    aligned = align_tokens(_documents(spark, root), byte_bpe(), model, keep=["doc_id"])
    return aligned.select("doc_id", *COUNTS, F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
