"""Exact duplicates by naming blocks of text with integers.

Every text is cut into blocks of ``BLOCK_BYTES`` bytes.  Equal blocks get the
same integer name and different blocks different ones; then adjacent names
are paired and the pairs named in turn, until one name per document is left.
Two texts are equal exactly when they have as many blocks and the same name.

Naming sorts distinct values into buckets by a hash and numbers them within
their bucket, so a name is the bucket followed by the value's rank there.
Only buckets with several distinct values need looking up; the others have
rank 1.  Block contents are therefore shuffled once, after each task has
merged its repeats, and names do not depend on partitioning or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.shared_tables import stored

BLOCK_BYTES = 4096
BUCKET_BITS = 56


def _blocks(text: Column) -> Column:
    """A text's bytes cut into fixed-size blocks; an empty text is one empty block."""
    last = F.greatest(F.octet_length(text) - 1, F.lit(0))
    starts = F.sequence(F.lit(0), F.floor(last / BLOCK_BYTES).cast("int"))
    return F.flatten(F.transform(F.array(text.cast("binary")), lambda whole: F.transform(
        starts, lambda k: F.substring(whole, k * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))))


def with_names(rows: DataFrame, value: str, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Replace column ``value`` by ``name``, an integer that equal values share.

    A bucket may hold ``2 ** (64 - bucket_bits) - 1`` different values; more
    raise an error instead of giving two of them one name.
    """
    rank_bits = 64 - bucket_bits
    rows = rows.withColumn("bucket", F.shiftrightunsigned(F.xxhash64(value), rank_bits))
    crowded = stored(rows.groupBy("bucket").agg(F.sort_array(F.collect_set(value)).alias("ranked"))
                     .filter(F.size("ranked") > 1), "crowded-buckets")
    rank = F.coalesce(F.array_position("ranked", F.col(value)), F.lit(1))
    checked = (F.when(rank < 2 ** rank_bits, rank)
               .otherwise(F.raise_error(F.lit("too many different values in one bucket")).cast("long")))
    return (rows.join(crowded, "bucket", "left")
            .withColumn("name", F.shiftleft("bucket", rank_bits).bitwiseOR(checked))
            .drop("bucket", "ranked", value))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Rows with equal texts form a group; the row with the largest id stays and
    ``keep_id`` names it.  A null text equals an empty one.  Of rows that share
    text and id, one stays; null ids count as smallest.  Other columns of
    ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn(
        "row", F.monotonically_increasing_id())
    blocks = _blocks(F.col("text"))
    cut = whole.select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"),
                       F.octet_length("text").alias("bytes"), F.posexplode(blocks).alias("position", "block"))
    first = F.col("position") == 0
    names = stored(with_names(cut, "block", bucket_bits).select(
        "row", "position", "name", (F.floor(F.greatest(F.col("bytes") - 1, F.lit(0)) / BLOCK_BYTES) + 1).alias("blocks"),
        F.when(first, F.col("doc_id")).alias("doc_id"), F.when(first, F.col("text_sha256")).alias("text_sha256")),
        "block-names")

    identities = names.filter("blocks = 1").select("row", "blocks", "name")
    level = names.filter("blocks > 1").select("row", "position", "name", "blocks")
    longest, width = names.agg(F.max("blocks")).first()[0] or 1, 1
    while width < longest:
        width *= 2
        right = F.col("position") % 2 == 1
        pairs = (level.groupBy("row", "blocks", F.floor(F.col("position") / 2).alias("half"))
                 .agg(F.max(F.when(~right, F.col("name"))).alias("a"), F.max(F.when(right, F.col("name"))).alias("b"))
                 .select("row", "blocks", F.col("half").alias("position"), F.struct("a", "b").alias("pair")))
        named = stored(with_names(pairs, "pair", bucket_bits), "pair-names")
        identities = identities.union(named.filter(F.col("blocks") <= width).select("row", "blocks", "name"))
        level = named.filter(F.col("blocks") > width).select("row", "position", "name", "blocks")

    rows = names.filter("position = 0").select("row", "doc_id", "text_sha256")
    known = rows.join(identities, "row")
    groups = known.groupBy("blocks", "name").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                                 F.count("*").alias("group_size"))
    return known.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
