"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

Turns are known by 128-bit hashes of role and text.  Conversations are taken
some thousand at a time.  Each such shard has one bitmap for every turn at
every position, with a bit for each conversation that says it there.  Walking
down from the root, a node's children are the intersections of its own bitmap
with those of the next position; counting bits gives the members.  Spark then
adds up the shards' nodes by the hash of their path.

A node belongs to its smallest member.  The nodes of one conversation form a
chain down its own path, so what lies below a node is the rest of its chain
and whole chains that leave the path further down.  Sums over subtrees are
therefore one grouped sum, however deep or wide the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlake.llm.shared_tables import stored

# A shard's bitmaps have one bit for each conversation, and there is one for each turn.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 65536
ROOT = b""
NODE = "key binary, parent binary, depth long, conv_id long, n_convs long, words long, ends array<long>"
WORD = r"[^\x20\x09-\x0D]+"


def turn_hash(role: Column, text: Column) -> Column:
    """128 bits that stand for a role and a text."""
    return F.unhex(F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each conversation's turns by the hashes of its beginnings."""
    for batch in batches:
        keys = []
        for turns in batch.column(1).to_pylist():
            path = [ROOT]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
            keys.append(path)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.binary())), *batch.columns[1:]],
                                         names=["conv_id", "path", "turns", "words"])


def _shard_nodes(shard: pa.RecordBatch) -> pa.RecordBatch:
    """All trie nodes of one shard, each with its members there."""
    shard = shard.take(pc.sort_indices(shard.column("conv_id")))
    ids, paths, turns, words = (shard.column(c).to_pylist() for c in ("conv_id", "path", "turns", "words"))
    said: list[dict[bytes, int]] = [{} for _ in range(max(map(len, turns), default=0) + 1)]
    ending = [0] * len(said)
    for k, own in enumerate(turns):
        for position, turn in enumerate(own):
            said[position][turn] = said[position].get(turn, 0) | 1 << k
        ending[len(own)] |= 1 << k
    nodes, waiting = [], [((1 << len(ids)) - 1, 0)]
    while waiting:
        members, depth = waiting.pop()
        first = (members & -members).bit_length() - 1
        done = members & ending[depth]
        left, ends = members ^ done, []
        while done:
            lowest = done & -done
            ends.append(ids[lowest.bit_length() - 1])
            done ^= lowest
        path = paths[first]
        nodes.append((path[depth], path[depth - 1] if depth else None, depth, ids[first], members.bit_count(),
                      words[first][depth - 1] if depth else 0, ends))
        while left:
            child = left & said[depth][turns[(left & -left).bit_length() - 1][depth]]
            waiting.append((child, depth + 1))
            left ^= child
    types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*nodes), types)],
                                      names=["key", "parent", "depth", "conv_id", "n_convs", "words", "ends"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, said = 0, 0
        for row, length in enumerate(pc.list_value_length(batch.column(2)).to_pylist()):
            if row > start and (said + length > SHARD_TURNS or row - start == SHARD_CONVERSATIONS):
                yield _shard_nodes(batch.slice(start, row - start))
                start, said = row, 0
            said += length
        if start < len(batch):
            yield _shard_nodes(batch.slice(start))


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node, from rows that hold its conversations in order."""
    current, digest, empty = None, None, True
    for batch in batches:
        done = []
        for key, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if key != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest, empty = key, hashlib.sha256(), True
            digest.update(("" if empty else ",").encode() + ",".join(map(str, ids)).encode())
            empty = False
        yield _digests(done)
    if current is not None:
        yield _digests([(current, digest.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.binary()), pa.array([d for _, d in rows], pa.string())],
                                      names=["key", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``
    (null first), ties by role and a hash of the text.  A null role or text is an empty one.
    Repeated rows are turns of their own.  Rows without ``conv_id`` belong to
    no conversation.  ``conversations`` may list ids (``conv_id``) of
    conversations that have no turns.  Other columns are not read.

    ``conv_id`` is the node's smallest member and ``depth`` its number of
    turns; ``parent_conv_id`` names the node one turn shorter.  ``n_convs``
    counts members, ``n_children`` nodes one turn longer, ``n_leaves`` the
    childless nodes in the subtree.  ``saved_tokens`` is how many words need
    not be repeated when shared turns of the subtree are kept once.
    ``ends_sha256`` is the digest of the ids that end here, ascending and
    separated by commas.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(
            "turn", role.alias("role"), turn_hash(role, text).alias("hash"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    grouped = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    paths = stored(grouped.select("conv_id", F.col("said.hash").alias("turns"), F.col("said.words").alias("words")).mapInArrow(
        _paths, "conv_id long, path array<binary>, turns array<binary>, words array<long>"), "conversation-paths")

    parts = stored(paths.mapInArrow(_shards, NODE), "trie-shards")
    nodes = parts.groupBy("key").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                     F.sum("n_convs").alias("n_convs"), F.first("words").alias("words"))
    children = nodes.filter("depth > 0").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "key")
    nodes = stored(nodes.join(children.hint("merge"), "key", "left").fillna(0, ["n_children"]), "trie-nodes")

    own = [((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf")]
    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), *[F.sum(c).alias(name) for c, name in zip(own, ("saved", "leaf"))])
    below = (paths.select("conv_id", "path").join(chains.filter("top > 0").hint("merge"), "conv_id")
             .select(F.explode(F.slice("path", F.lit(1), F.col("top").cast("int"))).alias("key"), "saved", "leaf")
             .groupBy("key").agg(F.sum("saved").alias("below_saved"), F.sum("leaf").alias("below_leaves")))
    rest = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    summed = nodes.select("*", *own).withColumns({"chain_saved": F.sum("saved").over(rest), "chain_leaves": F.sum("leaf").over(rest)})

    ends = (parts.filter("size(ends) > 0").select("key", F.posexplode("ends").alias("_", "id")).select("key", "id"))
    ends = (ends.repartition("key").sortWithinPartitions("key", "id").select("key", F.array("id").alias("ids"))
            .mapInArrow(_ended, "key binary, ends_sha256 string"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (summed.join(below.hint("merge"), "key", "left").join(ends.hint("merge"), "key", "left").join(parents.hint("merge"), "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    (F.col("chain_leaves") + F.coalesce("below_leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("chain_saved") + F.coalesce("below_saved", F.lit(0))).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
