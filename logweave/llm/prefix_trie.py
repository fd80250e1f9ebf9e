"""The prefix trie of conversations: which beginnings they share, and what storing each of them once would save.

1. Conversations that agree in every turn collapse into one sequence, weighted by
   their number, with a digest of the list of those that end there.
2. A sequence that is a proper prefix of another is dropped from the leaves by an
   anti join.
3. Every prefix of a sequence is a node. Weights, leaves and words are summed over
   the prefixes of the few distinct sequences instead of over all conversations.

A prefix is named by a chain of 128-bit hashes of its turns. What a node saves in
its whole subtree needs each node below it once; a node is therefore counted with
the conversation of the smallest id among its members. Such nodes are always the
last ones on that conversation's path, so their words are one suffix of it, and no
node has to be paired with all nodes above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.mixing import word_count
from logweave.session import checkpoint_root, stored

#: Ids of this many bits' range are joined to one text before a list is hashed.
LIST_BITS = 12


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation: the name of each of its prefixes, the empty one first, and the words from there to its end."""
    for batch in batches:
        keys, words = [], []
        for codes, counts in zip(batch["codes"].to_pylist(), batch["words"].to_pylist()):
            path = [b""]
            for code in codes:
                path.append(hashlib.md5(path[-1] + code, usedforsecurity=False).digest())
            keys.append(path)
            words.append(np.cumsum([0, *counts][::-1])[::-1])
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(keys, pa.list_(pa.binary())), pa.array(words, pa.list_(pa.int64()))],
            ["conv_id", "keys", "rest"])


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's texts joined by commas; the rows of a key follow one another and are never held together."""
    last, digest = None, None
    for batch in batches:
        keys, found = [], []
        for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
            if key == last:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                keys.append(last)
                found.append(digest.hexdigest())
            last, digest = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "ends": pa.array(found, pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"key": pa.array([last], pa.binary()), "ends": [digest.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    `turns` has conv_id, turn, role and text. Turns are ordered by `turn`, null
    first; those that share a number go by role and then by a hash of their text.
    Null roles and texts are empty, repeated rows are turns of their own, and rows
    without a conv_id are left out. `conversations` may name further conv_ids,
    which then have no turns. Other columns are not read. An empty table gives an
    empty result.

    Columns: conv_id, the smallest of the conversations that begin so (its first
    `depth` turns are the node's text); depth; parent_conv_id, that of the
    beginning one turn shorter; n_convs; n_children; n_leaves, the nodes below or
    at this one that nothing continues; saved_tokens, the words in the subtree that
    need not be stored again, counting the last turn of every node once instead of
    once a conversation; ends_sha256, over the ids of the conversations that end
    here, ascending and comma-joined.

    One conversation has to fit a task, at about 60 bytes a turn; its texts are
    never collected.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    turn = F.struct("turn", role.alias("role"), F.unhex(F.md5(said.cast("binary"))).alias("code"),
                    word_count(text).alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    talks = (rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turns.code").alias("codes"),
                     F.col("turns.words").alias("words")))
    paths = stored(talks.mapInArrow(_paths, "conv_id bigint, keys array<binary>, rest array<bigint>"), "conversation-paths")

    sequences = stored(paths.groupBy("keys", "rest").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
                       .withColumn("key", F.element_at("keys", -1)), "sequences")
    continued = sequences.select(F.explode(F.slice("keys", 1, F.size("keys") - 1)).alias("key")).distinct()
    leaves = sequences.join(continued, "key", "left_anti").select("key", F.lit(1).alias("leaf"))

    steps = (sequences.join(leaves, "key", "left")
             .select("n", "conv_id", "leaf", "keys", F.posexplode(F.arrays_zip("keys", "rest")).alias("depth", "at")))
    nodes = stored(steps.groupBy(F.col("at.keys").alias("key"), "depth", F.get("keys", F.col("depth") - 1).alias("parent"))
                   .agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.count("leaf").alias("n_leaves"),
                        F.sum(F.col("n") * F.col("at.rest")).alias("all_words")), "trie-nodes")

    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"))
    once = (sequences.join(owned, "conv_id").select("rest", "first", F.posexplode("keys").alias("depth", "key"))
            .groupBy("key").agg(F.sum(F.get("rest", F.greatest("depth", "first"))).alias("words_once")))
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string"))
    ends = (paths.groupBy(F.element_at("keys", -1).alias("key"), F.shiftright("conv_id", LIST_BITS).alias("part"))
            .agg(F.array_join(ids, ",").alias("ids")).repartition("key").sortWithinPartitions("key", "part")
            .select("key", "ids").mapInArrow(_list_digests, "key binary, ends string"))
    return (nodes.join(once, "key", "left").join(children, "key", "left").join(ends, "key", "left")
            .join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "n_leaves",
                    (F.col("all_words") - F.coalesce("words_once", F.lit(0))).alias("saved_tokens"),
                    F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
