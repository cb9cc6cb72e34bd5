"""The trie of shared beginnings of conversations, found by truncation from the longest shared one up.

A node is a sequence of turns with which at least one conversation starts; its
members are all conversations that do. Conversations that share a beginning can
share its tokens in training and its cache in inference, and ``saved_tokens``
says how many bytes of text that spares below each node.

The trie is peeled from its deepest level. Each round merges the conversations
that end at a level with the nodes that survive from below, counts what is under
each node, strips the last turn of all and groups them again. What only one
distinct conversation has is a chain without branches, so its nodes are known at
once; the rounds grow with the longest beginning that two different
conversations share, not with the longest conversation.

Texts never move between tasks. A turn becomes two 64-bit hashes and its size, and
a beginning is the bitwise sum of the hashes of its turns at their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusloom.llm.shared import joined_to_unique, staged

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

NO_IDS = hashlib.sha256().hexdigest()

# Ids that are joined into one piece of text before a group's pieces are digested in order.
IDS_PER_PIECE = 50_000


def beginnings(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every conversation with the keys of all its beginnings: ``(conv_id, steps)``.

    Step ``d`` has the key of the first ``d`` turns (``k1``, ``k2``) and the bytes of
    text in them. A conversation's steps take a few bytes for each of its turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    small = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.octet_length(text).alias("size"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "h1", "h2")
    placed = small.withColumn("place", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    keyed = placed.select(
        "conv_id", F.struct("place", F.bit_xor(F.xxhash64("place", "h1")).over(so_far).alias("k1"),
                            F.bit_xor(F.xxhash64("h2", "place")).over(so_far).alias("k2"),
                            F.sum("size").over(so_far).alias("upto")).alias("step"))
    if ids is not None:
        keyed = keyed.unionByName(ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")),
                                  allowMissingColumns=True)
    return keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))


def _id_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of sorted rows ``(k1, k2, conv_id)`` as text, a piece for each key and run of ids."""
    for batch in batches:
        k1, k2, ids = (c.to_pylist() for c in batch.columns)
        starts = [i for i in range(len(ids)) if i == 0 or k1[i] != k1[i - 1] or k2[i] != k2[i - 1]]
        cuts = [(i, min(i + IDS_PER_PIECE, end)) for start, end in zip(starts, [*starts[1:], len(ids)])
                for i in range(start, end, IDS_PER_PIECE)]
        yield pa.RecordBatch.from_arrays([
            pa.array([k1[a] for a, _ in cuts], pa.int64()), pa.array([k2[a] for a, _ in cuts], pa.int64()),
            pa.array([ids[a] for a, _ in cuts], pa.int64()), pa.array([b - a for a, b in cuts], pa.int64()),
            pa.array([",".join(map(str, ids[a:b])) for a, b in cuts], pa.string())], ["k1", "k2", "conv_id", "n", "piece"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key from its sorted pieces, which are digested as they come."""
    key = first = digest = None
    count, done = 0, []

    def out() -> pa.RecordBatch:
        columns = zip(*done) if done else [[]] * 5
        types = [pa.int64()] * 4 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                          ["k1", "k2", "conv_id", "n_convs", "ends_sha256"])

    for batch in batches:
        for k1, k2, conv_id, n, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if (k1, k2) == key:
                digest.update(b"," + piece.encode())
                count += n
                continue
            if key:
                done.append((*key, first, count, digest.hexdigest()))
            key, first, count, digest = (k1, k2), conv_id, n, hashlib.sha256(piece.encode())
        yield out()
        done.clear()
    if key:
        done.append((*key, first, count, digest.hexdigest()))
        yield out()


def distinct_conversations(convs: DataFrame) -> DataFrame:
    """Equal conversations merged: ``(conv_id, n_convs, ends_sha256, steps)`` with the smallest id.

    A digest needs its ids in order. They are sorted and put into text by many
    tasks, also for one conversation with very many copies; a single task then
    only digests the pieces of a group, one at a time.
    """
    last = F.element_at("steps", -1)
    zero = F.lit(0).cast("long")
    ends = convs.select(F.when(F.size("steps") > 0, last["k1"]).otherwise(zero).alias("k1"),
                        F.when(F.size("steps") > 0, last["k2"]).otherwise(zero).alias("k2"), "conv_id")
    pieces = (ends.repartitionByRange("k1", "k2", "conv_id").sortWithinPartitions("k1", "k2", "conv_id")
              .mapInArrow(_id_pieces, "k1 long, k2 long, conv_id long, n long, piece string"))
    merged = (pieces.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "conv_id")
              .mapInArrow(_digests, "k1 long, k2 long, conv_id long, n_convs long, ends_sha256 string"))
    return merged.select("conv_id", "n_convs", "ends_sha256").join(convs, "conv_id")


def _key(depth) -> list:
    """Columns ``k1`` and ``k2`` of the beginning with ``depth`` turns; the root's are 0."""
    return [F.when(depth > 0, F.try_element_at("steps", depth)[k]).otherwise(F.lit(0).cast("long")).alias(k)
            for k in ("k1", "k2")]


def _upto(depth) -> F.Column:
    """Bytes of text in the first ``depth`` turns."""
    return F.when(depth > 0, F.try_element_at("steps", depth)["upto"]).otherwise(F.lit(0).cast("long"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie over all conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    looked at. ``ids`` may name (``conv_id``) conversations that have no turns. A
    node is the first ``depth`` turns of conversation ``conv_id``, its smallest member:

    * ``parent_conv_id``: the same for the node one turn shorter; null for the root
    * ``n_convs``, ``n_children``: members, and nodes one turn longer
    * ``n_leaves``: nodes without children in its subtree, itself included
    * ``saved_tokens``: over its subtree, the bytes of each node's last text times its members but one
    * ``ends_sha256``: digest of the ids, joined by commas in numeric order, of members that end here

    Turns are ordered by ``turn``, null first, then by role and a hash of the text, so
    repeated rows are turns of their own. Null roles and texts are empty. Rows without
    ``conv_id`` belong to no conversation. An empty table gives no rows.
    """
    convs = staged(beginnings(turns, ids), "beginnings")
    merged = staged(distinct_conversations(convs), "conversations")

    # from its first depth `own` on, a conversation shares nothing with different ones
    nodes = merged.select("conv_id", F.posexplode("steps").alias("at", "step"))
    alone = nodes.groupBy("step.k1", "step.k2").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
                                                    (F.min("at") + 1).alias("at")).where("n = 1")
    own = alone.groupBy("conv_id").agg(F.min("at").alias("own"))
    merged = staged(merged.join(own, "conv_id", "left").withColumn("depth", F.size("steps")), "conversations")

    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    chains = merged.where("own is not null")
    level = F.coalesce(F.col("own") - 1, F.col("depth"))
    entering = staged(merged.select(
        level.alias("level"), F.slice("steps", F.lit(1), level).alias("steps"), "conv_id", "n_convs",
        F.when(F.col("own").isNull(), zero).otherwise(one).alias("n_children"),
        F.when(F.col("own").isNull(), zero).otherwise(one).alias("n_leaves"),
        ((F.col("n_convs") - 1) * (_upto(F.col("depth")) - _upto(level))).alias("saved_tokens"),
        F.when(F.col("own").isNull(), F.col("ends_sha256")).alias("ends_sha256")), "entering")
    deepest = entering.agg(F.max("level")).first()[0]
    if deepest is None:
        return turns.sparkSession.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in zip(NODE, ["long"] * 7 + ["string"])))

    peeled, below = [], None
    for depth in range(deepest, -1, -1):
        here = entering.where(F.col("level") == depth).drop("level")
        if below is not None:
            here = here.unionByName(below.select(
                F.slice("steps", 1, depth).alias("steps"), "conv_id", "n_convs", one.alias("n_children"), "n_leaves",
                "saved_tokens", F.lit(None).cast("string").alias("ends_sha256")))
        at = F.lit(depth)
        below = staged(here.withColumns(dict(zip(("k1", "k2"), _key(at)))).groupBy("k1", "k2").agg(
            F.first("steps").alias("steps"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
            F.sum("n_children").alias("n_children"), F.greatest(F.sum("n_leaves"), one).alias("n_leaves"),
            F.sum("saved_tokens").alias("below"), F.max("ends_sha256").alias("ends_sha256"))
            .withColumn("saved_tokens", F.col("below") + (F.col("n_convs") - 1) * (_upto(at) - _upto(at - 1)))
            .withColumn("depth", at.cast("long")).drop("below"), "level")
        peeled.append(below)
    spark = turns.sparkSession
    shared = spark.read.schema(below.schema).parquet(*[f for level in peeled for f in level.inputFiles()])

    # nodes of chains: all but the first have their own conversation as parent
    at = F.col("at")
    lone = chains.select("*", F.explode(F.sequence("own", "depth")).alias("at")).select(
        "conv_id", at.cast("long").alias("depth"), *_key(at - 1), (at == F.col("own")).alias("joins"), "n_convs",
        (at < F.col("depth")).cast("long").alias("n_children"), one.alias("n_leaves"),
        ((F.col("n_convs") - 1) * (_upto(F.col("depth")) - _upto(at - 1))).alias("saved_tokens"),
        F.when(at == F.col("depth"), F.col("ends_sha256")).alias("ends_sha256"))
    parents = shared.select("k1", "k2", F.col("conv_id").alias("parent_conv_id"), "n_children")
    inner = shared.where("depth > 0").select("conv_id", "depth", *_key((F.col("depth") - 1).cast("int")), F.lit(True).alias("joins"),
                                             "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    rows = inner.unionByName(lone)
    found = joined_to_unique(rows.where("joins"), parents, ["k1", "k2"], "n_children", "parent_conv_id")
    return (found.unionByName(rows.where("not joins").withColumn("parent_conv_id", F.col("conv_id")))
            .unionByName(shared.where("depth = 0").drop("steps"), allowMissingColumns=True)
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS))).select(*NODE))
