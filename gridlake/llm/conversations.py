"""Prefixes that conversations share, as a tree of turns.

Conversations that begin alike share the work of reading their beginning.  The
tree shows how much: each node is a sequence of first turns, with the
conversations that start with it.  ``ROLLUP`` over columns that hold the first,
second, third ... turn of a conversation aggregates all its prefixes at once.
Longer conversations go on in further blocks of columns, each known by the node
that the block before it ends in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.common import stored

#: Turns that one row holds in columns of their own.
BLOCK = 8
TURNS = [f"t{i}" for i in range(BLOCK)]
#: Conversation ids are joined in ranges of two to this power before they are hashed.
ID_BITS = 8
NODE = ["key_a", "key_b"]


def _mark(half: int, place: Column, turn: Column) -> Column:
    """What a turn at its place adds to one half of a node's key; nothing where there is no turn."""
    return F.when(turn.isNotNull(), F.xxhash64(F.lit(half), place.cast("long"), turn)).otherwise(F.lit(0).cast("long"))


def _node_key(half: int) -> Column:
    """Half of the 128-bit key of the node that a row of turn columns ends in."""
    key = F.col(NODE[half])
    for i, t in enumerate(TURNS):
        key = key.bitwiseXOR(_mark(half, F.col("block") * BLOCK + i + 1, F.col(t)["id"]))
    return key


def turn_blocks(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and ``BLOCK`` turns: the node before them, a column for each turn, and their reach.

    A turn is known by the SHA-256 of its role and text, so no text is shuffled.
    ``reach`` is the number of turns, and one more if another block follows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("id"),
                        F.octet_length(text).cast("long").alias("bytes")).filter("conv_id is not null")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("place", F.row_number().over(order).cast("long"))
    rows = rows.withColumns({"more": F.lead("place").over(order).isNotNull()} | {
        k: F.coalesce(F.bit_xor(_mark(i, F.col("place"), F.col("id"))).over(before), F.lit(0).cast("long"))
        for i, k in enumerate(NODE)})
    block = F.floor((F.col("place") - 1) / BLOCK).cast("long").alias("block")
    rows = rows.groupBy("conv_id", block).agg(
        F.array_sort(F.collect_list(F.struct("place", *NODE, "more", F.struct("id", "bytes").alias("turn")))).alias("t"))
    rows = rows.select("conv_id", "block", *[F.col("t")[0][k].alias(k) for k in NODE],
                       *[F.get("t", F.lit(i))["turn"].alias(t) for i, t in enumerate(TURNS)],
                       (F.size("t") + F.element_at("t", -1)["more"].cast("int")).alias("reach"))
    if conversations is None:
        return rows
    silent = (conversations.select(F.col(id_col).cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
                           .join(rows.select("conv_id"), "conv_id", "left_anti"))
    return rows.unionByName(silent.withColumns(
        {c: F.lit(0).cast("long") for c in ("block", *NODE)} | {"reach": F.lit(0)}), allowMissingColumns=True)


def _nodes(blocks: DataFrame, measures: str) -> DataFrame:
    """``measures`` of every node over its conversations, with the node's depth, last turn and keys."""
    turns = ", ".join(TURNS)
    found = blocks.sparkSession.sql(f"""
        SELECT block, {", ".join(NODE)}, {turns}, {BLOCK} - bit_count(grouping_id()) AS level, {measures}
        FROM {{blocks}} GROUP BY block, {", ".join(NODE)}, ROLLUP({turns})""", blocks=blocks)
    found = found.withColumn("last", F.get(F.array(*TURNS), F.col("level") - 1))
    # Rows that end above a level, and the node that a further block starts from, belong to other nodes.
    found = found.filter("last is not null or (level = 0 and block = 0)")
    depth = F.col("block") * BLOCK + F.col("level")
    found = found.withColumns({"depth": depth, "childless": F.col("reach") == F.col("level"),
                               "cost": (F.col("n_convs") - 1) * F.coalesce(F.col("last")["bytes"], F.lit(0))})
    return found.withColumns({k: _node_key(i) for i, k in enumerate(NODE)}).withColumns(
        {"parent_" + k: F.col(k).bitwiseXOR(_mark(i, F.col("depth"), F.col("last")["id"])) for i, k in enumerate(NODE)})


def _ends(blocks: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end in each node, ascending and joined by commas.

    The hash needs the ids of a node one after another.  They pass through as
    joined ranges, so that even a node where most conversations end is a short
    stream, and a task holds one batch of them.
    """
    ranges = (blocks.filter(f"reach <= {BLOCK}").select("conv_id", *[_node_key(i).alias(k) for i, k in enumerate(NODE)])
                    .groupBy(*NODE, F.shiftright("conv_id", ID_BITS).alias("range"))
                    .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list) -> pa.RecordBatch:
            a, b, s = zip(*done) if done else ((), (), ())
            return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(s, pa.string())],
                                   names=[*NODE, "ends_sha256"])

        node, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if (a, b) == node:
                    sha.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (a, b), hashlib.sha256(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, sha.hexdigest())])

    return (ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
                  .mapInArrow(digests, "key_a long, key_b long, ends_sha256 string"))


def prefix_tree(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all sequences of first turns, one row per node.

    A node is named by ``conv_id``, the smallest conversation that starts with
    it, and its ``depth`` in turns; the root has depth 0.  ``parent_conv_id``
    names the node one turn shorter (null for the root).  ``n_convs`` counts the
    conversations that start with the node, ``n_children`` the nodes one turn
    longer, ``n_leaves`` the nodes without children at or below it, and
    ``saved_tokens`` the bytes that needn't be read again at or below it when
    every node is read once.  ``ends_sha256`` is the SHA-256 of the ids that end
    here, ascending and joined by commas (of nothing if none does).

    Turns are ordered by ``turn_col``, nulls first; equal ones by a hash of
    their content.  Null roles and texts are empty.  Rows without a
    conversation id are skipped.  ``conversations`` lists ids that count even if
    they have no turn; they end in the root.  Without any conversation there is
    no node.
    """
    blocks = stored(turn_blocks(turns, id_col, turn_col, role_col, text_col, conversations), "turn-blocks")
    measures = "min(conv_id) AS conv_id, count(*) AS n_convs, max(reach) AS reach"
    # Each node belongs to its smallest conversation, so sums over conversations are sums over subtrees.
    owned = _nodes(blocks, measures).groupBy("conv_id").agg(
        F.sum("cost").alias("owned"), F.max("childless").cast("long").alias("leaf"))
    nodes = stored(_nodes(blocks.join(owned.withColumnRenamed("conv_id", "owner"), F.col("conv_id") == F.col("owner"), "left"),
                          measures + ", sum(coalesce(owned, 0)) AS owned, sum(coalesce(leaf, 0)) AS n_leaves")
                   .drop("block", "level", "last", "reach", "childless", *TURNS), "turn-nodes")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    saved = F.col("owned") - F.coalesce(F.sum("cost").over(above), F.lit(0))
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), *[F.col(k).alias("parent_" + k) for k in NODE])
    children = (nodes.filter("depth > 0").groupBy(*["parent_" + k for k in NODE]).agg(F.count("*").alias("n_children"))
                     .select("n_children", *[F.col("parent_" + k).alias(k) for k in NODE]))
    tree = (nodes.withColumn("saved_tokens", saved).join(children, NODE, "left").join(_ends(blocks), NODE, "left")
                 .join(parents, ["parent_" + k for k in NODE], "left"))
    return tree.select("conv_id", F.col("depth").cast("long").alias("depth"),
                       F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
                       F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                       F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
