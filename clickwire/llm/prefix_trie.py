"""The trie of conversation prefixes, with subtree totals from an Euler tour."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwire.llm.common import cut_lineage
from clickwire.llm.lists import sums_to_end

DEALS = 64  # parts that the children of one node are dealt into
NOTHING = hashlib.sha256().hexdigest()


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, key, before, bytes``: every prefix of every conversation.

    ``turns`` has ``conv_id, place, role, text``, places in order. ``key`` stands for the sequence
    of turns up to there, ``before`` for the one without the last: running sums of two hashes
    of each turn and its place. Texts are hashed before they are shuffled.
    """
    hashed = turns.select("conv_id", "place", F.octet_length("text").cast("long").alias("bytes"),
                          F.xxhash64("role", "text").alias("h"), F.xxhash64(F.lit(1), "text", F.lit(2), "role").alias("g"))
    order = Window.partitionBy("conv_id").orderBy("place")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    mixed = lambda c: F.xxhash64("depth", c).cast("decimal(38,0)")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumns({"a": F.sum(mixed("h")).over(running), "b": F.sum(mixed("g")).over(running)})
    earlier = lambda c, part: F.col(c) - mixed(part)
    return summed.select("conv_id", "depth", F.struct("a", "b").alias("key"),
                         F.struct(earlier("a", "h").alias("a"), earlier("b", "g").alias("b")).alias("before"), "bytes")


def _digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of each node's ids in order. It is taken while sorted rows
    stream by, so a node with very many of them needs no memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, rows = None, None, []
        for batch in batches:
            for at, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if at == node:
                    digest.update(b",%d" % conv)
                    continue
                if digest:
                    rows.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(b"%d" % conv)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["node", "ends_sha256"])
                rows = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node bigint, ends_sha256 string")


def _tour(nodes: DataFrame) -> DataFrame:
    """``id, next, leaves, saved``: the Euler tour. A node has two arcs, 2 * node to enter and 2 * node + 1 to leave.

    Children follow each other in the order of a hash: within parts first, then from part to
    part, so that no task sorts all children of a node.
    """
    enter, leave = (lambda c: 2 * F.col(c)), (lambda c: 2 * F.col(c) + 1)
    children = nodes.where("parent is not null").select("parent", "node", F.pmod(F.xxhash64("node"), F.lit(DEALS)).alias("part"))
    inside = Window.partitionBy("parent", "part").orderBy("node")
    linked = children.withColumns({"sibling": F.lead("node").over(inside)})
    parts = linked.groupBy("parent", "part").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    between = parts.select("parent", "part", "first", "last", F.lead("first").over(Window.partitionBy("parent").orderBy("part")).alias("follower"))
    bridges = between.select(F.col("last").alias("node"), "follower")
    leaving = linked.join(bridges, "node", "left").select(
        leave("node").alias("id"), F.coalesce(enter("sibling"), enter("follower"), leave("parent")).alias("next"))
    firsts = between.groupBy("parent").agg(F.min_by("first", "part").alias("first"))
    entering = nodes.join(firsts.withColumnRenamed("parent", "node"), "node", "left").select(
        enter("node").alias("id"), F.coalesce(enter("first"), leave("node")).alias("next"),
        F.col("first").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    nothing = F.lit(0).cast("long")
    top = nodes.where("parent is null").select(leave("node").alias("id"), F.lit(None).cast("long").alias("next"))
    return entering.union(leaving.union(top).select("id", "next", nothing, nothing))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` has ``conv_id, place, role, text`` without nulls; ``conversations`` has every
    ``conv_id`` once, those without turns too. A node is a sequence of turns that some
    conversation starts with; the empty one is the root. ``conv_id`` is its smallest member,
    ``n_leaves`` and ``saved_tokens`` (bytes of text that members share instead of repeating) cover its subtree.

    The tour through the tree is a linked list of two arcs per node. Its ranking gives sums from
    every arc to the end, and a subtree's total is the difference between its node's two arcs. No
    conversations give no rows.
    """
    every = cut_lineage(prefixes(turns))
    found = every.groupBy("depth", "key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("before").alias("before"), F.first("bytes").alias("bytes"))
    zero = F.lit(0).cast("decimal(38,0)")
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.struct(zero.alias("a"), zero.alias("b")).alias("key"), "conv_id", "n_convs",
        F.lit(None).cast(found.schema["before"].dataType).alias("before"), F.lit(0).cast("long").alias("bytes"))
    nodes = cut_lineage(root.unionByName(found).withColumn("node", F.monotonically_increasing_id()))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("before"), F.col("node").alias("parent"),
                         F.col("conv_id").alias("parent_conv_id"))
    nodes = cut_lineage(nodes.join(above, ["depth", "before"], "left").drop("before"))
    sums = cut_lineage(sums_to_end(cut_lineage(_tour(nodes)), ["leaves", "saved"]))
    side = lambda odd, mark: sums.where(F.pmod("id", F.lit(2)) == odd).select(
        F.shiftright("id", 1).alias("node"), F.col("leaves").alias(f"leaves_{mark}"), F.col("saved").alias(f"saved_{mark}"))
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")

    last = every.groupBy("conv_id").agg(F.max_by(F.struct("depth", "key"), "depth").alias("end"))
    final = conversations.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("end.depth", F.lit(0).cast("long")).alias("depth"),
        F.coalesce("end.key", F.struct(zero.alias("a"), zero.alias("b"))).alias("key"))
    ends = _digests(final.join(nodes.select("depth", "key", "node"), ["depth", "key"]).select("node", "conv_id"))
    return (nodes.join(side(0, "in"), "node").join(side(1, "out"), "node").join(children, "node", "left").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
                    (F.col("leaves_in") - F.col("leaves_out")).alias("n_leaves"), (F.col("saved_in") - F.col("saved_out")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))


def in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: turns numbered from 0, those without a number first; equal numbers go by role and text."""
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.withColumn("place", (F.row_number().over(order) - 1).cast("long")).drop("turn")
