"""The tree of all common openings of conversations, measured along its Euler tour.

Every distinct sequence of first turns is a node. A tour enters each node before its children and leaves it after them,
so a subtree is a stretch of the tour, and what a subtree holds is the difference of two running totals. The arcs of the
tour (one to enter and one to leave each node) form a linked list: whom an arc leads to follows from a node's first
child, next sibling and parent. Ranking that list needs neither a task that sees the whole tree nor a round per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrotidy.llm.list_ranking import totals_before
from hydrotidy.llm.ordered_digests import digests
from hydrotidy.operators.running import SUM, XOR, running
from hydrotidy.session import cut_lineage

# Turn numbers that one window covers; a long conversation spreads over many.
BLOCK_TURNS = 1024
# Children of one node that one window covers on average.
BLOCK_CHILDREN = 1024
# SHA-256 of the empty text.
NOTHING_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def openings(turns: DataFrame) -> DataFrame:
    """Every turn with its depth and 128-bit fingerprints of the turns up to it and up to the one before."""
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))))
    placed = running(turns, ["conv_id"], "block", order, SUM, depth=F.lit(1)).withColumn("depth", F.col("depth") + 1)
    content = [F.col("depth"), F.col("role"), F.col("text")]
    placed = cut_lineage(placed.select("conv_id", "block", "depth", F.xxhash64(*content).alias("h1"), F.xxhash64(F.lit(1), *content).alias("h2"), F.octet_length("text").cast("long").alias("bytes")))
    summed = running(placed, ["conv_id"], "block", ["depth"], XOR, up1=F.col("h1"), up2=F.col("h2"))
    return summed.select("conv_id", "depth", "up1", "up2", F.col("up1").bitwiseXOR(F.col("h1")).alias("f1"), F.col("up2").bitwiseXOR(F.col("h2")).alias("f2"), "bytes")


def tour(nodes: DataFrame) -> DataFrame:
    """Arcs of the Euler tour: ``2 * id`` enters a node, ``2 * id + 1`` leaves it; with each arc's successor and totals.

    Children are in the order of a hash range and their id, so the children of a node that holds a third of all nodes
    are sorted range by range, and only the first child of each range crosses to the range before it.
    """
    ranges = max(1, nodes.count() // BLOCK_CHILDREN)
    children = nodes.where("parent is not null").select("parent", "id", F.pmod(F.xxhash64("id"), F.lit(ranges)).alias("range"))
    follower = F.lead("id").over(Window.partitionBy("parent", "range").orderBy("id"))
    firsts = children.groupBy("parent", "range").agg(F.min("id").alias("first"))
    in_order = Window.partitionBy("parent").orderBy("range")
    firsts = firsts.select("parent", "range", "first", F.lead("first").over(in_order).alias("beyond"), F.row_number().over(in_order).alias("place"))
    siblings = children.withColumn("sibling", follower).join(firsts, ["parent", "range"])
    leaving = siblings.select(
        (2 * F.col("id") + 1).alias("item"),
        F.coalesce(2 * F.coalesce("sibling", "beyond"), 2 * F.col("parent") + 1).alias("next"),
        F.lit(0).cast("long").alias("leaves"),
        F.lit(0).cast("long").alias("saved"),
    )
    root = nodes.where("parent is null").select((2 * F.col("id") + 1).alias("item"), F.lit(None).cast("long").alias("next"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    eldest = firsts.where("place = 1").select(F.col("parent").alias("id"), "first")
    entering = nodes.join(eldest, "id", "left").select(
        (2 * F.col("id")).alias("item"),
        F.coalesce(2 * F.col("first"), 2 * F.col("id") + 1).alias("next"),
        F.col("first").isNull().cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    return entering.unionByName(leaving).unionByName(root)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without turns down.

    ``turns``: ``conv_id, turn, role, text``, taken by turn (null first), then role and text; null roles and texts are
    empty, and turns without a ``conv_id`` belong to none. ``conversations`` may name ids that have no turns.

    Returns ``conv_id`` (the smallest member, which with ``depth`` identifies the node), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree (bytes that members need not repeat),
    and ``ends_sha256`` of the ids of members that end here. Without any conversation there are no rows.
    """
    text = (F.coalesce(turns[c].cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = turns.select(turns["conv_id"], turns["turn"].cast("long").alias("turn"), *text).where("conv_id is not null")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id").where("conv_id is not null"))
    ids = cut_lineage(ids.distinct())
    steps = cut_lineage(openings(turns))

    zero = F.lit(0).cast("long")
    same = ["depth", "f1", "f2"]
    found = steps.groupBy(*same).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("up1").alias("up1"), F.first("up2").alias("up2"), F.first("bytes").alias("bytes"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(zero.alias("depth"), zero.alias("f1"), zero.alias("f2"), "conv_id", "n_convs", zero.alias("up1"), zero.alias("up2"), zero.alias("bytes"))
    # Writing the nodes fixes their ids.
    nodes = cut_lineage(found.unionByName(root).withColumn("id", F.monotonically_increasing_id()))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f1").alias("up1"), F.col("f2").alias("up2"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = cut_lineage(nodes.join(above, ["depth", "up1", "up2"], "left"))

    totals = totals_before(tour(nodes), ["leaves", "saved"])
    node = F.floor(F.col("item") / 2).alias("id")
    subtrees = totals.groupBy(node).agg((F.max("leaves") - F.min("leaves")).alias("n_leaves"), (F.max("saved") - F.min("saved")).alias("saved_tokens"))
    families = nodes.groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))

    last = steps.groupBy("conv_id").agg(F.max_by(F.struct(*same), "depth").alias("last"))
    last = ids.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(F.col(f"last.{c}"), zero).alias(c) for c in same))
    ends = last.join(nodes.select("id", *same), same).select("id", "conv_id").repartition("id").sortWithinPartitions("id", "conv_id")
    ends = digests(ends.select("id", F.col("conv_id").cast("string").alias("member")), "id", "member", ",", "ends_sha256")

    return (
        nodes.join(subtrees, "id")
        .join(families, "id", "left")
        .join(ends, "id", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", zero).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(NOTHING_SHA256)).alias("ends_sha256"),
        )
    )
