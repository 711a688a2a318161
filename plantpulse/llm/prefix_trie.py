"""The trie of conversations that begin alike, and what keeping shared beginnings once would save.

Sums over subtrees come from an Euler tour: each node has an arc on which the tour enters it and one on which it leaves. Ranking the tour's list of
arcs puts them in order, and then a subtree's sum is the difference of two prefix sums. To rank the list, each task first follows the stretches
that lie within its own range of nodes; pointer jumping then links only the stretches, in a single task while they are few.

A single conversation or parent may hold much of all rows, so everything that needs an order is cut into ranges, with what earlier ranges hold carried over.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import checkpointed, small_side

#: Arcs of the tour whose prefix sums one task takes.
STRETCH = 1 << 20


class Trie(NamedTuple):
    """``nodes`` has a row for each node and ``ends`` the node at which each conversation ends, as ``(conv_id, node)``."""

    nodes: DataFrame
    ends: DataFrame


def _before(rows: DataFrame, **totals: tuple[Column, Column]) -> DataFrame:
    """What a conversation's earlier ranges hold, for each of its later ones, which are at most as many as there are ranges. Each total is
    given by its aggregate in a range and the one that puts ranges together."""
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "range").agg(*(own.alias(name) for name, (own, _) in totals.items()))
    carried = sums.select("conv_id", "range", *(all_.over(earlier).alias(name) for name, (_, all_) in totals.items()))
    return F.broadcast(carried.where(F.col(next(iter(totals))).isNotNull()))


def _beginnings(turns: DataFrame) -> DataFrame:
    """Each turn with its depth, the hash of all turns up to it (``key``) and up to the one before (``parent``)."""
    order = ["turn", "content.a", "content.b"]
    so_far = Window.partitionBy("conv_id", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = checkpointed(turns.repartitionByRange("conv_id", *order).withColumn("range", F.spark_partition_id()))
    depth = (F.count("*").over(so_far) + F.coalesce("earlier", F.lit(0))).alias("depth")
    placed = rows.join(_before(rows, earlier=(F.count("*"), F.sum("earlier"))), ["conv_id", "range"], "left").select(*rows.columns, depth)
    # The place of a turn is part of its hash, so that combining hashes without order still tells orders apart.
    hashes = F.struct(F.xxhash64("depth", "content.a", "content.b").alias("a"), F.xxhash64("content.b", "depth", "content.a").alias("b"))
    placed = placed.withColumn("hash", hashes)
    before = _before(placed, xa=(F.bit_xor("hash.a"), F.bit_xor("xa")), xb=(F.bit_xor("hash.b"), F.bit_xor("xb")))
    upto = lambda c: F.bit_xor(f"hash.{c}").over(so_far).bitwiseXOR(F.coalesce(f"x{c}", F.lit(0)))
    keyed = placed.join(before, ["conv_id", "range"], "left").withColumn("key", F.struct(upto("a").alias("a"), upto("b").alias("b")))
    parent = F.struct(*(F.col(f"key.{c}").bitwiseXOR(F.col(f"hash.{c}")).alias(c) for c in "ab"))
    return keyed.select("conv_id", "depth", "key", parent.alias("parent"), "bytes")


def _followed(arc: np.ndarray, following: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted arcs the place of the last one that can be reached among them, and the steps up to it. A next that is not among them ends a stretch."""
    at = np.minimum(np.searchsorted(arc, following), len(arc) - 1)
    inside = arc[at] == following
    last, steps = np.where(inside, at, np.arange(len(arc))), np.where(inside, steps, 0)
    while (last[last] != last).any():
        steps, last = steps + steps[last], last[last]
    return last, steps


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For arcs ``(arc, next, ...)`` the last arc of the stretch that lies within this task and the steps up to it."""
    rows = [batch for batch in batches if len(batch)]
    if not rows:
        return
    table = pa.Table.from_batches(rows).combine_chunks().sort_by("arc")
    arc, following = table["arc"].to_numpy(), table["next"].fill_null(-1).to_numpy()
    last, steps = _followed(arc, following, np.ones(len(arc), np.int64))
    yield from table.append_column("last", pa.array(arc[last])).append_column("steps", pa.array(steps)).to_batches()


def _jumped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A whole list of ``(last, to, left)``, of which ``left`` steps lie between the two, as ``(last, left)`` up to its end."""
    rows = [batch for batch in batches if len(batch)]
    if rows:
        table = pa.Table.from_batches(rows).combine_chunks().sort_by("last")
        arc = table["last"].to_numpy()
        _, steps = _followed(arc, table["to"].fill_null(-1).to_numpy(), table["left"].to_numpy())
        yield from pa.table([pa.array(arc), pa.array(steps)], ["last", "left"]).to_batches()


def ranked(arcs: DataFrame, at_once: int = STRETCH) -> DataFrame:
    """The rows of a linked list ``(arc, next, ...)``, whose end has no next, with ``left``: how many follow. Arcs are dealt to tasks by their upper bits.
    Up to ``at_once`` stretches are linked by a single task."""
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in arcs.schema)
    rows = checkpointed(arcs.repartition(F.shiftright("arc", 34)).mapInArrow(_stretches, f"{names}, last long, steps long"))
    links = rows.where("arc = last").select("last", "next").join(
        rows.select(F.col("arc").alias("next"), F.col("last").alias("to"), (F.col("steps") + 1).alias("left")), "next", "left")
    jumps = checkpointed(links.select("last", "to", F.coalesce("left", F.lit(0)).alias("left")))
    if jumps.count() <= at_once:
        jumps = jumps.coalesce(1).mapInArrow(_jumped, "last long, left long")
    else:
        tasks = jumps.rdd.getNumPartitions()
        while not jumps.where("to is not null").isEmpty():
            ahead = jumps.select(F.col("last").alias("to"), F.col("to").alias("further"), F.col("left").alias("more"))
            further = jumps.join(ahead, "to").select("last", F.col("further").alias("to"), (F.col("left") + F.col("more")).alias("left"))
            jumps = checkpointed(jumps.where("to is null").unionByName(further).coalesce(tasks))
    return rows.join(small_side(checkpointed(jumps.select("last", "left"))), "last").select(*arcs.columns, (F.col("left") + F.col("steps")).alias("left"))


def _tour(nodes: DataFrame) -> DataFrame:
    """Both arcs of every node with the arc that follows: the first child, else the way out; then the next sibling, else the parent's way out."""
    nodes = nodes.withColumn("range", F.shiftright("node", 33))
    among = Window.partitionBy("above", "range").orderBy("node")
    first = nodes.groupBy("above", "range").agg(F.min("node").alias("first"))
    beyond = first.withColumn("beyond", F.lead("first").over(Window.partitionBy("above").orderBy("range"))).where("beyond is not null").drop("first")
    sibling = F.coalesce(F.lead("node").over(among), "beyond")
    placed = nodes.join(beyond, ["above", "range"], "left").withColumn("sibling", sibling)
    enter = F.struct((F.col("node") * 2).alias("arc"), F.coalesce(F.col("child") * 2, F.col("node") * 2 + 1).alias("next"),
                     (F.col("n_children") == 0).cast("long").alias("leaves"), "saved")
    leave = F.struct((F.col("node") * 2 + 1).alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("above") * 2 + 1).alias("next"),
                     F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    return placed.select(F.explode(F.array(enter, leave)).alias("a")).select("a.*")


def _subtree_sums(arcs: DataFrame) -> DataFrame:
    """``(node, n_leaves, saved_tokens)`` from the ranked arcs."""
    arcs = checkpointed(arcs.withColumn("part", F.expr(f"left div {STRETCH}")))
    later = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for a million arcs.
    parts = arcs.groupBy("part").agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s")).select(
        "part", F.coalesce(F.sum("l").over(later), F.lit(0)).alias("l"), F.coalesce(F.sum("s").over(later), F.lit(0)).alias("s"))
    within = Window.partitionBy("part").orderBy("left").rowsBetween(Window.unboundedPreceding, 0)
    sums = arcs.join(parts, "part").select(F.expr("arc div 2").alias("node"), (F.sum("leaves").over(within) + F.col("l")).alias("l"),
                                           (F.sum("saved").over(within) + F.col("s")).alias("s"))
    return sums.groupBy("node").agg((F.max("l") - F.min("l")).alias("n_leaves"), (F.max("s") - F.min("s")).alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Trie:
    """The trie of all conversations, whose turns are ordered by ``turn``, null first, and then by their content. A node is a distinct
    sequence of first turns, and the root the empty one.

    Nodes have a number ``node``, the smallest ``conv_id`` that begins with them, their ``depth``, ``parent_conv_id``, and the numbers of conversations
    (``n_convs``), children (``n_children``) and childless nodes in their subtree (``n_leaves``). ``saved_tokens`` is the UTF-8 size of the
    texts that need not be stored again in the subtree.

    ``conversations`` names conversations that count even if they have no turns. Null roles and texts are empty, repeated rows are turns of
    their own, rows without a ``conv_id`` are left out, and no conversations give no nodes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.octet_length(text).cast("long").alias("bytes"),
        F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b")).alias("content"))
    begun = checkpointed(_beginnings(rows))
    known = begun.select("conv_id") if conversations is None else begun.select("conv_id").unionByName(
        conversations.select(F.col(conv_id).alias("conv_id")).where("conv_id is not null"))
    known = known.distinct()
    none = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    root = known.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        none.alias("key"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"), F.lit(None).cast(begun.schema["parent"].dataType).alias("parent"))
    nodes = begun.groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"), F.min("parent").alias("parent"))
    nodes = checkpointed(nodes.unionByName(root).repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth").withColumn("node", F.monotonically_increasing_id()))
    above = nodes.select(F.col("key").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    linked = checkpointed(nodes.join(above, ["parent", "depth"], "left").select(
        "node", "conv_id", "depth", "above", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")))
    children = linked.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"), F.min("node").alias("child"))
    linked = checkpointed(linked.join(children, "node", "left").fillna(0, "n_children"))
    found = linked.join(_subtree_sums(ranked(_tour(linked))), "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    last = begun.groupBy("conv_id").agg(F.max(F.struct("depth", "key")).alias("end"))
    ends = known.join(last, "conv_id", "left").select("conv_id", F.coalesce("end.depth", F.lit(0)).alias("depth"), F.coalesce("end.key", none).alias("key"))
    return Trie(found, ends.join(nodes.select("key", "depth", "node"), ["key", "depth"]).select("conv_id", "node"))
