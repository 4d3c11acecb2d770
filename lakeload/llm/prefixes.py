"""The prefix tree of conversations: what their openings share, and what sharing saves.

A node is a distinct sequence of first turns. Its place in the tree follows from
a running hash of the turns up to it, so that no sequence is ever written out.

Totals over subtrees come from a centroid decomposition of the edges to the
parents. In each component the centroid, the deepest node that still holds more
than half of the component, is taken out; what it holds is added to every node
on the path from it to the component's top, and the parts that remain are treated
in the same way. Components halve each time, so a chain of a million turns takes
twenty rounds, not a million. Large components are split by joins; a component
small enough for one task is finished there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import stored

#: The node of the empty sequence.
ROOT = "0-0"
#: Turns below the top of a component that one task finishes.
TASK_TURNS = 1 << 14
#: What is added up over subtrees.
TOTALS = ("leaves", "saved")


def _running(rows: DataFrame, total, values: dict[str, Column], join) -> DataFrame:
    """Adds ``total`` of each of the ``values`` over a conversation's turns up to each row, under its name.

    Conversations may lie in several stretches; only those (two per stretch at
    most) need the totals of the stretches before.
    """
    rows = rows.withColumns(values)
    every, ahead = Window.partitionBy("conv_id"), Window.partitionBy("conv_id").orderBy("stretch")
    before = ahead.rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("conv_id", "stretch").agg(*(total(name).alias(f"own_{name}") for name in values)).select(
        "conv_id", "stretch", F.count("*").over(every).alias("stretches"), *(total(f"own_{name}").over(before).alias(f"carried_{name}") for name in values),
    ).where("stretches > 1").drop("stretches")
    inside = Window.partitionBy("conv_id", "stretch").orderBy(F.col("turn").asc_nulls_first(), "said", "tie")
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(F.broadcast(carried), ["conv_id", "stretch"], "left").withColumns(
        {name: join(total(name).over(upto), F.coalesce(f"carried_{name}", F.lit(0))) for name in values}).select(rows.columns)


def conversation_steps(turns: DataFrame) -> DataFrame:
    """Every turn with its ``depth`` (from 1) in its conversation, its ``node`` and that node's ``parent``.

    Also ``turns``, the number of turns from this one to the last, and
    ``size``, the UTF-8 bytes of its text. Turns are in order of ``turn``, null
    first; equal ones by what they say.
    """
    said = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = stored(turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.md5(F.concat(F.length(said("role")).cast("string"), F.lit(":"), said("role"), said("text")).cast("binary")).alias("said"),
        F.octet_length(said("text")).cast("bigint").alias("size"), F.monotonically_increasing_id().alias("tie")), "said")
    # stretches of about equal length, whatever the length of a conversation
    placed = stored(rows.repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "said", "tie")
                    .withColumn("stretch", F.spark_partition_id()), "turns")
    numbered = stored(_running(placed, F.sum, {"depth": F.lit(1).cast("bigint")}, lambda a, b: a + b), "numbered-turns")
    keys = {key: F.xxhash64(F.lit(key), "depth", "said") for key in ("a", "b")}
    xor = lambda a, b: a.bitwiseXOR(b)
    hashed = _running(numbered, F.bit_xor, keys, xor)
    name = lambda a, b: F.concat_ws("-", F.hex(a), F.hex(b))
    lengths = numbered.groupBy("conv_id").agg(F.max("depth").alias("length"))
    return hashed.join(lengths, "conv_id").select(
        "conv_id", "depth", (F.col("length") - F.col("depth") + 1).alias("turns"), name(F.col("a"), F.col("b")).alias("node"),
        name(*(xor(F.col(key), own) for key, own in keys.items())).alias("parent"), "size")


def subtree_totals(parents: list[int], values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over every subtree of a forest whose parents come before their children (-1: none)."""
    totals, top = np.zeros_like(values), []
    parts = defaultdict(list)
    for v, parent in enumerate(parents):
        top.append(v if parent < 0 else top[parent])
        parts[top[v]].append(v)
    pending = list(parts.values())
    while pending:
        part = pending.pop()
        held = dict.fromkeys(part, 1)
        for v in part[:0:-1]:
            held[parents[v]] += held[v]
        centroid = max(v for v in part if 2 * held[v] > len(part))  # these form a path down from the top
        below, rest, label = values[centroid].copy(), defaultdict(list), {}
        for v in part:
            if v != centroid:
                label[v] = v if v == part[0] or parents[v] == centroid else label[parents[v]]
                rest[label[v]].append(v)
        for first, nodes in rest.items():
            if parents[first] == centroid:
                below += values[nodes].sum(0)
        v = centroid
        totals[v] += below
        while v != part[0]:
            v = parents[v]
            totals[v] += below
        pending += rest.values()
    return totals


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of whole components, whose rows come together and by depth."""
    def finished(table: pa.Table) -> pa.RecordBatch:
        nodes = table["node"].to_pylist()
        at = {node: i for i, node in enumerate(nodes)}
        tops = table["top"].to_pylist()
        parents = [-1 if node == top else at[parent] for node, top, parent in zip(nodes, tops, table["parent"].to_pylist(), strict=True)]
        own = np.stack([table[c].to_numpy() for c in TOTALS], 1)
        added = np.stack([table[f"more_{c}"].to_numpy() for c in TOTALS], 1)
        totals = subtree_totals(parents, own) + added
        return pa.RecordBatch.from_arrays([pa.array(nodes), *(pa.array(x) for x in totals.T)], ["node", *TOTALS])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
        tops = held["top"].to_numpy(zero_copy_only=False)
        last = int(np.flatnonzero(tops != tops[-1])[-1]) + 1 if tops[0] != tops[-1] else 0
        if last:
            yield finished(held.slice(0, last))
            held = held.slice(last)
    if held:
        yield finished(held)


def _without_centroids(forest: DataFrame, centroids: DataFrame, steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take the centroids out of their components: their finished totals, and the forest that remains.

    A node's ancestors are the nodes of any conversation through it, at lower
    depths. So a look at one depth of its conversation tells whether a node is
    below the centroid and in which branch, and the path from the centroid to
    the top is a piece of the centroid's conversation.
    """
    branch = steps.select(F.col("conv_id").alias("via"), F.col("depth").alias("at"), F.col("node").alias("branch"), F.col("parent").alias("over"))
    inside = forest.join(centroids, "top")
    deeper = F.when(F.col("depth") > F.col("c_depth"), F.col("conv_id"))
    placed = stored(
        inside.join(branch, (deeper == F.col("via")) & (F.col("c_depth") + 1 == F.col("at")), "left")
        .withColumn("below", F.coalesce(F.col("over") == F.col("centroid"), F.lit(False))).drop("via", "at", "over"), "placed")
    held = placed.where(F.col("below") | (F.col("node") == F.col("centroid"))).groupBy("top").agg(*(F.sum(c).alias(f"c_{c}") for c in TOTALS))
    path = (
        centroids.join(held, "top").join(steps.select(F.col("conv_id").alias("c_conv"), "depth", "node"), "c_conv")
        .where("depth BETWEEN top_depth AND c_depth").select("node", "c_turns", *(f"c_{c}" for c in TOTALS)))
    updated = placed.drop("c_turns").join(path, "node", "left").withColumns({
        **{f"more_{c}": F.col(f"more_{c}") + F.coalesce(f"c_{c}", F.lit(0)) for c in TOTALS},
        "turns": F.col("turns") - F.coalesce("c_turns", F.lit(0)),
        "top": F.when(F.col("below"), F.col("branch")).otherwise(F.col("top"))})
    updated = stored(updated.select(*forest.columns, (F.col("node") == F.col("centroid")).alias("out")), "split")
    done = updated.where("out").select("node", *(F.col(f"more_{c}").alias(c) for c in TOTALS))
    return done, updated.where("NOT out").drop("out")


def roll_up(nodes: DataFrame, steps: DataFrame, task_turns: int = TASK_TURNS) -> DataFrame:
    """node and the sums of ``TOTALS`` over its subtree, for nodes (node, parent, depth, conv_id, turns and own values).

    ``turns`` counts the turns of all conversations from the node on, so it is at least the size of the subtree.
    """
    first = steps.where("depth = 1").select("conv_id", F.col("node").alias("top"))
    forest = nodes.join(first, "conv_id").select(
        "node", "parent", "depth", "conv_id", "turns", "top", *TOTALS, *(F.lit(0).cast("bigint").alias(f"more_{c}") for c in TOTALS))
    forest, done = stored(forest, "forest"), None
    while True:
        large = stored(forest.groupBy("top").agg(F.max("turns").alias("whole"), F.min("depth").alias("top_depth"))
                       .where(F.col("whole") > task_turns), "large")
        small = forest.join(large, "top", "left_anti") if not large.isEmpty() else forest
        finished = small.repartition("top").sortWithinPartitions("top", "depth").mapInArrow(
            _finish, "node string, " + ", ".join(f"{c} bigint" for c in TOTALS))
        done = finished if done is None else done.unionByName(finished)
        if small is forest:
            return done
        heavy = forest.join(large, "top").where("2 * turns > whole")
        deepest = F.max_by(F.struct("node", "conv_id", "depth", "turns"), "depth").alias("c")
        centroids = stored(heavy.groupBy("top", "top_depth").agg(deepest).select(
            "top", "top_depth", F.col("c.node").alias("centroid"), F.col("c.conv_id").alias("c_conv"),
            F.col("c.depth").alias("c_depth"), F.col("c.turns").alias("c_turns")), "centroids")
        out, forest = _without_centroids(forest, centroids, steps)
        done = done.unionByName(out)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, task_turns: int = TASK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree of ``turns`` (conv_id, turn, role, text), and where each conversation ends.

    Nodes: node, conv_id (the least that starts so), depth, parent_conv_id,
    n_convs (conversations that start so), n_children, n_leaves (childless
    nodes in the subtree) and saved_bytes: over the subtree, the bytes of each
    node's last text times the conversations that need no copy of their own.
    Ends: node and conv_id.

    The root, depth 0, stands for the empty opening. ``conversations`` (conv_id)
    names further conversations, which may have no turns. A null role or text
    counts as empty. Repeated rows are repeated turns. Rows without a conv_id
    belong to no conversation. Without conversations there are no nodes.
    Other columns are not read.
    """
    steps = stored(conversation_steps(turns), "steps")
    talks = steps.where("depth = 1").select("conv_id")
    silent = None if conversations is None else stored(
        conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(talks, "conv_id", "left_anti"), "silent")
    everyone = talks if silent is None else talks.unionByName(silent)
    ends = steps.where("turns = 1").select("node", "conv_id")
    if silent is not None:
        ends = ends.unionByName(silent.select(F.lit(ROOT).alias("node"), "conv_id"))
    seen = stored(steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"),
        F.sum("turns").alias("turns"), F.min("size").alias("size")), "nodes")
    children = seen.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(seen.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "leaves": F.col("n_children").isNull().cast("bigint"),
        "saved": (F.col("n_convs") - 1) * F.col("size")}), "valued-nodes")
    totals = stored(roll_up(nodes, steps, task_turns), "totals")
    below = nodes.agg(F.count_if(F.col("depth") == 1), F.coalesce(F.sum("leaves"), F.lit(0)), F.coalesce(F.sum("saved"), F.lit(0))).first()
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("string").alias("parent"), "n_convs",
        *(F.lit(n).cast("bigint").alias(c) for n, c in ((below[0], "n_children"), (below[1] or 1, "n_leaves"), (below[2], "saved_bytes"))))
    tree = nodes.join(totals.toDF("node", "n_leaves", "saved_bytes"), "node").select(root.columns).unionByName(root)
    above = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return tree.join(above, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), ends
