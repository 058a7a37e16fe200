"""The prefix trie of a set of conversations, with totals of every subtree.

A node is a sequence of first turns that some conversation has; the root is
the empty one. A node is named by its depth and its smallest conversation.

Node keys. A turn is hashed together with its place, and the hashes of a
conversation's first turns are joined by XOR, in 128 bits. Sorting by
conversation and turn lets several tasks share a long conversation: each
carries on from the sums of the tasks before it.

Subtree totals. The forest of parent edges is decomposed by centroids. In each
component the centroid is the deepest node with at least half of the
component's weight below it, itself included. What lies under it is summed
once and added to every node from the centroid up to the component's top; then
the centroid is taken out, and the parts, each at most half as heavy, are
treated alike. So a node gets one addition per halving, however deep the trie
is. Components too large for one task are split by joins, all at the same
time; the small ones are finished in tasks that hold many of them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.materialize import materialize

WORD = r"[^\x20\x09-\x0D]+"
TASK_NODES = 10_000      # weight of a component that one task finishes, and nodes per task
NO_ENDS = hashlib.sha256().hexdigest()


def _with_earlier(rows: DataFrame, **totals: tuple[Column, Column]) -> DataFrame:
    """Per total, given as (sum within a task, sum of these), its value over the conversation's rows in earlier tasks."""
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy("conv_id", "task").agg(*[part.alias(name) for name, (part, _) in totals.items()])
    carried = [F.coalesce(whole.over(earlier), F.lit(0)).alias(name) for name, (_, whole) in totals.items()]
    return rows.join(tasks.select("conv_id", "task", *carried), ["conv_id", "task"])


def prefix_keys(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, key2, words): one row per turn; equal keys at a depth mean equal first turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    placed = materialize(
        turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text")
        .select("conv_id", F.monotonically_increasing_id().alias("place"), F.xxhash64("role", "text").alias("a"),
                F.xxhash64(F.lit(1), "text", "role").alias("b"), F.regexp_count("text", F.lit(WORD)).alias("words")), "turns")
    placed = placed.withColumn("task", F.shiftright("place", 33))
    so_far = Window.partitionBy("conv_id", "task").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    numbered = (_with_earlier(placed, before=(F.count("*"), F.sum("before")))
                .withColumn("depth", F.col("before") + F.count("*").over(so_far))
                .withColumn("a", F.xxhash64("depth", "a")).withColumn("b", F.xxhash64("depth", "b")))
    return (_with_earlier(numbered, key=(F.bit_xor("a"), F.bit_xor("key")), key2=(F.bit_xor("b"), F.bit_xor("key2")))
            .select("conv_id", "depth", F.col("key").bitwiseXOR(F.bit_xor("a").over(so_far)).alias("key"),
                    F.col("key2").bitwiseXOR(F.bit_xor("b").over(so_far)).alias("key2"), "words"))


def _finish_components(nodes: pa.Table, values: Sequence[str]) -> pa.Table:
    """Subtree totals in whole components, added to the totals that the nodes bring along."""
    children, order = defaultdict(list), []
    for row in nodes.to_pylist():
        is_top = (row["conv_id"], row["depth"]) == (row["top_conv"], row["top_depth"])
        children[None if is_top else (row["parent_conv_id"], row["depth"] - 1)].append(row)
    waiting = children[None]
    while waiting:
        order.append(waiting.pop())
        waiting += children[order[-1]["conv_id"], order[-1]["depth"]]
    # Nodes are now numbered in preorder: the ones under a node come right after it, in any component.
    number = {(row["conv_id"], row["depth"]): k for k, row in enumerate(order)}
    parent = [number.get((row["parent_conv_id"], row["depth"] - 1), -1) for row in order]
    end = list(range(1, len(order) + 1))
    tops = []
    for k in reversed(range(len(order))):
        if (order[k]["conv_id"], order[k]["depth"]) == (order[k]["top_conv"], order[k]["top_depth"]):
            tops.append(k)
        else:
            end[parent[k]] = max(end[parent[k]], end[k])
    weight = [row["weight"] for row in order]
    value = [[row[name] for row in order] for name in values]
    total = [[row[f"total_{name}"] for row in order] for name in values]

    parts = [list(range(k, end[k])) for k in tops]
    while parts:
        part = parts.pop()
        centroid = min((k for k in part if 2 * weight[k] >= weight[part[0]]), key=weight.__getitem__)
        first, last = bisect_left(part, centroid), bisect_left(part, end[centroid])
        under, taken = part[first:last], weight[centroid]
        sums = [sum(map(column.__getitem__, under)) for column in value]
        above = centroid
        while True:
            weight[above] -= taken
            for column, extra in zip(total, sums):
                column[above] += extra
            if above == part[0]:
                break
            above = parent[above]
        if len(part) > len(under):
            parts.append(part[:first] + part[last:])
        start = 1
        while start < len(under):
            stop = bisect_left(under, end[under[start]])
            parts.append(under[start:stop])
            start = stop
    return pa.table([pa.array([row["conv_id"] for row in order], pa.int64()), pa.array([row["depth"] for row in order], pa.int64()),
                     *[pa.array(column, pa.int64()) for column in total]], names=["conv_id", "depth", *values])


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: Sequence[str]) -> DataFrame:
    """(conv_id, depth, *values): each value summed over the node's subtree, itself included.

    ``nodes`` has conv_id, depth, parent_conv_id, a positive ``weight`` of the
    whole subtree and the values; the top node has no parent. ``paths`` names
    the node of every conversation at every depth, and that node's parent.
    """
    top = nodes.where("parent_conv_id IS NULL").select(F.col("conv_id").alias("top_conv"), F.col("depth").alias("top_depth"))
    component = ["top_conv", "top_depth"]
    open_nodes = materialize(nodes.crossJoin(top).select(
        "conv_id", "depth", "parent_conv_id", "weight", *component, *values, *[F.lit(0).cast("long").alias(f"total_{v}") for v in values]), "forest")
    tasks, small = 1 + open_nodes.count() // TASK_NODES, []
    while True:
        large = open_nodes.where(f"conv_id = top_conv AND depth = top_depth AND weight > {TASK_NODES}").select(
            *component, F.col("weight").alias("all_weight"))
        small.append(open_nodes.join(large, component, "left_anti"))
        if large.isEmpty():
            break
        open_nodes = _split(open_nodes.join(large, component), paths, values)
    rest = small[0]
    for part in small[1:]:
        rest = rest.unionByName(part)
    # Centroids that were taken out have their totals already.
    done = rest.where("top_conv IS NULL").select("conv_id", "depth", *[F.col(f"total_{v}").alias(v) for v in values])
    finished = rest.where("top_conv IS NOT NULL").groupBy(F.expr(f"pmod(xxhash64(top_conv, top_depth), {tasks})")).applyInArrow(
        lambda table: _finish_components(table, values), done.schema)
    return done.unionByName(finished)


def _split(nodes: DataFrame, paths: DataFrame, values: Sequence[str]) -> DataFrame:
    """Take the centroid out of every component: ``nodes`` with new components, weights and totals."""
    component = ["top_conv", "top_depth"]
    centroids = materialize(
        nodes.where("2 * weight >= all_weight").groupBy(*component).agg(F.min(F.struct("weight", "conv_id", "depth")).alias("c"))
        .select(*component, F.col("c.weight").alias("c_weight"), F.col("c.conv_id").alias("c_conv"), F.col("c.depth").alias("c_depth")), "centroids")
    # A node lies under the centroid if its conversation's path goes through it; the next step names the new component.
    steps = paths.select("conv_id", (F.col("depth") - 1).alias("c_depth"), F.col("node").alias("step"), F.col("parent").alias("c_parent"))
    is_centroid = (F.col("conv_id") == F.col("c_conv")) & (F.col("depth") == F.col("c_depth"))
    below = (F.col("depth") > F.col("c_depth")) & F.coalesce(F.col("c_parent") == F.col("c_conv"), F.lit(False))
    marked = materialize(nodes.drop("all_weight").join(centroids, component).join(steps, ["conv_id", "c_depth"], "left")
                         .withColumn("below", below).withColumn("is_centroid", is_centroid).drop("c_parent"), "split-components")

    sums = marked.where("below OR is_centroid").groupBy(*component).agg(*[F.sum(v).alias(f"more_{v}") for v in values])
    upwards = (centroids.join(sums, component).withColumnRenamed("c_conv", "conv_id").join(paths, "conv_id")
               .where("depth BETWEEN top_depth AND c_depth")
               .select(F.col("node").alias("conv_id"), "depth", F.col("c_weight").alias("taken"), *[f"more_{v}" for v in values]))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return materialize(marked.join(upwards, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", (F.col("weight") - zero("taken")).alias("weight"),
        F.when(F.col("below"), F.col("step")).when(~F.col("is_centroid"), F.col("top_conv")).alias("top_conv"),
        F.when(F.col("below"), F.col("c_depth") + 1).when(~F.col("is_centroid"), F.col("top_depth")).alias("top_depth"),
        *values, *[(F.col(f"total_{v}") + zero(f"more_{v}")).alias(f"total_{v}") for v in values]), "forest")


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, whose pieces arrive in order."""
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_pydict({"conv_id": [node[0]], "depth": [node[1]], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        done = []
        for conv_id, depth, ids in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "depth", "ids"))):
            if node == (conv_id, depth):
                digest.update(b",")
            else:
                if node:
                    done.append(row())
                node, digest = (conv_id, depth), hashlib.sha256()
            digest.update(ids.encode())
        yield from done
    if node:
        yield row()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix trie of ``turns`` (conv_id, turn, role, text).

    conv_id (the smallest conversation with this prefix), depth, parent_conv_id
    (NULL at the root), n_convs, n_children, n_leaves (childless nodes in the
    subtree), saved_tokens (words of shared turns in the subtree, each counted
    once less than its conversations) and ends_sha256 (the ids of the
    conversations that end here). ``conversations`` may name further conv_ids
    that have no turns.

    Turns are ordered by ``turn``, NULL first, then by role and text; a NULL
    role or text is empty, repeated rows are turns of their own, and rows
    without a conv_id are left out. Without conversations there is no node.
    """
    keys = materialize(prefix_keys(turns), "prefixes")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    lengths = materialize(ids.where("conv_id IS NOT NULL").distinct()
                          .join(keys.groupBy("conv_id").agg(F.max("depth").alias("length")), "conv_id", "left").na.fill(0, ["length"]), "conversations")
    # The weight of a subtree is the number of turns that its conversations have from here on.
    weight = F.sum(F.col("length") - F.col("depth") + 1).alias("weight")
    prefixes = keys.join(lengths, "conv_id").groupBy("depth", "key", "key2").agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.first("words").alias("words"), weight)
    prefixes = materialize(prefixes, "nodes")
    root = lengths.withColumn("depth", F.lit(0).cast("long")).groupBy("depth").agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.lit(0).cast("long").alias("words"), weight)

    at = keys.join(prefixes.select("depth", "key", "key2", "node"), ["depth", "key", "key2"]).select("conv_id", "depth", "node")
    at = materialize(at.unionByName(lengths.crossJoin(root.select("depth", "node")).select("conv_id", "depth", "node")), "paths")
    above = at.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    paths = materialize(at.join(above, ["conv_id", "depth"], "left"), "paths")

    own = paths.where("conv_id = node").select(F.col("conv_id").alias("node"), "depth", F.col("parent").alias("parent_conv_id"))
    nodes = prefixes.drop("key", "key2").unionByName(root).join(own, ["node", "depth"]).withColumnRenamed("node", "conv_id")
    children = nodes.where("parent_conv_id IS NOT NULL").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, ["conv_id", "depth"], "left").na.fill(0, ["n_children"])
                        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                        .withColumn("saved_tokens", ((F.col("n_convs") - 1) * F.col("words")).cast("long")), "nodes")
    totals = subtree_totals(nodes, paths, ["n_leaves", "saved_tokens"])

    # Ids are first joined in pieces of neighbouring ids, so a node where many conversations end has few rows.
    pieces = (lengths.withColumnRenamed("length", "depth").join(paths, ["conv_id", "depth"])
              .groupBy(F.col("node").alias("conv_id"), "depth", F.shiftright("conv_id", 12).alias("piece"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(paths["conv_id"])), lambda c: c.cast("string")), ",").alias("ids")))
    ends = pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "piece").mapInArrow(
        _digest_ids, "conv_id long, depth long, ends_sha256 string")
    return (nodes.drop("n_leaves", "saved_tokens").join(totals, ["conv_id", "depth"]).join(ends, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
