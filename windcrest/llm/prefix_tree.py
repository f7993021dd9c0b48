"""The tree of conversation beginnings: which first turns do conversations share?

Every distinct sequence of first turns is a node. Conversations are sorted by
their turns and cut into ranges at splitters, conversations drawn from the
table. Only beginnings of a splitter can have conversations in two ranges, so
these nodes, the skeleton, are known in advance and go to every task. A task
walks through its sorted range and finishes all other nodes alone; what it
knows of the skeleton's nodes is summed up afterwards.

A node is named by 16 bytes of a hash over its turns, and a conversation's
path is the names of its nodes in a row: 16 bytes a turn, without any text.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcrest.llm.common import hash_share, written

NAME = 16  # bytes of a node's name; the root's name is empty
DRAWN = 20  # conversations drawn for each range
SPLITTER_TURNS = 4096  # a splitter is cut here, which bounds what goes to every task

NODE = ("node binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved long, size long, shared boolean")
COLUMNS = [c.split()[0] for c in NODE.split(", ")]


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the names of a conversation's nodes and the code points of each turn's text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    slim = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", role.alias("role"), key.alias("key"), F.length(text).alias("size")).alias("t"))
    if conversations is not None:
        slim = slim.union(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(None)))
    whole = slim.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))

    @F.pandas_udf("binary")
    def path(keys: pd.Series) -> pd.Series:
        out = []
        for turn_keys in keys:
            names, last = [], b""
            for k in turn_keys:
                last = hashlib.sha256(last + k).digest()[:NAME]
                names.append(last)
            out.append(b"".join(names))
        return pd.Series(out)

    return whole.select("conv_id", path("t.key").alias("path"), F.col("t.size").alias("sizes"))


def splitters(rows: DataFrame, ranges: int) -> list[tuple[bytes, int]]:
    """Up to ``ranges - 1`` (path, conv_id) that cut the sorted conversations into ranges of similar length."""
    drawn = written(rows.where(hash_share(F.col("conv_id"), rows.count(), DRAWN * ranges)).select(
        F.substring("path", 1, NAME * SPLITTER_TURNS).alias("path"), "conv_id"), "drawn")
    step = max(1, math.ceil(drawn.count() / ranges))
    in_order = enumerate(drawn.orderBy("path", "conv_id").toLocalIterator(), 1)
    return [(bytes(r.path), r.conv_id) for place, r in in_order if place % step == 0][:ranges - 1]


class _Node:
    __slots__ = ("name", "depth", "size", "first", "convs", "children", "leaves", "saved", "waiting")

    def __init__(self, name, depth, size):
        self.name, self.depth, self.size = name, depth, size
        self.first, self.convs, self.children, self.leaves, self.saved, self.waiting = None, 0, 0, 0, 0, []


def _walk(conversations, skeleton):
    """Nodes of sorted (conv_id, path, sizes): finished ones, and this range's part of each one in the skeleton.

    A finished node waits for its parent, whose smallest conversation is known
    last. Children of the skeleton's nodes leave without it.
    """
    stack = [_Node(b"", 0, 0)]

    def close():
        node = stack.pop()
        above = stack[-1] if stack else None
        shared = node.name in skeleton
        if above:
            above.convs += node.convs
            above.first = node.first if above.first is None else min(above.first, node.first)
        if not shared:
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.size
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
            for child in node.waiting:
                yield (*child[:4], node.first, *child[5:])
        row = (node.name, above.name if above else None, node.depth, node.first, None, node.convs, node.children,
               node.leaves, node.saved, node.size, shared)
        if shared or above.name in skeleton:
            yield row
        else:
            above.waiting.append(row)

    for conv_id, path, sizes in conversations:
        turns = len(path) // NAME
        while (depth := stack[-1].depth) and (depth > turns or stack[-1].name != path[(depth - 1) * NAME:depth * NAME]):
            yield from close()
        for d in range(depth, turns):
            stack.append(_Node(path[d * NAME:(d + 1) * NAME], d + 1, int(sizes[d])))
        last = stack[-1]
        last.convs += 1
        last.first = conv_id if last.first is None else min(last.first, conv_id)
    while len(stack) > 1 or stack and stack[0].convs:
        yield from close()


def _rolled_up(parts: pd.DataFrame) -> pd.DataFrame:
    """The skeleton's nodes, summed over the ranges, each added to its parent from the deepest up."""
    nodes = {row["node"]: row for row in parts.to_dict("records")}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved"] += (node["n_convs"] - 1) * node["size"]
        if node["depth"]:
            above = nodes[node["parent"]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved"] += node["saved"]
            node["parent_conv_id"] = above["conv_id"]
    return pd.DataFrame(list(nodes.values()), columns=parts.columns)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of rows conv_id, turn, role and text.

    ``nodes`` has a row for each distinct sequence of first turns, from the
    empty one (depth 0) on: node and parent (names), depth, conv_id (the
    smallest conversation that begins so), parent_conv_id, n_convs, n_children,
    n_leaves (nodes without children in its subtree, itself included) and saved
    (code points that its subtree needs only once: each node's last text, for
    every conversation after the first). ``ends`` names the last node of every
    conversation.

    Turns go by ``turn``, nulls first, equal ones by role and a hash of the
    text. Null roles and texts count as empty. ``conversations`` (conv_id) adds
    conversations that may have no turn. Rows without conv_id are left out, as
    are other columns. Without conversations both tables are empty.
    """
    spark = turns.sparkSession
    rows = written(paths(turns, conversations), "paths")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = splitters(rows, ranges)
    skeleton = {b""} | {path[i:i + NAME] for path, _ in cuts for i in range(0, len(path), NAME)}
    shared = spark.sparkContext.broadcast((cuts, skeleton))

    @F.pandas_udf("int")
    def range_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(shared.value[0], key) for key in zip(path, conv_id)], dtype="int32")

    def walk(batches):
        found = _walk((row for b in batches for row in zip(b["conv_id"], b["path"], b["sizes"])), shared.value[1])
        while part := list(islice(found, 10_000)):
            yield pd.DataFrame(part, columns=COLUMNS).astype({"parent_conv_id": "Int64"})

    cut = rows.repartitionById(ranges, range_of("path", "conv_id")).sortWithinPartitions("path", "conv_id")
    nodes = written(cut.mapInPandas(walk, NODE), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    parts = nodes.where("shared").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.first("parent_conv_id").alias("parent_conv_id"), *sums, F.first("size").alias("size"), F.first("shared").alias("shared"))
    top = written(parts.groupBy().applyInPandas(_rolled_up, NODE), "skeleton")
    names = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    rest = nodes.where("NOT shared").join(names, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    ends = rows.select("conv_id", F.when(F.length("path") > 0, F.substring("path", -NAME, NAME)).otherwise(F.lit(b"")).alias("node"))
    return rest.select(*COLUMNS[:-2]).union(top.select(*COLUMNS[:-2])), ends
