"""Prefix tree of conversations: what they share from their first turn on.

A task indexes its conversations by vertical bitmaps: for each (position, turn)
the set of conversations that have the turn there. Going down the tree, a node's
set is intersected with the turns that follow, which gives its children, their
sizes and the conversations that end there. The tasks' trees are then merged node
by node. A node is named by a digest of all its turns, so equal beginnings meet.
"""

from __future__ import annotations

import hashlib
import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.saved import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD = 4096  # conversations that are indexed together
ID_RANGE = 1 << 16  # ids of one range are joined at once
ROOT = bytes(16)
NODE_TYPES = {
    "node": pa.binary(), "conv_id": pa.int64(), "depth": pa.int64(), "n_convs": pa.int64(), "n_chars": pa.int64(),
    "above": pa.list_(pa.binary()), "ends": pa.list_(pa.int64()),
}
NODE_SCHEMA = "node binary, conv_id long, depth long, n_convs long, n_chars long, above array<binary>, ends array<long>"


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """Nodes of the tree of some conversations (id, turns as (digest, characters)), in the order of NODE_TYPES.

    ``above`` names the ancestors 1, 2, 4, 8... turns up. ``ends`` lists the
    conversations without further turns.
    """
    conversations = sorted(conversations)
    having: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for member, (_, turns) in enumerate(conversations):
        for position, (turn, _) in enumerate(turns):
            having[position, turn] |= 1 << member
        ending[len(turns)] |= 1 << member
    path: list[bytes] = []
    stack = [(0, (1 << len(conversations)) - 1, ROOT, 0)]
    while stack:
        depth, members, node, chars = stack.pop()
        path[depth:] = [node]
        ended = members & ending[depth] if depth in ending else 0
        above = [path[depth - (1 << k)] for k in range(depth.bit_length())]
        yield node, conversations[_lowest(members)][0], depth, members.bit_count(), chars, above, [conversations[m][0] for m in _members(ended)]
        rest = members ^ ended
        while rest:
            turn, chars = conversations[_lowest(rest)][1][depth]
            child = members & having[depth, turn]
            rest &= ~child
            stack.append((depth + 1, child, hashlib.blake2b(node + turn, digest_size=16).digest(), chars))


def _lowest(members: int) -> int:
    return (members & -members).bit_length() - 1


def _members(members: int) -> Iterator[int]:
    while members:
        yield _lowest(members)
        members &= members - 1


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, SHARD):
            rows = batch.slice(first, SHARD).to_pylist()
            nodes = shard_nodes([(r["conv_id"], [(t["digest"], t["n_chars"]) for t in r["turns"]]) for r in rows])
            columns = zip(*nodes)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, NODE_TYPES.values())], list(NODE_TYPES))


def digested_turns(turns: DataFrame, members: DataFrame) -> DataFrame:
    """conv_id and the digests and lengths of its turns, in order, for every id of ``members``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", digest.alias("digest"), F.char_length(text).cast("long").alias("n_chars"))
    rows = turns.select("conv_id", turn.alias("turn")).unionByName(members.select("conv_id", F.lit(None).cast(turn_type(turns)).alias("turn")))
    ordered = F.sort_array(F.collect_list("turn"))
    return rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.transform(ordered, lambda t: F.struct(t["digest"].alias("digest"), t["n_chars"].alias("n_chars"))).alias("turns"))


def turn_type(turns: DataFrame) -> str:
    return f"struct<turn:{turns.schema['turn'].dataType.simpleString()},digest:binary,n_chars:bigint>"


def id_digests(nodes: DataFrame) -> DataFrame:
    """node, SHA-256 of the comma-joined ascending ids that end there. Ids are joined by range and hashed piece by piece."""
    ids = nodes.where("size(ends) > 0").select("node", F.explode("ends").alias("id"))
    parts = ids.groupBy("node", F.floor(F.col("id") / ID_RANGE).alias("range")).agg(F.array_join(F.sort_array(F.collect_list("id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            names, digests = [], []
            for following, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if following == node:
                    state.update(b",")
                else:
                    if node is not None:
                        names.append(node)
                        digests.append(state.hexdigest())
                    node, state = following, hashlib.sha256()
                state.update(ids.encode())
            yield pa.record_batch([pa.array(names, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    ordered = parts.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over each node and all nodes below it.

    After round k a node has the sum of the 2**k levels that begin with it, and
    passes it 2**k levels up. So there are as many rounds as the depth has binary digits.
    """
    sums = [F.sum(v).alias(v) for v in values]
    current, parts, k = nodes.select("node", "above", *values), [nodes.select("node", *values)], 0
    while current.where(F.size("above") > k).take(1):
        passed = saved(current.where(F.size("above") > k).groupBy(F.col("above")[k].alias("node")).agg(*sums), "passed")
        parts.append(passed)
        k += 1
        deep = current.where(F.size("above") > k)
        added = passed.select("node", *[F.col(v).alias(f"_{v}") for v in values])
        current = deep.join(added, "node", "left").select("node", "above", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values])
        current = saved(current, "levels")
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total.groupBy("node").agg(*sums)


def prefix_tree(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``members`` (conv_id) names conversations that may have no turns; they end
    at the root. Turns are ordered by ``turn``, null first, and equal ones by their
    digest; a null role or text is empty, and a repeated row is a turn of its own.
    Without conversations there are no nodes. Returns:

    * conv_id (smallest member), depth, parent_conv_id (null at the root)
    * n_convs, n_children, n_leaves (nodes without children at or below it)
    * saved_tokens: characters that storing each beginning once saves, at and below it
    * ends_sha256: of the ids of the members that end there

    A conversation's digests, 24 bytes a turn, are held by one task.
    """
    local = saved(digested_turns(turns, members).mapInArrow(_index, NODE_SCHEMA), "shard-nodes")
    merged = local.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), *[F.first(c).alias(c) for c in ("depth", "n_chars", "above")]
    )
    merged = saved(merged, "nodes")
    parent = F.when(F.size("above") > 0, F.col("above")[0])
    children = merged.where("depth > 0").groupBy(parent.alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = merged.join(children, "node", "left").select(
        *merged.columns, F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"),
    )
    nodes = saved(nodes, "counted-nodes")
    sums = subtree_sums(nodes, ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))
    rows = nodes.drop("n_leaves", "saved_tokens").join(sums, "node").join(id_digests(local), "node", "left")
    rows = rows.withColumn("_parent", parent).join(parents, "_parent", "left")
    return rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
