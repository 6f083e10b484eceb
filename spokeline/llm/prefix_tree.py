"""The tree of all beginnings that conversations share.

A node stands for one sequence of first turns.  Conversations are dealt into
shards; each shard keeps its nodes in flat arrays, addressed by a minimal
perfect hash of the nodes' digests.  What a node counts beneath itself is
added up through the array of parent slots, deepest nodes first, and then over
the shards.  A beginning that many conversations share is thus one row per
shard, however many these are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from spokeline.sources.outputs import stored

# Turns handled at once, on average.
SHARD_TURNS = 1 << 16
ROOT = bytes(16)


class NodeSlots:
    """A minimal perfect hash: each of n different digests has a slot of its own below n.

    At each level, digests that meet no other keep their place, and the rest
    go on to the next level.  The digests are stored by slot, so a look-up is
    verified and a digest that is not among them raises an error.
    """

    def __init__(self, digests: np.ndarray):
        self.levels, rest, used = [], digests, 0
        while len(rest):
            size = 2 * len(rest)
            place = self._place(rest, size, len(self.levels))
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append((alone, np.cumsum(alone) + (used - 1)))
            used += np.count_nonzero(alone)
            rest = rest[~alone[place]]
        self.digests = np.empty_like(digests)
        self.digests[self._find(digests)] = digests

    @staticmethod
    def _place(digests: np.ndarray, size: int, level: int) -> np.ndarray:
        # The upper half of a product with an odd number that each digest has for itself changes with every level.
        mixed = (digests[:, 0] + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * (digests[:, 1] | np.uint64(1))
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def _find(self, digests: np.ndarray) -> np.ndarray:
        slots, rest = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._place(digests[rest], len(alone), level)
            here = alone[place]
            slots[rest[here]] = rank[place[here]]
            rest = rest[~here]
        return slots

    def find(self, digests: np.ndarray) -> np.ndarray:
        slots = self._find(digests)
        if (slots < 0).any() or (self.digests[slots] != digests).any():
            raise KeyError("a digest has no slot")
        return slots


def _words(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _bytes(digests: np.ndarray) -> pa.Array:
    return pa.array([d.tobytes() for d in digests], pa.binary())


NODES = ("shard int, node binary, parent binary, depth int, chars long, n_convs long, conv_id long, has_child boolean, "
         "ends array<long>")


def count_nodes(turns: pa.Table) -> pa.Table:
    """The nodes of one shard's conversations, with their members here; ``ends`` are those without further turns."""
    turns = turns.sort_by([("conv_id", "ascending"), ("has_turn", "ascending"), ("turn", "ascending"), ("digest", "ascending")])
    convs, chars = turns["conv_id"].to_numpy(), turns["chars"].fill_null(-1).to_numpy()
    first = np.r_[True, convs[1:] != convs[:-1]]
    # One row per conversation for the root, then one per turn.
    nodes, parents, depths, owners, lengths, last = [], [], [], [], [], []
    for conv, new, digest, length in zip(convs.tolist(), first.tolist(), turns["digest"].to_pylist(), chars.tolist()):
        if new:
            last.append(len(nodes))
            node, depth = ROOT, 0
            nodes.append(node)
            parents.append(node)
            depths.append(depth)
            owners.append(conv)
            lengths.append(0)
        if length >= 0:
            parents.append(node)
            node, depth = blake2b(node + digest, digest_size=16).digest(), depth + 1
            nodes.append(node)
            depths.append(depth)
            owners.append(conv)
            lengths.append(length)
            last[-1] = len(nodes) - 1
    digests, owner = _words(nodes), np.array(owners)
    table = NodeSlots(_words(list(dict.fromkeys(nodes))))
    n = len(table.digests)
    slot, up = table.find(digests), table.find(_words(parents))
    members = np.bincount(slot, minlength=n)
    # Rows are in order of conversations: written backwards, the smallest stays.
    row = np.empty(n, np.int64)
    row[slot[::-1]] = np.arange(len(slot))[::-1]
    has_child = np.zeros(n, bool)
    has_child[up[np.array(depths) > 0]] = True
    ending = slot[last]
    order = np.argsort(ending, kind="stable")
    ends = pa.ListArray.from_arrays(np.r_[0, np.cumsum(np.bincount(ending, minlength=n))].astype(np.int32), owner[last][order])
    return pa.table({
        "shard": np.full(n, turns["shard"][0].as_py(), np.int32), "node": _bytes(table.digests),
        "parent": _bytes(table.digests[up[row]]), "depth": np.array(depths, np.int32)[row], "chars": np.array(lengths)[row],
        "n_convs": members, "conv_id": owner[row], "has_child": has_child, "ends": ends})


SUMS = ("node binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_chars long")


def add_up(nodes: pa.Table) -> pa.Table:
    """What the nodes that are counted in this shard add to themselves and to the nodes above them."""
    digests = _words(nodes["node"].to_pylist())
    table = NodeSlots(digests)
    slot, up = table.find(digests), table.find(_words(nodes["parent"].to_pylist()))

    def by_slot(values: np.ndarray) -> np.ndarray:
        out = np.empty(len(slot), values.dtype)
        out[slot] = values
        return out

    depth, parent, conv, n_convs = (by_slot(x) for x in (
        nodes["depth"].to_numpy(), up, nodes["conv_id"].to_numpy(), nodes["n_convs"].to_numpy()))
    counted = nodes["counted"].to_numpy()
    leaves = by_slot((counted & ~nodes["has_child"].to_numpy()).astype(np.int64))
    saved = by_slot(counted * (nodes["n_convs"].to_numpy() - 1) * nodes["chars"].to_numpy())
    below = by_slot(counted) & (depth > 0)
    children = np.bincount(parent[below], minlength=len(slot))
    order = np.argsort(depth, kind="stable")
    edges = np.searchsorted(depth[order], np.arange(1, depth.max() + 2))
    for start, end in zip(edges[-2::-1], edges[:0:-1]):
        level = order[start:end]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    return pa.table({
        "node": _bytes(table.digests), "depth": depth, "conv_id": conv,
        "parent_conv_id": pa.array(conv[parent], mask=depth == 0), "n_convs": n_convs,
        "n_children": children, "n_leaves": leaves, "saved_chars": saved})


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of one node's conversation ids as text."""
    for batch in batches:
        nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        starts = [i for i in range(len(nodes)) if not i or nodes[i] != nodes[i - 1]]
        runs = list(zip(starts, [*starts[1:], len(nodes)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([nodes[a] for a, _ in runs], pa.binary()), pa.array([ids[a] for a, _ in runs], pa.int64()),
             pa.array([",".join(map(str, ids[a:b])) for a, b in runs], pa.string())], names=["node", "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids, whose runs follow each other."""
    def made(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()),
                                           pa.array([d.hexdigest() for _, d in done], pa.string())], names=["node", "ends_sha256"])

    current = []
    for batch in batches:
        done = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if current and current[0][0] == node:
                current[0][1].update(b"," + ids.encode())
            else:
                done += current
                current = [(node, sha256(ids.encode()))]
        yield made(done)
    yield made(current)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different sequence of first turns, from the empty one (depth 0) to whole conversations.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``; other columns are not read.  ``conversations`` may name further
    ids in its column ``conv_id``: conversations without any turn.

    ``conv_id`` is the smallest conversation that starts so, ``n_convs`` their
    number, ``parent_conv_id`` the same of the sequence without its last turn.
    ``n_children`` counts longer sequences by one turn, ``n_leaves`` the
    sequences at or below this one that nothing continues.  ``saved_chars`` is
    the text, in code points, that conversations at or below it would not have
    to store or compute again.  ``ends_sha256`` identifies the conversations
    that end here: the hash of their ids, ascending, with commas.

    Turns are ordered by number, null first, equal numbers by a hash of their
    content.  Null roles and texts are empty; repeated rows are turns of their
    own.  Rows without a conversation id belong to no conversation.  No
    conversations give no rows.  One conversation is handled by one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("turn").isNotNull().alias("has_turn"),
                        content.alias("digest"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = stored(rows.where("conv_id IS NOT NULL").withColumn("conv_id", F.col("conv_id").cast("long")), "turn_digests")
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // SHARD_TURNS)
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).cast("int")
    nodes = stored(rows.withColumn("shard", shard).groupBy("shard").applyInArrow(count_nodes, NODES), "prefix_nodes")

    everywhere = Window.partitionBy("node")
    placed = nodes.select("shard", "node", "parent", "depth", "chars", F.sum("n_convs").over(everywhere).alias("n_convs"),
                          F.min("conv_id").over(everywhere).alias("conv_id"),
                          (F.col("conv_id") == F.min("conv_id").over(everywhere)).alias("counted"),
                          F.max("has_child").over(everywhere).alias("has_child"))
    sums = placed.groupBy("shard").applyInArrow(add_up, SUMS)
    tree = sums.groupBy("node", "depth", "conv_id", "parent_conv_id", "n_convs").agg(
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_chars")])

    ends = nodes.select("node", F.explode("ends").alias("conv_id")).repartitionByRange("node", "conv_id")
    runs = ends.sortWithinPartitions("node", "conv_id").mapInArrow(_joined_ids, "node binary, first long, ids string")
    hashes = (runs.repartition("node").sortWithinPartitions("node", "first")
              .mapInArrow(_hashed_ids, "node binary, ends_sha256 string"))
    none = F.lit(sha256().hexdigest())
    return tree.join(hashes, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars",
        F.coalesce("ends_sha256", none).alias("ends_sha256"))
