"""The trie of conversations that begin alike, and what encoding shared turns once would save.

A node is a distinct beginning of conversations; it is named by its smallest
member and its depth. Most nodes have a single way on, so runs of nodes with the
same members form one stretch, and the tree is built of stretches.

Sorted by their paths from the root, stretches stand in preorder. Each batch of
them is a shard: its tree is written as balanced parentheses, where the close of
a parenthesis bounds a subtree, and sums over the nodes up to each one give the
leaves and savings between. The ancestors of a shard's first stretch also open
its tree; their parts from all shards are added up at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.llm.hot_keys import join_values
from episcope.llm.running import running
from episcope.llm.stored import stored

BLOCK = 64
# Ids of one digest row lie within this many numbers.
ID_RANGE_BITS = 12


def find_closes(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the parentheses opened at ``opens`` close: the next place with less excess than before them.

    ``excess`` is the number of open parentheses after each place. A tree of the
    least excess in blocks leads to the block of the close.
    """
    grid = np.pad(excess, (0, -len(excess) % BLOCK)).reshape(-1, BLOCK)
    lows = [grid.min(axis=1)]
    while len(lows[-1]) > 1:
        lows.append(np.pad(lows[-1], (0, len(lows[-1]) % 2), constant_values=np.iinfo(excess.dtype).max).reshape(-1, 2).min(axis=1))
    closed, block = excess[opens] - 1, opens // BLOCK

    def first_in_block(which: np.ndarray, after: np.ndarray) -> np.ndarray:
        fits = (grid[block[which]] <= closed[which, None]) & (np.arange(BLOCK) > after[:, None])
        return np.where(fits.any(axis=1), block[which] * BLOCK + fits.argmax(axis=1), -1)

    closes = first_in_block(np.arange(len(opens)), opens % BLOCK)
    left = np.flatnonzero(closes < 0)
    node, height = block[left], np.zeros(len(left), dtype=np.int64)
    climbing = np.ones(len(left), dtype=bool)
    for level, low in enumerate(lows):  # up, until the right neighbour holds the close
        beside = np.minimum(node + 1, len(low) - 1)
        found = climbing & (node % 2 == 0) & (beside > node) & (low[beside] <= closed[left])
        node = np.where(found, beside, np.where(climbing, node // 2, node))
        height[found] = level
        climbing &= ~found
    for level in range(len(lows) - 1, 0, -1):  # and down to the first block that does
        first = np.minimum(2 * node, len(lows[level - 1]) - 1)
        node = np.where(height >= level, np.where(lows[level - 1][first] <= closed[left], first, first + 1), node)
    block[left] = node
    closes[left] = first_in_block(left, np.full(len(left), -1))
    return closes


def subtree_sums(levels: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of each row of ``values`` over the subtrees of all nodes, which stand in preorder; the first is the root."""
    closings = levels - np.append(levels[1:], levels[0]) + 1
    opens = np.arange(len(levels)) + np.cumsum(closings) - closings
    steps = np.full(2 * len(levels), -1)
    steps[opens] = 1
    nodes = (find_closes(np.cumsum(steps), opens) - opens + 1) // 2
    upto = np.concatenate([np.zeros((len(values), 1), dtype=np.int64), np.cumsum(values, axis=1)], axis=1)
    before = np.arange(len(levels))
    return upto[:, before + nodes] - upto[:, before]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves and savings below each stretch of a batch, and the batch's part of those of its ancestors."""
    for batch in batches:
        if not batch.num_rows:
            continue
        spine = batch.column("path")[0].as_py()[:-1]
        conv_id, n_convs, leaf, saved = (
            np.concatenate([above, batch.column(name).to_numpy(zero_copy_only=False)]).astype(np.int64) for name, above in (
                ("conv_id", [s["conv_id"] for s in spine]), ("n_convs", [s["n_convs"] for s in spine]),
                ("leaf", [0] * len(spine)), ("saved", [0] * len(spine))))
        levels = np.concatenate([np.arange(1, len(spine) + 1), batch.column("path").value_lengths().to_numpy()])
        leaves, savings = subtree_sums(levels, np.stack([leaf, saved]))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (conv_id, n_convs, leaves, savings)],
                                         names=["conv_id", "n_convs", "n_leaves", "saved"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids that end at each node, whose rows follow each other in order."""
    def finished(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["conv_id", "depth", "ends_sha256"])

    node = digest = None
    for batch in batches:
        done = []
        for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
            if (conv_id, depth) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (conv_id, depth), sha256(ids.encode())
        if done:
            yield finished(done)
    if node:
        yield finished([(*node, digest.hexdigest())])


def _beginnings(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """``member``, ``depth``, ``node``, ``size`` and ``bytes`` (of all texts so far) of every beginning, the empty one too."""
    turns = turns.select(F.col("conv_id").alias("member"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    turns = running(turns, "member", "turn", ["role", "text"], {"depth": ("sum", F.lit(1))})
    turns = turns.select("member", "depth", F.octet_length("text").cast("long").alias("size"),
                         *[F.xxhash64(F.lit(seed), "depth", "role", "text").alias(f"hash{seed}") for seed in (0, 1)])
    turns = running(turns, "member", "depth", [], {
        "bytes": ("sum", F.col("size")), "key0": ("bit_xor", F.col("hash0")), "key1": ("bit_xor", F.col("hash1"))})
    members = turns.select("member")
    if others is not None:
        members = members.unionByName(others.select(F.col("conv_id").alias("member")).filter("member is not null"))
    nothing = F.lit(0).cast("long")
    empty = members.distinct().select("member", *[nothing.alias(c) for c in ("depth", "size", "bytes", "key0", "key1")])
    return turns.select(empty.columns).unionByName(empty).select(
        "member", "depth", "size", "bytes", F.struct("key0", "key1").alias("node"))


def prefix_trie(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of conversations, the empty one included.

    ``conv_id`` is the smallest member, the conversations that begin so, and
    ``depth`` the number of turns; together they name the node. Then come the
    parent's ``conv_id``, members, children, leaves below, ``saved_bytes`` (of the
    node's last text and all below it, for every member but the first), and a
    digest of the members that end here. ``others`` lists conversations that may
    have no turns. Rows go by turn, NULL first, equal turns by role and text; a
    NULL role or text is empty, and a row without ``conv_id`` is left out.
    """
    rows = stored(_beginnings(turns, others), "beginnings")
    nodes = stored(rows.groupBy("node").agg(
        F.min("member").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"),
        F.min("bytes").alias("bytes"), F.min("size").alias("size")), "trie-nodes")

    # The stretches on the way to each conversation's end. As many different conversations leave
    # that way, each longer than the one before, so a path is never longer than the root of twice all turns.
    stretch = ["conv_id", "n_convs"]
    ways = join_values(rows.select("member", "node"), nodes.select("node", "depth", *stretch), "node")
    paths = stored(ways.groupBy("member", *stretch).agg(F.max("depth").alias("bottom")).groupBy("member").agg(
        F.array_sort(F.collect_list(F.struct("bottom", *stretch))).alias("way")), "trie-paths")
    own = paths.select("member", F.posexplode("way").alias("at", "s"), "way").filter("s.conv_id = member")
    path = F.transform(F.slice("way", 1, F.col("at") + 1), lambda s: F.struct(s["conv_id"], s["n_convs"]))
    placed = own.select("s.conv_id", "s.n_convs", path.alias("path"))
    parent = F.try_element_at("path", F.lit(-2))
    children = (placed.select(parent.alias("parent")).filter("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"))
                .select("parent.conv_id", "parent.n_convs", "n_children"))
    before = F.min(F.col("bytes") - F.col("size"))
    sizes = nodes.groupBy(stretch).agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"), before.alias("before"),
                                       ((F.col("n_convs") - 1) * (F.max("bytes") - before)).alias("saved"))
    stretches = stored(placed.join(sizes, stretch).join(children, stretch, "left").withColumns({
        "parent": parent["conv_id"], "n_children": F.coalesce("n_children", F.lit(0))}), "trie-stretches")

    preorder = stretches.select("path", *stretch, (F.col("n_children") == 0).cast("int").alias("leaf"), "saved")
    sums = (preorder.repartitionByRange("path").sortWithinPartitions("path")
            .mapInArrow(_shards, "conv_id long, n_convs long, n_leaves long, saved long")
            .groupBy(stretch).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("below")))
    known = stored(stretches.drop("path", "saved").join(sums, stretch), "trie-sums")

    end = F.element_at("way", -1)
    ends = (paths.select(end["conv_id"].alias("conv_id"), end["bottom"].alias("depth"), "member")
            .groupBy("conv_id", "depth", F.shiftright("member", ID_RANGE_BITS).alias("range"))
            .agg(F.array_join(F.array_sort(F.collect_list("member")), ",").alias("ids"))
            .repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range")
            .mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string"))
    inner = F.col("depth") < F.col("bottom")
    return (nodes.drop("node").join(known, stretch).join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", "depth",
        F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs", F.when(inner, F.lit(1)).otherwise(F.col("n_children")).cast("long").alias("n_children"), "n_leaves",
        (F.col("below") - (F.col("n_convs") - 1) * (F.col("bytes") - F.col("size") - F.col("before"))).alias("saved_bytes"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
