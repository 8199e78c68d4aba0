"""What conversations have in common at their beginnings, as a prefix tree.

Equal conversations are counted once.  The distinct ones are put in order and
cut into shards, so a beginning that very many share is spread over several.
Each shard packs its part of the tree into a double array: turns get dense
numbers, and the child of state s for turn t sits at ``BASE[s] + t``, where
``CHECK`` names s.  Only nodes on the way to a shard's first or last
conversation can continue in another one; their figures are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.llm.saved import saved

# Distinct conversations in a shard, about.
SHARD_CONVERSATIONS = 50_000
# Ids that are joined to one text before the texts are hashed in order.
ID_RANGE = 1 << 12
NO_ENDS = hashlib.sha256().hexdigest()
FREE, ROOT = -2, -1
HOLES_TRIED = 256
NODE = "node long, parent long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn(role: Column, text: Column) -> Column:
    """A turn as a 64-bit key of its role and text, and the words in its text.
    A null role or text is empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.struct(F.xxhash64(role, text).alias("key"), words.alias("words"))


def conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(``conv_id``, ``turns``): each conversation's turns in order, see :func:`turn`.

    A null turn number comes first; equal numbers are ordered by their keys.
    Rows without an id belong to no conversation.
    """
    placed = F.struct(F.col(turn_col), turn(F.col(role_col), F.col(text_col)).alias("t"))
    rows = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id"), placed.alias("placed"))
    return rows.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("placed")), lambda p: p["t"]).alias("turns"))


class DoubleArray:
    """Sequences of turns as a tree in two arrays."""

    def __init__(self, starts: np.ndarray, keys: np.ndarray) -> None:
        """Sequence i holds ``keys[starts[i]:starts[i + 1]]``."""
        self.keys = np.unique(keys)
        self.numbers = np.full(len(self.keys), -1)
        self.base, self.check = np.zeros(64, np.int64), np.full(64, FREE)
        self.check[0], self.end = ROOT, 1
        code, length = np.searchsorted(self.keys, keys), np.diff(starts)
        state = np.zeros(len(length), np.int64)
        numbered, depth, live = 0, 0, np.flatnonzero(length)
        while len(live):
            pairs, own = np.unique(state[live] * len(self.keys) + code[starts[live] + depth], return_inverse=True)
            parent, child = pairs // len(self.keys), pairs % len(self.keys)
            # Turns that follow the same one get neighbouring numbers.
            new, place = np.unique(child[self.numbers[child] < 0], return_index=True)
            self.numbers[new[np.argsort(place)]] = numbered + np.arange(len(new))
            numbered += len(new)
            state[live] = self._place(parent, self.numbers[child])[own]
            depth += 1
            live = live[length[live] > depth]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE))

    def _place(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Give the children of each parent free places; ``parents`` are sorted."""
        slots = np.empty(len(parents), np.int64)
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        size = np.diff(np.append(first, len(parents)))
        holes = np.flatnonzero(self.check[: self.end] == FREE)
        for begin, count in zip(first[size > 1], size[size > 1]):
            own = slice(begin, begin + count)
            offsets = turns[own] - turns[own].min()
            self._grow(self.end + int(offsets.max()) + 1)
            tries = np.append(holes[:HOLES_TRIED], self.end)
            fits = (self.check[np.minimum(tries[:, None] + offsets, len(self.check) - 1)] == FREE).all(1)
            slots[own] = tries[fits.argmax()] + offsets
            self.check[slots[own]] = parents[begin]
            self.end = max(self.end, int(slots[own].max()) + 1)
        alone = first[size == 1]
        holes = np.flatnonzero(self.check[: self.end] == FREE)[: len(alone)]
        slots[alone] = np.append(holes, self.end + np.arange(len(alone) - len(holes)))
        self.end += len(alone) - len(holes)
        self._grow(self.end)
        self.check[slots[alone]] = parents[alone]
        self.base[parents[first]] = slots[first] - turns[first]
        return slots

    def follow(self, states: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The state after each turn, or -1 where the tree has no such child."""
        if not len(self.keys):
            return np.full(len(states), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        to = self.base[states] + self.numbers[at]
        inside = (to >= 0) & (to < self.end) & (self.keys[at] == keys)
        return np.where(inside & (self.check[np.where(inside, to, 0)] == states), to, -1)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard.  ``border`` marks those that others may share; for
    the children of these, the parent's id is still open."""
    table = pa.Table.from_batches(batches)
    if not len(table):
        return
    table = table.combine_chunks()
    turns = table["turns"].combine_chunks()
    starts = turns.offsets.to_numpy().astype(np.int64) - turns.offsets[0].as_py()
    flat = turns.flatten()
    keys, words = flat.field("key").to_numpy(), flat.field("words").to_numpy()
    length, copies, least = np.diff(starts), table["copies"].to_numpy(), table["conv_id"].to_numpy()
    tree = DoubleArray(starts, keys)
    n = tree.end
    convs, first = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    depth, saved_tokens, path = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.uint64)
    last_words, border = np.zeros(n, np.int64), np.zeros(n, bool)
    state, live, level = np.zeros(len(length), np.int64), np.arange(len(length)), 0
    while len(live):
        at = state[live]
        convs += np.bincount(at, copies[live], n).astype(np.int64)
        np.minimum.at(first, at, least[live])
        depth[at] = level
        border[state[[i for i in (0, len(length) - 1) if length[i] >= level]]] = True
        live = live[length[live] > level]
        key = keys[starts[live] + level]
        before = state[live]
        state[live] = to = tree.follow(before, key)
        path[to] = (path[before] ^ key.view(np.uint64)) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(level + 1)
        path[to] ^= path[to] >> np.uint64(32)
        last_words[to] = words[starts[live] + level]
        level += 1
    nodes = np.flatnonzero(depth >= 0)
    above = np.maximum(tree.check[:n], 0)
    below = nodes[depth[nodes] > 0]
    children = np.bincount(above[below], minlength=n)
    saved_tokens[nodes] = (convs[nodes] - 1) * last_words[nodes]
    leaves = ((children == 0) & (depth >= 0)).astype(np.int64)
    by_depth = below[np.argsort(-depth[below], kind="stable")]
    for group in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        np.add.at(leaves, above[group], leaves[group])
        np.add.at(saved_tokens, above[group], saved_tokens[group])
    ends = np.full(n, NO_ENDS, object)
    ends[state] = table["ends_sha256"].to_numpy()
    root = depth[nodes] == 0
    columns = {
        "node": pa.array(path.view(np.int64)[nodes]),
        "parent": pa.array(path.view(np.int64)[above[nodes]], mask=root),
        "depth": pa.array(depth[nodes]),
        "conv_id": pa.array(first[nodes]),
        "parent_conv_id": pa.array(first[above[nodes]], mask=root | border[above[nodes]]),
        "n_convs": pa.array(convs[nodes]),
        "n_children": pa.array(children[nodes].astype(np.int64)),
        "n_leaves": pa.array(leaves[nodes]),
        "saved_tokens": pa.array(saved_tokens[nodes]),
        "ends_sha256": pa.array(ends[nodes], pa.string()),
        "words": pa.array(last_words[nodes]),
        "border": pa.array(border[nodes]),
    }
    yield from pa.table(columns).to_batches(10_000)


def _merged(parts: pa.Table) -> pa.Table:
    """One row for every node that several shards may hold.

    A shard's figures are right for what it holds.  Where a node was counted in
    several, the difference is made up for it and for all nodes above.
    """
    t = {name: parts[name].to_numpy() for name in parts.column_names if name not in ("parent", "parent_conv_id", "border")}
    node, row, own = np.unique(t["node"], return_index=True, return_inverse=True)
    depth, words, n = t["depth"][row], t["words"][row], len(node)
    parent = parts["parent"].fill_null(0).to_numpy()[row]
    above = np.where(depth > 0, np.searchsorted(node, parent), 0)
    total = {c: np.bincount(own, t[c], n).astype(np.int64) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    held = np.bincount(own, minlength=n)
    np.subtract.at(total["n_children"], above[depth > 0], held[depth > 0] - 1)
    more_leaves = (total["n_children"] == 0).astype(np.int64) - np.bincount(own, t["n_children"] == 0, n).astype(np.int64)
    more_saved = (held - 1) * words
    for level in range(depth.max(), 0, -1):
        group = np.flatnonzero(depth == level)
        np.add.at(more_leaves, above[group], more_leaves[group])
        np.add.at(more_saved, above[group], more_saved[group])
    first = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first, own, t["conv_id"])
    ends = np.full(n, NO_ENDS, object)
    some = t["ends_sha256"] != NO_ENDS
    ends[own[some]] = t["ends_sha256"][some]
    root = depth == 0
    columns = [
        pa.array(node), pa.array(parent, mask=root), pa.array(depth), pa.array(first), pa.array(first[above], mask=root),
        pa.array(total["n_convs"]), pa.array(total["n_children"]), pa.array(total["n_leaves"] + more_leaves),
        pa.array(total["saved_tokens"] + more_saved), pa.array(ends, pa.string()),
    ]
    return pa.table(columns, [c.split()[0] for c in NODE.split(", ")])


def _equal_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ranges of each group of equal conversations, which arrive in order.

    The ids pass through a hash as they come, so a group may have any size.
    """
    schema = pa.schema([("group", pa.int64()), ("conv_id", pa.int64()), ("copies", pa.int64()), ("ends_sha256", pa.string())])
    group, least, copies, digest = None, 0, 0, None
    for batch in batches:
        done = []
        for own, first, count, ids in zip(*(batch[c].to_pylist() for c in ("group", "conv_id", "copies", "ids"))):
            if digest is None or own != group:
                if digest is not None:
                    done.append((group, least, copies, digest.hexdigest()))
                group, least, copies, digest = own, first, 0, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
            copies += count
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], f.type) for i, f in enumerate(schema)], schema=schema)
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((group, least, copies, digest.hexdigest()), schema)], schema=schema)


def prefix_tree(convs: DataFrame) -> DataFrame:
    """The nodes of the prefix tree of (``conv_id``, ``turns``) rows.

    A node is a distinct sequence of first turns; every conversation that
    starts with it is a member.  The root is the empty sequence.  Per node:
    its own key and its parent's (``node``, ``parent``), ``depth``, the smallest
    id among its members and its parent's (``conv_id``, ``parent_conv_id``),
    members, children, childless nodes below it or itself (``n_leaves``), the
    words that need no second reading in it and all nodes below it if shared
    turns are read once (``saved_tokens``), and the SHA-256 of the ids of
    conversations that end there, in order and joined by commas.  Rows that
    share an id count as conversations of their own.  Without conversations
    there are no nodes.
    """
    rows = convs.withColumn("group", F.xxhash64("turns", F.lit("group")))
    ranges = rows.groupBy("group", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("copies"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.first("turns").alias("turns"),
    )
    ranges = saved(ranges, "conversation_ranges")
    in_order = ranges.select("group", "range", "conv_id", "copies", "ids").repartition("group").sortWithinPartitions("group", "range")
    groups = in_order.mapInArrow(_equal_conversations, "group long, conv_id long, copies long, ends_sha256 string")
    # The range with the smallest id has the turns of its group.
    distinct = saved(groups.join(ranges.select("group", "conv_id", "turns"), ["group", "conv_id"]).drop("group"), "distinct_conversations")
    shards = distinct.count() // SHARD_CONVERSATIONS + 1
    ordered = distinct.repartitionByRange(shards, "turns").sortWithinPartitions("turns")
    nodes = saved(ordered.mapInArrow(_shard_nodes, f"{NODE}, words long, border boolean"), "nodes")
    columns = [c.split()[0] for c in NODE.split(", ")]
    # Two ways from the root in each shard, however large the shards are.
    upper = saved(nodes.where("border").groupBy("border").applyInArrow(_merged, NODE), "upper_nodes")
    lower = nodes.where("not border")
    below_border = lower.where("parent_conv_id is null").drop("parent_conv_id")
    known = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = below_border.join(known, "parent").select(columns)
    return upper.unionByName(lower.where("parent_conv_id is not null").select(columns)).unionByName(named)
