"""Trie of conversations: every shared beginning once, with what sharing it would save.

Identical conversations are counted first.  The distinct ones are sorted and dealt into ranges of
bounded size.  Each range packs its turns into a double-array trie and walks it: from node ``s`` the
turn with number ``c`` leads to ``t = BASE[s] + c`` if ``CHECK[t] = s``.  Only beginnings of a range's
first and last conversation can also occur in other ranges.  These few upper nodes are merged over
neighbouring ranges, tier by tier: what lies inside a row of ranges is complete, its own borders go on to the next tier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import Scratch
from flowlens.operators.relational import sized_broadcast

#: Turns of distinct conversations that one range holds.
RANGE_TURNS = 200_000
#: Neighbouring ranges whose upper nodes are merged at once.
MERGED_RANGES = 32
#: Conversation ids that are joined at once before their digest is taken in order.
ID_BLOCK = 4096
#: Places that are tried for the children of a node before the arrays grow.
TRIES = 1 << 16
NO_IDS = hashlib.sha256().hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: ``shared`` names a node that other ranges may have too, ``above`` the parent if it is such a node.  A node on the path of
#: the ``first`` or ``last`` conversation of the range ``place`` is ``open`` until all ranges that have it are merged.
PART = f"{NODE}, size long, shared string, above string, place long, first boolean, last boolean, open boolean"


class DoubleArray:
    """Trie over sequences of small numbers, packed into the arrays ``base`` and ``check``; node 0 is the root."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray):
        """``starts`` has the place in ``symbols`` where each sequence begins, and the end of the last one."""
        self.symbols, self.starts, self.sizes = symbols, starts[:-1], np.diff(starts)
        self.base, self.check, self.end = np.zeros(1024, np.int64), np.full(1024, -1), 1
        self.check[0] = 0
        nodes, active, depth, kinds = np.zeros(len(self.sizes), np.int64), np.flatnonzero(self.sizes), 0, int(symbols.max(initial=0)) + 1
        while len(active):
            pairs = np.unique(nodes[active] * kinds + symbols[self.starts[active] + depth])
            parents, first, counts = np.unique(pairs // kinds, return_index=True, return_counts=True)
            children = pairs % kinds
            for k in np.flatnonzero(counts > 1):
                self._place(parents[k], children[first[k]:first[k] + counts[k]])
            only = counts == 1
            free = self._free(int(only.sum()))
            self.base[parents[only]], self.check[free] = free - children[first[only]], parents[only]
            nodes[active] = self.base[nodes[active]] + symbols[self.starts[active] + depth]
            depth += 1
            active = active[self.sizes[active] > depth]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.pad(self.base, (0, more)), np.pad(self.check, (0, more), constant_values=-1)

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` places without a node."""
        free = np.flatnonzero(self.check[:self.end] < 0)[:count]
        more = np.arange(self.end, self.end + count - len(free))
        self._grow(self.end + len(more))
        self.end += len(more)
        return np.concatenate([free, more])

    def _place(self, parent: int, children: np.ndarray) -> None:
        """Find room for all children of a node: among the free places near the end, or else behind it."""
        near = max(1, self.end - TRIES // len(children))
        self._grow(self.end + int(children[-1] - children[0]) + 1)
        free = near + np.flatnonzero(self.check[near:self.end] < 0)
        fits = (self.check[free[:, None] + (children - children[0])] < 0).all(axis=1)
        at = int(free[fits.argmax()]) if fits.any() else self.end
        self.base[parent] = at - children[0]
        self.check[self.base[parent] + children] = parent
        self.end = max(self.end, int(self.base[parent] + children[-1]) + 1)

    def walk(self, chosen: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Follow the chosen sequences, by default all, turn by turn: (sequences that go on, their nodes, the symbols that lead there)."""
        active = np.arange(len(self.sizes)) if chosen is None else chosen
        nodes, depth = np.zeros(len(active), np.int64), 0
        while len(active):
            yield active, nodes, self.symbols[self.starts[active] + depth - 1] if depth else np.full(len(active), -1)
            on = self.sizes[active] > depth
            active = active[on]
            symbols = self.symbols[self.starts[active] + depth]
            before, nodes = nodes[on], self.base[nodes[on]] + symbols
            assert (self.check[nodes] == before).all()
            depth += 1


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of distinct conversations; what leads over its borders is left for merging."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    talks = pa.Table.from_batches(held).combine_chunks()
    turns, sizes = (talks.column(c).combine_chunks() for c in ("turns", "sizes"))
    lengths = turns.value_lengths().to_numpy()
    starts = np.concatenate([[0], np.cumsum(lengths)])
    keys, sizes = turns.flatten(), sizes.flatten().to_numpy(zero_copy_only=False)
    # numbered depth by depth, the children of a node get numbers that lie close together
    order = np.argsort(np.arange(len(keys)) - np.repeat(starts[:-1], lengths), kind="stable")
    symbols = np.empty(len(keys), np.int64)
    symbols[order] = keys.take(pa.array(order)).dictionary_encode().indices.to_numpy()
    tokens = np.zeros(len(keys) + 1, np.int64)  # the last one stands for the root
    tokens[symbols] = sizes
    trie = DoubleArray(symbols, starts)

    n = trie.end
    least, count, depth, size, children, leaves, saved = np.full(n, np.iinfo(np.int64).max), *np.zeros((6, n), np.int64)
    members, lowest, ends = talks.column("n").to_numpy(), talks.column("conv_id").to_numpy(), np.full(n, NO_IDS, object)
    levels, digests = [], talks.column("ends").to_numpy()
    for level, (active, nodes, last) in enumerate(trie.walk()):
        np.add.at(count, nodes, members[active])
        np.minimum.at(least, nodes, lowest[active])
        depth[nodes], size[nodes] = level, tokens[last]
        over = lengths[active] == level
        ends[nodes[over]] = digests[active[over]]
        levels.append(np.unique(nodes))

    shared, first, last = np.full(n, None, object), *np.zeros((2, n), bool)
    for border, on_path in ((0, first), (len(lengths) - 1, last)):
        prefix = hashlib.sha256()
        for level, (_, (node,), _) in enumerate(trie.walk(np.array([border]))):
            if level:
                prefix.update(keys[int(starts[border]) + level - 1].as_py().encode())
            shared[node], on_path[node] = prefix.hexdigest(), True
    open_ = first | last
    for nodes in reversed(levels):
        own = nodes[~open_[nodes]]
        leaves[own] += children[own] == 0
        saved[own] += (count[own] - 1) * size[own]
        for total, part in ((children, 1), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(total, trie.check[own], part)
    every = np.concatenate(levels)
    parent = trie.check[every]
    yield _part(least[every], depth[every], pa.array(least[parent], mask=every == 0), count[every], children[every], leaves[every], saved[every], ends[every],
                size[every], shared[every], np.where(every > 0, shared[parent], None), np.full(len(every), TaskContext.get().partitionId()),
                first[every], last[every], open_[every])


def _part(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [field.split() for field in PART.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _merged(all_ranges: bool):
    """Join the upper nodes of neighbouring ranges; those that no range beside these can have are complete then."""
    def run(part: pa.Table) -> pa.Table:
        rows = {name: part.column(name).to_numpy() for name in part.column_names}
        names, one, node = np.unique(rows["shared"], return_index=True, return_inverse=True)
        depth, size, above = (rows[c][one] for c in ("depth", "size", "above"))
        least, ends = np.full(len(names), np.iinfo(np.int64).max), np.full(len(names), NO_IDS, object)
        np.minimum.at(least, node, rows["conv_id"])
        count, children, leaves, saved = sums = np.zeros((4, len(names)), np.int64)
        for total, c in zip(sums, ("n_convs", "n_children", "n_leaves", "saved_tokens")):
            np.add.at(total, node, rows[c])
        ending = rows["ends_sha256"] != NO_IDS  # a conversation ends in one range only
        ends[node[ending]] = rows["ends_sha256"][ending]
        first, last = np.zeros((2, len(names)), bool)
        place = rows["place"]
        first[node[rows["first"] & (place == place.min())]] = True
        last[node[rows["last"] & (place == place.max())]] = True
        open_ = (first | last) & (not all_ranges)

        parent = np.searchsorted(names, np.where(depth > 0, above, ""))
        order = np.argsort(depth, kind="stable")
        for nodes in reversed(np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)):
            own = nodes[~open_[nodes]]
            leaves[own] += children[own] == 0
            saved[own] += (count[own] - 1) * size[own]
            if depth[nodes[0]]:
                for total, more in ((children, 1), (leaves, leaves[own]), (saved, saved[own])):
                    np.add.at(total, parent[own], more)
        nothing = pa.nulls(len(names), pa.int64())
        return pa.Table.from_batches([_part(least, depth, nothing, count, children, leaves, saved, ends, size, names, above,
                                            np.full(len(names), place[0] // MERGED_RANGES), first, last, open_)])
    return run


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation, with the digest of its members' ids, from blocks of ids in order."""
    names = ["conv_id", "n", "turns", "sizes", "ends"]
    held: dict | None = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if held is None or row["whole"] != held["whole"]:
                if held:
                    done.append(held | {"ends": held["ends"].hexdigest()})
                held = row | {"ends": hashlib.sha256(row["ids"].encode())}
            else:
                held["n"] += row["n"]
                held["ends"].update(b"," + row["ids"].encode())
        yield _talks(done, names)
    yield _talks([held | {"ends": held["ends"].hexdigest()}] if held else [], names)


def _talks(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], kind) for c, kind in zip(names, kinds)], names)


def prefix_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations: the node's ``NODE`` columns.

    ``turns`` needs ``conv_id``, ``turn`` (their order, NULL first), ``role`` and ``text``; ``conversations`` needs ``conv_id`` and adds
    those without turns.  Other columns and rows without ``conv_id`` are ignored; NULL roles and texts count as empty.  Turns of one
    conversation with the same place are taken in an order that depends on their content only, repeated ones stay.

    A node is named by ``depth`` and ``conv_id``, the smallest member, as ``parent_conv_id`` names its parent; the root has depth 0.  ``n_convs`` counts
    members, ``n_children`` direct continuations, ``n_leaves`` the childless nodes of the subtree.  ``saved_tokens`` adds up over the subtree what storing
    each turn once saves, in code points.  ``ends_sha256`` is the SHA-256 of the ids, in order and joined by commas, of the conversations that end here.
    One conversation has to fit into a task, with some 100 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    said = turns.select(conv_id, F.struct("turn", key.alias("key"), F.length(text).cast("long").alias("size")).alias("said"))
    every = said.unionByName(conversations.select(conv_id), allowMissingColumns=True).where("conv_id is not null")
    talks = every.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said")).select("conv_id", F.col("said.key").alias("turns"), F.col("said.size").alias("sizes"))

    blocks = talks.withColumn("whole", F.sha2(F.array_join("turns", "").cast("binary"), 256)).groupBy("whole", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.first("turns").alias("turns"), F.first("sizes").alias("sizes"))
    with Scratch(turns.sparkSession, "trie") as scratch:
        distinct = scratch.stored(blocks.repartition("whole").sortWithinPartitions("whole", "block").mapInArrow(
            _ended, "conv_id long, n long, turns array<string>, sizes array<long>, ends string"))
        ranges = (distinct.agg(F.sum(F.size("turns"))).first()[0] or 0) // RANGE_TURNS + 1
        parts = scratch.stored(distinct.repartitionByRange(ranges, "turns").sortWithinPartitions("turns").mapInArrow(_range_nodes, PART))
        tiers, last_place = [parts], parts.agg(F.max("place")).first()[0] or 0
        while last_place or len(tiers) == 1:
            last_place //= MERGED_RANGES
            beside = F.floor(F.col("place") / MERGED_RANGES)
            tiers.append(scratch.stored(tiers[-1].where("open").groupBy(beside).applyInArrow(_merged(last_place == 0), PART)))
        upper = reduce(DataFrame.union, tiers[1:]).where("not open")
        parents, _ = sized_broadcast(upper.select(F.col("shared").alias("above"), F.col("conv_id").alias("parent_conv_id")), 100_000)
        nodes = parts.where("not open").union(upper)
        columns = [f.split()[0] for f in NODE.split(", ")]
        return scratch.result(nodes.where("above is null").select(columns).union(
            nodes.where("above is not null").drop("parent_conv_id").join(parents, "above").select(columns)))
