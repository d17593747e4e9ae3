"""Manifest of a dataset as a Merkle tree, with a proof for every row.

The rows of a group (for instance a source) are numbered in order.  The digits of these numbers say
where a row stands in a tree of fixed fan-out.  Within a block of ``FAN_OUT ** DIGITS`` rows the digit
columns are grouped away one by one, lowest first, and each grouping nests the nodes below into one
struct with its digest.  Blocks are the rows of the next, far smaller tier, up to one top per group,
and the tops of all groups form a last tree of the same kind.  On the way down nested transforms turn
each block into one row per leaf that carries the digests beside its path.

Every row counts, repeated ones too.  Rows without a group come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import Scratch

FAN_OUT = 3
#: Digits that are grouped away within a block, which so holds at most 729 nodes.
DIGITS = 6
BLOCK = FAN_OUT**DIGITS
#: The digests left and right of a path on one level.
PATH = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, as lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as ``length in bytes:value``, NULL as ``-``."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path; only an unchanged leaf leads to the dataset's root."""
    return F.aggregate(path, leaf, lambda node, beside: digest(F.concat(beside["left"], node, beside["right"])))


def path_digest(path: Column) -> Column:
    """Digest of all digests beside a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""))


def manifest(docs: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """All columns of ``docs`` and for each row ``subroot`` (the top of its group), ``root`` and ``path``.

    ``leaf`` names a column of digests (see ``leaf_digest``), ``group`` one of texts.  The rows of a group stand in the
    order of ``order``, equal ones in that of their digests.  Every column is carried through the
    tree, so leave out long ones.  ``folded_root(leaf, path)`` gives ``root``.  The three new names must be free.
    An empty table gives an empty manifest.
    """
    no_block = F.lit(0).cast("long").alias("block")
    with Scratch(docs.sparkSession, "manifest") as scratch:
        named = F.coalesce(F.concat(F.lit(":"), group), F.lit("-"))  # sorts rows without a group first
        leaves, subroots = _climbed(scratch, docs.select(named.alias("group"), F.col(order).alias("at"), F.col(leaf).alias("digest"), F.struct(*docs.columns).alias("item")))
        groups, roots = _climbed(scratch, subroots.select(F.lit("").alias("group"), F.col("group").alias("at"), "digest", F.struct("group", "digest").alias("item")))
        tops = roots.select("group", no_block, F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
        tops = _descended(groups, tops).select("item.group", no_block, F.col("item.digest").alias("subroot"), "root", "path")
        return scratch.result(_descended(leaves, tops).select("item.*", "subroot", "root", "path"))


def _numbered(scratch: Scratch, nodes: DataFrame) -> DataFrame:
    """Add ``rank``, the place of a node in its group from 0, and ``size``, the nodes of the group.

    The nodes are sorted over all partitions.  Each partition then needs only how many nodes of a
    group the partitions before it hold, so a large group is never in one task.
    """
    nodes = scratch.stored(nodes)  # else sorting would compute the digests twice
    placed = scratch.stored(nodes.repartitionByRange("group", "at", "digest").sortWithinPartitions("group", "at", "digest")
                            .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)))
    counts = placed.groupBy("group", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("group").orderBy("part")
    before = counts.select("group", "part", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
                           F.sum("n").over(Window.partitionBy("group")).alias("size"))
    return placed.join(before, ["group", "part"]).select("group", (F.col("place") + F.col("shift")).alias("rank"), "size", "digest", "item")


def _climbed(scratch: Scratch, nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored tiers of blocks over ``nodes``, lowest first, and (group, digest) of the tops."""
    ranked, tiers = _numbered(scratch, nodes), []
    while True:
        tiers.append(scratch.stored(_nested(ranked)))
        blocks = tiers[-1]
        if not tiers[-1].where("block > 0").limit(1).count():
            return tiers, blocks.select("group", "digest")
        ranked = blocks.select("group", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest", F.struct("group", "block").alias("item"))


def _nested(ranked: DataFrame) -> DataFrame:
    """(group, block, size, digest, node): each block of nodes as one struct, nested level by level."""
    digits = [f"digit{k}" for k in range(DIGITS)]
    rank = F.col("rank")
    level = ranked.select("group", F.floor(rank / BLOCK).alias("block"), "size",
                          *(F.floor(rank / FAN_OUT**k % FAN_OUT).cast("int").alias(d) for k, d in enumerate(digits)), "digest", F.col("item").alias("node"))
    level = level.repartition("group", "block")  # all groupings below then stay within their partition
    for k, digit in enumerate(digits):
        level = level.groupBy("group", "block", "size", *digits[k + 1:]).agg(F.array_sort(F.collect_list(F.struct(digit, "digest", "node"))).alias("node"))
        # a group that has come down to one node has reached its top
        level = level.withColumn("digest", F.when(F.col("size") > FAN_OUT**k, digest(F.array_join("node.digest", ""))).otherwise(F.col("node")[0]["digest"]))
    return level


def _descended(tiers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """(item, subroot, root, path) of every node below the tiers of blocks; ``paths`` has the path of each top.

    Blocks and their paths meet by grouping, as each key has one row of either kind.
    """
    def below(nodes: Column, path: Column, k: int) -> Column:
        digests = nodes["digest"]

        def one(node: Column, i: Column) -> Column:
            beside = F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"), F.array_join(F.slice(digests, i + 2, F.lit(FAN_OUT)), "").alias("right"))
            own = F.when(F.col("size") > FAN_OUT**k, F.concat(F.array(beside), path)).otherwise(path)
            return below(node["node"], own, k - 1) if k else F.array(F.struct(node["node"].alias("item"), own.alias("path")))

        return F.flatten(F.transform(nodes, one))

    for tier in reversed(tiers):
        kinds = tier.select("group", "block", "size", "node").unionByName(paths, allowMissingColumns=True)
        met = kinds.groupBy("group", "block").agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("size", "node", "subroot", "root", "path")))
        nodes = met.select("subroot", "root", F.explode(below(F.col("node"), F.col("path"), DIGITS - 1)).alias("leaf")).select("leaf.item", "subroot", "root", "leaf.path")
        paths = nodes if tier is tiers[0] else nodes.select("item.group", "item.block", "subroot", "root", "path")
    return paths
