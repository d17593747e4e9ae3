"""Connected components of a graph held as DataFrames.

Randomised contraction: in every round each node moves to the first of its
neighbours and itself, by their ids in the first round and by a new hash in
each later one.  The links then join the places their ends moved to, and links
within one place are dropped.  A fixed share of the nodes is expected to vanish
each round, whatever the shape of the graph, so finished components cost
nothing and the later rounds are small.  Following the moves backwards from the
last round gives every node its component.

A round is a ``min`` aggregate (combined before the shuffle, so a hub with
millions of links is no hot group) and two joins.  Moves and links are stored
in the shared work folder, so a lost executor only costs the current step, and
are removed once the result is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import new_work_dir, remove_work_dir


def connected_components(nodes: DataFrame | None, edges: DataFrame, node: str = "id") -> DataFrame:
    """(id, component): the smallest id of each node's connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type, of which NULL ends and loops are ignored.  Edge ends missing from
    ``nodes`` are added as nodes; without ``nodes`` only edge ends are returned.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    links = written(_between(edges.where("src is not null and dst is not null"), F.col("src"), F.col("dst")), "links-0")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(moves)
        moves.append(written(_first_neighbours(links, turn), f"moves-{turn}"))
        from_, to = (moves[-1].select(F.col("id").alias(end), F.col("place").alias(f"{end}_place")) for end in ("src", "dst"))
        moved = _between(links.join(from_, "src").join(to, "dst"), F.col("src_place"), F.col("dst_place"))
        links = written(moved, f"links-{turn + 1}")
        remove_work_dir(spark, f"{folder}/links-{turn}")

    places = moves.pop() if moves else links.select(F.col("src").alias("id"), F.col("dst").alias("place"))
    for earlier in reversed(moves):
        later = places.select(F.col("id").alias("place"), F.col("place").alias("last"))
        places = earlier.join(later, "place", "left").select("id", F.coalesce("last", "place").alias("place"))
    places = written(places, "places")
    named = places.join(places.groupBy("place").agg(F.min("id").alias("component")), "place").select("id", "component")
    if nodes is not None:
        ids = nodes.select(F.col(node).alias("id")).where("id is not null").distinct()
        named = ids.join(named, "id", "full").select("id", F.coalesce("component", "id").alias("component"))
    stored_dir = new_work_dir(spark, "components")
    named.write.parquet(stored_dir)
    remove_work_dir(spark, folder)
    return spark.read.schema(named.schema).parquet(stored_dir)


def _between(rows: DataFrame, a: Column, b: Column) -> DataFrame:
    """The links between different ends, each once."""
    return rows.where(a != b).select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")).distinct()


def _first_neighbours(links: DataFrame, turn: int) -> DataFrame:
    """(id, place): where each node moves in this turn."""
    def ordered(end: str) -> Column:
        return F.struct((F.xxhash64(end, F.lit(turn)) if turn else F.col(end)).alias("rank"), F.col(end).alias("id"))

    both = links.select("src", "dst").union(links.select("dst", "src"))
    return both.groupBy("src").agg(F.min(ordered("dst")).alias("first")).select(
        F.col("src").alias("id"), F.least("first", ordered("src"))["id"].alias("place"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``component_size``: nodes sharing the component (a grouped count joined back)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")
