"""Documents linked by the Jaccard similarity of their word n-gram sets.

The join is a blocked sparse matrix product.  Rows are documents, columns are
n-grams, and the product of the matrix with its transpose holds the overlap of
every two documents.  Only blocks of rows that can hold a link are multiplied:

1. Documents with equal sets form a class; one row stands for each class.
2. Rows that agree in a band of minimum hashes belong to one block.  The band
   width follows from the threshold, so that a link is missed with a chance
   below ``MISSED``.
3. A block is cut into tiles of a bounded number of rows; each tile sums its
   overlap counts over column blocks and discards pairs that are below the
   bound given by their sizes.  The tiles of a large block share some rows, through which
   near copies of one text all meet; only rows that are still apart are compared across tiles.

Every tile returns links that span its groups rather than all pairs, and
connected components over these links give the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.arrays import LOWER, byte_rows, grouped, least_connected, list_rows, mixed, window_hashes, words
from flowlens.llm.tables import stored, with_own_ids
from flowlens.operators.graph import connected_components

BANDS = 50
MISSED = 1e-8
TILE_ROWS = 2048
#: Rows of small tiles that are multiplied at once.  The product grows with their square.
PORTION = 64
#: Documents of a large block, about, that all of its tiles share.
PIVOTS = 64
COLUMN_BLOCK = 8192


def shingles(data: np.ndarray, n: int) -> np.ndarray:
    """Sorted hashes of the distinct ``n``-word sequences; of all words together if there are fewer."""
    hashes = words(LOWER[data])[2]
    return np.unique(window_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes


def band_width(percent: int) -> int:
    """Most minimum hashes in a band that still miss a link with a chance below ``MISSED``."""
    width = 1
    while (1 - (percent / 100) ** (width + 1)) ** BANDS < MISSED:
        width += 1
    return width


def band_hashes(grams: np.ndarray, width: int) -> np.ndarray:
    """One hash for each band of ``width`` minimum hashes of a set."""
    seeds = mixed(np.arange(1, BANDS * width + 1, dtype=np.uint64))
    factor, flip = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1), seeds.astype(np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(seeds), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 256):
        order = short[k:k + 256, None] ^ flip
        order *= factor
        np.minimum(least, order.min(axis=0), out=least)
    bands = least.reshape(BANDS, width).astype(np.uint64)
    out = np.arange(BANDS, dtype=np.uint64)
    for k in range(width):
        out = mixed(out + bands[:, k])
    return out


def _profiles(n: int, percent: int):
    width = band_width(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, bands = [], [], [], []
            for data in byte_rows(batch.column("text")):
                grams = shingles(data, n)
                sizes.append(len(grams))
                first.append(np.add.reduce(grams, dtype=np.uint64))
                second.append(np.bitwise_xor.reduce(mixed(grams)) if len(grams) else np.uint64(0))
                bands.append(band_hashes(grams, width).view(np.int64) if len(grams) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(np.array(first, np.uint64).view(np.int64)), pa.array(np.array(second, np.uint64).view(np.int64)),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_sum", "set_xor", "bands"])
    return run


def _with_shingles(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [shingles(data, n).view(np.int64) for data in byte_rows(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("tiles"), pa.array(grams, pa.list_(pa.int64()))],
                ["doc_id", "tiles", "grams"])
    return run


def linked_rows(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose sets have a Jaccard similarity of at least ``percent`` / 100."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = shared[column] > 1
    row, column = row[keep], (np.cumsum(shared > 1) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMN_BLOCK):
        a, b = np.searchsorted(column, (start, start + COLUMN_BLOCK))
        block = np.zeros((len(sets), min(COLUMN_BLOCK, int(column[-1]) + 1 - start)), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        overlap += block @ block.T
    left, right = np.nonzero(np.triu(overlap, 1))
    common, total = overlap[left, right].astype(np.int64), sizes[left] + sizes[right]
    # 100 * common >= percent * (total - common), solved for the least overlap that these sizes allow
    link = (100 + percent) * common >= percent * total
    return left[link], right[link]


def portions(tiles: np.ndarray, rows: int = PORTION) -> Iterator[slice]:
    """Whole tiles of a sorted column, small ones together until they have ``rows`` rows."""
    start = 0
    for end in (*(np.flatnonzero(np.diff(tiles)) + 1), len(tiles)):
        if end - start >= rows or end == len(tiles):
            yield slice(start, end)
            start = end


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = (table.slice(part.start, part.stop - part.start) for table in grouped(batches, "tile", at_least=PORTION)
                 for part in portions(table.column("tile").to_numpy()))
        for table in whole:
            table = table.combine_chunks().sort_by("doc_id")
            ids = table.column("doc_id").to_numpy()
            _, first = np.unique(ids, return_index=True)
            sets = list_rows(table.column("grams").combine_chunks())
            ids, sets = ids[first], [sets[k] for k in first]
            least = least_connected(len(ids), *linked_rows(sets, percent))
            moved = np.flatnonzero(least != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[least[moved]]), pa.array(ids[moved])], ["src", "dst"])
    return run


def _cut_blocks(blocks: DataFrame, tile_rows: int) -> DataFrame:
    """(doc_id, component, size, cuts, cut, pivot): candidate blocks dealt into cuts of ``tile_rows`` documents.

    A few documents of each large block are pivots, which are compared with every cut.
    """
    sizes = blocks.groupBy("component").agg(F.count("*").alias("size")).withColumn("cuts", F.ceil(F.col("size") / tile_rows))
    return blocks.join(sizes, "component").select(
        F.col("id").alias("doc_id"), "component", "size", "cuts", F.pmod(F.xxhash64("id"), F.col("cuts")).alias("cut"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("size") / PIVOTS)) == 0).alias("pivot"))


def _tiles(cut: str, cuts: str, everywhere: str) -> Column:
    """The tiles of a document: that of its own cut, or all of its block."""
    last = F.when(F.col(everywhere), F.col(cuts) - 1).otherwise(F.col(cut))
    first = F.when(F.col(everywhere), F.lit(0)).otherwise(F.col(cut))
    return F.transform(F.sequence(first.cast("long"), last.cast("long")), lambda k: F.xxhash64("component", k))


def _apart(placed: DataFrame, components: DataFrame, tile_rows: int) -> DataFrame:
    """(doc_id, tiles) for large blocks that are not connected yet: all documents against those outside the largest part.

    Two documents of different parts are never both in the largest one, so every such pair shares a tile.
    """
    part = F.coalesce(components["component"], F.col("doc_id"))
    parts = placed.join(components, F.col("doc_id") == F.col("id"), "left").select("doc_id", placed["component"].alias("block"), "size", part.alias("part"))
    largest = parts.groupBy("block", "part").count().groupBy("block").agg(F.max(F.struct("count", "part")).alias("most"))
    outside = parts.join(largest.select("block", F.col("most.part").alias("main"), F.col("most.count").alias("held")), "block").where("held < size")
    half = max(1, tile_rows // 2)
    rows, columns = F.ceil(F.col("size") / half), F.ceil((F.col("size") - F.col("held")) / half)
    own_row, own_column = F.pmod(F.xxhash64("doc_id"), rows), F.pmod(F.xxhash64("doc_id", F.lit(2)), columns)

    def tile(row: Column, column: Column) -> Column:
        return F.xxhash64("block", row.cast("long"), column.cast("long"), F.lit("apart"))

    along = F.transform(F.sequence(F.lit(0).cast("long"), columns - 1), lambda k: tile(own_row, k))
    across = F.transform(F.sequence(F.lit(0).cast("long"), rows - 1), lambda k: tile(k, own_column))
    return outside.select("doc_id", F.when(F.col("part") == F.col("main"), along).otherwise(F.array_distinct(F.concat(along, across))).alias("tiles"))


def ngram_components(docs: DataFrame, n: int = 5, percent: int = 80, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, over links of Jaccard similarity >= percent / 100.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Words are
    split at ASCII white space with A-Z in lower case.  A text without words has an empty
    set and is linked with nothing; a NULL id is returned with a NULL component.  The
    component is the smallest doc_id that links reach.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = stored(texts.mapInArrow(
        _profiles(n, percent), "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>"), "ngram-profiles")
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = stored(profiles.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id")), "ngram-classes")

    rows = profiles.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    in_band = rows.select("doc_id", F.explode("bands").alias("band"))
    hubs = in_band.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").drop("last")
    near = in_band.join(hubs, "band").where("hub != doc_id").select(F.col("hub").alias("src"), F.col("doc_id").alias("dst")).distinct()
    blocks = connected_components(None, near)

    def compared(tiles: DataFrame) -> DataFrame:
        """Links within tiles, given as (doc_id, tiles)."""
        # the list of documents to compare grows with the corpus, so it is never broadcast
        return (texts.join(tiles.hint("merge"), "doc_id")
                .mapInArrow(_with_shingles(n), "doc_id long, tiles array<long>, grams array<long>")
                .select("doc_id", F.explode("tiles").alias("tile"), "grams")
                .repartition("tile").sortWithinPartitions("tile")
                .mapInArrow(_links(percent), "src long, dst long"))

    placed = _cut_blocks(blocks, tile_rows)
    links = compared(placed.select("doc_id", _tiles("cut", "cuts", "pivot").alias("tiles")))
    components = connected_components(None, links)
    # a large block whose cuts have all met through their pivots needs no more comparisons
    apart = stored(_apart(placed.where("cuts > 1"), components, tile_rows), "ngram-apart")
    if not apart.isEmpty():
        met = components.where("id != component").select(F.col("component").alias("src"), F.col("id").alias("dst"))
        components = connected_components(None, met.union(compared(apart)))

    named = classes.join(components.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id"))
    return profiles.drop("bands").join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


@with_own_ids
def keep_first_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each component only the document with the smallest id stays.

    Texts without words stay.  Rows with the same id, or without one, are documents of their own, so a row
    that is listed twice stays once.
    """
    copies = ngram_components(docs, n, percent).where("component_id != doc_id").select("doc_id")
    return docs.join(copies.distinct(), "doc_id", "left_anti").select(*docs.columns)
