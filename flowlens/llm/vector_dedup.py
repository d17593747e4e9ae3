"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Centres are fitted per label and length on a bounded sample.  Every vector is assigned to its nearest
centre's cell, and visits each cell whose border with its own and whose outermost vector lie within the
largest linked angle, as a partner may have fallen there.  Products are taken within cells only.  A partner
in another cell lies beyond that border and no further out than that vector, so every link is found.  Of two cells only one is visited
from the other, and a link found there counts for both vectors.  Crowded cells are cut into tiles of
bounded size.  Equal vectors are one row with a weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.arrays import grouped, least_connected, list_rows
from flowlens.llm.tables import drawn, stored
from flowlens.operators.graph import connected_components

#: Vectors that the centres are fitted on at most, over all labels.
SAMPLE = 20_000
CELL_ROWS = 4096
#: Vectors that are compared in one task at once, and rows of their products that are held at once.
TILE_ROWS, BLOCK_ROWS = 8192, 512


def doubles(column: pa.Array) -> list[np.ndarray]:
    return list_rows(column.cast(pa.list_(pa.float64())))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def centres(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the cosine with their own vectors."""
    found = vectors[np.random.default_rng(0).permutation(len(vectors))[:count]]
    for _ in range(rounds):
        cell = np.argmax(vectors @ found.T, axis=1)
        total = np.zeros_like(found)
        np.add.at(total, cell, vectors)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        found = np.where(size > 0, total / np.maximum(size, 1e-300), found)
    return found


def _radii(found: dict[tuple[int, int], np.ndarray]):
    """Per batch, the largest angle between a centre and the vectors of its cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widest: dict[tuple[int, int, int], float] = {}
            for label, vector in zip(batch.column("label").to_numpy(), doubles(batch.column("vector"))):
                if (middle := found.get((label, len(vector)))) is not None:
                    cosine = middle @ (vector / np.linalg.norm(vector))
                    own = (int(label), len(vector), int(np.argmax(cosine)))
                    widest[own] = max(widest.get(own, 0.0), math.acos(min(1.0, max(-1.0, cosine[own[2]]))))
            yield pa.RecordBatch.from_arrays([*(pa.array([k[c] for k in widest], pa.int64()) for c in range(3)), pa.array(widest.values(), pa.float64())],
                                             ["label", "length", "cell", "radius"])
    return run


def _cells(found: dict[tuple[int, int], np.ndarray], radii: dict[tuple[int, int], np.ndarray], angle: float):
    """Own cell first, then the cells that may hold partners within ``angle``."""
    reach = math.sin(min(angle, math.pi / 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = {kind: np.sqrt(np.maximum(2 - 2 * middle @ middle.T, 0)) for kind, middle in found.items()}
        for batch in batches:
            labels, cells = batch.column("label").to_numpy(), []
            for label, vector in zip(labels, doubles(batch.column("vector"))):
                middle = found.get((label, len(vector)))
                if middle is None or len(middle) == 1:
                    cells.append([0])
                    continue
                cosine = middle @ (vector / np.linalg.norm(vector))
                own = int(np.argmax(cosine))
                # the border of two cells is the plane through 0 at right angles to the line between their centres
                near = cosine[own] - cosine <= reach * apart[label, len(vector)][own] + 1e-6
                near &= np.arccos(np.clip(cosine, -1, 1)) <= radii[label, len(vector)] + angle + 1e-6
                # of each two cells the one with the higher number is visited if their sum is even, else the other
                cells.append([own, *(int(k) for k in np.flatnonzero(near) if k != own and (k > own) == ((k + own) % 2 == 0))])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), batch.column("weight"),
                                              batch.column("vector"), pa.array(cells, pa.list_(pa.int32()))],
                                             ["vec_id", "label", "weight", "vector", "cells"])
    return run


def _products(least_cosine: float):
    """Links of each vector within a tile, and spanning links between vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "tile"):
            key = table.column("tile").to_numpy()
            for start, end in zip(*(lambda e: (e[:-1], e[1:]))(np.concatenate(([0], np.flatnonzero(np.diff(key)) + 1, [len(key)])))):
                tile = table.slice(start, end - start).combine_chunks().sort_by("vec_id")
                ids, weight = tile.column("vec_id").to_numpy(), tile.column("weight").to_numpy()
                row, column, guest = (tile.column(c).to_numpy(zero_copy_only=False) for c in ("as_row", "as_column", "guest"))
                vectors = unit(np.stack(doubles(tile.column("vector").combine_chunks())))
                links, pairs = np.zeros(len(ids), np.int64), [np.zeros((2, 0), np.int64)]
                for first in range(0, len(ids), BLOCK_ROWS):
                    left, right = np.nonzero(vectors[first:first + BLOCK_ROWS] @ vectors.T >= least_cosine)
                    left += first
                    linked = (left != right) & row[left] & column[right]
                    left, right = left[linked], right[linked]
                    np.add.at(links, left, weight[right])
                    np.add.at(links, right, guest[right] * weight[left])
                    pairs.append(np.stack([left, right]))
                least = least_connected(len(ids), *np.concatenate(pairs, axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(ids[least])], ["vec_id", "links", "least_id"])
    return run


def vector_components(vectors: DataFrame, least_cosine: float = 0.98, sample: int = SAMPLE, cell_rows: int = CELL_ROWS,
                      tile_rows: int = TILE_ROWS) -> DataFrame:
    """Per vector: vec_id, n_links, component_id, kept, over links of cosine >= ``least_cosine`` within a label.

    ``vectors`` needs a unique ``vec_id``, ``embedding`` (list of numbers) and ``label``; other
    columns are ignored.  A row whose label or vector is NULL, or whose vector is empty, all zero
    or holds a NULL or non-finite number, is linked with nothing; so are vectors of different
    length.  ``kept`` marks one row per component: the one with the smallest id.
    """
    # single precision is stored and shuffled as such, and widened where it is computed with
    numbers = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast(numbers).alias("vector"))
    sound = (F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf)))
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    usable = rows.where("vector is not null and vec_id is not null").withColumn("same", F.xxhash64("vector", F.reverse("vector"), F.size("vector")))
    alike = ["label", "same"]
    classes = stored(usable.groupBy(*alike).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight")), "vector-classes")
    distinct = stored(usable.join(classes.select(F.col("first_id").alias("vec_id"), "weight"), "vec_id")
                      .select("vec_id", "label", "weight", "vector"), "vectors")

    total = distinct.count()
    chosen: dict[tuple[int, int], list] = {}
    for label, vector in drawn(distinct, "vec_id", sample).select("label", "vector").toLocalIterator():
        chosen.setdefault((label, len(vector)), []).append(vector)
    found = {}
    for kind, own in chosen.items():
        own = unit(np.array(own))
        found[kind] = centres(own, max(1, min(len(own) // 8, round(total * len(own) / min(sample, total) / cell_rows))))

    radii = {kind: np.zeros(len(middle)) for kind, middle in found.items()}
    widest = distinct.mapInArrow(_radii(found), "label long, length long, cell long, radius double").groupBy("label", "length", "cell").agg(F.max("radius"))
    for label, length, cell, radius in widest.collect():  # a row for each cell
        radii[label, length][cell] = radius

    placed = distinct.mapInArrow(_cells(found, radii, math.acos(least_cosine)), f"vec_id long, label long, weight long, vector {numbers}, cells array<int>")
    placed = placed.select("*", F.posexplode("cells").alias("visit", "cell")).drop("cells").withColumn("length", F.size("vector"))
    where = ["label", "length", "cell"]
    # a vector is compared as a row in its own cell and as a column there and in every cell it visits;
    # tile (i, j) of a cell holds the rows of cut i and the columns of cut j
    cuts = placed.groupBy(*where).agg(*(F.greatest(F.lit(1), F.ceil(n / (tile_rows / 2))).cast("int").alias(name) for name, n in (
        ("row_cuts", F.count_if(F.col("visit") == 0)), ("column_cuts", F.count("*")))))
    i, j = (F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int") for n in ("row_cuts", "column_cuts"))
    tiles = placed.join(cuts, where).withColumns({"i": i, "j": j}).withColumn("tile", F.explode(F.array_distinct(F.concat(
        F.when(F.col("visit") == 0, F.transform(F.sequence(F.lit(0), F.col("column_cuts") - 1), lambda k: F.struct(F.col("i").alias("i"), k.alias("j"))))
        .otherwise(F.array().cast("array<struct<i:int,j:int>>")),
        F.transform(F.sequence(F.lit(0), F.col("row_cuts") - 1), lambda k: F.struct(k.alias("i"), F.col("j").alias("j")))))))
    tiles = tiles.select(
        "vec_id", "weight", "vector", ((F.col("visit") == 0) & (F.col("tile.i") == F.col("i"))).alias("as_row"),
        (F.col("tile.j") == F.col("j")).alias("as_column"), (F.col("visit") > 0).alias("guest"), F.xxhash64(*where, "tile.i", "tile.j").alias("tile"))
    counted = stored(tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(
        _products(least_cosine), "vec_id long, links long, least_id long"), "vector-links")
    links = counted.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(None, counted.where("vec_id != least_id").select(F.col("least_id").alias("src"), F.col("vec_id").alias("dst")))
    named = (classes.join(links.withColumnRenamed("vec_id", "first_id"), "first_id")
             .join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
             .select(*alike, (F.col("links") + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id")))
    hashed = rows.select("vec_id", "label", F.when(F.col("vector").isNotNull() & F.col("vec_id").isNotNull(), F.xxhash64(
        "vector", F.reverse("vector"), F.size("vector"))).alias("same"))
    return hashed.join(named, alike, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
