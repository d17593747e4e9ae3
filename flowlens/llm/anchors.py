"""Finding windows that repeat across documents without comparing documents pairwise.

Every window of ``width`` symbols is filed under the smallest hash of the short
grams inside it (winnowing).  Equal windows have equal anchors, wherever they
stand, and neighbouring windows mostly share theirs, so a text becomes a few
runs of windows.  Runs with the same anchor and content are copies as a whole.
Runs that share an anchor but differ in content overlap in part: they lie at
the borders of repeats and are the only places whose text has to be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.arrays import byte_rows, joined, sliding_min, window_hashes
from flowlens.llm.tables import stored

SLICE = 1 << 20
RUNS = "doc_id long, anchor long, content long, start long, count int, looped boolean"
#: Documents that are searched for hot anchors, about; all are if there are fewer.
PROBED = 4000
#: An anchor is hot if it has at least one in so many of the probed runs, so there are no more hot ones than this.
HOT_SHARE = 4000
#: Runs that an anchor needs at least to be a hot one.
HOT_RUNS = 32
#: Groups that the runs of a hot anchor are dealt into.
PARTS = 64


def window_runs(symbols: np.ndarray, width: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, content hash, start, window count of each run, and whether it may repeat itself.

    Long texts are taken in slices of bounded size.
    """
    for begin in range(0, max(len(symbols) - width + 1, 0), SLICE):
        part = symbols[begin:begin + SLICE + width - 1]
        windows = window_hashes(part, width)
        grams, span = window_hashes(part, gram), width - gram + 1
        anchors = sliding_min(grams, span)
        starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        counts = np.diff(np.append(starts, len(anchors)))
        # no run has more than ``width`` windows, so its first and last window hold all of its text
        pieces = -(-counts // width)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        last = np.repeat(starts + counts, pieces)
        starts = np.repeat(starts, pieces) + width * within
        counts = np.minimum(last - starts, width)
        content = joined(windows[starts], windows[starts + counts - 1]) + counts.astype(np.uint64)
        # a run holds equal windows only if the gram that files it occurs twice in a row
        edge = np.full(span - 1, ~np.uint64(0))
        chosen = grams[~sliding_min(np.concatenate((edge, ~anchors, edge)), span) == grams]
        looped = np.isin(anchors[starts], chosen[1:][chosen[1:] == chosen[:-1]])
        yield anchors[starts], content, starts + begin, counts, looped


def _runs(symbols: Callable[[np.ndarray], np.ndarray], width: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, data in zip(batch.column("doc_id"), byte_rows(batch.column("text"))):
                for anchor, content, start, count, looped in window_runs(symbols(data), width, gram):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(doc_id, len(start)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                         pa.array(start, pa.int64()), pa.array(count, pa.int32()), pa.array(looped)],
                        ["doc_id", "anchor", "content", "start", "count", "looped"])
    return run


def hot_anchors(texts: DataFrame, symbols: Callable[[np.ndarray], np.ndarray], width: int, gram: int) -> list[int]:
    """Anchors that hold many of all runs, judged by some of the documents.

    The list only decides how runs are dealt out to tasks; what is found doesn't depend on it.
    """
    every = texts.count() // PROBED + 1
    probed = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).mapInArrow(_runs(symbols, width, gram), RUNS)
    counts = stored(probed.groupBy("anchor").count(), "anchor-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r[0] for r in counts.where((F.col("count") >= HOT_RUNS) & (F.col("count") * HOT_SHARE >= total)).select("anchor").collect()]


def shared_runs(texts: DataFrame, symbols: Callable[[np.ndarray], np.ndarray], width: int, gram: int,
                across: bool) -> DataFrame:
    """The runs that matter: ``copy`` tells whole copies of an earlier run from those at borders.

    Earlier means a smaller (doc_id, start), or with ``across`` a smaller doc_id.  The runs of most
    anchors are compared in one pass.  Those of hot anchors are dealt into parts by document, and
    their first copies are found by grouping, which combines rows before they are shuffled.
    """
    hot = hot_anchors(texts, symbols, width, gram)
    place = F.col("doc_id") if across else F.struct("doc_id", "start")
    wanted = F.col("copy") | F.col("border") | (F.lit(False) if across else F.col("looped"))
    part = F.when(F.col("anchor").isin(hot), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int") + 1).otherwise(0)
    near = Window.partitionBy("anchor", "part")
    runs = (texts.mapInArrow(_runs(symbols, width, gram), RUNS).withColumn("part", part).repartition("anchor", "part")
            .withColumn("copy", F.min(place).over(Window.partitionBy("anchor", "part", "content")) < place)
            .withColumn("border", F.min("content").over(near) != F.max("content").over(near)))
    runs = stored(runs.where(wanted | (F.col("part") > 0)).select(
        "doc_id", "anchor", "start", "count", "copy", "looped", "part", F.when(F.col("part") > 0, F.col("content")).alias("content")),
        "shared-runs")
    columns = ["doc_id", "anchor", "start", "count", "copy"]
    if not hot:
        return runs.select(*columns)
    split = runs.where("part > 0").drop("copy")
    of_part = split.groupBy("anchor", "content", "part").agg(F.min(place).alias("first"))
    first = of_part.withColumn("first", F.min("first").over(Window.partitionBy("anchor", "content")))
    border = of_part.groupBy("anchor").agg((F.min("content") != F.max("content")).alias("border"))  # a row for each hot anchor
    split = (split.join(first.join(F.broadcast(border), "anchor"), ["anchor", "content", "part"])
             .withColumn("copy", F.col("first") < place).where(wanted).select(*columns))
    return runs.where("part = 0").select(*columns).union(stored(split, "hot-runs"))


def by_document(runs: DataFrame, name: str, *more: str) -> DataFrame:
    """One row per document with its runs as a list; a document's own length bounds the list."""
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", *more)).alias(name))
