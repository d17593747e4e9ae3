"""Removal of byte strings that already occur earlier in the corpus, by suffix arrays.

Texts are filed in runs of windows under content anchors (``anchors``), so that equal strings
meet in one partition however the corpus is spread.  Whole copies are known at once.  For the
rest, each partition lays its pieces out in corpus order, builds their suffix array, and reads
the longest-previous-factor array off it: the nearest suffixes before and after in suffix order
that start earlier in the text are the only candidates for the longest earlier match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.anchors import by_document, shared_runs
from flowlens.llm.arrays import byte_rows, covered, grouped, runs, window_hashes
from flowlens.llm.tables import stored, with_own_ids

LENGTH = 100
GRAM = 36
#: Pieces under one anchor that a single suffix array takes; beyond it their strings are matched by hash.
MOST_PIECES = 20_000


def suffix_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix by its first ``length`` bytes (at least 8), by prefix doubling."""
    padded = np.concatenate((data, np.zeros(length + 8, np.uint8)))
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + len(data)]
    rank, size = np.unique(key, return_inverse=True)[1], 8
    while size < length:
        step = min(size, length - size)
        after = np.concatenate((rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)))
        rank, size = np.unique(rank * (len(data) + 1) + after, return_inverse=True)[1], size + step
    return rank


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest earlier place with a smaller value, or -1, by jumping over known answers."""
    values = np.append(values, -1)  # the place -1 ends every search
    found = np.arange(-1, len(values) - 1)
    found[-1] = -1
    open_ = np.arange(len(values) - 1)
    while len(open_ := open_[values[found[open_]] > values[open_]]):
        found[open_] = found[found[open_]]
    return found[:-1]


def repeats_earlier(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the longest previous factor at each of the ascending ``starts`` has ``length`` bytes or more.

    Only matches that begin at one of ``starts`` count.
    """
    rank = suffix_classes(data, length)[starts]
    order = np.argsort(rank, kind="stable")
    ranks = rank[order]
    before = previous_smaller(order)
    after = len(order) - 1 - previous_smaller(order[::-1])[::-1]
    hit = (before >= 0) & (ranks[before] == ranks)
    hit |= (after < len(order)) & (ranks[np.minimum(after, len(order) - 1)] == ranks)
    out = np.zeros(len(starts), bool)
    out[order] = hit
    return out


def _pieces(length: int):
    """Cut the pieces at the borders of repeats out of their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("pieces")
            for doc_id, data, own in zip(batch.column("doc_id"), byte_rows(batch.column("text")), pieces):
                start, count, anchor = (own.values.field(k).to_numpy() for k in range(3))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(doc_id, len(start)), pa.array(anchor), pa.array(start),
                     pa.array([data[a:a + n - 1 + length].tobytes() for a, n in zip(start, count)], pa.binary())],
                    ["doc_id", "anchor", "start", "piece"])
    return run


def _suffix_repeats(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "anchor", at_least=4096):
            table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            pieces = table.column("piece").to_pylist()
            sizes = np.array([len(p) for p in pieces])
            counts = sizes - length + 1
            data = np.frombuffer(b"".join(pieces), np.uint8)
            piece = np.repeat(np.arange(len(pieces)), counts)
            within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
            hit = repeats_earlier(data, (np.cumsum(sizes) - sizes)[piece] + within, length)
            doc_id, start = table.column("doc_id").to_numpy()[piece[hit]], table.column("start").to_numpy()[piece[hit]]
            yield pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(start + within[hit])], ["doc_id", "start"])
    return run


def _hashed_strings(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, start, data in zip(batch.column("doc_id"), batch.column("start"), byte_rows(batch.column("piece").cast(pa.large_binary()))):
                hashes = window_hashes(data, length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(doc_id, len(hashes)), pa.array(start.as_py() + np.arange(len(hashes))), pa.array(hashes)],
                    ["doc_id", "start", "string"])
    return run


def repeated_strings(texts: DataFrame, length: int = LENGTH, most_pieces: int = MOST_PIECES) -> DataFrame:
    """(doc_id, start, count): runs of ``count`` byte strings of ``length`` that also start earlier."""
    shared = shared_runs(texts, _bytes, length, GRAM, across=False)
    borders = shared.where("not copy")
    pieces = texts.join(by_document(borders, "pieces", "anchor"), "doc_id").mapInArrow(
        _pieces(length), "doc_id long, anchor long, start long, piece binary")
    crowded = stored(borders.groupBy("anchor").count().where(F.col("count") > most_pieces).select("anchor"), "crowded-anchors")
    found = (pieces.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_suffix_repeats(length), "doc_id long, start long"))
    if not crowded.isEmpty():
        strings = pieces.join(crowded, "anchor", "left_semi").select("doc_id", "start", "piece").mapInArrow(
            _hashed_strings(length), "doc_id long, start long, string long")
        first = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"))
        found = found.union(strings.join(first, "string").where(F.col("first") < F.struct("doc_id", "start"))
                            .select("doc_id", "start"))
    return shared.where("copy").select("doc_id", "start", "count").union(found.withColumn("count", F.lit(1)))


def _bytes(data: np.ndarray) -> np.ndarray:
    return data


def removed_bytes(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of every text of a batch and the mask of those to remove."""
    for data, own in zip(byte_rows(batch.column("text")), batch.column("removed")):
        if own.is_valid:
            yield data, covered(len(data), own.values.field(0).to_numpy(), own.values.field(1).to_numpy().astype(np.int64), length)
        else:
            yield data, np.zeros(len(data), bool)


def _digests(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(data), int(gone.sum()), len(runs(gone)[0]), hashlib.sha256(data[~gone].tobytes()).hexdigest())
                    for data, gone in removed_bytes(batch, length)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return run


def _kept_texts(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for (data, gone), text in zip(removed_bytes(batch, length), batch.column("text")):
                # a character stays whole if any of its bytes stays
                lead = np.flatnonzero((data & 0xC0) != 0x80)
                whole = np.logical_and.reduceat(gone, lead) if len(lead) else gone
                keep = ~np.repeat(whole, np.diff(np.append(lead, len(data))))
                texts.append(data[keep].tobytes().decode() if text.is_valid else None)
            yield pa.RecordBatch.from_arrays([*(c for n, c in zip(batch.schema.names, batch.columns) if n not in ("text", "removed")),
                                              pa.array(texts, pa.string())],
                                             [n for n in batch.schema.names if n not in ("text", "removed")] + ["text"])
    return run


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


@with_own_ids
def repeat_digests(docs: DataFrame, length: int = LENGTH, most_pieces: int = MOST_PIECES) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 of what repeat removal leaves.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a document
    with a smaller doc_id, or further ahead in the same one.  NULL texts count as empty.  Rows with
    the same ``doc_id`` are different documents, of which one comes first.  ``docs`` needs ``doc_id``
    and ``text``; other columns are ignored; no rows give no rows.
    """
    texts = _texts(docs)
    removed = by_document(repeated_strings(texts.where("doc_id is not null"), length, most_pieces), "removed")
    return texts.join(removed, "doc_id", "left").mapInArrow(
        _digests(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


@with_own_ids
def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the strings removed that ``repeat_digests`` counts; the first copy stays.

    All other columns are kept, and ``n_chars``, if there is one, follows the new text.  A character
    is removed only if all of its bytes are.  NULL texts stay NULL.  Of a row that is listed twice the
    second copy loses its text.
    """
    removed = by_document(repeated_strings(_texts(docs).where("doc_id is not null"), length), "removed")
    texts = docs.select("doc_id", "text").join(removed, "doc_id").mapInArrow(_kept_texts(length), "doc_id long, text string")
    kept = docs.join(texts.select(F.col("doc_id").alias("__id"), F.col("text").alias("__kept"), F.lit(True).alias("__cut")),
                     F.col("doc_id") == F.col("__id"), "left").withColumn(
        "text", F.when(F.col("__cut"), F.col("__kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("__cut"), F.length("text")).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)
