"""Removal of word passages that already occur in an earlier document, by shared seeds.

Seeds are winnowed anchors: each run of 50-word windows is filed under the smallest hash of the
short word sequences inside it, and documents are joined on these anchors.  A seed whose
surroundings agree as a whole is a copy.  Around any other shared seed every window is hashed and
looked up among those of earlier documents; overlapping windows merge into maximal repeats, and none
shorter than the window is kept as a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.anchors import by_document, shared_runs
from flowlens.llm.arrays import byte_rows, covered, runs, window_hashes, words

LENGTH = 50
GRAM = 12


def _word_hashes(data: np.ndarray) -> np.ndarray:
    return words(data)[2]


def _extensions(length: int):
    """Every window around the shared seeds of a text, with the hash of its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, data, own in zip(batch.column("doc_id"), byte_rows(batch.column("text")), batch.column("seeds")):
                start, count = (own.values.field(k).to_numpy().astype(np.int64) for k in range(2))
                place = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                hashes = window_hashes(_word_hashes(data), length)[place]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(doc_id, len(place)), pa.array(place), pa.array(hashes.view(np.int64))], ["doc_id", "start", "passage"])
    return run


def repeated_passages(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, count): runs of ``count`` windows of ``length`` words that an earlier document has."""
    shared = shared_runs(texts, _word_hashes, length, GRAM, across=True)
    windows = texts.join(by_document(shared.where("not copy"), "seeds"), "doc_id").mapInArrow(
        _extensions(length), "doc_id long, start long, passage long")
    first = windows.groupBy("passage").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    extended = windows.join(first, "passage").where("first_id < doc_id").select("doc_id", "start", F.lit(1).alias("count"))
    return shared.where("copy").select("doc_id", "start", "count").union(extended)


def _digests(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, own in zip(byte_rows(batch.column("text")), batch.column("removed")):
                starts, ends, _ = words(data)
                gone = np.zeros(len(starts), bool)
                if own.is_valid:
                    gone = covered(len(starts), own.values.field(0).to_numpy(), own.values.field(1).to_numpy().astype(np.int64), length)
                text = data.tobytes()
                kept = b" ".join(text[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist()))
                rows.append((len(starts), int(gone.sum()), len(runs(gone)[0]), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string())))],
                ["doc_id", "n_words", "n_removed", "n_spans", "kept_sha256"])
    return run


def passage_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256 of the words that are left, n_spans.

    A word goes if a window of ``length`` consecutive words that covers it also occurs in a document
    with a smaller doc_id.  Words are split at ASCII white space.  NULL texts have no words.
    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored; no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    removed = by_document(repeated_passages(texts.where("doc_id is not null"), length), "removed")
    return texts.join(removed, "doc_id", "left").mapInArrow(
        _digests(length), "doc_id long, n_words long, n_removed long, n_spans long, kept_sha256 string").select(
        "doc_id", "n_words", "n_removed", "kept_sha256", "n_spans")
