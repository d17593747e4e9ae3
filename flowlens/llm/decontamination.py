"""Finding benchmark passages in documents, also reordered ones, by greedy string tiling.

Documents and benchmark items are joined on shared seeds of a few words.  For each candidate pair
the longest common run of words that no tile covers yet is found with running Karp-Rabin hashes
and marked as a tile, again and again, until only short runs are left.  The share of the item
that its tiles cover decides; their order does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.arrays import SIGNS, byte_rows, window_hashes, words

#: Signs outside ASCII, and letters of scripts that are written without spaces, each of which is a word.
SIGN, LETTER = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+", r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*)"
SEED = 4
COVERAGE = 0.5
#: Text of benchmark items that is held in memory at once; larger benchmarks are joined block by block.
BLOCK_BYTES = 16_000_000


def tile_cover(item: np.ndarray, text: np.ndarray, least: int = SEED) -> int:
    """Words of ``item`` covered by non-overlapping common runs of at least ``least`` words, longest first."""
    # marked words get values that occur nowhere else, so that no later run contains them
    item, text = item.copy(), text.copy()
    fresh, covered, most = np.uint64(1), 0, min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most  # a common run of some length holds one of every shorter length
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(window_hashes(item, middle), window_hashes(text, middle)).any():
                low = middle
            else:
                high = middle - 1
        if low < least:
            break
        most = low
        ours, theirs = window_hashes(item, most), window_hashes(text, most)
        a = int(np.flatnonzero(np.isin(ours, theirs))[0])
        b = int(np.flatnonzero(theirs == ours[a])[0])
        item[a:a + most] = np.arange(fresh, fresh + np.uint64(most), dtype=np.uint64)
        text[b:b + most] = np.arange(fresh + np.uint64(most), fresh + np.uint64(2 * most), dtype=np.uint64)
        fresh += np.uint64(2 * most)
        covered += most
    return covered


def plain_texts(texts: pa.Array) -> pa.Array:
    """Texts in capitals, which unlike small letters have one form of sigma, with a space between all words."""
    return pc.replace_substring_regex(pc.replace_substring_regex(pc.utf8_upper(texts), SIGN, " "), LETTER, r" \1 ")


def _word_hashes(data: np.ndarray) -> np.ndarray:
    return words(data, SIGNS)[2]


class Seeds:
    """The seeds of a block of benchmark items, sorted for lookup."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        self.size = size
        self.ids = [i for i, _ in items]
        self.words = [_word_hashes(data) for data in byte_rows(plain_texts(pa.array([t for _, t in items], pa.string())))]
        grams = [window_hashes(w, min(size, max(len(w), 1))) for w in self.words]
        keys = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])[order]
        self.short = sorted({len(w) for w in self.words if 0 < len(w) < size})

    def candidates(self, text: np.ndarray, coverage: float) -> Iterator[int]:
        """Items whose seeds in ``text`` could cover enough of them."""
        if not len(self.keys):
            return
        found = [np.unique(window_hashes(text, size)) for size in (*self.short, self.size)]
        found = np.concatenate([f[self.keys[np.minimum(np.searchsorted(self.keys, f), len(self.keys) - 1)] == f] for f in found])
        if not len(found):
            return
        hit = np.flatnonzero(np.isin(self.keys, found))
        for item in np.unique(self.item[hit]):
            places, size = self.place[hit[self.item[hit] == item]], len(self.words[item])
            reached = np.zeros(size + self.size, bool)
            for k in range(min(self.size, size)):
                reached[places + k] = True
            if reached.sum() >= coverage * size:
                yield int(item)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, seed: int = SEED,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, item_id, n_matched, n_words, coverage) for each document that holds enough of an item.

    Words are compared without case and signs; where a script has no spaces, each letter is a word.  An item shorter than ``seed`` words has
    to occur as a whole.  ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; NULL texts and items without words match nothing; other columns are ignored.
    Benchmarks of any size are taken in blocks of ``block_bytes``, each against all documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    schema = "doc_id long, item_id long, n_matched long, n_words long"
    found = docs.sparkSession.createDataFrame([], schema)
    for shared in _blocks(benchmark, block_bytes):
        found = found.union(texts.mapInArrow(_matches(shared, coverage, seed), schema))
    return found.withColumn("coverage", F.col("n_matched") / F.col("n_words"))


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """The benchmark items with a text, shared with all tasks block by block."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if own:
            yield benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in own])


def _found(seeds: Seeds, data: np.ndarray, coverage: float) -> Iterator[tuple[int, int, int]]:
    """(item_id, n_matched, n_words) of each item that a plain text holds enough of."""
    text = _word_hashes(data)
    for k in seeds.candidates(text, coverage):
        size = len(seeds.words[k])
        n = tile_cover(seeds.words[k], text, min(seeds.size, size))
        if n >= coverage * size:
            yield seeds.ids[k], n, size


def _matches(shared, coverage: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = Seeds(shared.value, seed)
        for batch in batches:
            rows = [(doc_id.as_py(), *match) for doc_id, data in zip(batch.column("doc_id"), byte_rows(plain_texts(batch.column("text"))))
                    for match in _found(seeds, data, coverage)]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(4)],
                                             ["doc_id", "item_id", "n_matched", "n_words"])
    return run


def without_benchmark(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that hold ``coverage`` or more of a benchmark item; all columns stay."""
    def without(shared: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seeds = Seeds(shared.value, SEED)
            for batch in batches:
                texts = byte_rows(plain_texts(batch.column("text")))
                yield batch.filter(pa.array([next(_found(seeds, data, coverage), None) is None for data in texts], pa.bool_()))
        return run

    kept = docs
    for shared in _blocks(benchmark, BLOCK_BYTES):
        kept = kept.mapInArrow(without(shared), docs.schema)
    return kept
