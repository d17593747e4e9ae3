"""Token counts of a byte-level BPE vocabulary by rank-synchronous merging of numpy arrays.

Pre-tokens are counted once each.  A batch of new ones is held as one flat array of symbols with
its sequence boundaries; in every round each sequence merges all occurrences of its own
lowest-ranked pair, all sequences at the same time, until no pair is left.  The symbols that
survive are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pre-tokens of a byte-level vocabulary: contractions, letters, numbers, other signs, white space.
PRE_TOKENS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BATCH_CHARS = 2_000_000
MOST_KNOWN = 400_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the vocabulary file's own library does, without added begin or end tokens."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self.base = np.array([ids[c] for c in byte_letters()])
        self.span = len(ids)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * self.span + ids[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.made = np.array([ids[a + b] for a, b in pairs])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pre_tokens = regex.compile(PRE_TOKENS)
        self.known: dict[str, int] = {}

    def merged_sizes(self, sequences: list[bytes]) -> np.ndarray:
        """How many symbols each sequence keeps once no pair can be merged."""
        sizes = np.array([len(s) for s in sequences])
        symbols = self.base[np.frombuffer(b"".join(sequences), np.uint8)]
        owner = np.repeat(np.arange(len(sequences)), sizes)
        none = len(self.made)
        while len(symbols) > 1:
            key = symbols[:-1] * self.span + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), none - 1)
            rank = np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.ranks[at], none)
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.minimum.reduceat(np.append(rank, none), first)
            live = lowest < none
            if not live.any():
                break
            lengths = np.diff(np.append(first, len(symbols)))
            hit = np.append(rank, none) == np.repeat(np.where(live, lowest, -1), lengths)
            # where a pair overlaps itself, as in a row of one letter, every second place counts from the left
            where = np.flatnonzero(hit)
            begins = np.concatenate(([True], np.diff(where) != 1))
            nth = np.arange(len(where)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
            where = where[nth % 2 == 0]
            symbols[where] = self.made[rank[where]]
            keep = np.repeat(live, lengths)  # finished sequences leave the arrays
            keep[where + 1] = False
            sizes -= np.bincount(owner[where], minlength=len(sizes))
            symbols, owner = symbols[keep], owner[keep]
        return sizes

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of every text."""
        special = [len(self.special.findall(t)) if self.special else 0 for t in texts]
        parts = [[w for p in self.special.split(t) for w in self.pre_tokens.findall(p)] if n else self.pre_tokens.findall(t)
                 for t, n in zip(texts, special)]
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        new = list({w for p in parts for w in p} - self.known.keys())
        if new:
            self.known.update(zip(new, self.merged_sizes([w.encode() for w in new]).tolist()))
        return [n + sum(map(self.known.__getitem__, p)) for n, p in zip(special, parts)]


def in_batches(texts: list[str], chars: int) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``chars`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``vocabulary`` is the path of a byte-level BPE vocabulary in JSON, read once where the job
    is started.  Strings of special tokens inside a text count as one token each.  NULL texts
    count as empty.  Other columns of ``docs`` are ignored; no rows give no rows.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(spec.value)
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            n_tokens = [n for part in in_batches(texts, BATCH_CHARS) for n in counter.counts(part)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n_tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
