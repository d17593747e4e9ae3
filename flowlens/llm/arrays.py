"""Numpy building blocks for text operators: words, window hashes and grouped Arrow streams.

Texts are handled as UTF-8 bytes.  Hashes have 64 bits; where a hash stands
for content, two different contents agree by chance about once in 10**19 pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII character that is neither a letter nor a digit.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x * _MIX_A
    x ^= x >> np.uint64(32)
    x *= _MIX_B
    x ^= x >> np.uint64(29)
    return x


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two hashes in this order."""
    return mixed(left * _MIX_B + right + _MIX_A)


_LETTER = mixed(np.arange(1, 257, dtype=np.uint64))


def byte_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of every text of an Arrow string column; NULL as no bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    for k in range(len(column)):
        yield data[ends[k]:ends[k + 1]]


def words(data: np.ndarray, between: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words between the bytes marked in ``between``, by default ASCII white space."""
    blank = between[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank, [True]))))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    letters = data[~blank]
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    value = _LETTER[letters] * (mixed(place.astype(np.uint64)) | np.uint64(1))
    return starts, ends, mixed(np.add.reduceat(value, first) + sizes.astype(np.uint64))


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive symbols, built by doubling."""
    n = len(symbols) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    block, size, done, out = mixed(symbols.astype(np.uint64) + np.uint64(1)), 1, 0, None
    while True:
        if width & size:
            part = block[done:done + n]
            out = part if out is None else joined(out, part)
            done += size
            if done == width:
                return out
        block = joined(block[:-size], block[size:])
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def covered(size: int, starts: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Mask of the places covered by runs of ``counts`` windows of ``width`` places from ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts - 1 + width, -1)
    return np.cumsum(change[:-1]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches where ``mask`` holds."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False]))))
    return edges[0::2], edges[1::2] - edges[0::2]


def list_rows(column: pa.Array) -> list[np.ndarray]:
    """Every list of an Arrow list column as a numpy array; NULL as an empty one."""
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().fill_null(0)
    return np.split(flat, np.cumsum(sizes.to_numpy(zero_copy_only=False))[:-1]) if len(column) else []


def grouped(batches: Iterable[pa.RecordBatch], key: str, at_least: int = 1) -> Iterator[pa.Table]:
    """Whole groups of a stream that is sorted by ``key``, several small ones at a time.

    Each table holds complete groups only and, but for the last one, ``at_least`` rows.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        last = batch.column(key)[-1]
        if rows >= at_least and held[0].column(key)[0] != last:
            table = pa.Table.from_batches(held)
            keys = table.column(key).to_numpy()
            cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            if cut >= at_least:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
                rows = table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(held)


def least_connected(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For every node from 0 to ``size``, the smallest node that the links lead to."""
    label = np.arange(size)
    while True:
        before = label.copy()
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], least)
        np.minimum.at(label, label[right], least)
        label = label[label]
        if (before == label).all() and (label[left] == label[right]).all():
            return label
