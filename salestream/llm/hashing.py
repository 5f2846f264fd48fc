"""Word hashes of whole Arrow batches, computed by numpy without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Texts are hashed in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def slices(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with their texts' bytes and offsets. Null texts are empty."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A to Z lower-cased, and where each text's words begin and end."""
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, U), np.zeros(len(offsets), np.int64)
    at = np.flatnonzero(inside)
    word = np.cumsum(begins)[at] - 1
    place = at - starts[word]
    powers = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, U))
    values = (LOWER[data[at]].astype(U) + U(1)) * powers[place]
    return mix(np.add.reduceat(values, np.searchsorted(at, starts))), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the distinct runs of ``length`` words, sorted; all words as one run if they are fewer."""
    if not len(words):
        return words
    length = min(length, len(words))
    runs = np.zeros(len(words) - length + 1, U)
    for k in range(length):
        runs = mix(runs + words[k : len(words) - length + 1 + k])
    return np.unique(runs)
