"""NumPy hashing and grouping utilities for code that runs on executors.

A ragged array is stored as flat values plus *offsets*: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

_HASH_BASE = 0xD1342543DE82EF95
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIN_MERGE_SIZE = 1 << 21


def splitmix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to unsigned 64-bit values. Each salt gives an unrelated mapping."""
    values = values + np.uint64(_GOLDEN_GAMMA * (salt + 1) % 2**64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``values[start:end]``, using prefix sums for constant time per span."""
    powers = np.full(len(values) + 1, _HASH_BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    # Scale by base ** -start so that a span's hash is independent of its position.
    scales = powers[len(values) - starts] * np.uint64(
        pow(_HASH_BASE, -len(values), 2**64)
    )
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * scales
        + (ends - starts).astype(np.uint64) * _GOLDEN_GAMMA
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets: their cumulative sum, with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array, returning zero for empty rows. Values may be vectors."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows])
    return sums


def find_runs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of equal labels, skipping runs of zero or false."""
    boundaries = np.append(np.flatnonzero(is_group_start(labels)), len(labels))
    is_nonzero = labels[boundaries[:-1]] != 0
    return boundaries[:-1][is_nonzero], boundaries[1:][is_nonzero]


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def sum_by_key(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate one or more (keys, counts) chunks into distinct keys in ascending order and their total counts.

    Chunks are merged whenever the buffer doubles in size, so memory scales with the number of distinct keys.
    """

    def merge_chunks(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer, strict=True))
        order = np.argsort(keys)
        starts = np.flatnonzero(is_group_start(keys[order]))
        return keys[order[starts]], np.add.reduceat(
            counts[order], starts, dtype=np.int64
        )

    buffer, remaining_capacity = [], _MIN_MERGE_SIZE
    for chunk in chunks:
        buffer.append(chunk)
        remaining_capacity -= len(chunk[0])
        if remaining_capacity < 0:
            buffer = [merge_chunks(buffer)]
            remaining_capacity = max(len(buffer[0][0]), _MIN_MERGE_SIZE)
    return merge_chunks(buffer)


def values_at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Look up each key of ``wanted`` in a table sorted by key, returning zero for missing keys."""
    if len(keys) == 0:
        return np.zeros(len(wanted), values.dtype)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], 0)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is at most ``limit``."""
    slice_starts = np.flatnonzero(
        is_group_start(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*slice_starts, len(sizes)])]
