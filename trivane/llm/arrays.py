"""NumPy utilities for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def slice_by_budget(sizes: Sequence[int], max_batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices with total size at most ``max_batch_size``. An oversized item gets its own slice."""
    start = batch_size = 0
    for index, size in enumerate(sizes):
        if index > start and batch_size + size > max_batch_size:
            yield slice(start, index)
            start, batch_size = index, 0
        batch_size += size
    if start < len(sizes):
        yield slice(start, len(sizes))
