"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

The similarity (Moulton and Jiang, 2018) of weight vectors x and y is the sum, over their shared shingles i, of
``1 / sum_j max(x_j / x_i, y_j / y_i)``. If no shingle repeats, it equals the standard Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trivane.llm.arrays import GOLDEN_GAMMA, counts_to_offsets, mix64
from trivane.llm.words import split_words

# The bits above a shingle's hash hold its text index, so a single sort groups a whole chunk.
_HASH_BITS = 52
_EMPTY_REGISTER = np.uint64(np.float32(np.inf).view(np.uint32)) << np.uint64(32)


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of a chunk of texts, sorted by text index and hash, with per-text occurrence counts."""

    texts: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], shingle_size: int) -> Shingles:
        """Build shingles of ``shingle_size`` words for at most 4,096 texts. A shorter text yields one shingle."""
        words = split_words(texts)
        lengths = np.diff(words.bounds)
        text_ids = np.repeat(np.arange(len(texts)), lengths)
        words_left = words.bounds[1:][text_ids] - np.arange(len(text_ids))
        padded = np.concatenate([words.hashes, np.zeros(shingle_size, np.uint64)])
        combined = words.hashes
        for offset in range(1, shingle_size):
            combined = combined * GOLDEN_GAMMA + padded[
                offset : offset + len(text_ids)
            ] * (words_left > offset)
        is_shingle_start = words_left >= shingle_size
        is_shingle_start[words.bounds[:-1][lengths > 0]] = True
        keys = (
            text_ids.view(np.uint64) << _HASH_BITS
            | mix64(combined) >> (64 - _HASH_BITS)
        )[is_shingle_start]
        keys, counts = np.unique(keys, return_counts=True)
        text_ids = (keys >> _HASH_BITS).view(np.int64)
        hashes = (keys & ((1 << _HASH_BITS) - 1)).view(np.int64)
        return cls(
            text_ids,
            hashes,
            counts,
            counts_to_offsets(np.bincount(text_ids, minlength=len(texts))),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        rows = slice(self.bounds[text], self.bounds[text + 1])
        return self.hashes[rows], self.counts[rows]

    def totals(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.bincount(self.texts, self.counts, len(self)).astype(np.float64)


def compute_signatures(shingles: Shingles, num_registers: int, seed: int) -> np.ndarray:
    """Compute ProbMinHash signatures (Ertl, 2020) as an array of shape (texts, registers).

    The probability that two texts match in a register equals their similarity.

    Each shingle is a Poisson process whose rate is its weight, and each arrival is assigned to a random register.
    A register keeps its earliest arrival. A shingle stops once its time exceeds the maximum register time of its text,
    since it can no longer update any register; most shingles of a long text need only one arrival.
    """
    # A register packs the arrival time above the shingle's tag, so the minimum value is the earliest arrival.
    registers = np.full((len(shingles), num_registers), _EMPTY_REGISTER)
    text_ids = shingles.texts
    rates = shingles.counts.astype(np.float32)
    streams = mix64(mix64(shingles.hashes) + np.uint64(seed))
    last_times = np.zeros(len(streams), np.float32)
    num_drawn = 0
    while len(streams):
        # Draw arrivals in growing batches so that texts with few shingles finish in few iterations.
        draw_indices = np.arange(
            num_drawn, num_drawn + 1 + num_drawn // 2, dtype=np.uint64
        )[:, None]
        draws = mix64(streams + draw_indices * GOLDEN_GAMMA)
        uniform = ((draws >> 41).view(np.int64).astype(np.float32) + 0.5) * 2.0**-23
        times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
        targets = text_ids * num_registers + (
            (draws & 0xFFFFFFFF) * np.uint64(num_registers) >> 32
        ).view(np.int64)
        arrivals = times.view(np.uint32).astype(np.uint64) << 32 | streams >> 32
        np.minimum.at(registers.ravel(), targets.ravel(), arrivals.ravel())
        max_register_times = (
            (registers.max(axis=1) >> 32).astype(np.uint32).view(np.float32)
        )
        active = np.flatnonzero(times[-1] < max_register_times[text_ids])
        text_ids = text_ids[active]
        rates = rates[active]
        streams = streams[active]
        last_times = times[-1, active]
        num_drawn += len(draw_indices)
    return registers & 0xFFFFFFFF


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive registers, returning shape (texts, bands). Each band has its own seed."""
    keys = np.arange(num_bands, dtype=np.uint64) << 32
    for register in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = mix64(keys + register)
    return keys.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact similarity of two texts, each given as sorted shingle hashes and their weights.

    With the shared shingles sorted by x / y, the maximum in a shingle's sum is the y term for preceding shingles and
    the x term for the rest, so two cumulative sums give all denominators.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sums = left[1].sum() - (np.cumsum(x) - x)
    y_prefix_sums = right[1].sum() - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))
