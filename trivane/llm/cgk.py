"""Locality-sensitive hashing (LSH) for word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current word, then advances if a random bit derived from the step and the word is set. Two walks misaligned by an
edit tend to realign and then stay aligned, which maps edit distance to Hamming distance. Each hash table builds a
window's key from a few sampled steps of its embedding.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trivane.llm.arrays import GOLDEN_GAMMA

TABLES_PER_WALK = 8
STEPS_PER_KEY = 3
MAX_WALKS = 512
_CALIBRATION_TRIALS = 1000
# Calibration targets this fraction of the allowed miss rate, leaving a margin for sampling error.
_MISS_MARGIN = 1 / 3


@dataclass(frozen=True)
class WalkHashes:
    """LSH functions for windows of ``width`` words.

    ``coins`` holds an odd hash multiplier per step and walk. ``samples`` holds the step indices that each hash
    table samples from its walk.
    """

    width: int
    coins: np.ndarray
    samples: np.ndarray

    @property
    def tables(self) -> int:
        return len(self.samples)

    def embed(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Embed the windows at ``starts``, zero-padded past their end. Returns shape (steps, walks, windows)."""
        positions = starts[:, None] + np.arange(len(self.coins))
        in_bounds = positions < np.minimum(ends, starts + self.width)[:, None]
        windows = np.where(in_bounds, words.take(positions, mode="clip"), 0)
        cursors = np.tile(
            np.arange(len(starts)) * len(self.coins), (self.coins.shape[1], 1)
        )
        embeddings = np.empty((len(self.coins), *cursors.shape), np.uint64)
        for step_output, multipliers in zip(embeddings, self.coins):
            windows.take(cursors, out=step_output, mode="clip")
            cursors += ((step_output * multipliers[:, None]) >> 63).view(np.int64)
        return embeddings

    def keys(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return hash keys with shape (tables, windows), salted by table index so they differ across tables."""
        embeddings = self.embed(words, starts, ends)
        table_ids = np.arange(self.tables)
        keys = table_ids.view(np.uint64)[:, None]
        for steps in self.samples.T:
            keys = (
                keys + embeddings[steps, table_ids // TABLES_PER_WALK]
            ) * GOLDEN_GAMMA
        return keys


def calibrate_hashes(
    width: int, length: int, max_edits: int, recall: float, seed: int
) -> WalkHashes:
    """Add walks until the hash tables reach the target ``recall`` on copies with ``max_edits`` random edits.

    Trials use random sequences of ``length`` words. A second trial set spends some of its edits on deleting a
    prefix and must reach the target recall independently. Recall is higher for copies with fewer edits, and exact
    copies always match.
    """
    rng = np.random.default_rng([seed, width])
    originals = rng.integers(1, 1 << 64, (_CALIBRATION_TRIALS, length), np.uint64)
    left_padding = (max_edits + 1) // 2
    padded_length = left_padding + length + max_edits
    copies = [
        _make_edited_copy(original, max_edits, left_padding, padded_length, rng)
        for original in originals
    ]
    (truncation_rng,) = rng.spawn(1)
    for original, prefix_length in zip(
        originals,
        truncation_rng.integers(min(max_edits, 1), max_edits + 1, _CALIBRATION_TRIALS),
    ):
        copies.append(
            _make_edited_copy(
                original[prefix_length:],
                max_edits - prefix_length,
                left_padding + prefix_length,
                padded_length,
                truncation_rng,
            )
        )
    originals, copies = np.tile(originals, (2, 1)), np.stack(copies)
    # A walk takes two steps per word on average; stopping earlier keeps nearly all walks inside their windows.
    num_steps = (3 * width + 1) // 2
    walks, missed_trials = [], np.arange(len(copies))
    while (
        not walks
        or np.bincount(missed_trials // _CALIBRATION_TRIALS, minlength=1).max()
        > _MISS_MARGIN * (1 - recall) * _CALIBRATION_TRIALS
    ):
        if len(walks) == MAX_WALKS:
            raise ValueError(
                f"a recall of {recall} is out of reach for {max_edits} edits in {length} words"
            )
        multipliers = rng.integers(0, 1 << 64, (num_steps, 1), np.uint64) | 1
        walk = WalkHashes(
            width,
            multipliers,
            rng.integers(0, num_steps, (TABLES_PER_WALK, STEPS_PER_KEY)),
        )
        target_keys = walk.keys(
            originals.ravel(), missed_trials * length, (missed_trials + 1) * length
        )
        starts = (
            missed_trials[:, None] * padded_length + np.arange(2 * left_padding + 1)
        ).ravel()
        probe_keys = walk.keys(
            copies.ravel(), starts, (starts // padded_length + 1) * padded_length
        ).reshape(*target_keys.shape, -1)
        missed_trials = missed_trials[
            ~(probe_keys == target_keys[:, :, None]).any(axis=(0, 2))
        ]
        walks.append(walk)
    return WalkHashes(
        width,
        np.hstack([walk.coins for walk in walks]),
        np.vstack([walk.samples for walk in walks]),
    )


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of ``text`` that best matches ``pattern``.

    Uses the bit-parallel algorithm of Myers (1999): each column of the distance matrix is encoded as two bit
    vectors, marking the cells with a vertical delta of +1 and -1.
    """
    word_masks: dict[int, int] = {}
    for index, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _make_edited_copy(
    original: np.ndarray,
    num_edits: int,
    left_padding: int,
    padded_length: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return a copy of ``original`` with random substitutions, insertions and deletions.

    The copy starts at offset ``left_padding`` and is padded with random words to ``padded_length``.
    """
    edited = original.tolist()
    for edit_type, word in zip(
        rng.integers(3, size=num_edits),
        rng.integers(1, 1 << 64, num_edits, np.uint64).tolist(),
    ):
        position = rng.integers(len(edited))
        num_removed, inserted = ((1, [word]), (0, [word]), (1, []))[edit_type]
        edited[position : position + num_removed] = inserted
    padded = rng.integers(1, 1 << 64, padded_length, np.uint64)
    padded[left_padding : left_padding + len(edited)] = edited
    return padded
