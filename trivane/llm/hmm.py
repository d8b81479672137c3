"""Batched forward and backward algorithms for hidden Markov models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from trivane.llm.arrays import counts_to_offsets, ragged_range, mix64

# The initial expected state duration is about 50 tokens, so states can specialize in languages and topics.
_INITIAL_SELF_TRANSITION_PROB = 0.98
_PRIOR_TOKENS_PER_SYMBOL = 0.1
_TRANSITION_PSEUDOCOUNT = 0.01


class PackedSequences:
    """Symbol sequences packed in time-major order. Inputs must be non-empty and sorted by decreasing length.

    Step t contains symbol t of every sequence that is long enough. The active sequences at each step are a prefix
    of those at the previous step, so the forward and backward passes need no padding or masks.
    """

    def __init__(self, sequences: Sequence[np.ndarray]):
        lengths = np.array([len(sequence) for sequence in sequences])
        sequence_ids, timesteps = ragged_range(lengths)
        step_offsets = counts_to_offsets(np.bincount(timesteps))
        self.steps = [
            slice(start, end) for start, end in pairwise(step_offsets.tolist())
        ]
        self._places = step_offsets[timesteps] + sequence_ids
        self._firsts = counts_to_offsets(lengths)[:-1]
        self.symbols = np.empty(len(sequence_ids), np.intp)
        self.symbols[self._places] = np.concatenate(sequences)

    def sum_per_sequence(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[self._places], self._firsts)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial state, transition and emission probabilities of an HMM.

    ``first`` is the initial distribution, ``moves`` the (from, to) transition matrix and ``emissions`` the
    (state, symbol) matrix. Only observed symbols are read, so ``emissions`` may cover a subset of a large vocabulary.
    """

    first: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def untrained(cls, emissions: np.ndarray) -> HiddenMarkovModel:
        """Create a model with a uniform initial distribution and high self-transition probabilities."""
        num_states = len(emissions)
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        return cls(np.full(num_states, 1 / num_states), transitions, emissions)

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, emissions: np.ndarray
    ) -> HiddenMarkovModel:
        """Estimate initial and transition probabilities from ``expected_counts`` output with a weak prior (M-step)."""
        initial = counts[0]
        transitions = counts[1 : 1 + len(emissions)]
        return cls(
            _normalize(initial + _TRANSITION_PSEUDOCOUNT),
            _normalize(transitions + _TRANSITION_PSEUDOCOUNT),
            emissions,
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        num_states, num_symbols = self.emissions.shape
        return 1 + num_states + num_symbols, num_states

    def log10_likelihoods(self, batch: PackedSequences) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        return batch.sum_per_sequence(np.log10(self._forward(batch)))

    def expected_counts(
        self, batch: PackedSequences, counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Run the Baum-Welch E-step, accumulating into ``counts`` in place if provided.

        The result has one column per state. Its rows are the initial counts, then the transition counts from each
        state, then the emission counts for each symbol.
        """
        num_states = len(self.first)
        counts = np.zeros(self.counts_shape) if counts is None else counts
        posteriors = np.empty((num_states, len(batch.symbols)))
        scales = self._forward(batch, posteriors)
        transition_weights = np.zeros((num_states, num_states))
        beta = np.ones((num_states, 0))
        for step, prev_step in zip(batch.steps[:0:-1], batch.steps[-2::-1]):
            evidence = self._emissions_of(batch.symbols[step])
            evidence /= scales[step]
            evidence[:, : beta.shape[1]] *= beta
            prev_alpha = posteriors[
                :, prev_step.start : prev_step.start + evidence.shape[1]
            ]
            transition_weights += prev_alpha @ evidence.T
            beta = self.moves @ evidence
            prev_alpha *= beta
        counts[0] += posteriors[:, batch.steps[0]].sum(axis=1)
        counts[1 : 1 + num_states] += transition_weights * self.moves
        for emission_counts, posterior in zip(counts[1 + num_states :].T, posteriors):
            np.add.at(emission_counts, batch.symbols, posterior)
        return counts

    @cached_property
    def _by_symbol(self) -> np.ndarray:
        """Emissions in symbol-major order, so a lookup is one contiguous read instead of one read per state."""
        return np.ascontiguousarray(self.emissions.T)

    def _emissions_of(self, symbols: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(self._by_symbol.take(symbols, axis=0).T)

    def _forward(
        self, batch: PackedSequences, alphas: np.ndarray | None = None
    ) -> np.ndarray:
        """Run the scaled forward pass and return each symbol's probability given the preceding symbols.

        Dividing by this probability at each step prevents underflow at any sequence length.
        """
        scales = np.empty(len(batch.symbols))
        predicted = self.first[:, None]
        for step in batch.steps:
            alpha = self._emissions_of(batch.symbols[step])
            alpha *= predicted[:, : alpha.shape[1]]
            alpha /= np.add.reduce(alpha, out=scales[step])
            if alphas is not None:
                alphas[:, step] = alpha
            predicted = self.moves.T @ alpha
        return scales


def init_emission_weights(
    tokens: np.ndarray, unigram_probs: np.ndarray, num_states: int, seed: int
) -> np.ndarray:
    """Randomly perturb ``unigram_probs`` for each state. A token's weights do not depend on the other tokens."""
    salts = np.random.default_rng(seed).integers(0, 1 << 64, (num_states, 1), np.uint64)
    uniform_samples = ((mix64(tokens.view(np.uint64) ^ salts) >> 12) + 0.5) / 2.0**52
    return -np.log(uniform_samples) * unigram_probs


def prior_token_count(num_symbols: int) -> float:
    """Return the total pseudocount per state, to be distributed by unigram probability to avoid zero counts."""
    return _PRIOR_TOKENS_PER_SYMBOL * num_symbols


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
