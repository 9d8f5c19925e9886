"""The scaled forward-backward algorithm for a hidden Markov model, vectorized across sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lakehaul.llm.workers import lengths_to_offsets, explode_indices


class PackedSequences:
    """Sequences in time-major order, longest first, so that each time step is one slice and one matrix product."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.n_sequences = len(lengths)
        self.owners, time_steps = explode_indices(lengths)
        batch_sizes = np.bincount(time_steps)
        offsets = lengths_to_offsets(batch_sizes)
        self.steps = list(
            map(slice, offsets.tolist(), (offsets + batch_sizes).tolist())
        )
        self.places = (
            offsets[time_steps]
            + np.argsort(np.argsort(-lengths, kind="stable"))[self.owners]
        )
        self.symbols = np.empty(len(symbols), np.int64)
        self.symbols[self.places] = symbols


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities, indexed as `start[state]`, `transition[state, next]` and `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, sequences: PackedSequences) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        scales = np.empty(len(sequences.symbols))
        for step, _, scale in self._forward(sequences):
            scales[step] = scale
        return np.bincount(
            sequences.owners, np.log10(scales[sequences.places]), sequences.n_sequences
        )

    def expected_counts(self, sequences: PackedSequences) -> np.ndarray:
        """Return the expected start, transition and emission counts, stacked in that order."""
        n_symbols, n_states = self.emission.shape
        state_probs = np.empty((len(sequences.symbols), n_states))
        scales = np.empty((len(sequences.symbols), 1))
        for step, alpha, scale in self._forward(sequences):
            state_probs[step], scales[step, 0] = alpha, scale

        transitions = np.zeros((n_states, n_states))
        weighted_beta = np.zeros((0, n_states))
        for step in reversed(sequences.steps):
            continuing_rows = slice(step.start, step.start + len(weighted_beta))
            transitions += state_probs[continuing_rows].T @ weighted_beta
            beta = weighted_beta @ self.transition.T
            state_probs[continuing_rows] *= beta
            weighted_beta = (
                self.emission.take(sequences.symbols[step], axis=0) / scales[step]
            )
            weighted_beta[: len(beta)] *= beta
        emissions = [
            np.bincount(sequences.symbols, posterior, n_symbols)
            for posterior in state_probs.T
        ]
        starts = state_probs[: sequences.n_sequences].sum(axis=0)
        return np.vstack(
            [starts, transitions * self.transition, np.column_stack(emissions)]
        )

    def _forward(
        self, sequences: PackedSequences
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each time step's slice, P(state | symbols so far), and scale factor P(symbol | earlier symbols)."""
        prior = self.start[None, :]
        ones = np.ones(len(self.start))
        for step in sequences.steps:
            alpha = self.emission.take(sequences.symbols[step], axis=0)
            alpha *= prior[: len(alpha)]
            scale = alpha @ ones
            alpha /= scale[:, None]
            yield step, alpha, scale
            prior = alpha @ self.transition
