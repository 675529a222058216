"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

import numpy as np

from newsvet.llm.ragged import offsets_of, row_indices_of, concat_ranges


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    ``emissions`` has one row per label and one column per position of the concatenated sequences, whose
    ``lengths`` must be positive. ``transitions[a, b]`` scores label ``b`` following ``a``. Sequences are
    packed by time step, longest first, so each step operates on a single slice of the arrays.
    """
    n_active = np.bincount(lengths)[:0:-1].cumsum()[::-1]
    sequence_starts = offsets_of(lengths)[np.argsort(-lengths, kind="stable")]
    positions = sequence_starts[
        concat_ranges(np.zeros_like(n_active), n_active)
    ] + row_indices_of(n_active)
    steps = list(zip(offsets_of(n_active).tolist(), n_active.tolist()))

    potentials = np.exp(np.maximum(emissions - emissions.max(axis=0), -60)).take(
        positions, axis=1
    )
    exp_transitions = np.exp(transitions - transitions.max()).astype(emissions.dtype)
    forward = potentials.copy()
    prev_alpha = None
    for start, n in steps:
        alpha = forward[:, start : start + n]
        if prev_alpha is not None:
            alpha *= exp_transitions.T @ prev_alpha[:, :n]
        alpha /= alpha.sum(axis=0)
        prev_alpha = alpha

    # The backward pass converts forward messages to marginals in place. A sequence's last message is already a marginal.
    transition_stats = np.zeros_like(exp_transitions)
    for (start, _), (next_start, n) in zip(steps[-2::-1], steps[::-1]):
        alpha = forward[:, start : start + n]
        backward = forward[:, next_start : next_start + n] / (exp_transitions.T @ alpha)
        transition_stats += alpha @ backward.T
        alpha *= exp_transitions @ backward

    marginals = np.empty_like(forward)
    marginals[:, positions] = forward
    return marginals, transition_stats * exp_transitions
