"""Inference and gradients for a linear-chain conditional random field (Lafferty et al., 2001).

Sequences are concatenated into one score matrix, with a row per item and a column per label. Each
time step of a recursion is vectorized over all sequences that are long enough.
"""

from typing import NamedTuple

import numpy as np

from starsift.llm.texts import sizes_to_offsets, concat_ranges


class Posterior(NamedTuple):
    """Per-item label marginals, expected transition counts, and log Z summed over sequences."""

    marginals: np.ndarray
    transition_counts: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the exact posterior for any sequence lengths, given log ``transitions[from, to]``."""
    # Pack items in time-major order, longest sequence first, so each step reads one slice.
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_offsets = sizes_to_offsets(batch_sizes)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[concat_ranges(0, lengths)] + np.repeat(ranks, lengths)
    steps = list(
        zip(step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist())
    )

    max_scores = scores.max(axis=1, keepdims=True)
    emissions = np.empty_like(scores)
    emissions[packed_indices] = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(transitions), 1))

    norms = emissions @ ones
    forward = emissions / norms
    for prev, curr, n in steps:
        unnormalized = (
            forward[prev : prev + n] @ exp_transitions * emissions[curr : curr + n]
        )
        norm = norms[curr : curr + n] = unnormalized @ ones
        forward[curr : curr + n] = unnormalized / norm

    emissions /= norms
    backward = np.ones_like(scores)
    for prev, curr, n in reversed(steps):
        backward[prev : prev + n] = (
            emissions[curr : curr + n] * backward[curr : curr + n] @ exp_transitions.T
        )

    prev_indices = concat_ranges(step_offsets[:-2], batch_sizes[1:])
    next_weights = (emissions * backward)[len(scores) - len(prev_indices) :]
    transition_counts = exp_transitions * (forward[prev_indices].T @ next_weights)
    return Posterior(
        (forward * backward)[packed_indices],
        transition_counts,
        np.log(norms).sum() + max_scores.sum(),
    )


def loss_and_gradients(
    scores: np.ndarray, labels: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``labels`` and its score and transition gradients."""
    marginals, expected_counts, log_partition = forward_backward(
        scores, lengths, transitions
    )
    next_indices = np.flatnonzero(concat_ranges(0, lengths))
    observed_counts = np.zeros_like(transitions)
    np.add.at(observed_counts, (labels[next_indices - 1], labels[next_indices]), 1)
    label_indices = np.arange(len(labels)), labels
    marginals[label_indices] -= 1
    loss = (
        log_partition
        - scores[label_indices].sum()
        - (observed_counts * transitions).sum()
    )
    return loss, marginals, expected_counts - observed_counts
