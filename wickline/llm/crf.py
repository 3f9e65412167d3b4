"""Batched forward-backward for linear-chain CRFs (Lafferty, McCallum and Pereira, 2001)."""

from itertools import pairwise

import numpy as np

from wickline.llm.batches import lengths_to_offsets


def _build_time_major_layout(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each item's index in time-major order and the start offset of each time step.

    Within a step, sequences are sorted by descending length, so those that continue to the next
    step always form a prefix.
    """
    lengths = np.diff(offsets)
    length_rank = np.argsort(np.argsort(-lengths, stable=True))
    time_steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    step_offsets = lengths_to_offsets(np.bincount(time_steps))
    return (
        step_offsets[time_steps] + np.repeat(length_rank, lengths),
        step_offsets.tolist(),
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each item's posterior over the labels and the expected count of each transition.

    Sequence ``i`` is the rows ``offsets[i]:offsets[i + 1]`` of ``emissions``. Both ``emissions``
    and ``transitions`` are log potentials, with ``transitions`` indexed by (from, to). Messages are
    rescaled at every step, so sequences may have any length.
    """
    time_major_indices, step_offsets = _build_time_major_layout(offsets)
    transition_potentials = np.exp(transitions - transitions.max()).astype(
        emissions.dtype
    )
    ones = np.ones_like(transition_potentials)
    emission_potentials = np.empty_like(emissions)
    emission_potentials[time_major_indices] = np.exp(
        emissions - emissions.max(axis=1, keepdims=True)
    )
    step_pairs = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, (start, end) in zip(step_offsets, pairwise(step_offsets[1:]))
    ]

    forward = emission_potentials / (emission_potentials @ ones)
    for prev_step, next_step in step_pairs:
        message = (forward[prev_step] @ transition_potentials) * emission_potentials[
            next_step
        ]
        normalizer = message @ ones
        forward[next_step] = message / normalizer
        emission_potentials[next_step] /= normalizer

    backward = np.ones_like(emission_potentials)
    pairwise_sums = np.zeros(transition_potentials.shape)
    for prev_step, next_step in reversed(step_pairs):
        message = emission_potentials[next_step] * backward[next_step]
        backward[prev_step] = message @ transition_potentials.T
        pairwise_sums += forward[prev_step].T @ message

    forward *= backward
    return (forward / (forward @ ones))[
        time_major_indices
    ], pairwise_sums * transition_potentials
