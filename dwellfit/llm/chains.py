"""Forward-backward inference in linear-chain conditional random fields (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from dwellfit.llm.ragged import counts_to_offsets, concat_ranges


def forward_backward(
    potentials: np.ndarray,
    lengths: np.ndarray,
    initial: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts over all chains.

    `potentials` has one row per position, with chains concatenated. All three factors are positive weights, not logs.
    Chains are batched: positions are packed in time-major order, longest chain first, so each time step is one slice.
    """
    batch_sizes = np.cumsum(np.bincount(lengths, minlength=2)[::-1])[-2::-1]
    offsets = counts_to_offsets(batch_sizes)
    packed_idx = offsets[concat_ranges(0, lengths)] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    source_idx = np.empty_like(packed_idx)
    source_idx[packed_idx] = np.arange(len(packed_idx))
    evidence = potentials.take(source_idx, axis=0).astype(np.float64, copy=False)
    ones = np.ones_like(transitions)

    belief = evidence.copy()
    belief[: batch_sizes[0]] *= initial
    for prev_step, curr_step in _steps(offsets, range(1, len(batch_sizes))):
        alpha = belief[curr_step]
        alpha *= belief[prev_step] @ transitions
        alpha /= alpha @ ones

    # Backward pass: `evidence` accumulates the backward messages, and `belief` goes from filtered to smoothed.
    expected_counts = np.zeros_like(transitions)
    for prev_step, curr_step in _steps(offsets, reversed(range(1, len(batch_sizes)))):
        curr_evidence = evidence[curr_step]
        prev_belief = belief[prev_step]
        beta = curr_evidence @ transitions.T
        scale = (prev_belief * beta) @ ones
        expected_counts += prev_belief.T @ (curr_evidence / scale)
        beta /= scale
        prev_belief *= beta
        evidence[prev_step] *= beta
    belief[: batch_sizes[0]] /= belief[: batch_sizes[0]] @ ones
    return belief.take(packed_idx, axis=0), expected_counts * transitions


def _steps(
    offsets: np.ndarray, time_steps: Iterable[int]
) -> Iterator[tuple[slice, slice]]:
    """Yield the slices of previous and current positions for the chains still active at each time step."""
    for step in time_steps:
        prev_start, start, end = offsets[step - 1 : step + 2].tolist()
        yield slice(prev_start, prev_start + end - start), slice(start, end)
