"""Batched Viterbi decoding with a fixed penalty for each label change."""

import numpy as np

_LANE_LENGTH = 64


def decode_spans(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> tuple[np.ndarray, ...]:
    """Return the start index and label of each span on the optimal paths, in order.

    `scores` is an integer matrix of shape (steps, labels). `is_sequence_start` marks the first step
    of each sequence. `penalty` must be at least 1.
    """
    score_gaps = _compute_score_gaps(scores, is_sequence_start, penalty)
    is_span_start = is_sequence_start[:, None] | (
        np.roll(score_gaps, 1, axis=0) == -penalty
    )
    steps = np.arange(len(scores), dtype=np.int32)[:, None]
    span_starts = np.maximum.accumulate(is_span_start * steps, axis=0)

    labels = np.full(len(scores), -1)
    ends = np.flatnonzero(np.roll(is_sequence_start, -1))
    while len(ends):
        best_labels = score_gaps[ends].argmax(axis=1)
        starts = span_starts[ends, best_labels]
        labels[starts] = best_labels
        ends = starts[~is_sequence_start[starts]] - 1
    starts = np.flatnonzero(labels >= 0)
    return starts, labels[starts]


def _compute_score_gaps(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return each label's best path score minus the maximum at that step, clipped at `-penalty`.

    Steps are split into lanes that run in parallel, each from a speculative initial state. A lane
    is recomputed if that state differs from the previous lane's final state. The recurrence quickly
    becomes independent of its initial state, so two or three passes give the exact result
    (Maleki et al., PPoPP 2014).
    """
    num_steps, num_labels = scores.shape
    padding = -num_steps % _LANE_LENGTH
    lanes = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, _LANE_LENGTH, num_labels)
        .transpose(1, 2, 0)
    )
    carry_mask = np.pad(~is_sequence_start, (0, padding)).reshape(-1, _LANE_LENGTH).T
    score_gaps = np.zeros(lanes.shape, scores.dtype)
    entry_states = score_gaps[-1].copy()
    stale_lanes = np.arange(lanes.shape[2])
    while len(stale_lanes):
        state = entry_states[:, stale_lanes]
        block = np.ascontiguousarray(lanes[:, :, stale_lanes])
        for step_scores, carry in zip(block, carry_mask[:, stale_lanes]):
            step_scores += state * carry
            state = np.maximum(
                step_scores - step_scores.max(axis=0), -penalty, out=step_scores
            )
        score_gaps[:, :, stale_lanes] = block
        exit_states = np.roll(score_gaps[-1], 1, axis=1)
        entry_states, stale_lanes = exit_states, np.flatnonzero(
            (exit_states != entry_states).any(axis=0)
        )
    return score_gaps.transpose(2, 0, 1).reshape(-1, num_labels)[:num_steps]
