"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging.

Sequences are concatenated into one array, where sequence i is `offsets[i]:offsets[i + 1]`. Every
sequence has an implicit OUTSIDE tag before its first token and after its last.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from playmart.llm.arrays import concat_ranges

OUTSIDE, BEGIN, INSIDE = range(3)
_NUM_TAGS = 3


class Feature(NamedTuple):
    """A categorical feature with one value per token and cardinality `size`."""

    values: np.ndarray
    size: int


class Crf(NamedTuple):
    """A (value, tag) weight matrix per feature and a (tag, next tag) transition matrix."""

    weights: list[np.ndarray]
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        scores = (
            table.take(values, axis=0) for table, values in zip(self.weights, features)
        )
        total = next(scores)
        for score in scores:
            total += score
        return total


def fit(
    features: Sequence[Feature],
    tags: np.ndarray,
    offsets: np.ndarray,
    *,
    epochs: int = 6,
    batch_size: int = 128,
    learning_rate: float = 0.3,
    l2_penalty: float = 1e-3,
) -> Crf:
    """Train with AdaGrad to maximize the L2-regularized conditional log-likelihood of `tags`."""
    weights = [np.zeros((size, _NUM_TAGS), np.float32) for _, size in features]
    model = Crf(weights, np.zeros((_NUM_TAGS, _NUM_TAGS), np.float32))
    params = [*weights, model.transitions]
    grad_sq_sums = [np.full(param.shape, 1e-2) for param in params]
    rng = np.random.default_rng(0)
    sequence_ids = np.flatnonzero(np.diff(offsets))
    for _ in range(epochs):
        rng.shuffle(sequence_ids)
        for batch_start in range(0, len(sequence_ids), batch_size):
            batch = sequence_ids[batch_start : batch_start + batch_size]
            tokens = concat_ranges(offsets[batch], offsets[batch + 1])
            values = [feature.values[tokens] for feature in features]
            lengths = offsets[batch + 1] - offsets[batch]
            emit_grad, trans_grad = _compute_gradients(
                model, values, tags[tokens], lengths
            )
            weight_grads = [
                np.stack(
                    [
                        np.bincount(value, tag_grad, len(table))
                        for tag_grad in emit_grad.T
                    ],
                    axis=1,
                )
                for value, table in zip(values, weights)
            ]
            for param, grad_sq_sum, grad in zip(
                params, grad_sq_sums, [*weight_grads, trans_grad]
            ):
                grad += l2_penalty * param
                grad_sq_sum += grad**2
                param -= learning_rate * grad / np.sqrt(grad_sq_sum)
    return model


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for all sequences.

    Most tokens are provably OUTSIDE, which splits the sequences into short independent segments.
    Decoding is vectorized across these segments, one position at a time.
    """
    is_candidate = _candidate_token_mask(emissions, transitions)
    is_boundary = np.zeros(len(is_candidate) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[1:-1] |= is_candidate[1:] != is_candidate[:-1]
    starts = np.flatnonzero(is_boundary[:-1] & is_candidate)
    ends = np.flatnonzero(is_boundary[1:] & is_candidate) + 1

    scores = np.empty(emissions.shape)
    steps = _token_indices_by_step(starts, ends - starts)
    scores[starts] = transitions[OUTSIDE] + emissions[starts]
    for tokens in steps[1:]:
        scores[tokens] = (scores[tokens - 1, :, None] + transitions).max(
            axis=1
        ) + emissions[tokens]
    tags = np.full(len(is_boundary), OUTSIDE, np.int8)
    for tokens in reversed(steps):
        next_tags = np.where(is_boundary[tokens + 1], OUTSIDE, tags[tokens + 1])
        tags[tokens] = (scores[tokens] + transitions.T[next_tags]).argmax(axis=1)
    return tags[:-1]


def _token_indices_by_step(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Group token indices by their position within their sequence."""
    order = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    starts = starts[order]
    return [
        starts[:count] + position
        for position, count in enumerate(active_counts.tolist())
    ]


def _candidate_token_mask(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Flag tokens in any tagged span that could score higher than leaving the span OUTSIDE.

    The best path contains only such spans. Prefix sums bound the gain of all spans at once.
    """
    trans_gain = transitions - transitions[OUTSIDE, OUTSIDE]
    begin, inside = (
        emissions[:, tag] - emissions[:, OUTSIDE] for tag in (BEGIN, INSIDE)
    )
    max_trans = trans_gain[BEGIN:].max(axis=0)
    start_gain = np.maximum(
        begin + trans_gain[OUTSIDE, BEGIN], inside + trans_gain[OUTSIDE, INSIDE]
    )
    prefix_sums = np.cumsum(
        np.maximum(begin + max_trans[BEGIN], inside + max_trans[INSIDE]),
        dtype=np.float64,
    )
    prefix_max = np.maximum.accumulate(start_gain - prefix_sums)
    suffix_max = np.maximum.accumulate(prefix_sums[::-1])[::-1]
    return prefix_max + suffix_max + max_trans[OUTSIDE] > -1e-3


def _compute_gradients(
    model: Crf, features: list[np.ndarray], tags: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute loss gradients for per-token emissions and transitions using forward-backward."""

    def normalize(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum(axis=tuple(range(1, weights.ndim)), keepdims=True)

    scores = model.emissions(features).astype(np.float64)
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    trans = np.exp(model.transitions.astype(np.float64))
    last_tokens = np.cumsum(lengths) - 1
    first_tokens, *later_steps = _token_indices_by_step(
        last_tokens + 1 - lengths, lengths
    )

    forward = np.empty_like(emit)
    backward = np.empty_like(emit)
    forward[first_tokens] = normalize(trans[OUTSIDE] * emit[first_tokens])
    for tokens in later_steps:
        forward[tokens] = normalize(forward[tokens - 1] @ trans * emit[tokens])
    backward[last_tokens] = trans[:, OUTSIDE]
    for tokens in reversed(later_steps):
        backward[tokens - 1] = normalize((emit[tokens] * backward[tokens]) @ trans.T)
    emit_grad = normalize(forward * backward) - np.eye(_NUM_TAGS)[tags]

    non_first = np.delete(np.arange(len(tags)), first_tokens)
    pair_marginals = normalize(
        forward[non_first - 1, :, None] * trans * (emit * backward)[non_first, None, :]
    )
    trans_grad = pair_marginals.sum(axis=0)
    np.subtract.at(trans_grad, (tags[non_first - 1], tags[non_first]), 1)
    trans_grad[OUTSIDE] += emit_grad[first_tokens].sum(axis=0)
    trans_grad[:, OUTSIDE] += emit_grad[last_tokens].sum(axis=0)
    return emit_grad, trans_grad
