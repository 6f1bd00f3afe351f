"""Linear-chain conditional random field (CRF) for binary keep/drop sequence labelling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

_MAX_CHAIN_LENGTH = 128


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: feature ``weights`` for the keep label and ``transitions`` scores.

    Transitions are indexed as ``[join_type][previous_label][label]``. A join type is a small
    integer that encodes how an item relates to the previous one.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], join_types: Sequence[int]
    ) -> list[bool]:
        """Return the most probable labels using Viterbi decoding. Ties resolve to drop."""
        get_weight, best, backpointers = self.weights.get, (0.0, 0.0), []
        for index, (names, join_type) in enumerate(zip(features, join_types)):
            from_drop, from_keep = (
                self.transitions[join_type] if index else ((0, 0), (0, 0))
            )
            scores = [
                (best[0] + from_drop[label], best[1] + from_keep[label])
                for label in (0, 1)
            ]
            backpointers.append(
                [keep_score > drop_score for drop_score, keep_score in scores]
            )
            best = max(scores[0]), max(scores[1]) + sum(
                get_weight(name, 0.0) for name in names
            )
        labels = [best[1] > best[0]]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[-2::-1] if backpointers else []


@dataclass(frozen=True)
class LabelledChains:
    """Flattened training sequences, with a chain position, join type and label per item.

    Features are stored sparsely: entry ``i`` assigns ``names[codes[i]]`` to item ``items[i]``.
    """

    positions: np.ndarray
    joins: np.ndarray
    labels: np.ndarray
    names: Sequence[str]
    items: np.ndarray
    codes: np.ndarray


def fit_crf(
    data: LabelledChains, n_join_types: int, steps: int = 120, l2_penalty: float = 0.1
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with Adam.

    Long chains are split into bounded segments so computation can be vectorised across them.
    """
    positions = data.positions % _MAX_CHAIN_LENGTH
    timesteps = [
        np.flatnonzero(positions == t) for t in range(1, positions.max(initial=0) + 1)
    ]
    non_initial = np.flatnonzero(positions)
    observed = np.zeros((n_join_types, 2, 2))
    np.add.at(
        observed,
        (
            data.joins[non_initial],
            data.labels[non_initial - 1],
            data.labels[non_initial],
        ),
        1,
    )

    n_features = len(data.names)
    params, momentum, second_moment = np.zeros((3, n_features + observed.size))
    for step in range(1, steps + 1):
        weights = params[:n_features]
        transitions = params[n_features:].reshape(observed.shape)
        keep_scores = np.bincount(data.items, weights[data.codes], len(positions))
        keep_probs, pair_probs = compute_marginals(
            keep_scores, transitions[data.joins], timesteps
        )
        expected = [
            pair_probs[non_initial[data.joins[non_initial] == j]].sum(0)
            for j in range(n_join_types)
        ]
        weight_grad = np.bincount(
            data.codes, (data.labels - keep_probs)[data.items], n_features
        )
        grad = (
            np.concatenate([weight_grad, (observed - expected).ravel()])
            - l2_penalty * params
        )
        momentum += 0.1 * (grad - momentum)
        second_moment += 0.1 * (grad**2 - second_moment)
        params += (
            0.2 * (1 - (step - 1) / steps) * momentum / (np.sqrt(second_moment) + 1e-9)
        )
    transitions = params[n_features:].reshape(observed.shape)
    return ChainCrf(
        dict(zip(data.names, params[:n_features].tolist())), transitions.tolist()
    )


def compute_marginals(
    keep_scores: np.ndarray, transitions: np.ndarray, timesteps: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute unary and pairwise marginals with the forward-backward algorithm.

    Returns each item's keep probability and its (previous, current) label pair probabilities.
    ``timesteps`` holds the indices of every chain's second item, then third item, and so on.
    """
    emissions = np.column_stack([np.zeros_like(keep_scores), keep_scores])
    log_potentials = transitions + emissions[:, None, :]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for indices in timesteps:
        scores = forward[indices - 1, :, None] + log_potentials[indices]
        forward[indices] = np.logaddexp(scores[:, 0], scores[:, 1])
    for indices in reversed(timesteps):
        scores = log_potentials[indices] + backward[indices, None, :]
        backward[indices - 1] = np.logaddexp(scores[..., 0], scores[..., 1])
    unary = forward + backward
    log_z = np.logaddexp(unary[:, 0], unary[:, 1])
    pairwise = (
        np.roll(forward, 1, axis=0)[:, :, None] + log_potentials + backward[:, None, :]
    )
    return np.exp(unary[:, 1] - log_z), np.exp(
        np.minimum(pairwise - log_z[:, None, None], 0)
    )
