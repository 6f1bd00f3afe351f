"""Train a classifier from the votes of noisy labeling functions (Ratner et al., 2016).

Both steps operate on counts of distinct vote patterns, so the number of labelers bounds their input.
"""

import math
from collections.abc import Mapping, Sequence

VotePattern = tuple[int, ...]

_ALL_ABSTAIN_PROBABILITY = 0.02
_PRIOR_VOTES = 50
_ACCURACY_RANGE = (0.6, 0.99)
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200


def estimate_accuracies(
    pattern_counts: Mapping[VotePattern, int], prior: Sequence[float]
) -> list[float]:
    """Estimate each labeler's accuracy on non-abstaining votes by expectation-maximisation.

    Labelers are assumed to be better than chance. One that never overlaps another keeps its prior.
    """
    min_accuracy, max_accuracy = _ACCURACY_RANGE
    overlaps = {
        votes: count
        for votes, count in pattern_counts.items()
        if sum(map(abs, votes)) > 1
    }
    accuracies = list(prior)
    for _ in range(_MAX_ITERATIONS):
        correct_votes = [_PRIOR_VOTES * accuracy for accuracy in prior]
        total_votes = [_PRIOR_VOTES] * len(prior)
        for votes, count in overlaps.items():
            posterior = compute_posterior(votes, accuracies)
            for labeler, vote in enumerate(votes):
                if vote:
                    correct_votes[labeler] += count * (
                        posterior if vote > 0 else 1 - posterior
                    )
                    total_votes[labeler] += count
        previous_accuracies = accuracies
        accuracies = [
            min(max(correct / total, min_accuracy), max_accuracy)
            for correct, total in zip(correct_votes, total_votes)
        ]
        if math.dist(previous_accuracies, accuracies) < _TOLERANCE:
            break
    return accuracies


def compute_posterior(votes: VotePattern, accuracies: Sequence[float]) -> float:
    """Return the probability that a candidate is positive, or a low default if all abstain."""
    if not any(votes):
        return _ALL_ABSTAIN_PROBABILITY
    return _sigmoid(
        sum(vote * log_odds(accuracy) for vote, accuracy in zip(votes, accuracies))
    )


def fit_logistic(
    examples: Sequence[tuple[VotePattern, float, int]],
    prior: Sequence[float],
    l2_penalty: float = 1.0,
) -> list[float]:
    """Fit logistic regression weights with L2 regularisation towards ``prior``.

    Each example is (features, soft label, count), with feature values of -1, 0 or 1. Uses
    coordinate descent with clipped Newton steps.
    """
    weights = list(prior)
    logits = [
        sum(x * w for x, w in zip(features, weights)) for features, _, _ in examples
    ]
    rows_by_feature = [
        [row for row, example in enumerate(examples) if example[0][i]]
        for i in range(len(prior))
    ]
    for _ in range(_MAX_ITERATIONS):
        previous_weights = list(weights)
        for index, rows in enumerate(rows_by_feature):
            gradient = l2_penalty * (weights[index] - prior[index])
            hessian = l2_penalty
            for row in rows:
                (features, label, count), probability = examples[row], _sigmoid(
                    logits[row]
                )
                gradient += count * (probability - label) * features[index]
                hessian += count * probability * (1 - probability)
            step = min(max(-gradient / hessian, -1), 1)
            weights[index] += step
            for row in rows:
                logits[row] += step * examples[row][0][index]
        if math.dist(previous_weights, weights) < _TOLERANCE:
            break
    return weights


def log_odds(chance: float) -> float:
    return math.log(chance / (1 - chance))


def _sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * math.tanh(logit / 2)
