"""Label model fitted on labeler votes without ground truth, following Ratner et al., "Data Programming" (2016).

The label model and classifier both train on counts of distinct vote and feature combinations aggregated in Spark.
"""

import numpy as np

# Prior probability that a span is PII, which applies when all labelers abstain.
_PRIOR = 0.25
# Prior accuracy of each labeler, and its weight as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.9, 20
_RIDGE = 1.0
_MUTED_SHARE = 0.02
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 10_000


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Only spans with two or more votes carry information about agreement; a single vote would just reinforce itself.
    """
    multi_vote_counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        pii_probs = posterior(votes, accuracies)[:, None]
        expected_correct = multi_vote_counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        prev_accuracies = accuracies
        accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            multi_vote_counts @ (votes != 0) + _PRIOR_VOTES
        )
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return accuracies


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each span is PII, assuming independent labeler errors."""
    return _sigmoid(_log_odds(_PRIOR) + votes @ _log_odds(accuracies))


def fit_classifier(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to the posterior and return the intercept, vote weights and feature weights.

    Weights are regularised towards the label model, so a labeler that never votes on this corpus keeps its weight.
    """
    inputs = np.column_stack([np.ones(len(votes)), votes, features])
    targets = posterior(votes, accuracies)
    prior_weights = np.concatenate(
        [[_log_odds(_PRIOR)], _log_odds(accuracies), np.zeros(features.shape[1])]
    )
    # Add low-weight copies of the spans with votes masked, so the features are predictive when all labelers abstain.
    has_votes = votes.any(axis=1)
    masked_inputs = inputs[has_votes]
    masked_inputs[:, 1 : 1 + votes.shape[1]] = 0
    inputs = np.vstack([inputs, masked_inputs])
    targets = np.append(targets, targets[has_votes])
    counts = np.append(counts, _MUTED_SHARE * counts[has_votes])
    # The sigmoid's derivative is at most 1/4, which bounds the Hessian, so the updates never overshoot.
    inv_hessian_bound = np.linalg.inv(
        inputs.T * counts @ inputs / 4 + _RIDGE * np.eye(len(prior_weights))
    )
    weights = prior_weights
    for _ in range(_MAX_ITERATIONS):
        update = inv_hessian_bound @ (
            inputs.T @ (counts * (targets - _sigmoid(inputs @ weights)))
            + _RIDGE * (prior_weights - weights)
        )
        weights = weights + update
        if np.abs(update).max() < _TOLERANCE:
            break
    return weights


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
