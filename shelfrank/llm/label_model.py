"""A weak supervision label model, trained on votes without ground truth (Ratner et al., 2016).

Both steps operate on distinct vote patterns and their corpus-wide counts. The number of patterns
depends only on the labelers, so only this small aggregate is collected to the driver.
"""

import numpy as np

# Prior probability that a candidate with no votes is PII.
PRIOR = 0.45
# Initial labeler reliability, and the weight this prior keeps in each update. Votes alone cannot
# distinguish a labeler that is mostly correct from one that is mostly wrong.
ASSUMED_RELIABILITY = 0.9
ASSUMED_SHARE = 0.3

_ITERATIONS = 200
_TOLERANCE = 1e-9
_L2_PENALTY = 0.05


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's posterior by expectation-maximisation.

    ``votes`` has one row per pattern and one column per labeler, with values -1, 0 or 1.
    """
    reliabilities = np.full(votes.shape[1], ASSUMED_RELIABILITY)
    num_votes = counts @ np.abs(votes)
    for _ in range(_ITERATIONS):
        posteriors = _sigmoid(_logit(PRIOR) + votes @ _logit(reliabilities))
        num_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        observed = (num_correct + ASSUMED_RELIABILITY) / (num_votes + 1)
        updated = ASSUMED_SHARE * ASSUMED_RELIABILITY + (1 - ASSUMED_SHARE) * observed
        previous = reliabilities
        reliabilities = np.maximum(updated, 0.5)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities, posteriors


def fit_classifier(
    features: np.ndarray, counts: np.ndarray, soft_labels: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft labels. Return the intercept, then one weight per feature."""
    design = np.column_stack([np.ones(len(features)), features])
    prior_weights = np.append(_logit(PRIOR), np.zeros(features.shape[1]))
    weights = prior_weights.copy()
    for _ in range(_ITERATIONS):
        predicted = _sigmoid(design @ weights)
        gradient = (counts * (soft_labels - predicted)) @ design - _L2_PENALTY * (
            weights - prior_weights
        )
        hessian = design.T * (counts * predicted * (1 - predicted)) @ design
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(probs: np.ndarray | float) -> np.ndarray:
    return np.log(probs / (1 - probs))
