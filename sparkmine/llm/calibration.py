"""Calibration of raw classifier scores into probabilities."""

import numpy as np

_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 40


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of ``labels`` on ``scores`` and return its intercept and slope.

    A small ridge penalty keeps both finite when the classes are separable or one class is missing.
    """
    features = np.column_stack([np.ones(len(scores)), scores])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - labels) + _RIDGE_PENALTY * weights
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])
