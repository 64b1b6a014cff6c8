"""Logistic regression for converting a few raw scores into calibrated probabilities."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, reg_param: float = 0.1
) -> np.ndarray:
    """Fit logistic coefficients, L2-regularized towards ``prior``. Empty input returns ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = reg_param / 2 * ((weights - prior) ** 2).sum()
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty

    weights = prior.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + reg_param * (weights - prior)
        hessian = features.T * (probs * (1 - probs)) @ features + reg_param * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights
