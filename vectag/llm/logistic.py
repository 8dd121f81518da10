"""A small logistic regression, to turn a few features into a calibrated probability."""

from __future__ import annotations

import numpy as np


def probability(features: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Probability of label 1 for rows of features; the curve's first value is the intercept."""
    z = curve[0] + np.asarray(features) @ curve[1:]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Fit by Newton's method with a ridge penalty, which keeps separable labels finite."""
    x = np.column_stack([np.ones(len(features)), features])
    curve = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(steps):
        p = probability(x[:, 1:], curve)
        slope = x.T @ (p - labels) + penalty @ curve
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
        curve = curve - step
        if np.abs(step).max() < 1e-8:
            break
    return curve
