"""A small logistic model that turns a few measurements into a calibrated probability."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Logistic:
    """Probability of label 1 from standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the intercept

    def predict(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, label_1_share: float, ridge: float = 1.0) -> Logistic:
    """Newton's method on rows weighted so that label 1 has ``label_1_share`` of the weight.

    The training rows are a sample with its own mix of labels; the weights restore the mix of the
    whole collection, which a calibrated score needs. With one label only, the score is that label's
    share for every row.
    """
    features, labels = np.asarray(features, float), np.asarray(labels, float)
    mean, scale = features.mean(0), features.std(0) + 1e-9
    x = np.c_[np.clip((features - mean) / scale, -8, 8), np.ones(len(features))]
    w = np.zeros(x.shape[1])
    share = min(max(label_1_share, 1e-4), 1 - 1e-4)
    if labels.min() == labels.max():
        w[-1] = np.log(share / (1 - share))
        return Logistic(mean, scale, w)
    n1 = labels.sum()
    weight = np.where(labels == 1, share / n1, (1 - share) / (len(labels) - n1)) * len(labels)
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - labels)) + penalty @ w
        step = np.linalg.solve((x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, gradient)
        w -= step * min(1, 4 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return Logistic(mean, scale, w)
