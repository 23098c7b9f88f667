"""Logistic regression on a bounded sample, applied as a column expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that weights are learned from, at most; they are chosen by a hash of their id.
SAMPLE_ROWS = 20_000


@dataclass
class Logistic:
    """The log-odds are ``weights[0]`` plus the other weights times the features."""

    weights: np.ndarray

    def log_odds(self, features: Column) -> Column:
        total = F.lit(float(self.weights[0]))
        for k, w in enumerate(self.weights[1:]):
            total = total + features[k] * float(w)
        return total


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> Logistic:
    """Newton's method with an L2 penalty on standardized features; without rows, every probability is a half."""
    if not len(y):
        return Logistic(np.zeros(1))
    mean, spread = x.mean(0), x.std(0)
    spread[spread == 0] = 1
    design = np.column_stack([np.ones(len(y)), (x - mean) / spread])
    ridge = np.diag([1e-3] + [penalty] * x.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, design.T @ (y - p) - ridge @ weights)
        weights += step
        if abs(step).max() < 1e-8:
            break
    own = weights[1:] / spread
    return Logistic(np.concatenate(([weights[0] - own @ mean], own)))


def learn(features: DataFrame, labels: DataFrame) -> Logistic:
    """Fit to ``features`` (id, features) of rows that ``labels`` (id, label) has a label for."""
    rows = labels.where("id is not null and label is not null").join(features, "id").orderBy(F.xxhash64("id"), "label", "features")
    rows = rows.select("features", "label").limit(SAMPLE_ROWS).collect()
    return fit(np.array([r[0] for r in rows], float), np.array([r[1] for r in rows], float))
