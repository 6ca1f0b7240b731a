"""What the models of this package share: bounded samples, folds and the optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo ``folds``; a null key is in fold -1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1))


def sample_rows(rows: DataFrame, key: str, by: str, limit: int) -> DataFrame:
    """About ``limit`` rows, as many of each value of ``by`` as there are up to an equal share.

    Rows are chosen by a hash of ``key``, so the same rows come again on any cluster.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(by).count().collect()}
    share = limit / max(1, len(counts))
    chance = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(by) == F.lit(value)) & (chance < F.lit(min(1.0, share / count))))
    return rows.where(chosen)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


class Adam:
    """Gradient steps with momentum and a step size for each parameter; changes ``weights`` in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.steps)
            square = self.square[k] / (1 - 0.99**self.steps)
            self.weights[k] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(self.weights[k].dtype)
