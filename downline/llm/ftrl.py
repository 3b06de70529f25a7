"""Logistic regression trained by follow-the-regularised-leader updates.

Each coordinate has its own learning rate, which falls with the gradients it has
seen, and an L1 term that keeps rarely useful coordinates at exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlSettings:
    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    epochs: int = 3


def fit_ftrl(examples: Iterable[tuple[np.ndarray, np.ndarray, int]], size: int,
             settings: FtrlSettings) -> np.ndarray:
    """Weights of ``size`` coordinates and, last, the bias, from ``(coordinates, values, label)``.

    The coordinates of one example must be distinct.  No example: all weights are zero.
    """
    examples = list(examples)
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    s = settings

    def weights(zi: np.ndarray, ni: np.ndarray, l1: float | np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((s.beta + np.sqrt(ni)) / s.alpha + s.l2))

    for _ in range(s.epochs):
        for at, x, label in examples:
            at, x = np.append(at, size), np.append(x, 1.0)
            l1 = np.full(len(at), s.l1)
            l1[-1] = 0.0
            zi, ni = z[at], n[at]
            w = weights(zi, ni, l1)
            gradient = (logistic(w @ x) - label) * x
            more = ni + gradient * gradient
            z[at] = zi + gradient - (np.sqrt(more) - np.sqrt(ni)) / s.alpha * w
            n[at] = more
    l1 = np.full(size + 1, s.l1)
    l1[-1] = 0.0
    return weights(z, n, l1)


def logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))
