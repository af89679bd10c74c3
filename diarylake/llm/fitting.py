"""Newton's method for the small convex problems that calibrate and train classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def logistic_loss(odds: np.ndarray, target: np.ndarray, weight: np.ndarray) -> float:
    """Weighted cross-entropy between probabilities given as log odds and soft targets."""
    return float(weight @ (np.logaddexp(0, odds) - target * odds))


def minimise(
    loss: Callable[[np.ndarray], float], slope_and_curve: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int
) -> np.ndarray:
    """The point where a smooth, strictly convex ``loss`` is least, sought from 0.

    Every step lowers the loss; the search ends where no step lowers it noticeably.
    """
    at = np.zeros(size)
    now = loss(at)
    while True:
        slope, curve = slope_and_curve(at)
        step = np.linalg.solve(curve, slope)
        share = 1.0
        while share > 1e-9 and not loss(at - share * step) < now:
            share /= 2
        after = loss(at - share * step)
        if not after < now - 1e-10 * (1 + abs(now)):
            return at
        at, now = at - share * step, after
