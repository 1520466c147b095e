"""Penalised logistic regression of several splits at once, with one pass over the rows for every step of all fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from regresskit.operators.linalg import FitError
from regresskit.operators.whitening import add_up

#: Passes after which a fit has failed, and the gain in the objective below which a step is the last.
MOST_PASSES, TOLERANCE = 100, 1e-13
#: Rounds over all weights within a step, and the change below which they have settled.
ROUNDS, SETTLED = 5_000, 1e-11


class LogisticFit:
    """Weights of standardised features, the intercept first, found by Newton steps that allow for the penalty.

    The objective is the mean log loss plus ``penalty`` times (``mixing`` * sum |w| +
    (1 - ``mixing``) / 2 * sum w^2).
    """

    def __init__(self, mean: np.ndarray, sd: np.ndarray, live: np.ndarray, threshold: float, n: int, penalty: float, mixing: float):
        self.mean, self.sd, self.live, self.threshold, self.n = mean[live], sd[live], live, threshold, n
        free = np.append(0.0, np.ones(live.sum()))
        self.absolute, self.square = penalty * mixing * free, penalty * (1 - mixing) * free
        self.weights, self.step, self.length = np.zeros(len(free)), np.zeros(len(free)), 1.0
        self.objective, self.done = np.inf, False

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), (x[:, self.live] - self.mean) / self.sd])

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.inputs(x) @ self.weights

    def cost(self, weights: np.ndarray) -> float:
        return float(self.absolute @ np.abs(weights) + self.square @ weights**2 / 2)

    def sums(self, x: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Log loss, slope and curvature at the weights to be tried."""
        z, popular = self.inputs(x), shares > self.threshold
        score = z @ (self.weights + self.length * self.step)
        chance = np.exp(-np.logaddexp(0, -score))
        curvature = z.T @ (z * (chance * (1 - chance))[:, None])
        return np.concatenate([[log_loss(score, popular).sum()], z.T @ (chance - popular), curvature.ravel()])

    def advance(self, sums: np.ndarray) -> None:
        """Take the tried weights if they are better, else try half the step."""
        k, sums = len(self.weights), sums / self.n
        tried = self.weights + self.length * self.step
        objective = sums[0] + self.cost(tried)
        if not objective <= self.objective * (1 + 1e-13):
            self.length /= 2
            return
        self.weights, self.objective, self.length = tried, objective, 1.0
        slope, curvature = sums[1 : k + 1], sums[k + 1 :].reshape(k, k)
        self.step = self.best_step(slope, curvature)
        gain = -(slope @ self.step + self.step @ curvature @ self.step / 2 + self.cost(tried + self.step) - self.cost(tried))
        if gain <= TOLERANCE * objective:
            self.weights, self.done = tried + self.step, True

    def best_step(self, slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """The step to the least penalised value of the quadratic function with this slope and curvature."""
        new, slope = self.weights.copy(), slope.copy()
        own = np.diag(curvature)
        for _ in range(ROUNDS):
            largest = 0.0
            for j in np.flatnonzero(own + self.square > 0):
                aim = own[j] * new[j] - slope[j]
                value = np.sign(aim) * max(abs(aim) - self.absolute[j], 0.0) / (own[j] + self.square[j])
                if change := value - new[j]:
                    new[j] = value
                    slope += curvature[j] * change
                    largest = max(largest, abs(change))
            if largest <= SETTLED:
                break
        return new - self.weights


def log_loss(score: np.ndarray, popular: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, np.where(popular, -score, score))


def fit_all(rows: DataFrame, p: int, fits: list[LogisticFit]) -> None:
    """Fit all of ``fits`` to ``rows``: ``p`` features, the shares, and for each fit whether it learns from the row.

    ``rows`` is read once for every step, so it should be a stored table.
    """
    for _ in range(MOST_PASSES):
        active = [(j, f) for j, f in enumerate(fits) if not f.done]
        if not active:
            return
        sizes = [1 + k + k * k for k in (len(f.weights) for _, f in active)]

        def measure(batch: pd.DataFrame, active=active) -> np.ndarray:
            x, shares = batch.iloc[:, :p].to_numpy(float), batch.iloc[:, p].to_numpy(float)
            inside = [batch.iloc[:, p + 1 + j].to_numpy(bool) for j, _ in active]
            return np.concatenate([f.sums(x[i], shares[i]) for i, (_, f) in zip(inside, active, strict=True)])

        sums = add_up(rows, measure, sum(sizes))
        for (_, fit), own in zip(active, np.split(sums, np.cumsum(sizes)[:-1]), strict=True):
            fit.advance(own)
    raise FitError(f"the fit did not settle within {MOST_PASSES} passes")
