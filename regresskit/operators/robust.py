"""Linear fits that extreme labels barely move: Huber's loss with a scale of its own.

A residual counts with its square up to ``epsilon`` times the scale and linearly beyond. The
weights and the scale minimise one convex function together. Each step of Newton's
method is one pass over the rows, which adds up the gradient and the products of the
coordinates for every split at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from regresskit.functions.columns import col
from regresskit.operators.linalg import FitError
from regresskit.operators.moments import block_moments
from regresskit.operators.whitening import Whitening, add_up, whiten

EPSILON = 1.35
#: Least share of their usual weight with which far rows enter the products. It keeps every
#: step defined where only far rows tell two weights apart. With their whole weight steps are
#: cautious, so the share grows when a step went too far.
FAR_SHARE = 1e-3
#: A fit is done once a step promises to lower the loss by less than this share.
TOLERANCE = 1e-18
MOST_PASSES = 100


@dataclass
class RobustFit:
    """Weights in whitened coordinates, the intercept first, and the scale of the residuals."""

    space: Whitening
    weights: np.ndarray
    scale: float

    def residuals(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return y - self.weights[0] - self.space.coordinates(x) @ self.weights[1:]


def _newton_sums(x: np.ndarray, y: np.ndarray, fit: RobustFit, epsilon: float) -> np.ndarray:
    """Loss in units of the scale, downward slope (halved) and products of near and of far rows' coordinates, as one vector."""
    q = np.column_stack([np.ones(len(x)), fit.space.coordinates(x)])
    r = (y - q @ fit.weights) / fit.scale
    far = np.abs(r) > epsilon
    loss = np.where(far, 2 * epsilon * np.abs(r) - epsilon**2, r * r).sum()
    slope = q.T @ np.clip(r, -epsilon, epsilon)
    scale_slope = np.where(far, epsilon**2, r * r).sum() - len(r)
    v = np.column_stack([q, r])
    near, beyond = v[~far], v[far]
    weighted = beyond * (epsilon / np.abs(r[far]))[:, None]
    return np.concatenate([[loss], slope, [scale_slope / 2], (near.T @ near).ravel(), (weighted.T @ beyond).ravel()])


@dataclass
class _Search:
    """Where one fit stands, and the step it tries."""

    fit: RobustFit
    loss: float = np.inf
    step: np.ndarray | None = None
    length: float = 1.0
    share: float = FAR_SHARE
    slope: np.ndarray | None = None
    products: np.ndarray | None = None
    done: bool = False

    def trial(self) -> RobustFit:
        if self.step is None:
            return self.fit
        move = self.length * self.step
        return RobustFit(self.fit.space, self.fit.weights + move[:-1], float(self.fit.scale + move[-1]))

    def advance(self, sums: np.ndarray) -> None:
        """Take the step or try a more cautious one, given the sums at the point that it led to."""
        tried, k = self.trial(), self.fit.space.rank + 2
        loss = tried.scale * (self.fit.space.n + sums[0])
        if loss > self.loss * (1 + 1e-13):
            if self.share == 1:
                self.length /= 2
                return
            self.share = min(10 * self.share, 1.0)
        else:
            if self.step is not None:
                self.share = max(self.share / 10, FAR_SHARE)
            self.fit, self.loss = tried, loss
            self.slope, self.products = sums[1 : k + 1], sums[k + 1 :].reshape(2, k, k)
        products = self.products[0] + self.share * self.products[1]
        self.step, self.length = self.fit.scale * np.linalg.lstsq(products, self.slope, rcond=1e-12)[0], 1.0
        if self.step[-1] < -0.75 * self.fit.scale:
            self.length = -0.75 * self.fit.scale / self.step[-1]
        self.done = bool(self.slope @ self.step <= TOLERANCE * self.loss)


def fit_robust(
    data: DataFrame, features: list[str], label: str, splits: list[Column], epsilon: float = EPSILON
) -> list[RobustFit]:
    """For each of ``splits``, the robust fit on the rows where it is true.

    ``data`` is read once for every step, so it should be a stored table without missing
    values. Starts from least squares. Raises FitError where a split has no rows or where
    its fitted values are exact, as there is no scale then.
    """
    p = len(features)
    feat = list(range(p))
    moments = block_moments(data, [*features, label], splits)
    searches = []
    for j in range(len(splits)):
        m = moments[2 * j]
        if m.n == 0:
            raise FitError("the training side has no rows")
        space = whiten(m, feat)
        slopes = space.basis.T @ (m.comoment[feat, p] / m.n / space.scale)
        left = m.comoment[p, p] / m.n - slopes @ slopes
        if left <= 1e-20 * max(m.comoment[p, p] / m.n, 1e-300):
            raise FitError("the features determine the label exactly")
        searches.append(_Search(RobustFit(space, np.append(m.mean[p], slopes), float(np.sqrt(left)))))
    rows = data.select(*[col(c).cast("double") for c in [*features, label]], *[s.alias(f"_{j}") for j, s in enumerate(splits)])
    for _ in range(MOST_PASSES):
        active = [(j, s) for j, s in enumerate(searches) if not s.done]
        if not active:
            return [s.fit for s in searches]
        trials = [(j, s.trial()) for j, s in active]
        sizes = [1 + k + 2 * k * k for k in (s.fit.space.rank + 2 for _, s in active)]

        def measure(batch: pd.DataFrame, trials=trials) -> np.ndarray:
            x, y = batch.iloc[:, :p].to_numpy(float), batch.iloc[:, p].to_numpy(float)
            inside = [batch.iloc[:, p + 1 + j].to_numpy(bool) for j, _ in trials]
            return np.concatenate([_newton_sums(x[i], y[i], fit, epsilon) for i, (_, fit) in zip(inside, trials, strict=True)])

        sums = add_up(rows, measure, sum(sizes))
        for (_, search), own in zip(active, np.split(sums, np.cumsum(sizes)[:-1]), strict=True):
            search.advance(own)
    raise FitError(f"the robust fit did not settle within {MOST_PASSES} passes")


@dataclass
class SideErrors:
    """Errors of one fit on the rows of one side."""

    n: int
    rmse: float
    mae: float
    undetermined: int


def robust_errors(
    data: DataFrame, features: list[str], label: str, splits: list[Column], fits: list[RobustFit]
) -> list[tuple[SideErrors, SideErrors]]:
    """Each fit's errors on the rows where its split is true, and on all others, from one pass."""
    p = len(features)

    def measure(batch: pd.DataFrame) -> np.ndarray:
        x, y = batch.iloc[:, :p].to_numpy(float), batch.iloc[:, p].to_numpy(float)
        out = []
        for j, fit in enumerate(fits):
            inside, r, lost = batch.iloc[:, p + 1 + j].to_numpy(bool), fit.residuals(x, y), fit.space.undetermined(x)
            out += [[s.sum(), (r[s] ** 2).sum(), np.abs(r[s]).sum(), lost[s].sum()] for s in (inside, ~inside)]
        return np.ravel(out)

    rows = data.select(*[col(c).cast("double") for c in [*features, label]], *[s.alias(f"_{j}") for j, s in enumerate(splits)])
    sums = add_up(rows, measure, 8 * len(fits)).reshape(len(fits), 2, 4)
    return [
        tuple(SideErrors(int(n), float(np.sqrt(q / n)) if n else np.nan, float(a / n) if n else np.nan, int(u)) for n, q, a, u in sides)
        for sides in sums
    ]
