"""Generalised linear models: a family of distributions and a link between its mean and a linear predictor.

The models of all splits are fitted together. Each step of Fisher's scoring is one pass over
the rows, and a step that raises the deviance is halved, so that extreme rows cannot
throw a fit off. Every fit works in coordinates in which its own rows are uncorrelated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from regresskit.functions.columns import col
from regresskit.operators.linalg import FitError
from regresskit.operators.moments import block_moments
from regresskit.operators.whitening import Whitening, add_up, whiten

#: A fit is done once a step promises to lower the deviance by less than this share.
TOLERANCE = 1e-17
MOST_PASSES = 200

#: For each link, the predictor of a mean, the mean of a predictor, and how fast that mean grows.
LINKS = {
    "identity": (lambda m: m, lambda e: e, np.ones_like),
    "log": (np.log, np.exp, np.exp),
    "inverse": (lambda m: 1 / m, lambda e: 1 / e, lambda e: -1 / e**2),
    "sqrt": (np.sqrt, lambda e: np.where(e > 0, e * e, np.nan), lambda e: 2 * e),
}
FAMILIES = {"gaussian": ("identity", "log", "inverse"), "poisson": ("log", "identity", "sqrt"), "gamma": ("inverse", "identity", "log")}


def unit_deviance(family: str, y: np.ndarray, mean: np.ndarray, log_mean: np.ndarray) -> np.ndarray:
    """What each row adds to the deviance of a model that expects ``mean``; NaN where the family has no such values.

    The logarithm is passed beside the mean, because it stays finite where a mean is too small for a double.
    """
    if family == "gaussian":
        return (y - mean) ** 2
    if family == "poisson":
        return np.where(y >= 0, 2 * (np.where(y > 0, y * (np.log(np.where(y > 0, y, 1)) - log_mean), 0.0) - y + mean), np.nan)
    return np.where(y > 0, 2 * ((y - mean) / mean - np.log(y) + log_mean), np.nan)


@dataclass
class GlmFit:
    """Weights in whitened coordinates, the intercept first, and the step that the search tries."""

    space: Whitening
    family: str
    link: str
    weights: np.ndarray
    deviance: float = np.inf
    step: np.ndarray = field(init=False)
    length: float = 1.0
    done: bool = False

    def __post_init__(self):
        self.step = np.zeros(len(self.weights))

    def means(self, predictor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The expected labels and their logarithms."""
        mean = LINKS[self.link][1](predictor)
        return mean, predictor if self.link == "log" else np.log(mean)

    def predictor(self, x: np.ndarray) -> np.ndarray:
        return self.weights[0] + self.space.coordinates(x) @ self.weights[1:]

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Deviance, slope and weighted products of the coordinates at the point that the step leads to."""
        q = np.column_stack([np.ones(len(x)), self.space.coordinates(x)])
        with np.errstate(all="ignore"):
            predictor = q @ (self.weights + self.length * self.step)
            (mean, log_mean), grows = self.means(predictor), LINKS[self.link][2](predictor)
            relative = np.ones_like(mean) if self.link == "log" else grows / mean
            pull = {"gaussian": grows, "poisson": relative, "gamma": relative / mean}[self.family]
            products = (q * (pull * grows)[:, None]).T @ q
            return np.concatenate([[unit_deviance(self.family, y, mean, log_mean).sum()], q.T @ ((y - mean) * pull), products.ravel()])

    def advance(self, sums: np.ndarray) -> None:
        """Take or halve the step, given the sums at the point that it led to."""
        k = len(self.weights)
        if np.isinf(self.deviance) and not np.isfinite(sums).all():
            raise FitError(f"the labels do not suit family {self.family!r} and link {self.link!r}")
        if not (sums[0] <= self.deviance * (1 + 1e-13) and np.isfinite(sums).all()):
            self.length /= 2
            return
        self.weights, self.deviance, self.length = self.weights + self.length * self.step, sums[0], 1.0
        slope, products = sums[1 : k + 1], sums[k + 1 :].reshape(k, k)
        self.step = np.linalg.lstsq(products, slope, rcond=1e-13)[0]
        self.done = bool(slope @ self.step <= TOLERANCE * self.deviance)


def _inputs(data: DataFrame, features: list[str], label: str, splits: list[Column]) -> DataFrame:
    return data.select(*[col(c).cast("double") for c in [*features, label]], *[s.alias(f"_{j}") for j, s in enumerate(splits)])


def fit_glms(data: DataFrame, features: list[str], label: str, splits: list[Column], family: str, link: str) -> list[GlmFit]:
    """For each of ``splits``, the most likely model on the rows where it is true.

    ``data`` is read once for every step, so it should be a stored table that has the splits as columns.
    """
    if link not in FAMILIES.get(family, ()):
        raise ValueError(f"no model with family {family!r} and link {link!r}")
    p = len(features)
    moments = block_moments(data, [*features, label], splits)
    fits = []
    for m in (moments[2 * j] for j in range(len(splits))):
        if m.n == 0:
            raise FitError("the training side has no rows")
        space = whiten(m, list(range(p)))
        with np.errstate(all="ignore"):
            fits.append(GlmFit(space, family, link, np.append(LINKS[link][0](m.mean[p]), np.zeros(space.rank))))
    rows = _inputs(data, features, label, splits)
    for _ in range(MOST_PASSES):
        active = [(j, f) for j, f in enumerate(fits) if not f.done]
        if not active:
            return fits
        sizes = [1 + k + k * k for k in (len(f.weights) for _, f in active)]

        def measure(batch: pd.DataFrame, active=active) -> np.ndarray:
            x, y = batch.iloc[:, :p].to_numpy(float), batch.iloc[:, p].to_numpy(float)
            inside = [batch.iloc[:, p + 1 + j].to_numpy(bool) for j, _ in active]
            return np.concatenate([f.sums(x[i], y[i]) for i, (_, f) in zip(inside, active, strict=True)])

        sums = add_up(rows, measure, sum(sizes))
        for (_, fit), own in zip(active, np.split(sums, np.cumsum(sizes)[:-1]), strict=True):
            fit.advance(own)
    raise FitError(f"the fit did not settle within {MOST_PASSES} passes")


def side_errors(
    data: DataFrame, features: list[str], label: str, splits: list[Column], fits: list[GlmFit], logs: bool
) -> np.ndarray:
    """For each fit and side (where its split is true first): rows, mean deviance and root mean square error.

    With ``logs`` errors are those of the logarithms. One pass; an empty side has NaN.
    """
    p = len(features)

    def measure(batch: pd.DataFrame) -> np.ndarray:
        x, y = batch.iloc[:, :p].to_numpy(float), batch.iloc[:, p].to_numpy(float)
        out = []
        with np.errstate(all="ignore"):
            for j, fit in enumerate(fits):
                inside, (mean, log_mean) = batch.iloc[:, p + 1 + j].to_numpy(bool), fit.means(fit.predictor(x))
                error = np.log(y) - log_mean if logs else y - mean
                deviance = unit_deviance(fit.family, y, mean, log_mean)
                out += [[s.sum(), deviance[s].sum(), (error[s] ** 2).sum()] for s in (inside, ~inside)]
        return np.ravel(out)

    sums = add_up(_inputs(data, features, label, splits), measure, 6 * len(fits)).reshape(-1, 2, 3)
    with np.errstate(invalid="ignore"):
        sums[..., 1:] /= sums[..., :1]
    sums[..., 2] **= 0.5
    return sums
