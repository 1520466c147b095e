"""Model fitting from sufficient statistics.

The data pass (``moments.block_moments``) reduces any number of rows to a
p x p co-moment matrix. Everything here works on that small matrix on the
driver: least squares, standardisation and principal components. Scoring a held-out side also needs only that side's moments,
because the residual sum of squares of a linear predictor is a quadratic form
in them.

Least squares is solved in the correlation scale with an eigen-decomposition
pseudo-inverse, so exactly collinear columns (one-hot groups that sum to one,
topic weights that sum to one) give the minimum-norm weights and the unique
fitted values instead of a failed Cholesky factorisation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from regresskit.operators.moments import Moments

# Eigenvalues of a correlation matrix below this fraction of its trace are
# treated as exact linear dependencies.
RANK_TOL = 1e-10
# A column whose standard deviation is below this fraction of its mean's magnitude
# is treated as constant, whatever its unit.
CONSTANT_TOL = 1e-10
# Loadings below this magnitude are skipped when fixing component signs.
SIGN_TOL = 1e-6


class FitError(ValueError):
    """The statistics do not support the requested fit."""


@dataclass
class LinearFit:
    """A fitted linear predictor ``intercept + weights . x`` in raw units."""

    intercept: float
    weights: np.ndarray
    rank: int = 0
    extra: dict = field(default_factory=dict)

    def sse(self, m: Moments, feat: list[int], label: int) -> float:
        """Residual sum of squares over the rows summarised by ``m``."""
        if m.n == 0:
            return float("nan")
        w = self.weights
        c = m.comoment
        sxx = c[np.ix_(feat, feat)]
        sxy = c[feat, label]
        syy = c[label, label]
        centred = syy - 2.0 * w @ sxy + w @ sxx @ w
        offset = m.mean[label] - self.intercept - w @ m.mean[feat]
        return float(max(centred, 0.0) + m.n * offset * offset)

    def rmse(self, m: Moments, feat: list[int], label: int) -> float:
        if m.n == 0:
            raise FitError("cannot score an empty side")
        return float(np.sqrt(self.sse(m, feat, label) / m.n))


def feature_scale(m: Moments, feat: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Sample standard deviations of the features and a mask of non-constant ones."""
    var = np.diag(m.comoment)[feat] / max(m.n - 1, 1)
    sd = np.sqrt(np.maximum(var, 0.0))
    live = sd > CONSTANT_TOL * np.abs(m.mean[feat])
    sd = np.where(live, sd, 0.0)
    return sd, live


def _check_rows(m: Moments, what: str) -> None:
    if m.n == 0:
        raise FitError(f"the {what} side has no rows")


def _psd_solve(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, int]:
    """Minimum-norm solution of ``a x = b`` for a symmetric PSD ``a``."""
    if a.size == 0:
        return np.zeros(0), 0
    lam, vec = np.linalg.eigh(a)
    keep = lam > RANK_TOL * max(lam.max(), np.trace(a), 1e-300)
    inv = np.where(keep, 1.0 / np.where(keep, lam, 1.0), 0.0)
    return vec @ (inv * (vec.T @ b)), int(keep.sum())


def least_squares(m: Moments, feat: list[int], label: int) -> LinearFit:
    """Ordinary least squares with intercept; minimum-norm in correlation scale."""
    _check_rows(m, "training")
    sd, live = feature_scale(m, feat)
    c = m.comoment
    idx = [f for f, ok in zip(feat, live) if ok]
    d = np.sqrt(np.diag(c)[idx])
    corr = c[np.ix_(idx, idx)] / np.outer(d, d)
    rhs = c[idx, label] / d
    v, rank = _psd_solve(corr, rhs)
    w = np.zeros(len(feat))
    w[live] = v / d
    b = m.mean[label] - w @ m.mean[feat]
    return LinearFit(float(b), w, rank)


def independent_columns(m: Moments, feat: list[int]) -> list[int]:
    """Positions (into ``feat``) of a maximal linearly independent subset.

    Columns are taken greedily in order; a column is dropped when it is
    constant or a linear combination of the kept columns and the intercept.
    """
    sd, live = feature_scale(m, feat)
    c = m.comoment
    kept: list[int] = []
    for j, f in enumerate(feat):
        if not live[j]:
            continue
        cand = kept + [j]
        idx = [feat[k] for k in cand]
        d = np.sqrt(np.diag(c)[idx])
        corr = c[np.ix_(idx, idx)] / np.outer(d, d)
        lam = np.linalg.eigvalsh(corr)
        if lam.min() > RANK_TOL * len(cand):
            kept.append(j)
    return kept


def least_squares_full_rank(m: Moments, feat: list[int], label: int) -> LinearFit:
    """Least squares that fails unless the features are linearly independent."""
    _check_rows(m, "training")
    sd, live = feature_scale(m, feat)
    if not live.all():
        raise FitError("a feature is constant on the training rows")
    if len(independent_columns(m, feat)) < len(feat):
        raise FitError("the features are linearly dependent on the training rows")
    return least_squares(m, feat, label)


@dataclass
class Standardizer:
    mean: np.ndarray
    sd: np.ndarray
    live: np.ndarray
    n: int


def standardizer(m: Moments, feat: list[int]) -> Standardizer:
    """Training mean and sample standard deviation (0 for constant columns)."""
    _check_rows(m, "training")
    sd, live = feature_scale(m, feat)
    return Standardizer(m.mean[feat].copy(), sd, live, m.n)


def scaled_least_squares(m: Moments, feat: list[int], label: int) -> LinearFit:
    """Least squares on standardised features, reported back in raw units.

    ``extra['scaled_weights']`` holds the weights on the standardised columns;
    the intercept on that scale is the training mean of the label.
    """
    st = standardizer(m, feat)
    c = m.comoment
    idx = [f for f, ok in zip(feat, st.live) if ok]
    s = st.sd[st.live]
    szz = c[np.ix_(idx, idx)] / np.outer(s, s)
    szy = c[idx, label] / s
    vz, rank = _psd_solve(szz, szy)
    wz = np.zeros(len(feat))
    wz[st.live] = vz
    w = np.where(st.live, wz / np.where(st.live, st.sd, 1.0), 0.0)
    b = m.mean[label] - w @ m.mean[feat]
    return LinearFit(float(b), w, rank, {"scaled_weights": wz, "scaled_intercept": float(m.mean[label])})


@dataclass
class Components:
    """Principal components of the standardised features."""

    eigenvalues: np.ndarray
    vectors: np.ndarray
    trace: float
    standardizer: Standardizer


def _orient(vectors: np.ndarray) -> np.ndarray:
    out = vectors.copy()
    for j in range(out.shape[1]):
        big = np.nonzero(np.abs(out[:, j]) > SIGN_TOL)[0]
        if len(big) and out[big[0], j] < 0:
            out[:, j] = -out[:, j]
    return out


def principal_components(m: Moments, feat: list[int]) -> Components:
    """Eigen-decomposition of the sample covariance of standardised features.

    Constant columns standardise to 0, so they contribute zero rows and
    columns. Components are sorted by decreasing eigenvalue and each is
    oriented so its first loading above ``SIGN_TOL`` in magnitude is positive.
    """
    st = standardizer(m, feat)
    c = m.comoment
    p = len(feat)
    s = np.where(st.live, st.sd, 1.0)
    cov = c[np.ix_(feat, feat)] / np.outer(s, s) / max(m.n - 1, 1)
    cov = np.where(np.outer(st.live, st.live), cov, 0.0)
    cov = (cov + cov.T) / 2
    lam, vec = np.linalg.eigh(cov)
    order = np.argsort(-lam, kind="stable")
    lam, vec = lam[order], vec[:, order]
    trace = float(np.trace(cov))
    lam = np.where(np.abs(lam) <= 1e-12 * max(trace, 1.0), 0.0, lam)
    return Components(lam, _orient(vec), trace, st)


def check_components(comp: Components, k: int) -> None:
    p = len(comp.eigenvalues)
    if k < 1 or k > p:
        raise FitError(f"k={k} is outside 1..{p}")
    if k < p:
        gap = comp.eigenvalues[k - 1] - comp.eigenvalues[k]
        if gap <= RANK_TOL * max(comp.trace, 1.0):
            raise FitError(f"eigenvalues {k} and {k + 1} are equal; component {k} is not defined")


def pca_least_squares(m: Moments, feat: list[int], label: int, k: int, comp: Components | None = None) -> LinearFit:
    """Least squares on the first k principal component scores, in raw units.

    Training scores have mean 0 and covariance diag(eigenvalues), so each
    score's weight is its covariance with the label over its eigenvalue.
    ``extra['score_weights']`` holds those weights; the intercept on that
    scale is the training mean of the label.
    """
    comp = comp or principal_components(m, feat)
    check_components(comp, k)
    st = comp.standardizer
    s = np.where(st.live, st.sd, 1.0)
    szy = np.where(st.live, m.comoment[feat, label] / s, 0.0) / max(m.n - 1, 1)
    v = comp.vectors[:, :k]
    lam = comp.eigenvalues[:k]
    cov_ty = v.T @ szy
    wt = np.where(lam > 0, cov_ty / np.where(lam > 0, lam, 1.0), 0.0)
    wz = v @ wt
    w = np.where(st.live, wz / s, 0.0)
    b = m.mean[label] - w @ m.mean[feat]
    return LinearFit(float(b), w, int((lam > 0).sum()), {"score_weights": wt, "score_intercept": float(m.mean[label])})
