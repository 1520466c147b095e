"""Driver-side solvers against NumPy on small made-up matrices."""

import numpy as np
import pytest

from regresskit.operators import linalg
from regresskit.operators.moments import Moments


def moments_of(x: np.ndarray) -> Moments:
    mean = x.mean(axis=0)
    c = x - mean
    return Moments(len(x), mean, c.T @ c)


def design(n=400, seed=1, collinear=True):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 5)) * np.array([1.0, 10.0, 0.01, 1e5, 3.0]) + np.array([0.0, 5.0, 1.0, 8e5, -2.0])
    if collinear:
        onehot = np.eye(3)[rng.integers(0, 3, n)]
        x = np.hstack([x, onehot, x[:, :1] * 2.0 - x[:, 1:2]])
    y = x[:, 0] * 0.5 - x[:, 3] * 1e-5 + rng.normal(scale=0.3, size=n)
    return x, y


def test_least_squares_matches_lstsq_fitted_values():
    x, y = design()
    m = moments_of(np.column_stack([x, y]))
    p = x.shape[1]
    fit = linalg.least_squares(m, list(range(p)), p)
    a = np.column_stack([np.ones(len(x)), x])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    np.testing.assert_allclose(fit.intercept + x @ fit.weights, a @ coef, rtol=1e-9, atol=1e-9)
    resid = y - a @ coef
    assert fit.rmse(m, list(range(p)), p) == pytest.approx(np.sqrt(np.mean(resid**2)), rel=1e-10)
    assert fit.rank == p - 2


def test_scaled_equals_raw_and_full_pca_equals_raw():
    x, y = design()
    m = moments_of(np.column_stack([x, y]))
    p = x.shape[1]
    feat = list(range(p))
    raw = linalg.least_squares(m, feat, p)
    scaled = linalg.scaled_least_squares(m, feat, p)
    np.testing.assert_allclose(raw.intercept + x @ raw.weights, scaled.intercept + x @ scaled.weights, rtol=1e-9)
    comp = linalg.principal_components(m, feat)
    full = linalg.pca_least_squares(m, feat, p, p - 2, comp)
    assert full.rmse(m, feat, p) == pytest.approx(raw.rmse(m, feat, p), rel=1e-9)


def test_pca_matches_numpy_and_rmse_never_rises_with_k():
    x, y = design(collinear=False)
    m = moments_of(np.column_stack([x, y]))
    p = x.shape[1]
    feat = list(range(p))
    comp = linalg.principal_components(m, feat)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    lam = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    np.testing.assert_allclose(comp.eigenvalues, lam, rtol=1e-9)
    for j in range(p):
        big = np.nonzero(np.abs(comp.vectors[:, j]) > 1e-6)[0][0]
        assert comp.vectors[big, j] > 0
    prev = np.inf
    for k in range(1, p + 1):
        r = linalg.pca_least_squares(m, feat, p, k, comp).rmse(m, feat, p)
        assert r <= prev + 1e-12
        prev = r
    assert prev == pytest.approx(linalg.least_squares(m, feat, p).rmse(m, feat, p), rel=1e-9)


def test_pca_rejects_k_beyond_width_and_equal_eigenvalues():
    x = np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
    y = np.array([1.0, 2.0, 3.0, 4.0])
    m = moments_of(np.column_stack([x, y]))
    comp = linalg.principal_components(m, [0, 1])
    with pytest.raises(linalg.FitError):
        linalg.check_components(comp, 1)
    with pytest.raises(linalg.FitError):
        linalg.check_components(comp, 3)


def test_constant_column_standardises_to_zero():
    x = np.column_stack([[1.0, 2.0, 3.0, 4.0], [7.0] * 4])
    y = np.array([1.0, 2.0, 2.5, 4.5])
    m = moments_of(np.column_stack([x, y]))
    st = linalg.standardizer(m, [0, 1])
    assert st.sd[1] == 0.0 and not st.live[1]
    assert st.sd[0] == pytest.approx(1.290994, abs=1e-6)
    comp = linalg.principal_components(m, [0, 1])
    assert comp.trace == pytest.approx(1.0)
