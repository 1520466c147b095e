"""Influence, robust fits and the bootstrap against direct computations on the same rows."""

from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from regresskit.functions.columns import is_train
from regresskit.operators.linalg import FitError
from regresskit.operators.robust import fit_robust, robust_errors
from regresskit.plans import modeling, stability
from regresskit.plans.article_data import model_data


@pytest.fixture(scope="module")
def small():
    """Rows with a dependent column, a constant one, one that a single row has, and one in tiny units."""
    rng = np.random.default_rng(8)
    n = 60
    x = rng.normal(size=(n, 3)) * [1, 50, 1e-14] + [0, 1000, 0]
    x = np.column_stack([x, x[:, 0] - x[:, 1], np.full(n, 0.1), np.arange(n) == 7])
    y = x[:, 0] * 2 + x[:, 2] * 1e14 + rng.standard_t(2, size=n)
    return x, y


def frame(spark, x, y):
    names = [f"x {j}" for j in range(x.shape[1])]
    rows = [(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y, strict=True))]
    return spark.createDataFrame(rows, ["key", *names, "y"]).repartition(3), names


def fitted(x, y, at):
    """Predictions for the rows ``at`` of least squares on (x, y)."""
    centre, spread = x.mean(0), np.where(x.std(0) > 1e-10 * np.abs(x.mean(0)), x.std(0), 1)
    z = lambda v: np.column_stack([np.ones(len(v)), np.where(x.std(0) > 1e-10 * np.abs(centre), (v - centre) / spread, 0)])
    return z(at) @ np.linalg.lstsq(z(x), y, rcond=1e-9)[0]


def test_influence_equals_refits_without_each_row(spark, small):
    x, y = small
    data, names = frame(spark, x, y)
    got = {r["key"]: r for r in stability.influence(data, names, "y", ["key"]).collect()}
    full = fitted(x, y, x)
    p = sum(r["leverage"] for r in got.values())
    assert p == pytest.approx(5)
    variance = ((y - full) ** 2).sum() / (len(y) - p)
    assert got[7]["leverage"] == pytest.approx(1) and got[7]["left_out_residual"] is None and got[7]["cooks_distance"] is None
    for i in set(range(len(y))) - {7}:
        raised = y.copy()
        raised[i] += 1
        others = np.arange(len(y)) != i
        without = fitted(x[others], y[others], x)
        want = (fitted(x, raised, x)[i] - full[i], y[i] - without[i], ((without - full) ** 2).sum() / p / variance)
        assert tuple(got[i])[1:] == pytest.approx(want, rel=1e-6, abs=1e-9)
    with pytest.raises(FitError):
        stability.influence(data.where("key < 4"), names, "y", ["key"])


def test_influence_of_all_articles(spark, sf0001):
    rows = stability.influential_records(spark, sf0001).toPandas()
    md = model_data(spark, sf0001)
    clean = md.data.toPandas().set_index("record_id")
    x = clean[md.features].to_numpy(float)
    z = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)])
    u, s, _ = np.linalg.svd(z, full_matrices=False)
    leverage = dict(zip(clean.index, (u[:, s > 1e-6 * s[0]] ** 2).sum(1), strict=True))
    assert set(rows["record_id"]) == set(clean.index) and len(rows) == len(clean)
    np.testing.assert_allclose(rows["leverage"], rows["record_id"].map(leverage), rtol=1e-7)


def test_robust_fit_meets_its_conditions(spark, small):
    x, y = small
    data, names = frame(spark, x, y)
    train = F.col("key") % 3 != 0
    inside = np.arange(len(y)) % 3 != 0

    def fit(labels):
        table, _ = frame(spark, x, labels)
        found = fit_robust(table, names, "y", [train, F.lit(True)])
        return found, [f.residuals(x, labels) for f in found]

    found, residuals = fit(y)
    for f, r, rows in zip(found, residuals, (inside, np.full(len(y), True)), strict=True):
        scaled = r[rows] / f.scale
        q = np.column_stack([np.ones(rows.sum()), f.space.coordinates(x[rows])])
        assert np.abs(q.T @ np.clip(scaled, -1.35, 1.35)).max() < 1e-7
        assert np.minimum(scaled**2, 1.35**2).sum() == pytest.approx(rows.sum(), rel=1e-8)
    far = int(np.argmax(np.abs(residuals[0]) * inside))
    assert abs(residuals[0][far]) > 1.35 * found[0].scale
    moved = y.copy()
    moved[far] += 1e4 * np.sign(residuals[0][far])
    again, after = fit(moved)
    assert again[0].scale == pytest.approx(found[0].scale, rel=1e-7)
    np.testing.assert_allclose((moved - after[0])[inside], (y - residuals[0])[inside], atol=1e-6)
    (own, others), _ = robust_errors(data, names, "y", [train, F.lit(True)], found)
    assert (own.n, others.n, own.undetermined, others.undetermined) == (40, 20, 0, 0)
    assert own.mae == pytest.approx(np.abs(residuals[0][inside]).mean()) and others.rmse == pytest.approx(np.sqrt((residuals[0][~inside] ** 2).mean()))
    only = [F.col("key") != 7]  # the last column varies in row 7 alone
    _, left = robust_errors(data, names, "y", only, fit_robust(data, names, "y", only))[0]
    assert left.undetermined == 1
    with pytest.raises(FitError):
        fit_robust(data.withColumn("y", F.col("x 0")), names, "y", [train])


def test_robust_fit_settles_beside_a_few_extreme_rows(spark, monkeypatch):
    monkeypatch.setattr("regresskit.operators.robust.MOST_PASSES", 25)
    rng = np.random.default_rng(36)
    x = rng.uniform(size=(3000, 4))
    x[:12] = 700 * rng.uniform(0.9, 1.5, size=(12, 4))
    y = rng.normal(size=3000) * 0.5
    y[:12] += rng.normal(size=12) * 2
    data, names = frame(spark, x, y)
    (found,) = fit_robust(data, names, "y", [F.lit(True)])
    q = np.column_stack([np.ones(3000), found.space.coordinates(x)])
    assert np.abs(q.T @ np.clip(found.residuals(x, y) / found.scale, -1.35, 1.35)).max() < 1e-6


def test_robust_holdout(spark, sf001):
    usual = {r["seed"]: r for r in modeling.repeated_holdout(spark, sf001).collect()}
    rows = stability.robust_fit(spark, sf001).collect()
    assert [r["seed"] for r in rows] == list(range(10))
    for r in rows:
        assert (r["n_train"], r["n_test"]) == (usual[r["seed"]]["n_train"], usual[r["seed"]]["n_test"])
        assert r["train_rmse"] >= usual[r["seed"]]["train_rmse"] and 0 < r["train_mae"] < r["train_rmse"]


def test_bootstrap_equals_fits_on_repeated_rows(spark, sf0001, tmp_dir):
    md = model_data(spark, sf0001)
    clean = md.data.toPandas()
    x, y = clean[md.features].to_numpy(float), clean[md.label].to_numpy()
    paths = stability.bootstrap_errors_job(spark, sf0001, f"{tmp_dir}/b", replicates=12)
    got = spark.read.parquet(paths["replicates"]).orderBy("replicate").collect()
    assert [r["replicate"] for r in got] == list(range(1, 13))
    for r in got:
        u = [int(md5(f"bootstrap:{r['replicate']}:{k}".encode()).hexdigest()[:8], 16) / 2**32 for k in clean["record_id"]]
        steps = np.cumsum([np.exp(-1) / f for f in np.cumprod([1, *range(1, 13)])])
        draws = np.array([next(k for k, c in enumerate(steps) if c > v) for v in u])
        again = np.repeat(np.arange(len(y)), draws)
        left = draws == 0
        assert (r["n_drawn"], r["n_left_out"]) == (len(again), left.sum())
        assert r["train_rmse"] == pytest.approx(np.sqrt(np.mean((y - fitted(x[again], y[again], x))[again] ** 2)), rel=1e-7)
        if r["left_out_rmse"] is not None:
            assert r["left_out_rmse"] == pytest.approx(np.sqrt(np.mean((y - fitted(x[again], y[again], x))[left] ** 2)), rel=1e-6)
    errors = [r["train_rmse"] for r in got]
    low, high = next((r["low"], r["high"]) for r in spark.read.parquet(paths["intervals"]).collect() if r["error"] == "train_rmse")
    assert min(errors) < low < np.median(errors) < high < max(errors)
