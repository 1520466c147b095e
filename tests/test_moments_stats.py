"""Distributed moments, covariances, profiles and quantiles against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from regresskit.functions.columns import is_train
from regresskit.operators import stats
from regresskit.operators.moments import block_moments, pairwise_moments
from regresskit.operators.quantiles import column_quantiles


def test_block_moments_match_numpy_across_partitions(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 6)) * 100 + 1e6
    pdf = pd.DataFrame(x, columns=[f"c{i}" for i in range(6)])
    pdf["key"] = np.arange(len(pdf))
    df = spark.createDataFrame(pdf).repartition(7)
    cols = [f"c{i}" for i in range(6)]
    res = block_moments(df, cols, [is_train(0, "key")])
    train_mask = np.array(
        [r["t"] for r in df.select("key", is_train(0, "key").alias("t")).orderBy("key").collect()]
    )
    for slot, mask in ((0, train_mask), (1, ~train_mask)):
        m = res[slot]
        xs = x[mask]
        assert m.n == len(xs)
        np.testing.assert_allclose(m.mean, xs.mean(0), rtol=1e-12)
        c = xs - xs.mean(0)
        np.testing.assert_allclose(m.comoment, c.T @ c, rtol=1e-8)


def test_pairwise_covariance_matches_pandas_with_gaps(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 64))
    x[rng.random(x.shape) < 0.1] = np.nan
    pdf = pd.DataFrame(x, columns=[f"d{i}" for i in range(64)])
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None)).repartition(4)
    cols = list(pdf.columns)
    pm = pairwise_moments(df, cols)
    want = pdf.cov()
    np.testing.assert_allclose(pm.cov, want.to_numpy(), rtol=1e-9, atol=1e-12)
    counts = pdf.notna().astype(int)
    np.testing.assert_array_equal(pm.n, (counts.T @ counts).to_numpy())


def test_gaps_fixture_covariance_and_nan_as_missing(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (2.0, None), (3.0, 7.0), (None, 1.0), (5.0, 4.0), (float("nan"), 3.0)], "x double, y double"
    )
    cov = {(r["column_a"], r["column_b"]): r for r in stats.covariance_matrix(df, ["x", "y"]).collect()}
    assert cov[("x", "y")]["cov"] == pytest.approx(2.0)
    assert cov[("x", "y")]["n"] == 3
    lc = {r["column"]: r for r in stats.label_covariance(df, ["x", "y"], "y").collect()}
    assert lc["x"]["cov"] == pytest.approx(2.0)


def test_one_row_gives_null_stddev_and_covariance(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    prof = stats.profile(df, ["x", "y"]).collect()
    assert prof[0]["stddev"] is None and prof[0]["q25"] == 1.0
    cov = stats.covariance_matrix(df, ["x", "y"]).collect()
    assert all(r["cov"] is None for r in cov)


def test_quartiles_fixture_and_nan_skipped(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, float("nan")), (3.0, None), (4.0, None)], "x double, z double")
    prof = {r["column"]: r for r in stats.profile(df, ["x", "z"]).collect()}
    x = prof["x"]
    assert (x["q25"], x["q50"], x["q75"]) == (1.75, 2.5, 3.25)
    assert x["stddev"] == pytest.approx(1.290994, abs=1e-6)
    assert prof["z"]["count"] == 1 and prof["z"]["mean"] == 1.0


def test_approx_profile_rank_error_is_bounded(spark):
    rng = np.random.default_rng(4)
    v = rng.normal(size=5000)
    df = spark.createDataFrame(pd.DataFrame({"v": v}))
    r = stats.profile(df, ["v"], exact=False).collect()[0]
    s = np.sort(v)
    for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
        lo = max(0, math.floor(p * (len(s) - 1) - 0.01 * len(s)))
        hi = min(len(s) - 1, math.ceil(p * (len(s) - 1) + 0.01 * len(s)))
        assert s[lo] <= q <= s[hi]


def test_min_abs_covariance_ties_by_name(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", -1.0), ("c", None), ("d", 3.0)], "column string, cov double")
    r = stats.min_abs_covariance(stats.abs_covariance(df)).collect()
    assert [(x["column"], x["abs_cov"]) for x in r] == [("a", 1.0)]
    empty = spark.createDataFrame([("c", None)], "column string, cov double")
    assert stats.min_abs_covariance(stats.abs_covariance(empty)).count() == 0


def test_head_is_repeatable_top_n(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "t int, id int").repartition(5)
    rows = stats.head(df, 5, ["t", "id"]).collect()
    assert [(r["rank"], r["t"], r["id"]) for r in rows] == [(1, 0, 0), (2, 0, 7), (3, 0, 14), (4, 0, 21), (5, 0, 28)]


def test_column_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(5)
    n = 6000
    pdf = pd.DataFrame({
        # Two tight, distant clusters of distinct values, and ties, signs and missing values.
        "clusters": np.where(rng.random(n) < 0.5, 1.0, 1e300) * (1 + rng.permutation(n) * 1e-15),
        "ties": np.where(rng.random(n) < 0.4, 7.0, rng.pareto(1.5, n) * 1000),
        "signs": np.where(rng.random(n) < 0.05, np.nan, np.where(rng.random(n) < 0.5, -0.0, rng.normal(size=n))),
        "none": np.full(n, np.nan),
        "same": np.full(n, -3.5),
    })
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = column_quantiles(spark.createDataFrame(pdf).repartition(3), list(pdf), probs)
    assert set(got.pop("none").values()) == {None}
    for c, quantiles in got.items():
        want = np.percentile(pdf[c].dropna(), [p * 100 for p in probs])
        assert list(quantiles.values()) == pytest.approx(want.tolist(), rel=1e-15, abs=1e-300)
