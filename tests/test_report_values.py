"""What the reports and splits return, recomputed from their inputs."""

from pathlib import Path

import pytest

from regresskit.plans import cleaning, exploration, modeling, scoring
from regresskit.session import checkpoint_root
from regresskit.streaming import results as streams


def test_variant_reports(spark, sf001):
    trials = modeling.compare_variants_job(spark, sf001).toPandas()
    for r in modeling.variant_summary(spark, sf001).collect():
        own = trials[trials["variant"] == r["variant"]]
        errors = own["test_rmse"]
        want = (len(own), errors.mean(), errors.median(), errors.std(), errors.min(), errors.max(), own["train_rmse"].mean())
        assert tuple(r)[2:] == pytest.approx(want, rel=1e-9)
        assert r["k"] == (3 if r["variant"] == "pca" else None)
    by_seed = trials.set_index(["variant", "seed"])
    rows = modeling.variant_agreement(spark, sf001).collect()
    assert sorted(r["seed"] for r in rows) == list(range(10))
    for r in rows:
        tests = [by_seed.loc[(v, r["seed"]), "test_rmse"] for v in ("raw", "scaled", "pca")]
        assert (r["raw_test_rmse"], r["scaled_test_rmse"], r["pca_test_rmse"]) == pytest.approx(tests, rel=1e-9)
        assert abs(r["scaled_minus_raw"]) <= 1e-6 * r["raw_test_rmse"]
        lost = by_seed.loc[("pca", r["seed"]), "train_rmse"] - by_seed.loc[("raw", r["seed"]), "train_rmse"]
        assert r["pca_minus_raw_train"] == pytest.approx(lost, abs=1e-9) and lost >= 0


def test_more_components_fit_better(spark, sf001):
    rows = modeling.pca_k_sweep(spark, sf001).orderBy("k").collect()
    train = [r["train_rmse"] for r in rows]
    assert [r["k"] for r in rows] == list(range(1, 11))
    assert all(b <= a + 1e-12 for a, b in zip(train, train[1:]))
    assert train[-1] >= modeling.holdout_trial(spark, sf001).first()["train_rmse"]
    three = modeling.holdout_pca(spark, sf001).first()
    assert (rows[2]["train_rmse"], rows[2]["test_rmse"]) == pytest.approx((three["train_rmse"], three["test_rmse"]), rel=1e-9)


def test_report_equals_its_parts(spark, odd_dir):
    report = {tuple(r)[:4]: r["value"] for r in exploration.eda_report_query(spark, odd_dir).collect()}
    source = spark.read.parquet(f"{odd_dir}/articles.parquet")
    want = {("shape", None, None, "n_rows"): source.count(), ("shape", None, None, "n_cols"): len(source.columns)}
    for r in exploration.column_profile(spark, odd_dir).collect():
        want |= {("profile", r["column"], None, s): r[s] for s in ("count", "mean", "stddev", "min", "q25", "q50", "q75", "max")}
    for r in exploration.covariance_matrix(spark, odd_dir).collect():
        want["covariance", r["column_a"], r["column_b"], "cov"] = r["cov"]
    least = exploration.min_abs_covariance(spark, odd_dir).first()
    want["min_abs_cov", least["column"], "shares", "abs_cov"] = least["abs_cov"]
    assert report.keys() == want.keys()
    for key, value in want.items():
        assert report[key] == (None if value is None else pytest.approx(value, rel=1e-8, abs=1e-9)), key


def test_one_scan_draws_like_random_split(spark):
    rows = spark.range(5000, numPartitions=3).toDF("record_id")
    drawn = cleaning.random_sides(rows, [0, 7], 0.7).toPandas()
    for seed in (0, 7):
        train, test = (sorted(r["record_id"] for r in part.collect()) for part in rows.randomSplit([0.7, 0.3], seed))
        own = drawn[drawn["seed"] == seed]
        assert sorted(own.loc[own["side"] == "train", "record_id"]) == train
        assert sorted(own.loc[own["side"] == "test", "record_id"]) == test


def test_unkeyed_split_gives_every_clean_record_a_side(spark, sf001):
    split = cleaning.unkeyed_random_split(spark, sf001).toPandas()
    clean = sorted(r["record_id"] for r in cleaning.keyed_split(spark, sf001).select("record_id").distinct().collect())
    for _, own in split.groupby("seed"):
        assert sorted(own["record_id"]) == clean
        assert (own["side"] == "train").mean() == pytest.approx(0.7, abs=0.05)


def test_streamed_scores_equal_batch_scores(spark, sf001):
    streamed = {r["fresh_id"]: r for r in streams.stream_score_fresh(spark, sf001).collect()}
    batch = scoring.score_fresh(spark, sf001).collect()
    assert len(streamed) == len(batch)
    for r in batch:
        got, want = streamed[r["fresh_id"]]["predicted_ln_shares"], r["predicted_ln_shares"]
        assert got == (None if want is None else pytest.approx(want, rel=1e-9))


def test_profile_leaves_no_scratch_files(spark, odd_dir):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    exploration.column_profile(spark, odd_dir).collect()
    exploration.covariance_matrix(spark, odd_dir).collect()
    assert set(root.iterdir()) == before
