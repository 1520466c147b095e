"""Keyed split and holdout experiments on the document and article tables."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from regresskit.functions.columns import split_u
from regresskit.operators import linalg, ml_pipeline
from regresskit.operators.text_stats import DOC_FEATURES, DOC_LABEL, doc_features
from regresskit.plans import experiment as ex
from regresskit.plans.article_data import model_data
from regresskit.plans.penalised import fit_elastic_net


def python_u(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_split_u_matches_md5_rule_and_survives_repartition(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    got = {r["k"]: r["u"] for r in df.repartition(9).select("k", split_u(3, "k").alias("u")).collect()}
    for k in (0, 1, 17, 1999):
        assert got[k] == pytest.approx(python_u(3, k), abs=0)
    again = {r["k"]: r["u"] for r in df.coalesce(1).select("k", split_u(3, "k").alias("u")).collect()}
    assert got == again


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return doc_features(spark.read.parquet(f"{sf001}/documents.parquet")).cache()


def test_document_slice_matches_expected_values(docs):
    train_sum = docs.where(split_u(0, "doc_id") < 0.7).agg(F.sum("doc_id")).first()[0]
    assert train_sum == 351774
    r = ex.holdout_trial(docs, DOC_FEATURES, DOC_LABEL, 0, "raw", None, "doc_id")
    assert (r.n_train, r.n_test) == (683, 317)
    assert r.train_rmse == pytest.approx(0.103874, abs=1e-6)
    assert r.test_rmse == pytest.approx(0.108505, abs=1e-6)
    np.testing.assert_allclose(r.fit.weights, [1.001533, -0.168968, -0.009230, 2.179778], atol=1e-6)
    assert r.fit.intercept == pytest.approx(1.958265, abs=1e-6)
    s = ex.holdout_trial(docs, DOC_FEATURES, DOC_LABEL, 0, "scaled", None, "doc_id")
    np.testing.assert_allclose(s.fit.extra["scaled_weights"], [1.112371, -0.030683, -0.008382, 0.020921], atol=1e-6)
    assert s.fit.extra["scaled_intercept"] == pytest.approx(7.266493, abs=1e-6)
    assert s.test_rmse == pytest.approx(r.test_rmse, rel=1e-9)


def test_document_pca_and_two_feature_cases(docs):
    stats = ex.split_stats(docs, DOC_FEATURES, DOC_LABEL, [0], "doc_id")[0]
    comp = linalg.principal_components(stats.train, [0, 1, 2, 3])
    np.testing.assert_allclose(comp.eigenvalues[:3] / comp.trace, [0.4796, 0.2535, 0.2205], atol=1e-4)
    p3 = ex.holdout_trial(docs, DOC_FEATURES, DOC_LABEL, 0, "pca", 3, "doc_id")
    assert (p3.train_rmse, p3.test_rmse) == (pytest.approx(0.361222, abs=1e-6), pytest.approx(0.334364, abs=1e-6))
    p4 = ex.holdout_trial(docs, DOC_FEATURES, DOC_LABEL, 0, "pca", 4, "doc_id")
    assert p4.train_rmse == pytest.approx(0.103874, abs=1e-6)
    two = DOC_FEATURES[:2]
    r2 = ex.holdout_trial(docs, two, DOC_LABEL, 0, "raw", None, "doc_id")
    np.testing.assert_allclose(r2.fit.weights, [0.993901, -0.167856], atol=1e-6)
    assert (r2.train_rmse, r2.test_rmse) == (pytest.approx(0.106000, abs=1e-6), pytest.approx(0.109626, abs=1e-6))
    k1 = ex.holdout_trial(docs, two, DOC_LABEL, 0, "pca", 1, "doc_id")
    assert k1.train_rmse == pytest.approx(0.637847, abs=1e-6)
    train = docs.where(split_u(0, "doc_id") < 0.7)
    en = fit_elastic_net(ml_pipeline.assembled(train, DOC_FEATURES[:1], [DOC_LABEL]), DOC_LABEL, 0.1)
    assert (en.weights[0], en.intercept) == (pytest.approx(0.914039, abs=1e-6), pytest.approx(2.292314, abs=1e-6))
    runs = ex.repeated_holdout(docs, two, DOC_LABEL, range(10), "raw", None, "doc_id")
    tests = [t.test_rmse for t in runs]
    assert np.mean(tests) == pytest.approx(0.106427, abs=1e-6)
    assert np.std(tests, ddof=1) == pytest.approx(0.004771, abs=1e-6)
    per_trial = ex.repeated_holdout(docs, two, DOC_LABEL, range(10), "raw", None, "doc_id", shared_pass=False)
    np.testing.assert_allclose([t.test_rmse for t in per_trial], tests, rtol=1e-12)


def test_collinear_copy_keeps_errors(docs):
    dup = docs.withColumn("ln_tokens_copy", F.col("ln_tokens"))
    a = ex.holdout_trial(docs, DOC_FEATURES, DOC_LABEL, 0, "raw", None, "doc_id")
    b = ex.holdout_trial(dup, DOC_FEATURES + ["ln_tokens_copy"], DOC_LABEL, 0, "raw", None, "doc_id")
    assert b.test_rmse == pytest.approx(a.test_rmse, rel=1e-6)
    assert b.train_rmse == pytest.approx(a.train_rmse, rel=1e-6)


def test_test_rows_never_change_the_fit(docs):
    a = ex.holdout_trial(docs, DOC_FEATURES, DOC_LABEL, 0, "raw", None, "doc_id")
    shifted = docs.withColumn(
        DOC_LABEL, F.when(split_u(0, "doc_id") < 0.7, F.col(DOC_LABEL)).otherwise(F.col(DOC_LABEL) + 5.0)
    )
    b = ex.holdout_trial(shifted, DOC_FEATURES, DOC_LABEL, 0, "raw", None, "doc_id")
    np.testing.assert_allclose(a.fit.weights, b.fit.weights, rtol=1e-12)
    assert b.test_rmse > a.test_rmse


def test_empty_side_is_a_clear_error(spark, docs):
    with pytest.raises(linalg.FitError):
        ex.holdout_trial(docs.limit(0), DOC_FEATURES, DOC_LABEL, 0, "raw", None, "doc_id")
    one = docs.where(F.col("doc_id") == 0)
    with pytest.raises(linalg.FitError):
        ex.holdout_trial(one, DOC_FEATURES, DOC_LABEL, 0, "raw", None, "doc_id")


def test_article_trial_matches_numpy_on_collected_rows(spark, sf0001):
    md = model_data(spark, sf0001)
    r = ex.holdout_trial(md.data, md.features, md.label, 1, "raw", None, "record_id")
    pdf = md.data.withColumn("u", split_u(1, "record_id")).toPandas()
    train, test = pdf[pdf.u < 0.7], pdf[pdf.u >= 0.7]
    a = np.column_stack([np.ones(len(train)), train[md.features].to_numpy()])
    coef, *_ = np.linalg.lstsq(a, train[md.label].to_numpy(), rcond=1e-10)
    pred = coef[0] + test[md.features].to_numpy() @ coef[1:]
    assert r.test_rmse == pytest.approx(np.sqrt(np.mean((test[md.label].to_numpy() - pred) ** 2)), rel=1e-6)
    fitted = a @ coef
    assert r.train_rmse == pytest.approx(np.sqrt(np.mean((train[md.label].to_numpy() - fitted) ** 2)), rel=1e-6)
    comp = ex.compare_variants(md.data, md.features, md.label, seeds=[1])
    by = {t.variant: t for t in comp}
    assert by["scaled"].test_rmse == pytest.approx(by["raw"].test_rmse, rel=1e-6)
    assert by["pca"].train_rmse >= by["raw"].train_rmse


def test_spark_ml_pipeline_agrees_with_moment_fits(docs):
    train = docs.where(split_u(0, "doc_id") < 0.7)
    test = docs.where(split_u(0, "doc_id") >= 0.7)
    for variant, k in (("raw", None), ("scaled", None), ("pca", 3)):
        model, tr, te = ml_pipeline.pipeline_trial(
            train, test, DOC_FEATURES, DOC_LABEL, ml_pipeline.build_pipeline(DOC_FEATURES, DOC_LABEL, variant, k or 3)
        )
        exact = ex.holdout_trial(docs, DOC_FEATURES, DOC_LABEL, 0, variant, k, "doc_id")
        assert tr == pytest.approx(exact.train_rmse, rel=1e-8)
        assert te == pytest.approx(exact.test_rmse, rel=1e-8)
    ratios = ml_pipeline.pca_explained_variance(model)
    np.testing.assert_allclose(ratios, [0.4796, 0.2535, 0.2205], atol=1e-4)
