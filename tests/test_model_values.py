"""Coefficients, generalised models and schema reports against NumPy and known values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regresskit.functions.columns import is_train
from regresskit.operators import glm, ml_pipeline, stats
from regresskit.operators.linalg import FitError
from regresskit.plans import export_jobs, modeling, state_table
from regresskit.plans.article_data import model_data


@pytest.fixture(scope="module")
def sides(spark, sf001):
    """Features, log shares and a mask of the training rows of seed 0."""
    md = model_data(spark, sf001)
    rows = md.data.withColumn("train", is_train(0, "record_id")).toPandas()
    return rows[md.features], rows[md.label].to_numpy(), rows["train"].to_numpy()


def test_coefficients(spark, sf001, sides):
    x, y, train = sides
    full = modeling.raw_model_coefficients(spark, sf001).orderBy("position").collect()
    unique = modeling.model_coefficients_full_rank(spark, sf001).orderBy("position").collect()
    kept = [c for c in x.columns if c not in ("is_weekend", "weekday_is_sunday", "lda_04")]
    assert [r["term"] for r in full] == ["intercept", *x.columns] and [r["term"] for r in unique] == ["intercept", *kept]
    spread = x[train][kept].std()
    z = np.column_stack([np.ones(train.sum()), x[train][kept] / spread])
    want = np.linalg.lstsq(z, y[train], rcond=None)[0] / [1, *spread]
    np.testing.assert_allclose([r["coefficient"] for r in unique], want, rtol=1e-5, atol=1e-9)
    predict = lambda rows, columns: rows[0]["coefficient"] + x[columns].to_numpy() @ [r["coefficient"] for r in rows[1:]]
    np.testing.assert_allclose(predict(full, list(x.columns)), predict(unique, kept), atol=1e-7)


def test_dependent_columns_have_no_unique_coefficients(spark, sf001, monkeypatch):
    monkeypatch.setattr(modeling, "REDUNDANT_FEATURES", ("lda_04",))
    with pytest.raises(FitError, match="dependent"):
        modeling.model_coefficients_full_rank(spark, sf001)


def test_poisson_means_add_up_to_the_counts(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 2))
    counts = rng.poisson(np.exp(3 + x @ [0.5, -0.2]))
    rows = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, counts, strict=True)], "a double, b double, y double")
    scored = ml_pipeline.fit_glm(rows, ["a", "b"], "y", "poisson", "log").transform(ml_pipeline.aliased(rows, ["a", "b"], ["y"]))
    got = scored.select("y", "prediction").toPandas()
    # The conditions of the maximum: residuals add up to nothing, alone and times each feature.
    left = (got["y"] - got["prediction"]).to_numpy()
    assert got["prediction"].sum() == pytest.approx(counts.sum(), rel=1e-6)
    assert np.abs(left @ x).max() < 1e-3 * counts.sum()


def test_schema_report(spark):
    table = spark.range(1).select(F.col("id").alias("Key"), F.lit(None).cast("timestamp").alias(" when"), F.lit(1.5).alias("v.w"))
    assert [tuple(r) for r in stats.schema_report(table).collect()] == [
        (1, "Key", "bigint", False), (2, " when", "timestamp", True), (3, "v.w", "double", False)
    ]


def test_records_without_crawl_time_are_merged(spark, sf0001, tmp_dir):
    source = spark.read.parquet(f"{sf0001}/articles.parquet")
    undated = source.limit(1).withColumns({"crawled_at": F.lit(None).cast("timestamp"), "article_id": F.lit(-7).cast("long")})
    source.unionByName(undated).write.parquet(f"{tmp_dir}/articles.parquet")
    got = state_table.upsert_article_state(spark, tmp_dir)
    assert got.where("article_id = -7").count() == 1 and got.count() == source.select("article_id").distinct().count() + 1


def test_holdout_job_stops_before_any_work_if_results_exist(spark, sf0001, tmp_dir):
    spark.range(1).write.parquet(f"{tmp_dir}/out/results")
    with pytest.raises(FileExistsError):
        export_jobs.holdout_job(spark, f"{sf0001}/article_exports.parquet", f"{tmp_dir}/out")
    assert not state_table.exists(spark, f"{tmp_dir}/out/quarantine")


def test_poisson_fit_beside_extreme_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2000, 3))
    x[:6] = 300 * rng.normal(size=(6, 3))
    counts = np.floor(np.exp(7 + rng.normal(size=2000) + 0.3 * np.clip(x[:, 0], -3, 3))) + 1
    rows = spark.createDataFrame([(*map(float, a), float(c)) for a, c in zip(x, counts, strict=True)], "a double, b double, c double, y double")
    (fit,) = glm.fit_glms(rows, ["a", "b", "c"], "y", [F.lit(True)], "poisson", "log")
    left = counts - fit.means(fit.predictor(x))[0]
    assert np.abs(np.column_stack([np.ones(2000), x]).T @ left).max() < 1e-6 * counts.sum()
