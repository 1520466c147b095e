"""Penalised fits, pipelines, generalised linear models and diagnostics against plain NumPy."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer

from regresskit.operators import ml_pipeline
from regresskit.plans import modeling, penalised, scoring
from regresskit.plans.article_data import model_data


@pytest.fixture(scope="module")
def clean(spark, sf001):
    md = model_data(spark, sf001)
    rows = md.data.toPandas()
    return rows[md.features].to_numpy(float), rows[md.label].to_numpy(), md.features


def errors(df):
    return {r["seed"]: (r["train_rmse"], r["test_rmse"]) for r in df.collect()}


def test_elastic_net_meets_the_optimality_conditions(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4)) * [1, 5, 100, 0.1]
    x = np.column_stack([x, x[:, 0] + x[:, 1], np.ones(300)])
    y = x @ [1.0, 0.2, 0, 3, 0, 0] + rng.normal(size=300)
    names = [f"x {i}" for i in range(6)]
    table = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], [*names, "y"])
    penalty, mix = 0.05, 0.8
    fit = penalised.fit_elastic_net(ml_pipeline.assembled(table, names, ["y"]), "y", penalty, mix)
    spread = np.where(x.std(0) > 1e-12, x.std(0), 1)
    z, v = (x - x.mean(0)) / spread, (y - y.mean()) / y.std()
    beta = fit.weights * spread / y.std()
    slope = z.T @ (v - z @ beta) / len(y) - penalty * (1 - mix) / y.std() * beta
    limit, used = penalty * mix / y.std(), np.abs(beta) > 1e-9
    np.testing.assert_allclose(slope[used], limit * np.sign(beta[used]), atol=1e-6)
    assert np.all(np.abs(slope[~used]) <= limit + 1e-6) and beta[5] == 0


def test_errors_grow_with_the_penalty(spark, sf001):
    path = penalised.regularization_path(spark, sf001).orderBy("reg_param").collect()
    least = modeling.holdout_trial(spark, sf001).first()["train_rmse"]
    train = [r["train_rmse"] for r in path]
    assert train == sorted(train) and train[0] >= least
    assert path[0]["nonzero"] > path[-1]["nonzero"]


def test_tuning_chooses_the_lowest_error_and_saves_the_model(spark, sf001, tmp_dir, clean):
    paths = penalised.tune_penalty_job(spark, sf001, f"{tmp_dir}/tuned", reg_params=(0.0, 0.1))
    rows = {r["reg_param"]: r for r in spark.read.parquet(paths["penalties"]).collect()}
    best = min(rows.values(), key=lambda r: r["mean_rmse"])
    assert [r["reg_param"] for r in rows.values() if r["chosen"]] == [best["reg_param"]]
    fit, features = scoring.load_model(spark, paths["model"])
    x, y, names = clean
    assert features == names
    assert np.sqrt(np.mean((y - fit.intercept - x @ fit.weights) ** 2)) < y.std()


def test_residuals_give_the_holdout_error(spark, sf001):
    scored = modeling.predict_test_rows(spark, sf001).toPandas()
    assert np.sqrt((scored["residual"] ** 2).mean()) == pytest.approx(errors(modeling.holdout_trial(spark, sf001))[0][1], rel=1e-9)
    worst = [r["record_id"] for r in modeling.largest_test_residuals(spark, sf001, n=5).orderBy("rank").collect()]
    assert worst == scored.loc[scored["residual"].abs().sort_values(ascending=False).index[:5], "record_id"].tolist()


def test_only_stages_that_treat_rows_singly_are_shared_by_all_seeds(spark):
    usual = ml_pipeline.build_pipeline(["a", "b"], "y", "scaled").getStages()
    centred = SQLTransformer(statement="SELECT *, f0 - avg(f0) OVER () AS centred FROM __THIS__")
    logs = ml_pipeline.signed_log(["a", "b"])
    for stages, shared in (([logs, *usual], 2), (usual, 1), ([centred, *usual], 0)):
        leading, fitted = ml_pipeline.split_leading(Pipeline(stages=stages), ["a", "b"])
        assert (leading.stages, fitted.getStages()) == (stages[:shared], stages[shared:])
