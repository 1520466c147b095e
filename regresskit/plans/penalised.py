"""Elastic-net fits of the clean article table, by Spark ML's linear regression.

Spark ML aggregates the training rows once per fit and minimises on the aggregates.
Errors come from the moments of each side, so no fit needs a scoring pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regresskit.functions.columns import is_train, split_u
from regresskit.operators import linalg, ml_pipeline
from regresskit.operators.linalg import FitError, LinearFit
from regresskit.operators.moments import Moments, block_moments
from regresskit.operators.prepare import RECORD_KEY
from regresskit.plans import experiment as ex
from regresskit.plans.article_data import model_data
from regresskit.plans.scoring import save_model
from regresskit.session import scratch_path

MIXING = 0.8
PENALTIES = (0.001, 0.01, 0.1, 1.0)
FOLDS = 5


def fit_elastic_net(train: DataFrame, label: str, reg_param: float, elastic_net: float = MIXING) -> LinearFit:
    """Fit on a table with a ``features`` vector. The tolerance is far below the default, which stops early."""
    model = LinearRegression(
        featuresCol=ml_pipeline.FEATURES, labelCol=label, solver="normal", tol=1e-14, maxIter=5000,
        regParam=reg_param, elasticNetParam=elastic_net,
    ).fit(train)
    return LinearFit(float(model.intercept), model.coefficients.toArray())


def standardised_weights(fit: LinearFit, m: Moments) -> np.ndarray:
    """Weights for features and label in units of their deviation. The label is the last column of ``m``."""
    spread = np.sqrt(np.diag(m.comoment))
    return fit.weights * spread[:-1] / spread[-1] if spread[-1] > 0 else np.zeros(len(fit.weights))


def elastic_net_fit(spark: SparkSession, data_dir: str, seed: int = 0, reg_param: float = 0.1, elastic_net: float = MIXING) -> DataFrame:
    """Intercept and weights of the penalised fit on one seed's training side."""
    md = model_data(spark, data_dir)
    train = ml_pipeline.assembled(md.data.where(is_train(seed, RECORD_KEY)), md.features, [md.label])
    fit = fit_elastic_net(train, md.label, reg_param, elastic_net)
    rows = [("intercept", 0, fit.intercept)] + [(c, i + 1, float(w)) for i, (c, w) in enumerate(zip(md.features, fit.weights))]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def regularization_path(spark: SparkSession, data_dir: str, seed: int = 0, reg_params=PENALTIES, elastic_net: float = MIXING) -> DataFrame:
    """Training and test error, and the number of weights in use, as the penalty grows."""
    md = model_data(spark, data_dir, materialize_input=True)
    stats = ex.split_stats(md.data, md.features, md.label, [seed], RECORD_KEY)[seed]
    train = ml_pipeline.assembled(md.data.where(is_train(seed, RECORD_KEY)), md.features, [md.label])
    rows = []
    for penalty in reg_params:
        fit = fit_elastic_net(train, md.label, penalty, elastic_net)
        _, train_rmse, test_rmse = ex.score_split(stats, len(md.features), "raw", None, fit)
        nonzero = int((np.abs(standardised_weights(fit, stats.train)) > 1e-6).sum())
        rows.append((float(penalty), train_rmse, test_rmse, nonzero))
    return spark.createDataFrame(rows, "reg_param double, train_rmse double, test_rmse double, nonzero int")


def tune_penalty_job(
    spark: SparkSession, data_dir: str, output_dir: str, seed: int = 0, reg_params=(0.0, *PENALTIES), elastic_net: float = MIXING
) -> dict[str, str]:
    """Cross-validate the penalties, then refit the best one on all clean records.

    Writes ``penalties`` (mean and deviation of the folds' errors for each penalty) and
    ``model``, which ``scoring.load_model`` reads. Equal errors favour the larger penalty.
    """
    md = model_data(spark, data_dir, materialize_input=True)
    p = len(md.features)
    feat = list(range(p))
    fold = F.floor(split_u(seed, RECORD_KEY) * FOLDS)
    sides = block_moments(md.data, md.features + [md.label], [fold == f for f in range(FOLDS)])
    if any(sides[2 * f].n == 0 for f in range(FOLDS)):
        raise FitError("a fold is empty")
    rows = ml_pipeline.assembled(md.data, md.features, [RECORD_KEY, md.label])

    def fit(penalty: float, train: DataFrame, moments: Moments) -> LinearFit:
        return fit_elastic_net(train, md.label, penalty, elastic_net) if penalty else linalg.least_squares(moments, feat, p)

    results = []
    for penalty in reg_params:
        errors = [fit(penalty, rows.where(fold != f), sides[2 * f + 1]).rmse(sides[2 * f], feat, p) for f in range(FOLDS)]
        results.append((float(penalty), float(np.mean(errors)), float(np.std(errors, ddof=1))))
    best = min(results, key=lambda r: (r[1], -r[0]))[0]
    paths = {"penalties": f"{output_dir}/penalties", "model": f"{output_dir}/model"}
    table = spark.createDataFrame(
        [(*r, r[0] == best) for r in results], "reg_param double, mean_rmse double, stddev_rmse double, chosen boolean"
    )
    table.write.mode("errorifexists").parquet(paths["penalties"])
    save_model(spark, fit(best, rows, block_moments(md.data, md.features + [md.label])[0]), md.features, paths["model"])
    return paths


def tune_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tuning job into a fresh folder and return its table of penalties."""
    return spark.read.parquet(tune_penalty_job(spark, data_dir, scratch_path(spark, "tune-penalty"))["penalties"])
