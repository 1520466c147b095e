"""Why test errors jump: which records move the model, how a robust fit compares, what chance does."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regresskit.functions.columns import col, is_train
from regresskit.operators import prepare as prep
from regresskit.operators.bootstrap import bootstrap_fit
from regresskit.operators.linalg import FitError
from regresskit.operators.moments import block_moments
from regresskit.operators.robust import EPSILON, fit_robust, robust_errors
from regresskit.operators.whitening import whiten
from regresskit.plans import experiment as ex
from regresskit.plans.article_data import model_data
from regresskit.session import scratch_path

#: A record whose leverage is this close to 1 alone determines its prediction.
ALONE = 1e-9
REPLICATES = 200


def influence(data: DataFrame, features: list[str], label: str, keys: list[str]) -> DataFrame:
    """How much each row moves the least-squares fit on all of them.

    Columns: ``keys``, leverage, left_out_residual and cooks_distance. No model is refitted:
    in whitened coordinates a row's leverage is its squared length, and what leaving it
    out changes follows from leverage and residual. Both are null where no other row
    determines the prediction. Rows must be complete; ``data`` is read twice.
    """
    p = len(features)
    m = block_moments(data, [*features, label])[0]
    if m.n == 0:
        raise FitError("there are no rows to fit")
    space = whiten(m, list(range(p)))
    parameters = space.rank + 1
    if m.n <= parameters:
        raise FitError(f"{m.n} rows do not leave a residual beside {parameters} parameters")
    weights = space.basis.T @ (m.comoment[:p, p] / m.n / space.scale)
    variance = max(m.comoment[p, p] - m.n * weights @ weights, 0) / (m.n - parameters)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch.iloc[:, len(keys) :].to_numpy(float)
            q = space.coordinates(x[:, :p])
            leverage = np.minimum((1 + (q * q).sum(1)) / m.n, 1)
            with np.errstate(divide="ignore", invalid="ignore"):
                left_out = np.where(leverage < 1 - ALONE, (x[:, p] - m.mean[p] - q @ weights) / (1 - leverage), np.nan)
                distance = left_out**2 * leverage / (parameters * variance)
            yield batch.iloc[:, : len(keys)].assign(leverage=leverage, left_out_residual=left_out, cooks_distance=distance)

    rows = data.select(*map(col, keys), *[col(c).cast("double").alias(f"x{i}") for i, c in enumerate([*features, label])])
    kinds = [f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys]
    measured = rows.mapInPandas(measure, ", ".join([*kinds, "leverage double, left_out_residual double, cooks_distance double"]))
    present = [F.nanvl(c, F.lit(None)).alias(c) for c in ("left_out_residual", "cooks_distance")]
    return measured.select(*map(col, keys), "leverage", *present)


def influential_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leverage, left-out residual and Cook's distance of every valid record."""
    md = model_data(spark, data_dir, materialize_input=True)
    return influence(md.data, md.features, md.label, [prep.RECORD_KEY, prep.ARTICLE_KEY])


def robust_fit(spark: SparkSession, data_dir: str, seeds=ex.DEFAULT_SEEDS, epsilon: float = EPSILON) -> DataFrame:
    """Errors of the repeated holdout when extreme share counts hardly move the fit."""
    md = model_data(spark, data_dir, materialize_input=True)
    splits = [is_train(s, prep.RECORD_KEY) for s in seeds]
    fits = fit_robust(md.data, md.features, md.label, splits, epsilon)
    rows = []
    for seed, fit, (train, test) in zip(seeds, fits, robust_errors(md.data, md.features, md.label, splits, fits), strict=True):
        if test.n == 0:
            raise FitError(f"seed {seed}: the split left no test rows")
        scored = (None, None) if test.undetermined else (test.rmse, test.mae)
        rows.append((seed, train.n, test.n, fit.scale, train.rmse, scored[0], train.mae, scored[1]))
    return spark.createDataFrame(
        rows, "seed int, n_train bigint, n_test bigint, scale double, train_rmse double, test_rmse double, "
        "train_mae double, test_mae double",
    )


def bootstrap_errors_job(spark: SparkSession, data_dir: str, output_dir: str, replicates: int = REPLICATES) -> dict[str, str]:
    """Refit the model on random reweightings of the valid records.

    Writes ``replicates`` (the errors of each) and ``intervals`` (between which values the
    central 95% of both errors lie).
    """
    md = model_data(spark, data_dir, materialize_input=True)
    found = bootstrap_fit(md.data, md.features, md.label, prep.RECORD_KEY, replicates)
    paths = {name: f"{output_dir}/{name}" for name in ("replicates", "intervals")}
    table = spark.createDataFrame(
        found, "replicate int, n_drawn bigint, n_left_out bigint, train_rmse double, left_out_rmse double"
    )
    table.write.mode("errorifexists").parquet(paths["replicates"])
    rows = []
    for name, at in (("train_rmse", 3), ("left_out_rmse", 4)):
        errors = [r[at] for r in found if r[at] is not None]
        low, high = map(float, np.quantile(errors, [0.025, 0.975])) if errors else (None, None)
        rows.append((name, len(errors), low, high))
    intervals = spark.createDataFrame(rows, "error string, replicates int, low double, high double")
    intervals.write.mode("errorifexists").parquet(paths["intervals"])
    return paths


def bootstrap_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bootstrap job into a fresh folder and return the errors of its replicates."""
    return spark.read.parquet(bootstrap_errors_job(spark, data_dir, scratch_path(spark, "bootstrap"))["replicates"])
