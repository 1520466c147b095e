"""Fitting on all clean articles and scoring new ones; resumable experiments.

The fitted model is stored as a small table of terms and coefficients, so a
batch job, a stream or a later run can load it and score with a plain column
expression.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regresskit.functions.columns import col, is_missing
from regresskit.operators import linalg
from regresskit.operators import prepare as prep
from regresskit.operators.linalg import LinearFit
from regresskit.operators.moments import block_moments
from regresskit.plans import experiment as ex
from regresskit.plans.article_data import model_data
from regresskit.session import scratch_path
from regresskit.sources.tables import read_table

FRESH_KEY = "fresh_id"


def fit_all(spark: SparkSession, data_dir: str) -> tuple[LinearFit, list[str]]:
    """Least squares of nl_shares on F over every valid record (no split)."""
    md = model_data(spark, data_dir)
    m = block_moments(md.data, md.features + [md.label])[0]
    fit = linalg.least_squares(m, list(range(len(md.features))), len(md.features))
    return fit, md.features


def save_model(spark: SparkSession, fit: LinearFit, features: list[str], path: str) -> str:
    rows = [("intercept", 0, float(fit.intercept))] + [(c, i + 1, float(w)) for i, (c, w) in enumerate(zip(features, fit.weights))]
    spark.createDataFrame(rows, "term string, position int, coefficient double").coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def load_model(spark: SparkSession, path: str) -> tuple[LinearFit, list[str]]:
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"])
    intercept = rows[0]["coefficient"]
    features = [r["term"] for r in rows[1:]]
    weights = np.array([r["coefficient"] for r in rows[1:]])
    return LinearFit(intercept, weights), features


def prediction(fit: LinearFit, features: list[str]) -> Column:
    """Fitted log shares; null when any feature is null or NaN."""
    expr = F.lit(float(fit.intercept))
    for w, c in zip(fit.weights, features):
        if w != 0.0:
            expr = expr + F.lit(float(w)) * col(c).cast("double")
    missing = F.lit(False)
    for c in features:
        missing = missing | is_missing(c)
    return F.when(~missing, expr)


def score(fresh: DataFrame, fit: LinearFit, features: list[str]) -> DataFrame:
    pred = prediction(fit, features)
    return fresh.select(
        FRESH_KEY, prep.ARTICLE_KEY, "received_at", pred.alias("predicted_ln_shares")
    ).withColumn("predicted_shares", F.exp("predicted_ln_shares"))


def score_fresh_job(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Fit once, keep the model, and write predictions for every distinct fresh article."""
    fit, features = fit_all(spark, data_dir)
    paths = {"model": f"{output_dir}/model", "predictions": f"{output_dir}/predictions"}
    save_model(spark, fit, features, paths["model"])
    fresh = prep.dedupe_records(read_table(spark, data_dir, "fresh_articles"), FRESH_KEY)
    score(fresh, fit, features).write.mode("errorifexists").parquet(paths["predictions"])
    return paths


def score_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = score_fresh_job(spark, data_dir, scratch_path(spark, "score-fresh"))
    return spark.read.parquet(paths["predictions"])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def saved_trial_folders(spark: SparkSession, root: str) -> list[str]:
    """Completed trial folders (those with Spark's ``_SUCCESS`` marker) under ``root``."""
    fs, hroot, jvm = _hadoop_fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        p = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            out.append(p.toString())
    return sorted(out)


def read_saved_trials(spark: SparkSession, root: str) -> DataFrame | None:
    folders = saved_trial_folders(spark, root)
    if not folders:
        return None
    return spark.read.schema(ex.TRIAL_SCHEMA).parquet(*folders)


def resume_holdout(
    spark: SparkSession,
    data_dir: str,
    results_root: str,
    variant: str = "raw",
    k: int | None = 3,
    seeds=ex.DEFAULT_SEEDS,
    stop_after: int | None = None,
) -> DataFrame:
    """Repeated holdout that saves each finished trial at once and skips saved seeds.

    Each trial row is written to its own new folder; Spark's commit protocol
    writes ``_SUCCESS`` last, so a folder without it is a half-written trial
    that never counts. A restart lists the completed folders, runs only the
    missing seeds and never rewrites or deletes a saved row. ``stop_after``
    ends the run after that many new trials (to exercise a restart).
    """
    saved = read_saved_trials(spark, results_root)
    done = set()
    if saved is not None:
        done = {(r["variant"], r["seed"]) for r in saved.select("variant", "seed").collect()}
    todo = [s for s in seeds if (variant, s) not in done]
    if todo:
        md = model_data(spark, data_dir, materialize_input=True)
        count = 0
        for s in todo:
            r = ex.holdout_trial(md.data, md.features, md.label, s, variant, k, prep.RECORD_KEY)
            folder = f"{results_root}/trial-{variant}-{s}-{uuid.uuid4().hex}"
            ex.trials_frame(spark, [r]).coalesce(1).write.mode("errorifexists").parquet(folder)
            count += 1
            if stop_after is not None and count >= stop_after:
                break
    out = read_saved_trials(spark, results_root)
    return out.where(F.col("variant") == variant)


def resume_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resume_holdout(spark, data_dir, scratch_path(spark, "resume-holdout"))
