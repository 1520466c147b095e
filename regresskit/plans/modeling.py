"""Model jobs on the clean article table: trials, components, coefficients, scores.

Every job here reads ``valid_articles`` and splits it with the keyed hash
split on ``record_id`` (or on ``article_id`` where stated). Fits come from
the sufficient statistics of one data pass (see ``plans.experiment``), so the
number of passes per job is the number of distinct seeds it needs, and
variants or parameter sweeps on one seed share a pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regresskit.functions.columns import col, is_train
from regresskit.operators import linalg, ml_pipeline
from regresskit.operators import prepare as prep
from regresskit.operators.linalg import FitError, LinearFit
from regresskit.plans import experiment as ex
from regresskit.plans.article_data import ModelData, articles, model_data
from regresskit.session import scratch_path

SEEDS = ex.DEFAULT_SEEDS
RECORD = prep.RECORD_KEY
# Columns that are exact linear combinations of others and the intercept:
# the weekday flags sum to one, is_weekend is saturday plus sunday, and the
# topic weights sum to one.
REDUNDANT_FEATURES = ("is_weekend", "weekday_is_sunday", "lda_04")


def _single_row(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def predictor(fit: LinearFit, features: list[str]) -> Column:
    """The fitted value ``intercept + sum w_j x_j`` as a Spark expression."""
    expr = F.lit(float(fit.intercept))
    for w, c in zip(fit.weights, features):
        if w != 0.0:
            expr = expr + F.lit(float(w)) * col(c).cast("double")
    return expr


def _trial_rows(results, with_k: bool = False):
    if with_k:
        return [(r.seed, r.k, r.n_train, r.n_test, r.train_rmse, r.test_rmse, r.time_ms) for r in results]
    return [(r.seed, r.n_train, r.n_test, r.train_rmse, r.test_rmse, r.time_ms) for r in results]


TRIAL_ROW = "seed int, n_train bigint, n_test bigint, train_rmse double, test_rmse double, time_ms bigint"
TRIAL_ROW_K = "seed int, k int, n_train bigint, n_test bigint, train_rmse double, test_rmse double, time_ms bigint"


def _trial(spark: SparkSession, data_dir: str, variant: str, seed: int, k: int | None):
    md = model_data(spark, data_dir)
    return ex.holdout_trial(md.data, md.features, md.label, seed, variant, k, RECORD)


def holdout_trial(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """One raw least-squares trial: split, fit on training rows, score both sides."""
    return _single_row(spark, _trial_rows([_trial(spark, data_dir, "raw", seed, None)]), TRIAL_ROW)


def holdout_scaled(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """One trial with features standardised on the training side."""
    return _single_row(spark, _trial_rows([_trial(spark, data_dir, "scaled", seed, None)]), TRIAL_ROW)


def holdout_pca(spark: SparkSession, data_dir: str, seed: int = 0, k: int = 3) -> DataFrame:
    """One trial on the k leading principal component scores."""
    return _single_row(spark, _trial_rows([_trial(spark, data_dir, "pca", seed, k)], True), TRIAL_ROW_K)


def _write_trials(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def repeated_holdout(spark: SparkSession, data_dir: str, seeds=SEEDS) -> DataFrame:
    """Raw trials for seeds 0 to 9 from one scan of the clean records; the trial table is written."""
    md = model_data(spark, data_dir)
    results = ex.repeated_holdout(md.data, md.features, md.label, seeds, "raw", None, RECORD)
    df = _single_row(spark, _trial_rows(results), TRIAL_ROW)
    return _write_trials(spark, df, "repeated-holdout")


def _train_stats(md: ModelData, seed: int):
    return ex.split_stats(md.data, md.features, md.label, [seed], RECORD)[seed]


def standardize_stats(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Training mean and sample standard deviation of each feature."""
    md = model_data(spark, data_dir)
    tr = _train_stats(md, seed).train
    st = linalg.standardizer(tr, list(range(len(md.features))))
    rows = [(i + 1, c, st.n, float(st.mean[i]), float(st.sd[i])) for i, c in enumerate(md.features)]
    return spark.createDataFrame(rows, "position int, column string, n bigint, mean double, stddev double")


def _components(spark: SparkSession, data_dir: str, seed: int):
    md = model_data(spark, data_dir)
    stats = _train_stats(md, seed)
    comp = linalg.principal_components(stats.train, list(range(len(md.features))))
    return md, stats, comp


def pca_loadings(spark: SparkSession, data_dir: str, seed: int = 0, k: int = 3) -> DataFrame:
    """Unit loadings of the k leading components, first non-negligible entry positive."""
    md, _, comp = _components(spark, data_dir, seed)
    linalg.check_components(comp, k)
    rows = [
        (j + 1, i + 1, c, float(comp.vectors[i, j])) for j in range(k) for i, c in enumerate(md.features)
    ]
    return spark.createDataFrame(rows, "component int, position int, column string, loading double")


def pca_explained_variance(spark: SparkSession, data_dir: str, seed: int = 0, k: int = 3) -> DataFrame:
    """Eigenvalue and share of the standardised variance of each kept component."""
    md, _, comp = _components(spark, data_dir, seed)
    linalg.check_components(comp, k)
    rows = [(j + 1, float(comp.eigenvalues[j]), float(comp.eigenvalues[j] / comp.trace)) for j in range(k)]
    return spark.createDataFrame(rows, "component int, eigenvalue double, ratio double")


def pca_spectrum(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """All eigenvalues, their shares and the cumulative share."""
    md, _, comp = _components(spark, data_dir, seed)
    ratios = comp.eigenvalues / comp.trace
    cum = np.cumsum(ratios)
    cum[-1] = 1.0 if abs(cum[-1] - 1.0) < 1e-9 else cum[-1]
    rows = [(j + 1, float(comp.eigenvalues[j]), float(ratios[j]), float(cum[j])) for j in range(len(ratios))]
    return spark.createDataFrame(rows, "component int, eigenvalue double, ratio double, cumulative double")


def pca_model_coefficients(spark: SparkSession, data_dir: str, seed: int = 0, k: int = 3) -> DataFrame:
    """Intercept and weights of the least-squares fit on the k component scores."""
    md, stats, comp = _components(spark, data_dir, seed)
    fit = linalg.pca_least_squares(stats.train, list(range(len(md.features))), len(md.features), k, comp)
    rows = [("intercept", fit.extra["score_intercept"])] + [
        (f"pc{j + 1}", float(w)) for j, w in enumerate(fit.extra["score_weights"])
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def pca_k_sweep(spark: SparkSession, data_dir: str, seed: int = 0, ks=range(1, 11)) -> DataFrame:
    """Errors of the pca variant for each k, sharing one pass and one decomposition."""
    md, stats, comp = _components(spark, data_dir, seed)
    p = len(md.features)
    rows = []
    for k in ks:
        fit = linalg.pca_least_squares(stats.train, list(range(p)), p, k, comp)
        _, tr, te = ex.score_split(stats, p, "pca", k, fit)
        rows.append((int(k), tr, te))
    return spark.createDataFrame(rows, "k int, train_rmse double, test_rmse double")


def _coefficient_rows(fit: LinearFit, features: list[str]):
    return [("intercept", 0, float(fit.intercept))] + [
        (c, i + 1, float(w)) for i, (c, w) in enumerate(zip(features, fit.weights))
    ]


COEF_SCHEMA = "term string, position int, coefficient double"


def raw_model_coefficients(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The raw fit's intercept and weights on all 55 features.

    The features are exactly collinear, so the weights are not unique; these
    are the minimum-norm weights in the standardised scale, which give the
    unique fitted values.
    """
    md = model_data(spark, data_dir)
    stats = _train_stats(md, seed)
    fit = linalg.least_squares(stats.train, list(range(len(md.features))), len(md.features))
    return spark.createDataFrame(_coefficient_rows(fit, md.features), COEF_SCHEMA)


def model_coefficients_full_rank(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Unique weights on the features with the exactly redundant columns removed."""
    md = model_data(spark, data_dir)
    feats = [c for c in md.features if c not in REDUNDANT_FEATURES]
    stats = ex.split_stats(md.data, feats, md.label, [seed], RECORD)[seed]
    fit = linalg.least_squares_full_rank(stats.train, list(range(len(feats))), len(feats))
    return spark.createDataFrame(_coefficient_rows(fit, feats), COEF_SCHEMA)


def _raw_fit(md: ModelData, seed: int):
    stats = _train_stats(md, seed)
    if stats.train.n == 0 or stats.test.n == 0:
        raise FitError(f"seed {seed}: a side of the split is empty")
    return linalg.least_squares(stats.train, list(range(len(md.features))), len(md.features))


def _scored_test_rows(md: ModelData, seed: int) -> DataFrame:
    fit = _raw_fit(md, seed)
    test = md.data.where(~is_train(seed, RECORD))
    pred = predictor(fit, md.features)
    return test.select(
        RECORD, prep.ARTICLE_KEY, prep.LABEL, pred.alias("prediction")
    ).withColumn("residual", F.col(prep.LABEL) - F.col("prediction"))


def predict_test_rows(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Each held-out record's prediction and residual under the raw training fit."""
    md = model_data(spark, data_dir)
    return _scored_test_rows(md, seed).drop(prep.ARTICLE_KEY)


def largest_test_residuals(spark: SparkSession, data_dir: str, seed: int = 0, n: int = 20) -> DataFrame:
    """The n held-out records with the largest absolute residual (top-n, not a sort)."""
    md = model_data(spark, data_dir)
    scored = _scored_test_rows(md, seed)
    order = [F.abs("residual").desc(), F.col(RECORD).asc()]
    top = scored.orderBy(*order).limit(n)
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.alias("rank"), RECORD, prep.ARTICLE_KEY, prep.LABEL, "prediction", "residual")


def _rmse(df: DataFrame, label: str, prediction: str = "prediction") -> float:
    v = df.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))).first()[0]
    return float(v)


def fit_glm_gaussian(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Spark ML's generalised linear model (Gaussian, identity link) in one raw trial.

    Its fitted values are those of least squares on all features.
    """
    md = model_data(spark, data_dir, materialize_input=True)
    train = md.data.where(is_train(seed, RECORD))
    test = md.data.where(~is_train(seed, RECORD))
    model = ml_pipeline.fit_glm(train, md.features, md.label)
    tr, te = (_rmse(model.transform(ml_pipeline.aliased(side, md.features, [md.label])), md.label) for side in (train, test))
    return spark.createDataFrame([(seed, tr, te)], "seed int, train_rmse double, test_rmse double")


def fit_linear_max_iter_20(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The original job's Spark ML linear regression: maxIter 20, elasticNetParam 0.8, regParam 0.

    With no penalty the mixing parameter has no effect. On exactly collinear
    features Spark's normal-equation solver falls back to an iterative one
    that the iteration cap can stop early, so its errors may differ slightly
    from the exact least-squares trial; ``exact_test_rmse`` shows the gap.
    """
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.regression import LinearRegression

    md = model_data(spark, data_dir, materialize_input=True)
    data = ml_pipeline.assembled(md.data, md.features, [RECORD, md.label])
    train = data.where(is_train(seed, RECORD))
    test = data.where(~is_train(seed, RECORD))
    lr = LinearRegression(maxIter=20, elasticNetParam=0.8, fitIntercept=True, labelCol=prep.LABEL, featuresCol="features")
    model = lr.fit(train)
    train_rmse = float(model.summary.rootMeanSquaredError)
    ev = RegressionEvaluator(metricName="rmse", labelCol=prep.LABEL, predictionCol="prediction")
    test_rmse = float(ev.evaluate(model.transform(test)))
    exact = ex.holdout_trial(md.data, md.features, md.label, seed, "raw", None, RECORD)
    rows = [(seed, exact.n_train, exact.n_test, train_rmse, test_rmse, int(model.summary.totalIterations), exact.train_rmse, exact.test_rmse)]
    return spark.createDataFrame(
        rows,
        "seed int, n_train bigint, n_test bigint, train_rmse double, test_rmse double, iterations int, exact_train_rmse double, exact_test_rmse double",
    )


STANDARD_VARIANTS = (("raw", None), ("scaled", None), ("pca", 3))


def compare_variants(spark: SparkSession, data_dir: str, seeds=SEEDS) -> DataFrame:
    """Trials of raw, scaled and pca (k = 3) on the same seeded splits, from one scan."""
    md = model_data(spark, data_dir)
    results = ex.compare_variants(md.data, md.features, md.label, STANDARD_VARIANTS, seeds, RECORD)
    return ex.trials_frame(spark, results)


def variant_summary_of(trials: DataFrame) -> DataFrame:
    """Per variant: count, mean, median, stddev, min and max of test error, and mean training error."""
    return trials.groupBy("variant", "k").agg(
        F.count("test_rmse").alias("n"),
        F.avg("test_rmse").alias("mean"),
        F.median("test_rmse").alias("median"),
        F.stddev_samp("test_rmse").alias("stddev"),
        F.min("test_rmse").alias("min"),
        F.max("test_rmse").alias("max"),
        F.avg("train_rmse").alias("mean_train_rmse"),
    )


def compare_variants_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, seeds=SEEDS) -> DataFrame:
    """Write the trial table and the variant summary; return the trial table."""
    out = output_dir or scratch_path(spark, "compare-variants")
    trials = compare_variants(spark, data_dir, seeds)
    trials.write.mode("errorifexists").parquet(f"{out}/trials")
    written = spark.read.parquet(f"{out}/trials")
    variant_summary_of(written).write.mode("errorifexists").parquet(f"{out}/variant_summary")
    return written


def variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "compare-variants")
    compare_variants_job(spark, data_dir, out)
    return spark.read.parquet(f"{out}/variant_summary")


def variant_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed by seed: raw, scaled and pca test errors and what scaling and PCA change."""
    trials = compare_variants_job(spark, data_dir)
    piv = trials.groupBy("seed").pivot("variant", ["raw", "scaled", "pca"]).agg(
        F.first("test_rmse").alias("test"), F.first("train_rmse").alias("train")
    )
    return piv.select(
        "seed",
        F.col("raw_test").alias("raw_test_rmse"),
        F.col("scaled_test").alias("scaled_test_rmse"),
        F.col("pca_test").alias("pca_test_rmse"),
        (F.col("scaled_test") - F.col("raw_test")).alias("scaled_minus_raw"),
        (F.col("pca_train") - F.col("raw_train")).alias("pca_minus_raw_train"),
    )


def holdout_latest_articles(spark: SparkSession, data_dir: str, seeds=SEEDS) -> DataFrame:
    """Raw trials on one observation per article (its latest crawl), split by article."""
    src = articles(spark, data_dir)
    feats = prep.feature_columns(src)
    latest = prep.latest_per_key(src)
    data = latest.where(prep.valid_condition(feats)).select(
        RECORD, prep.ARTICLE_KEY, *[col(c) for c in feats], prep.safe_log(prep.SHARES).alias(prep.LABEL)
    )
    results = ex.repeated_holdout(data, feats, prep.LABEL, seeds, "raw", None, prep.ARTICLE_KEY)
    return spark.createDataFrame(_trial_rows(results), TRIAL_ROW)


def ml_pipeline_trial(spark: SparkSession, data_dir: str, seed: int = 0, k: int = 3) -> DataFrame:
    """The original Spark ML pipeline, every variant, on one seed beside the exact trials.

    Both use the keyed split of the clean records. ``exact_*`` columns are the
    moment-based fits; the pipeline's solver is capped at 20 iterations, so on
    collinear features its errors can sit slightly above the exact ones.
    """
    md = model_data(spark, data_dir, materialize_input=True)
    train = md.data.where(is_train(seed, RECORD))
    test = md.data.where(~is_train(seed, RECORD))
    exact = {r.variant: r for r in ex.compare_variants(md.data, md.features, md.label, STANDARD_VARIANTS, [seed], RECORD)}
    rows = []
    for variant, kk in STANDARD_VARIANTS:
        _, tr, te = ml_pipeline.pipeline_trial(
            train, test, md.features, md.label, ml_pipeline.build_pipeline(md.features, md.label, variant, kk or k)
        )
        e = exact[variant]
        rows.append((variant, kk, seed, tr, te, e.train_rmse, e.test_rmse))
    return spark.createDataFrame(
        rows,
        "variant string, k int, seed int, train_rmse double, test_rmse double, exact_train_rmse double, exact_test_rmse double",
    )
