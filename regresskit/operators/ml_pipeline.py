"""The original job's Spark ML pipeline: assembler, optional scaler and PCA, linear regression.

Columns are aliased to safe names before assembling, so names with spaces or
dots work. The pipeline is Spark ML's own, fitted with ``Pipeline.fit``; it
is the reference point for the moment-based trials, whose fits are exact on
collinear features where this pipeline's solver may stop at its iteration cap.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import PCA, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame

from regresskit.functions.columns import col
from regresskit.operators.linalg import independent_columns
from regresskit.operators.moments import block_moments

FEATURES = "features"


def safe_names(features: list[str]) -> dict[str, str]:
    return {c: f"f{i}" for i, c in enumerate(features)}


def build_pipeline(
    features: list[str],
    label: str,
    variant: str = "raw",
    k: int = 3,
    max_iter: int = 20,
    elastic_net: float = 0.8,
    reg_param: float = 0.0,
    tol: float = 1e-6,
) -> Pipeline:
    """Stages for ``raw`` (assemble, fit), ``scaled`` (assemble, scale, fit) or ``pca`` (assemble, scale, PCA, fit)."""
    names = list(safe_names(features).values())
    stages = [VectorAssembler(inputCols=names, outputCol=FEATURES, handleInvalid="error")]
    model_input = FEATURES
    if variant in ("scaled", "pca"):
        stages.append(StandardScaler(inputCol=FEATURES, outputCol="features_scale", withMean=True, withStd=True))
        model_input = "features_scale"
    if variant == "pca":
        stages.append(PCA(inputCol="features_scale", outputCol="features_pca", k=k))
        model_input = "features_pca"
    if variant not in ("raw", "scaled", "pca"):
        raise ValueError(f"unknown variant {variant!r}")
    stages.append(
        LinearRegression(
            featuresCol=model_input, labelCol=label, maxIter=max_iter, elasticNetParam=elastic_net,
            regParam=reg_param, fitIntercept=True, tol=tol,
        )
    )
    return Pipeline(stages=stages)


def aliased(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    names = safe_names(features)
    return df.select(*[col(c) for c in keep], *[col(c).cast("double").alias(a) for c, a in names.items()])


def assembled(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns and all features as one vector."""
    names = list(safe_names(features).values())
    vectors = VectorAssembler(inputCols=names, outputCol=FEATURES, handleInvalid="error").transform(aliased(df, features, keep))
    return vectors.select(*[col(c) for c in keep], FEATURES)


def signed_log(features: list[str]) -> SQLTransformer:
    """A stage that replaces each feature x by sign(x) * ln(1 + |x|)."""
    names = safe_names(features).values()
    logs = ", ".join(f"signum({n}) * log1p(abs({n})) AS {n}" for n in names)
    return SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(names)}), {logs} FROM __THIS__")


def split_leading(pipeline: Pipeline, features: list[str]) -> tuple[PipelineModel, Pipeline]:
    """The leading stages that learn nothing and treat every row by itself, and all others.

    Only ``signed_log`` and assemblers count: another SQL stage may combine rows, so it
    must not see both sides of a split while a model is fitted.
    """
    stages, own = pipeline.getStages(), signed_log(features).getStatement()
    count = 0
    while isinstance(stages[count], VectorAssembler) or isinstance(stages[count], SQLTransformer) and stages[count].getStatement() == own:
        count += 1
    return PipelineModel(stages[:count]), Pipeline(stages=stages[count:])


def check_regression(pipeline: Pipeline) -> None:
    stages = pipeline.getStages()
    if not stages or not isinstance(stages[-1], LinearRegression):
        raise ValueError("the last stage must be a linear regression")


def pipeline_trial(train: DataFrame, test: DataFrame, features: list[str], label: str, pipeline: Pipeline):
    """Fit ``pipeline`` on ``train`` and return (model, training RMSE, test RMSE)."""
    check_regression(pipeline)
    if train.isEmpty() or test.isEmpty():
        raise ValueError("both sides of the split must hold rows")
    model = pipeline.fit(aliased(train, features, [label]))
    ev = RegressionEvaluator(metricName="rmse", labelCol=label, predictionCol="prediction")
    train_rmse = float(model.stages[-1].summary.rootMeanSquaredError)
    test_rmse = float(ev.evaluate(model.transform(aliased(test, features, [label]))))
    return model, train_rmse, test_rmse


def fit_glm(train: DataFrame, features: list[str], label: str, family: str = "gaussian", link: str = "identity") -> PipelineModel:
    """Fit a generalised linear model; the result transforms tables made by ``aliased``.

    The solver needs features of full rank and similar scale. Columns that are exact
    linear combinations of earlier ones are left out, which leaves fitted values as
    they are, and the others are standardised.
    """
    kept = independent_columns(block_moments(train, features)[0], list(range(len(features))))
    names = list(safe_names(features).values())
    stages = [
        VectorAssembler(inputCols=[names[i] for i in kept], outputCol=FEATURES, handleInvalid="error"),
        StandardScaler(inputCol=FEATURES, outputCol="features_scale", withMean=True, withStd=True),
        GeneralizedLinearRegression(family=family, link=link, featuresCol="features_scale", labelCol=label, maxIter=100, tol=1e-9),
    ]
    return Pipeline(stages=stages).fit(aliased(train, features, [label]))


def pca_explained_variance(model) -> list[float]:
    """Shares of variance of the kept components, from a fitted ``pca`` pipeline."""
    return [float(v) for v in model.stages[-2].explainedVariance.toArray()]
