"""Regression on numeric statistics of documents.

A stand-in for the article table built from free text: four statistics per
document (log token count, distinct-token ratio, log line count, digit
ratio) predict the log of its character count. The holdout experiment and
its components run exactly as on articles, split on ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regresskit.operators import linalg
from regresskit.operators import text_stats
from regresskit.plans import experiment as ex
from regresskit.sources.tables import read_table

DOC_KEY = "doc_id"


def doc_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_stats.doc_features(read_table(spark, data_dir, "documents"))


def doc_holdout_raw(spark: SparkSession, data_dir: str, seeds=ex.DEFAULT_SEEDS) -> DataFrame:
    """Raw least squares on the document statistics for seeds 0 to 9, from one pass.

    All seeds' training and test statistics come from the same scan of the
    text statistics, so the documents are tokenised once.
    """
    data = doc_features(spark, data_dir)
    feats, label = text_stats.DOC_FEATURES, text_stats.DOC_LABEL
    stats = ex.split_stats(data, feats, label, seeds, DOC_KEY)
    rows = []
    for s in seeds:
        _, tr, te = ex.score_split(stats[s], len(feats), "raw", None)
        rows.append((s, stats[s].train.n, stats[s].test.n, tr, te))
    return spark.createDataFrame(rows, "seed int, n_train bigint, n_test bigint, train_rmse double, test_rmse double")


def doc_pca_explained_variance(spark: SparkSession, data_dir: str, seed: int = 0, k: int = 3) -> DataFrame:
    """Eigenvalues and variance shares of the standardised training statistics."""
    data = doc_features(spark, data_dir)
    feats, label = text_stats.DOC_FEATURES, text_stats.DOC_LABEL
    train = ex.split_stats(data, feats, label, [seed], DOC_KEY)[seed].train
    comp = linalg.principal_components(train, list(range(len(feats))))
    linalg.check_components(comp, k)
    rows = [(j + 1, float(comp.eigenvalues[j]), float(comp.eigenvalues[j] / comp.trace)) for j in range(k)]
    return spark.createDataFrame(rows, "component int, eigenvalue double, ratio double")
