"""Shared loading of the article table and its model input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from regresskit.operators.prepare import LABEL, feature_columns, model_input, numeric_columns
from regresskit.session import materialize
from regresskit.sources.tables import read_table


@dataclass
class ModelData:
    """The clean, narrow experiment input."""

    data: DataFrame
    features: list[str]
    label: str


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def measure_columns(df: DataFrame) -> list[str]:
    """timedelta, the feature columns and shares: every numeric non-key column."""
    return numeric_columns(df)


def model_data(spark: SparkSession, data_dir: str, materialize_input: bool = False) -> ModelData:
    """``valid_articles`` narrowed to keys, features and label.

    With ``materialize_input`` the narrow table is written once under the
    checkpoint folder, so jobs that scan it several times read compact
    Parquet instead of repeating the de-duplication shuffle.
    """
    src = articles(spark, data_dir)
    feats = feature_columns(src)
    data = model_input(src, feats)
    if materialize_input:
        data = materialize(data, "model-input")
    return ModelData(data, feats, LABEL)
