"""Turns raw documents into a training mix, in stages that each write their result.

A stage takes the documents that the one before it kept. Its result is written as
Parquet under the shared checkpoint folder and read again, so a stage that fails can
be repeated without those before it. The last stage returns the mix: how many words
of each remaining document a training run should use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regresskit.llm import decontaminate, exact_dedup, jaccard_join, mixture, quality
from regresskit.session import materialize
from regresskit.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.drop_poor(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of several documents with the same text, whatever their white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    return jaccard_join.drop_similar(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Decide how much of each document the weighted mix of sources uses."""
    return mixture.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
