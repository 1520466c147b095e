"""Streaming jobs run over a stored table from start to end, returning their final tables.

Each function replays a table as a file stream into fresh output and
checkpoint folders under the checkpoint root, runs the stream until the
source is exhausted and returns what the stream produced. A stream started
again on the same folders resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regresskit.plans import scoring
from regresskit.plans import state_table
from regresskit.session import scratch_path
from regresskit.sources.tables import table_path
from regresskit.streaming import jobs


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/output", f"{root}/checkpoint"


def stream_dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "stream-dedupe")
    jobs.dedupe_records_stream(spark, table_path(data_dir, "articles"), out, cp)
    return spark.read.parquet(out)


def stream_latest_article_state(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "stream-latest")
    jobs.latest_article_state_stream(spark, table_path(data_dir, "articles"), out, cp)
    return state_table.read_state(spark, out)


def stream_score_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and keep the model in batch, then score the fresh articles as a stream."""
    model_root = scratch_path(spark, "fresh-model")
    fit, features = scoring.fit_all(spark, data_dir)
    model_path = scoring.save_model(spark, fit, features, f"{model_root}/model")
    out, cp = _folders(spark, "stream-score")
    jobs.score_fresh_stream(spark, table_path(data_dir, "fresh_articles"), model_path, out, cp)
    return spark.read.parquet(out)


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "stream-ingest")
    paths = jobs.ingest_exports_stream(spark, table_path(data_dir, "article_exports"), out, cp)
    return jobs.ingested_table(spark, paths)


def stream_running_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "stream-profile")
    jobs.running_profile_stream(spark, table_path(data_dir, "articles"), out, cp)
    return jobs.latest_snapshot(spark, out).orderBy("position")


def stream_running_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "stream-quartiles")
    jobs.running_quartiles_stream(spark, table_path(data_dir, "articles"), out, cp)
    return jobs.latest_snapshot(spark, out).orderBy("position")


def stream_label_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "stream-label-cov")
    jobs.label_covariance_stream(spark, table_path(data_dir, "articles"), out, cp)
    return jobs.latest_snapshot(spark, out)
