"""Exploration jobs: column profiles, covariances and the one-table report.

Each profile or covariance counts every crawl record once (replays are
de-duplicated first). The numeric columns are timedelta, the feature columns
and shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regresskit.operators import prepare as prep
from regresskit.operators import stats
from regresskit.plans.article_data import articles, measure_columns
from regresskit.session import scratch_path, stored
from regresskit.sources.tables import read_table

EMBEDDING_DIMS = 64


def _records(spark: SparkSession, data_dir: str):
    src = articles(spark, data_dir)
    return src, prep.dedupe_records(src), measure_columns(src)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile (count, mean, stddev, min, quartiles, max) of every numeric column."""
    src, records, cols = _records(spark, data_dir)
    with stored(records.select(*cols), "profile-input") as rows:
        return stats.profile(rows, cols, exact=True)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile with sketch-based quartiles (rank error at most 0.01% of count)."""
    src, records, cols = _records(spark, data_dir)
    with stored(records.select(*cols), "profile-input") as rows:
        return stats.profile(rows, cols, exact=False)


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete sample covariance of every ordered pair of numeric columns."""
    src, records, cols = _records(spark, data_dir)
    return stats.covariance_matrix(records.select(*cols), cols)


def label_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric column's covariance with shares, shares itself included."""
    src, records, cols = _records(spark, data_dir)
    return stats.label_covariance(records.select(*cols), cols, prep.SHARES)


def abs_label_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.abs_covariance(label_covariance(spark, data_dir))


def min_abs_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column whose covariance with shares is smallest in absolute value."""
    return stats.min_abs_covariance(abs_label_covariance(spark, data_dir))


def embedding_columns(embeddings: DataFrame, dims: int = EMBEDDING_DIMS) -> DataFrame:
    """One double column per dimension, for rows with a full-length embedding."""
    keep = embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") >= dims))
    return keep.select(*[F.col("embedding")[i].cast("double").alias(f"d{i}") for i in range(dims)])


def embeddings_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64 x 64 pairwise-complete covariance of embedding dimensions."""
    wide = embedding_columns(read_table(spark, data_dir, "embeddings"))
    cols = [f"d{i}" for i in range(EMBEDDING_DIMS)]
    cov = stats.covariance_matrix(wide, cols)
    return cov.select(
        F.substring("column_a", 2, 3).cast("int").alias("dim_a"),
        F.substring("column_b", 2, 3).cast("int").alias("dim_b"),
        "n",
        "cov",
    )


def eda_report(src: DataFrame) -> DataFrame:
    """Shape, profiles, covariances and the smallest |cov| with shares, as one long table.

    The de-duplicated numeric records are written once and every part reads
    them, so the de-duplication shuffle runs a single time.
    """
    cols = measure_columns(src)
    with stored(prep.dedupe_records(src).select(*cols), "eda-input") as records:
        prof = stats.profile(records, cols, exact=True)
        cov = stats.covariance_matrix(records, cols)
    shape = stats.table_shape(src, [("n_records", prep.RECORD_KEY), ("n_articles", prep.ARTICLE_KEY)])
    shape_rows = shape.select(
        F.inline(
            F.array(
                F.struct(F.lit("n_rows").alias("statistic"), F.col("n_rows").cast("double").alias("value")),
                F.struct(F.lit("n_cols").alias("statistic"), F.col("n_cols").cast("double").alias("value")),
            )
        )
    ).select(
        F.lit("shape").alias("section"), F.lit(None).cast("string").alias("column_a"),
        F.lit(None).cast("string").alias("column_b"), "statistic", "value",
    )
    names = ["count", "mean", "stddev", "min", "q25", "q50", "q75", "max"]
    prof_rows = prof.select(
        "column",
        F.inline(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in names])),
    ).select(F.lit("profile").alias("section"), F.col("column").alias("column_a"), F.lit(None).cast("string").alias("column_b"), "statistic", "value")
    cov_rows = cov.select(F.lit("covariance").alias("section"), "column_a", "column_b", F.lit("cov").alias("statistic"), F.col("cov").alias("value"))
    label_cov = cov.where(F.col("column_b") == prep.SHARES).select(F.col("column_a").alias("column"), "cov")
    best = stats.min_abs_covariance(stats.abs_covariance(label_cov))
    best_rows = best.select(
        F.lit("min_abs_cov").alias("section"), F.col("column").alias("column_a"), F.lit(prep.SHARES).alias("column_b"),
        F.lit("abs_cov").alias("statistic"), F.col("abs_cov").alias("value"),
    )
    return shape_rows.unionByName(prof_rows).unionByName(cov_rows).unionByName(best_rows)


def eda_report_job(spark: SparkSession, source: str, output_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the report table and the first five rows beside it."""
    src = spark.read.parquet(source)
    paths = {"report": f"{output_dir}/report", "head": f"{output_dir}/head"}
    eda_report(src).write.mode(mode).parquet(paths["report"])
    stats.head(src, 5, [prep.CRAWL_TIME, prep.RECORD_KEY]).write.mode(mode).parquet(paths["head"])
    return paths


def eda_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job into a fresh folder and return the written report."""
    out = scratch_path(spark, "eda-report")
    paths = eda_report_job(spark, f"{data_dir.rstrip('/')}/articles.parquet", out)
    return spark.read.parquet(paths["report"])
