"""Jobs on the raw CSV exports: ingest, quarantine, schema report, holdout runs.

The holdout jobs are the original batch job: read the exports, drop five
columns, fit a linear model on ten seeded 70/30 splits and write each seed's
errors and a summary of the test errors as headerless CSV folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regresskit.functions.columns import col, safe_log
from regresskit.operators.prepare import DROPPED_COLUMNS
from regresskit.plans import experiment as ex
from regresskit.plans import state_table
from regresskit.session import materialize, scratch_path
from regresskit.sources import csv_io, exports
from regresskit.sources.export_files import read_export_files

EXPORT_KEY = "url"
EXPORT_SHARES = "shares"
EXPORT_LABEL = "nl_shares"


def read_lines(spark: SparkSession, path: str, files: bool = False) -> DataFrame:
    """Export lines from a Parquet table of them or, with ``files``, from a folder of CSV files."""
    return read_export_files(spark, path) if files else spark.read.parquet(path)


def export_ingest_job(spark: SparkSession, source: str, output_dir: str, replace: bool = False, files: bool = False) -> dict[str, str]:
    """Write the typed table and the quarantined lines."""
    typed, quarantine = exports.ingest(read_lines(spark, source, files))
    mode = csv_io.write_mode(replace)
    paths = {"typed": f"{output_dir}/articles_typed", "quarantine": f"{output_dir}/export_quarantine"}
    typed.write.mode(mode).parquet(paths["typed"])
    quarantine.write.mode(mode).parquet(paths["quarantine"])
    return paths


def _lines_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/article_exports.parquet"


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job into a fresh folder and return the typed table."""
    paths = export_ingest_job(spark, _lines_path(data_dir), scratch_path(spark, "export-ingest"))
    return spark.read.parquet(paths["typed"])


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line that is neither a header nor a parsable data line."""
    return exports.rejected_lines(exports.classify_lines(read_lines(spark, _lines_path(data_dir))))


def export_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.schema_report(read_lines(spark, _lines_path(data_dir)))


def model_table(typed: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Model input from the typed exports: url key, 55 features and ln(shares).

    Lines whose shares are not positive go to the quarantine instead.
    """
    keep = [c for c in typed.columns if c not in set(DROPPED_COLUMNS) | {"file_name", "line_no", "line", EXPORT_SHARES}]
    feats = keep
    good = typed.where(F.col(EXPORT_SHARES) > 0)
    data = good.select(col(EXPORT_KEY), *[col(c) for c in feats], safe_log(EXPORT_SHARES).alias(EXPORT_LABEL))
    rejected = typed.where(~(F.col(EXPORT_SHARES) > 0)).select(
        "file_name", "line_no", "line", F.lit("shares_not_positive").alias("reason"), F.lit(None).cast("int").alias("bad_field")
    )
    return data, rejected, feats


def holdout_job(
    spark: SparkSession,
    source: str,
    output_dir: str,
    variant: str = "raw",
    k: int = 3,
    seeds=ex.DEFAULT_SEEDS,
    replace: bool = False,
    files: bool = False,
) -> dict[str, str]:
    """The original job: ten seeded holdout trials of one variant on the exports.

    Writes ``results`` (TRAIN_RMSE, TEST_RMSE, TIME, SEED; headerless CSV),
    ``summary`` (count, mean, stddev, min and max of TEST_RMSE; headerless
    CSV) and ``quarantine`` (rejected lines, Parquet) under ``output_dir``.
    Rows are split on the url with the keyed hash split, so results do not
    depend on partitioning or file order.
    """
    mode = csv_io.write_mode(replace)
    paths = {name: f"{output_dir}/{name}" for name in ("results", "summary", "quarantine")}
    if taken := [] if replace else [path for path in paths.values() if state_table.exists(spark, path)]:
        raise FileExistsError(f"{', '.join(taken)} already there; pass replace=True to write over it")
    typed, quarantine = exports.ingest(read_lines(spark, source, files), keep_line=True)
    typed = materialize(typed, "export-typed")
    data, rejected, feats = model_table(typed)
    quarantine.unionByName(rejected).write.mode(mode).parquet(paths["quarantine"])
    trials = ex.repeated_holdout(data, feats, EXPORT_LABEL, seeds, variant, k, EXPORT_KEY)
    results = csv_io.results_table(spark, trials).coalesce(1)
    csv_io.csv_sink(results, paths["results"], replace=replace)
    csv_io.csv_sink(csv_io.test_rmse_summary(results).coalesce(1), paths["summary"], replace=replace)
    return paths


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return csv_io.csv_scan(spark, path, schema=csv_io.RESULTS_SCHEMA, header=False, trim=False)


def _job_results(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    out = scratch_path(spark, f"holdout-{variant}")
    paths = holdout_job(spark, _lines_path(data_dir), out, variant)
    res = read_results(spark, paths["results"])
    return res.select(
        F.col("TRAIN_RMSE").alias("train_rmse"), F.col("TEST_RMSE").alias("test_rmse"),
        F.col("TIME").alias("time_ms"), F.col("SEED").alias("seed"),
    )


def holdout_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job_results(spark, data_dir, "raw")


def holdout_scaled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job_results(spark, data_dir, "scaled")


def holdout_pca_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job_results(spark, data_dir, "pca")


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary folder: (summary, TEST_RMSE) rows of text, as the original job writes them."""
    return spark.read.schema("summary string, TEST_RMSE string").option("header", False).csv(path)


def holdout_raw_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of the ten raw trials' test errors, as written by the job."""
    out = scratch_path(spark, "holdout-raw-summary")
    paths = holdout_job(spark, _lines_path(data_dir), out, "raw")
    return read_summary(spark, paths["summary"])
