"""Jobs on the log of past holdout runs.

A run is ten trials of one variant. Seeds that were re-run appear more than
once; the latest valid record of each (run, seed) is the one that counts.
Variant names arrive with inconsistent case and stray spaces and are
normalised by trimming and lower-casing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regresskit.functions.columns import is_missing
from regresskit.operators import prepare as prep
from regresskit.session import scratch_path
from regresskit.sources import csv_io
from regresskit.sources.tables import read_table

RESULT_COLUMNS = ["run_id", "TRAIN_RMSE", "TEST_RMSE", "TIME", "SEED"]


def kept_trials(log: DataFrame) -> DataFrame:
    """The latest valid trial of each (run_id, seed), with all log columns.

    Valid: status 'ok' and both errors present (not null, not NaN). Latest:
    by recorded_at, then the larger trial_id.
    """
    valid = log.where((F.col("status") == "ok") & ~is_missing("train_rmse") & ~is_missing("test_rmse"))
    keyed = valid.withColumn("_run_seed", F.struct("run_id", "seed"))
    latest = prep.latest_per_key(keyed, key="_run_seed", order=("recorded_at", "trial_id"))
    return latest.drop("_run_seed").withColumn("variant", F.lower(F.trim("variant")))


def results_layout(kept: DataFrame) -> DataFrame:
    return kept.select(
        "run_id",
        F.col("train_rmse").alias("TRAIN_RMSE"),
        F.col("test_rmse").alias("TEST_RMSE"),
        F.col("time_ms").alias("TIME"),
        F.col("seed").cast("int").alias("SEED"),
    )


def run_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """run_id and the fixed results columns, one row per run and seed."""
    return results_layout(kept_trials(read_table(spark, data_dir, "trial_log")))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: variant and k of its latest kept trial, and its test-error statistics."""
    kept = kept_trials(read_table(spark, data_dir, "trial_log"))
    latest = F.max(F.struct("recorded_at", "trial_id", "variant", "k")).alias("last")
    agg = kept.groupBy("run_id").agg(
        latest,
        F.count("test_rmse").alias("n"),
        F.avg("test_rmse").alias("mean"),
        F.stddev_samp("test_rmse").alias("stddev"),
        F.min("test_rmse").alias("min"),
        F.max("test_rmse").alias("max"),
    )
    return agg.select(
        "run_id", F.col("last.variant").alias("variant"), F.col("last.k").cast("int").alias("k"),
        "n", "mean", "stddev", "min", "max",
    )


def trial_log_report(log: DataFrame) -> DataFrame:
    """Per (variant, k): runs, trials, test-error level, spread and tail, and time."""
    kept = kept_trials(log)
    keys = ["variant", "k"]
    base = kept.groupBy(*keys).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("trials"),
        F.avg("test_rmse").alias("mean_test_rmse"),
        F.stddev_samp("test_rmse").alias("stddev_test_rmse"),
        F.max("test_rmse").alias("max_test_rmse"),
        F.avg("train_rmse").alias("mean_train_rmse"),
        F.avg(F.col("time_ms").cast("double")).alias("mean_time_ms"),
        F.median("test_rmse").alias("median_test_rmse"),
        F.median(F.col("time_ms").cast("double")).alias("median_time_ms"),
    )
    return base.select(
        "variant", F.col("k").cast("int").alias("k"), "runs", "trials", "mean_test_rmse", "median_test_rmse",
        "stddev_test_rmse", "max_test_rmse", "mean_train_rmse", "mean_time_ms", "median_time_ms",
    )


def trial_log_report_job(spark: SparkSession, source: str, output_dir: str, replace: bool = False) -> str:
    path = f"{output_dir}/trial_log_report"
    trial_log_report(spark.read.parquet(source)).write.mode(csv_io.write_mode(replace)).parquet(path)
    return path


def trial_log_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    path = trial_log_report_job(spark, f"{data_dir.rstrip('/')}/trial_log.parquet", scratch_path(spark, "trial-log-report"))
    return spark.read.parquet(path)


def write_results_per_run(results: DataFrame, root: str, replace: bool = False) -> str:
    """One headerless CSV folder per run (``run_id=<id>``), columns in the fixed order."""
    results.select(*RESULT_COLUMNS).write.mode(csv_io.write_mode(replace)).partitionBy("run_id").option("header", False).csv(root)
    return root


def read_results_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Read the per-run folders back with the fixed schema; run_id comes from the folder name."""
    schema = T.StructType(list(csv_io.RESULTS_SCHEMA.fields) + [T.StructField("run_id", T.StringType())])
    df = spark.read.schema(schema).option("header", False).csv(root)
    return df.select(*RESULT_COLUMNS)


def results_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run's results as headerless CSV and read them back."""
    root = scratch_path(spark, "run-results")
    write_results_per_run(run_results_table(spark, data_dir), root)
    return read_results_per_run(spark, root)
