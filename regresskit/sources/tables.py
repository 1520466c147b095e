"""Reading the observation tables.

Tables are Parquet; each is read by name from a folder given by the caller.
Parquet gives column pruning and predicate pushdown for free, so callers
select only the columns they need and Catalyst pushes that into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
