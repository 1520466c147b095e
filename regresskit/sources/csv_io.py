"""CSV sources and sinks, and the fixed trial-results layout.

Results are written the way the original job writes them: a folder of
headerless CSV parts per table, failing if the folder already exists unless
the caller asks to replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed schema of a trial-results table, in column order.
RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("TRAIN_RMSE", T.DoubleType(), False),
        T.StructField("TEST_RMSE", T.DoubleType(), False),
        T.StructField("TIME", T.LongType(), False),
        T.StructField("SEED", T.IntegerType(), False),
    ]
)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",", header: bool = True, trim: bool = True) -> DataFrame:
    """Read comma-separated text; with ``trim`` header names and values lose surrounding spaces.

    Without a schema, types are inferred (an extra pass over the files); pass
    one to skip inference.
    """
    reader = spark.read.option("sep", sep).option("header", header)
    reader = reader.option("ignoreLeadingWhiteSpace", trim).option("ignoreTrailingWhiteSpace", trim)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    if trim and header:
        df = df.toDF(*[c.strip() for c in df.columns])
    return df


def write_mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def csv_sink(df: DataFrame, path: str, header: bool = False, replace: bool = False) -> str:
    """Write a folder of CSV parts; an existing folder is an error unless ``replace``."""
    df.write.mode(write_mode(replace)).option("header", header).csv(path)
    return path


def results_table(spark: SparkSession, trials) -> DataFrame:
    """Trial rows ``(train_rmse, test_rmse, time_ms, seed)`` in the fixed four-column layout."""
    rows = [(float(r.train_rmse), float(r.test_rmse), int(r.time_ms), int(r.seed)) for r in trials]
    return spark.createDataFrame(rows, RESULTS_SCHEMA)


def test_rmse_summary(results: DataFrame, column: str = "TEST_RMSE") -> DataFrame:
    """count, mean, stddev, min and max of one column as ``(summary, column)`` rows of text.

    This is the layout of Spark's ``describe``, computed in one aggregation.
    """
    c = F.col(column)
    agg = results.agg(
        F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"), F.min(c).alias("min"), F.max(c).alias("max")
    )
    entries = [F.struct(F.lit(s).alias("summary"), F.col(s).cast("string").alias(column)) for s in ("count", "mean", "stddev", "min", "max")]
    return agg.select(F.inline(F.array(*entries)))
