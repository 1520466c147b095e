"""Table exploration: shape, first rows, column profiles and covariances.

Profiles and covariances work on blocks of rows, which tasks reduce to a few
numbers for each column or pair of columns. NaN counts as missing everywhere, like null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regresskit.functions.columns import col, nan_to_null
from regresskit.operators.moments import pairwise_moments
from regresskit.operators.quantiles import column_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def table_shape(df: DataFrame, distinct_keys=()) -> DataFrame:
    """Stored rows, distinct counts of the given keys, and the column count."""
    exprs = [F.count(F.lit(1)).alias("n_rows")]
    for name, key in distinct_keys:
        exprs.append(F.count_distinct(col(key)).alias(name))
    return df.agg(*exprs).withColumn("n_cols", F.lit(len(df.columns)).cast("int"))


def head(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first n rows in a repeatable order, with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-task top-n and a merge of those, so
    no task sorts the whole table.
    """
    if order_by is None:
        raise ValueError("a repeatable head needs order_by")
    order = [col(c) for c in order_by]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *[col(c) for c in df.columns])


def _merged_stats(rows: list[tuple]) -> tuple:
    """Count, mean, squared deviations, min and max of all rows from those of parts of them."""
    n, mean, squares, low, high = np.array(rows, dtype=float).T
    total = n.sum()
    centre = (n * mean).sum() / total
    return total, centre, (squares + n * (mean - centre) ** 2).sum(), low.min(), high.max()


def moments_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample stddev, min and max per column, skipping missing values.

    Tasks work on whole blocks of rows and send one row for each column.
    """
    stats = ["n", "mean", "squares", "low", "high"]
    schema = "position int, " + ", ".join(f"{s} double" for s in stats)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, tuple] = {}
        for batch in batches:
            for i in range(len(cols)):
                x = batch.iloc[:, i].to_numpy(dtype=float, na_value=np.nan)
                if len(x := x[~np.isnan(x)]):
                    own = (len(x), x.mean(), ((x - x.mean()) ** 2).sum(), x.min(), x.max())
                    found[i + 1] = _merged_stats([found[i + 1], own]) if i + 1 in found else own
        yield pd.DataFrame([(i, *s) for i, s in found.items()], columns=["position", *stats])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, tuple] = {}
        for batch in batches:
            for i, *own in batch.itertuples(index=False):
                found[i] = _merged_stats([found[i], own]) if i in found else tuple(own)
        yield pd.DataFrame([(i, *s) for i, s in found.items()], columns=["position", *stats])

    values = df.select(*[nan_to_null(c).alias(f"x{i}") for i, c in enumerate(cols)])
    merged = values.mapInPandas(measure, schema).repartition("position").mapInPandas(merge, schema)
    names = df.sparkSession.createDataFrame([(i + 1, c) for i, c in enumerate(cols)], "position int, column string")
    return names.join(merged, "position", "left").select(
        "position", "column", F.coalesce(F.col("n").cast("long"), F.lit(0)).alias("count"), "mean",
        F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("stddev"), F.col("low").alias("min"), F.col("high").alias("max"),
    )


def profile(df: DataFrame, cols: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per column: count, mean, stddev, min, q25, q50, q75, max.

    Quartiles interpolate linearly at position p * (count - 1). Exact ones
    come from ``column_quantiles`` (counted digit by digit, without
    gathering a column); with ``exact=False`` they are
    ``percentile_approx`` values with rank error at most count / accuracy.
    """
    spark = df.sparkSession
    base = moments_profile(df, cols).orderBy("position").collect()
    if exact:
        qs = column_quantiles(df, cols, list(QUARTILES))
    else:
        qs = {}
        for start in range(0, len(cols), 100):
            chunk = cols[start : start + 100]
            row = df.agg(*[F.percentile_approx(nan_to_null(c), list(QUARTILES), accuracy).alias(f"q{i}") for i, c in enumerate(chunk)]).first()
            for i, c in enumerate(chunk):
                qs[c] = dict(zip(QUARTILES, row[f"q{i}"] or [None] * len(QUARTILES)))
    rows = [
        (
            int(r["position"]), r["column"], int(r["count"]), r["mean"], r["stddev"], r["min"],
            qs[r["column"]][0.25], qs[r["column"]][0.5], qs[r["column"]][0.75], r["max"],
        )
        for r in base
    ]
    schema = (
        "position int, column string, count bigint, mean double, stddev double, min double, "
        "q25 double, q50 double, q75 double, max double"
    )
    return spark.createDataFrame(rows, schema)


def covariance_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sample covariance of every ordered pair of columns over pairwise-complete rows.

    One scan of ``df``: per-task pair counts, means and co-moments merge
    exactly, so no centring pass is needed.
    """
    spark = df.sparkSession
    pm = pairwise_moments(df, cols)
    rows = []
    for a, ca in enumerate(cols):
        for b, cb in enumerate(cols):
            cov = pm.cov[a, b]
            rows.append((ca, cb, int(pm.n[a, b]), None if np.isnan(cov) else float(cov)))
    schema = "column_a string, column_b string, n bigint, cov double"
    return spark.createDataFrame(rows, schema)


def label_covariance(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Each column's sample covariance with ``label`` (O(p) work per row)."""
    spark = df.sparkSession
    names = list(cols) if label in cols else list(cols) + [label]
    t = names.index(label)
    pm = pairwise_moments(df, names, target=t)
    rows = [
        (c, int(pm.n[i]), None if np.isnan(pm.cov[i]) else float(pm.cov[i]))
        for i, c in enumerate(names)
        if c in cols
    ]
    return spark.createDataFrame(rows, "column string, n bigint, cov double")


def abs_covariance(cov: DataFrame) -> DataFrame:
    return cov.select("column", F.abs("cov").alias("abs_cov"))


def min_abs_covariance(abs_cov: DataFrame) -> DataFrame:
    """The smallest non-null absolute covariance; ties go to the first name."""
    best = abs_cov.where(F.col("abs_cov").isNotNull()).agg(F.min(F.struct("abs_cov", "column")).alias("m"))
    return best.where(F.col("m").isNotNull()).select(F.col("m.column").alias("column"), F.col("m.abs_cov").alias("abs_cov"))


def schema_report(df: DataFrame) -> DataFrame:
    """(position, name, type, nullable) of each stored column."""
    spark: SparkSession = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("name", T.StringType(), False),
            T.StructField("type", T.StringType(), False),
            T.StructField("nullable", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)
