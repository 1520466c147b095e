"""Splits with an exact share of every stratum on the training side, without sorting the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regresskit.functions.columns import col, split_u

#: Ranges of equal width into which the draws of a stratum are counted.
RANGES = 1 << 16


def stratified_split(data: DataFrame, stratum: str, key: str, seeds, percent: int = 70) -> DataFrame:
    """(seed, key, stratum, side): the rows with the smallest draws of each stratum train.

    Of n rows, ``percent`` percent train, rounded to the nearest number and halves up. Draws
    are those of the keyed split, and equal draws go by key. Counting draws by range finds
    the range in which a stratum is cut, so only the few rows in that one are ranked. ``data``
    is read twice, and its keys must be unique.
    """
    drawn = data.select(
        F.explode(F.array(*[F.lit(int(s)) for s in seeds])).alias("seed"), col(key).alias(key), col(stratum).alias(stratum)
    ).withColumn("_u", split_u(F.col("seed"), key))
    drawn = drawn.withColumn("_range", F.floor(F.col("_u") * RANGES).cast("int"))
    counts = drawn.groupBy(F.col("seed").alias("_seed"), col(stratum).alias("_stratum"), "_range").count()
    group = Window.partitionBy("_seed", "_stratum")
    # A group has at most RANGES rows here, however many rows its stratum has.
    cuts = (
        counts.withColumn("_before", F.sum("count").over(group.orderBy("_range")) - F.col("count"))
        .withColumn("_wanted", F.floor((F.sum("count").over(group) * percent + 50) / 100))
        .where(F.col("_before") < F.col("_wanted"))
        .groupBy("_seed", "_stratum")
        .agg(F.max("_range").alias("_cut"), F.min(F.col("_wanted") - F.col("_before")).alias("_rest"))
    )
    same = (F.col("seed") == F.col("_seed")) & col(stratum).eqNullSafe(F.col("_stratum"))
    placed = drawn.join(cuts, same, "left")
    side = F.when(F.col("_range") < F.col("_cut"), "train").otherwise("test")
    at_cut = F.col("_range").eqNullSafe(F.col("_cut"))
    order = group.orderBy("_u", key)
    ranked = placed.where(at_cut).withColumn("side", F.when(F.row_number().over(order) <= F.col("_rest"), "train").otherwise("test"))
    columns = ["seed", key, stratum, "side"]
    return placed.where(~at_cut).withColumn("side", side).select(*columns).unionByName(ranked.select(*columns))
