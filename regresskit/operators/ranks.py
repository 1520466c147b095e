"""Correlation of ranks: how two columns rise and fall together, whatever their units."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regresskit.functions.columns import col
from regresskit.operators.whitening import add_up
from regresskit.session import materialize, stored

#: Most rows of a block, whose places fit 16 bits; values of a column that one task ranks; rows that decide its ranges.
BLOCK_ROWS, PART_VALUES, SAMPLED = 1 << 16, 1_000_000, 20_000


def value_ranks(values: DataFrame) -> DataFrame:
    """(position, value, n, rank) for each distinct value of each column, from (position, value) rows.

    ``rank`` is the mean of the 1-based places that the value's rows take in its column.
    Distinct values are sorted over all tasks, and every range of them starts where those
    before it end.
    """
    counts = values.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = materialize(counts.repartitionByRange("position", "value").withColumn("part", F.spark_partition_id()), "value-counts")
    sizes = placed.groupBy("position", "part").agg(F.sum("n").alias("size"))
    earlier = Window.partitionBy("position").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("position", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    so_far = Window.partitionBy("position", "part").orderBy("value")
    place = F.col("start") + F.sum("n").over(so_far) - (F.col("n") - 1) / 2
    return placed.join(F.broadcast(starts), ["position", "part"]).select("position", "value", "n", place.alias("rank"))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray]]:
    """Numbered blocks of rows, the same whenever a stored table is read."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield number, batch.iloc[start : start + BLOCK_ROWS].to_numpy(float) + 0.0
            number += 1


def _rank_part(part: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Replace the distinct values of each block by their ranks, given all values of one range of a column."""
    values = [np.frombuffer(v) for v in part["content"]]
    counts = np.concatenate([np.frombuffer(c, np.uint16) for c in part["counts"]]) + 1.0
    _, which = np.unique(np.concatenate(values), return_inverse=True)
    n = np.bincount(which, counts)
    ranks = (starts[part["position"].iloc[0], part["part"].iloc[0]] + np.cumsum(n) - (n - 1) / 2)[which]
    cuts = np.cumsum([len(v) for v in values])[:-1]
    return part.drop(columns="counts").assign(content=[r.tobytes() for r in np.split(ranks, cuts)])


def rank_correlation(data: DataFrame, columns: list[str], key: str) -> np.ndarray:
    """Spearman's correlation of every two columns of complete rows with unique keys.

    Equal values share the mean of their ranks, and -0.0 equals 0.0. Constant columns have
    NaN. Every block of rows sends its distinct values, sorted, to the task that ranks
    their range of the column, and gets the ranks back in the same order. So a common value
    costs one entry for each block, and no row needs its key to find its ranks.
    """
    p = len(columns)
    values = [col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)]
    with stored(data.select(F.xxhash64(col(key)).alias("draw"), *values), "rank-input") as table:
        rows, n = table.drop("draw"), table.count()
        parts = math.ceil(n / PART_VALUES)
        # The sample only decides where ranges end, so that they are of similar size.
        sampled = table.where(F.pmod("draw", F.lit(max(1, n // SAMPLED))) == 0).drop("draw") if parts > 1 else rows.limit(0)
        sample = sampled.toPandas().to_numpy(float)
        inner = np.arange(1, parts) / parts
        ends = [np.unique(np.quantile(x, inner, method="lower")) if len(x) else np.zeros(0) for x in sample.T]

        def sizes(batch: pd.DataFrame) -> np.ndarray:
            x = batch.to_numpy(float)
            return np.concatenate([np.bincount(np.searchsorted(e, v, "right"), minlength=parts) for e, v in zip(ends, x.T, strict=True)])

        held = add_up(rows, sizes, p * parts).reshape(p, parts) if parts > 1 else np.zeros((p, 1))
        starts = np.cumsum(held, axis=1) - held

        def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for block, x in _blocks(batches):
                out = []
                for i in range(p):
                    v, c = np.unique(x[:, i], return_counts=True)
                    cuts = np.searchsorted(v, ends[i])
                    pieces = zip(np.split(v, cuts), np.split((c - 1).astype(np.uint16), cuts), strict=True)
                    out += [(block, i, k, a.tobytes(), b.tobytes()) for k, (a, b) in enumerate(pieces) if len(a)]
                yield pd.DataFrame(out, columns=["block", "position", "part", "content", "counts"])

        def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for block, x in _blocks(batches):
                found = [np.unique(v, return_inverse=True)[1].astype(np.uint16).tobytes() for v in x.T]
                yield pd.DataFrame({"block": block, "position": range(p), "content": found})

        def products(ranked: pd.DataFrame, placed: pd.DataFrame) -> pd.DataFrame:
            found = {i: b"".join(own["content"]) for i, own in ranked.sort_values("part").groupby("position")}
            ranks = [np.frombuffer(found[i])[np.frombuffer(c, np.uint16)] for i, c in zip(placed["position"], placed["content"], strict=True)]
            centred = np.empty((p, len(ranks[0])))
            centred[placed["position"]] = np.stack(ranks) - (n + 1) / 2
            return pd.DataFrame({"sums": [(centred @ centred.T).tobytes()]})

        def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros(p * p)
            for batch in batches:
                for s in batch["sums"]:
                    sums += np.frombuffer(s)
            yield pd.DataFrame({"sums": [sums.tobytes()]})

        schema = "block long, position int, part int, content binary"
        ranked = rows.mapInPandas(distinct, f"{schema}, counts binary").groupBy("position", "part").applyInPandas(
            lambda part: _rank_part(part, starts), schema
        )
        placed = rows.mapInPandas(places, "block long, position int, content binary")
        found = ranked.groupBy("block").cogroup(placed.groupBy("block")).applyInPandas(products, "sums binary")
        comoment = sum((np.frombuffer(r["sums"]) for r in found.mapInPandas(total, "sums binary").collect()), np.zeros(p * p)).reshape(p, p)
    spread = np.sqrt(np.diag(comoment))
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.clip(comoment / np.outer(spread, spread), -1, 1)
    np.fill_diagonal(found, np.where(spread > 0, 1.0, np.nan))
    return found
