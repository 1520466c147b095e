"""Covariances of a label, standardised features and all their pairwise products.

There are p (p + 1) / 2 products of p features, and a covariance for every two of them, so the
products are never stored and the matrix never comes together. Tasks form them from
the p features, a few rows at a time, and the covariances leave as rows of a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from regresskit.functions.columns import col
from regresskit.operators.linalg import FitError, feature_scale
from regresskit.operators.moments import block_moments

#: Numbers of the matrix that a pass adds up in each task, and those that travel together.
HELD = 4_000_000
PIECE = 100_000
#: Numbers of the widened rows that a task holds at once.
CHUNK = 4_000_000


def product_covariance(data: DataFrame, features: list[str], label: str) -> DataFrame:
    """(column_a, column_b, cov) for every two columns, in order and with themselves.

    The columns are ``label``, the standardised features under their names, and 'a*b' for
    every two features. Constant features count as 0. Rows must be complete. ``data`` is
    read once for each HELD numbers of the matrix, so it should be a stored table.
    """
    p = len(features)
    m = block_moments(data, [*features, label])[0]
    if m.n < 2:
        raise FitError("a covariance needs two rows")
    spread, live = feature_scale(m, list(range(p)))
    scale = np.where(live, spread, 1.0)
    first, second = np.triu_indices(p)
    names = np.array([label, *features, *(f"{features[a]}*{features[b]}" for a, b in zip(first, second, strict=True))])
    # Known means: those of products are covariances. Sums about them lose no digits.
    means = np.where(live[first] & live[second], m.comoment[first, second] / m.n / scale[first] / scale[second], 0)
    width = len(names)

    def widened(batch: pd.DataFrame) -> Iterator[np.ndarray]:
        x = batch.to_numpy(float)
        for at in range(0, len(x), max(CHUNK // width, 1)):
            part = x[at : at + max(CHUNK // width, 1)]
            z = np.where(live, (part[:, :p] - m.mean[:p]) / scale, 0)
            yield np.column_stack([part[:, p] - m.mean[p], z, z[:, first] * z[:, second] - means])

    def covariances(start: int, end: int) -> DataFrame:
        """The rows of the matrix from ``start`` to ``end``, each from its diagonal on."""
        step = max(PIECE // width, 1)

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((end - start, width - start))
            for batch in batches:
                for v in widened(batch):
                    total += v[:, start:end].T @ v[:, start:]
            for at in range(0, end - start, step):
                yield pd.DataFrame({"piece": [at], "sums": [total[at : at + step].tobytes()]})

        def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals: dict[int, np.ndarray] = {}
            for batch in batches:
                for piece, sums in zip(batch["piece"], batch["sums"], strict=True):
                    totals[piece] = totals.get(piece, 0) + np.frombuffer(sums)
            for piece, total in totals.items():
                for i, row in enumerate(total.reshape(-1, width - start), start + piece):
                    yield pd.DataFrame({"column_a": names[i], "column_b": names[i:], "cov": row[i - start :] / (m.n - 1)})

        sums = rows.mapInPandas(add, "piece int, sums binary").repartition("piece")
        return sums.mapInPandas(merge, "column_a string, column_b string, cov double")

    rows = data.select(*[col(c).cast("double").alias(f"x{i}") for i, c in enumerate([*features, label])])
    step = max(HELD // width, 1)
    return reduce(DataFrame.unionByName, [covariances(at, min(at + step, width)) for at in range(0, width, step)])
