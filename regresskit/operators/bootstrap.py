"""Poisson bootstrap of a linear fit: every replicate weighs each row by a draw of its own.

A draw depends only on the replicate and the row's key, so replicates need no shuffle and
repeat exactly. One pass adds up the products of all replicates, as a matrix of draws
times a matrix of products, and a second pass scores the rows that each one left out.
"""

from __future__ import annotations

from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regresskit.functions.columns import col, split_u
from regresskit.operators.linalg import RANK_TOL, FitError
from regresskit.operators.moments import block_moments
from regresskit.operators.whitening import OUTSIDE, add_up, whiten
from regresskit.session import stored

#: Cumulative probabilities of 0, 1, 2... under a Poisson distribution with mean 1.
POISSON = np.cumsum([exp(-1) / factorial(i) for i in range(20)])
#: Rows whose products are held at once.
CHUNK = 1_000


def with_draws(data: DataFrame, columns: list[str], key: str, replicates: int) -> DataFrame:
    """``columns`` as doubles and ``draws``, one byte for each replicate."""
    uniform = F.transform(F.sequence(F.lit(1), F.lit(replicates)), lambda b: split_u(F.concat(F.lit("bootstrap:"), b.cast("string")), key))
    names = [f"x{i}" for i in range(len(columns))]

    def draw(batches):
        for batch in batches:
            u = np.stack([*batch.pop("u"), np.zeros(replicates)])[:-1]
            drawn = np.searchsorted(POISSON, u, side="right").astype(np.uint8)
            yield batch.assign(draws=[row.tobytes() for row in drawn])

    rows = data.select(*[col(c).cast("double").alias(n) for c, n in zip(columns, names, strict=True)], uniform.alias("u"))
    return rows.mapInPandas(draw, ", ".join([*(f"{n} double" for n in names), "draws binary"]))


def draws_of(batch: pd.DataFrame) -> np.ndarray:
    """The draws of a batch, one row for each record and one column for each replicate."""
    return np.frombuffer(b"".join(batch["draws"]), np.uint8).reshape(len(batch), -1)


def bootstrap_fit(data: DataFrame, features: list[str], label: str, key: str, replicates: int) -> list[tuple]:
    """(replicate, drawn, left out, training error, left-out error) for least squares on each replicate.

    The training error counts rows by their draws. The left-out error is that of the rows
    never drawn. It is None if there are none, or if the drawn rows leave the prediction
    of one of them open. Raises FitError if a replicate draws no row.
    """
    p = len(features)
    space_of = block_moments(data, [*features, label])[0]
    if space_of.n == 0:
        raise FitError("there are no rows to draw")
    space, label_mean = whiten(space_of, list(range(p))), space_of.mean[p]
    k = space.rank + 2
    upper = np.triu_indices(k)

    def extended(batch: pd.DataFrame) -> np.ndarray:
        """An intercept, the whitened features and the centred label."""
        x = batch.iloc[:, : p + 1].to_numpy(float)
        return np.column_stack([np.ones(len(x)), space.coordinates(x[:, :p]), x[:, p] - label_mean])

    def products(batch: pd.DataFrame) -> np.ndarray:
        v, drawn, out = extended(batch), draws_of(batch), np.zeros((replicates, len(upper[0])))
        for at in range(0, len(v), CHUNK):
            part = v[at : at + CHUNK]
            out += drawn[at : at + CHUNK].T.astype(float) @ (part[:, upper[0]] * part[:, upper[1]])
        return out.ravel()

    with stored(with_draws(data, [*features, label], key, replicates), "bootstrap-draws") as rows:
        sums = add_up(rows, products, replicates * len(upper[0])).reshape(replicates, -1)
        weights, unseen = np.zeros((k - 1, replicates)), []
        for b, own in enumerate(sums):
            gram = np.zeros((k, k))
            gram[upper] = own
            gram = gram + np.triu(gram, 1).T
            if gram[0, 0] == 0:
                raise FitError(f"replicate {b + 1} draws no row")
            lam, vec = np.linalg.eigh(gram[:-1, :-1])
            kept = lam > RANK_TOL * lam.sum()
            weights[:, b] = vec[:, kept] @ ((vec[:, kept].T @ gram[:-1, -1]) / lam[kept])
            if not kept.all():
                unseen.append((b, vec[:, ~kept]))

        def errors(batch: pd.DataFrame) -> np.ndarray:
            v, drawn = extended(batch), draws_of(batch)
            squares, left = (v[:, -1:] - v[:, :-1] @ weights) ** 2, drawn == 0
            lost = np.zeros(replicates)
            for b, directions in unseen:
                beyond = np.abs(v[:, :-1] @ directions).max(axis=1) > OUTSIDE * np.abs(v[:, :-1]).max(axis=1)
                lost[b] = (beyond & left[:, b]).sum()
            return np.concatenate([drawn.sum(0, dtype=float), left.sum(0), (drawn * squares).sum(0), (left * squares).sum(0), lost])

        drawn, left, inner, outer, lost = add_up(rows, errors, 5 * replicates).reshape(5, replicates)
    return [
        (b + 1, int(drawn[b]), int(left[b]), float(np.sqrt(inner[b] / drawn[b])),
         float(np.sqrt(outer[b] / left[b])) if left[b] and not lost[b] else None)
        for b in range(replicates)
    ]
