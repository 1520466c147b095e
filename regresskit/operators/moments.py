"""Sufficient statistics of a numeric column block, computed in one pass.

Every linear model, standardisation, principal component analysis and
covariance in this library is a function of a few small matrices: the row
count, the column means and the centred cross-product ("co-moment") matrix.
They are computed here in one distributed pass:

* each task turns its Arrow batches into NumPy blocks, computes each
  block's mean and centred ``X.T @ X`` (BLAS) per group, and merges blocks
  with the pairwise update for means and co-moments, which never subtracts
  large sums;
* each task emits one row per group (count, mean, co-moment);
* Spark merges those rows in two small aggregations (count-weighted means,
  then co-moments plus the spread of the task means), so only
  ``tasks x groups x p^2`` numbers move and only ``groups x p^2`` reach the
  driver, however many rows there are.

Pairwise-complete covariances (``pairwise_moments``) use the same idea pair
by pair: each task keeps pair counts, the two pair means and the co-moment
about them, which merge exactly across tasks.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regresskit.functions.columns import col, nan_to_null
from regresskit.session import stored

# Per-task partial rows merged by one task when combining: a tree level that
# keeps the final shuffle at tasks / FOLD rows per group.
FOLD = 64


@dataclass
class Moments:
    """Row count, means and centred cross-products of a column block."""

    n: int
    mean: np.ndarray
    comoment: np.ndarray

    @property
    def p(self) -> int:
        return len(self.mean)

    def covariance(self) -> np.ndarray:
        if self.n < 2:
            return np.full((self.p, self.p), np.nan)
        return self.comoment / (self.n - 1)


def combined(a: Moments, b: Moments) -> Moments:
    """The moments of two sets of rows together."""
    if a.n == 0 or b.n == 0:
        return b if a.n == 0 else a
    n, shift = a.n + b.n, b.mean - a.mean
    return Moments(n, a.mean + shift * b.n / n, a.comoment + b.comoment + np.outer(shift, shift) * (a.n * b.n / n))


def _reduce(parts: DataFrame) -> dict[int, np.ndarray]:
    """Add partial stat vectors position by position, in Spark, and collect."""
    summed = (
        parts.select("slot", F.posexplode("stats").alias("pos", "v"))
        .groupBy("slot", "pos")
        .agg(F.sum("v").alias("v"))
    )
    out: dict[int, dict[int, float]] = {}
    for r in summed.collect():
        out.setdefault(r["slot"], {})[r["pos"]] = r["v"]
    result = {}
    for slot, vals in out.items():
        vec = np.zeros(max(vals) + 1)
        for k, v in vals.items():
            vec[k] = v
        result[slot] = vec
    return result


def _merged_partials(p: int, n_splits: int):
    """Per-partition moments about the partition's own mean, merged batch by batch.

    Two blocks with counts n_a, n_b, means m_a, m_b and co-moments M_a, M_b
    merge into M_a + M_b + (n_a n_b / n)(m_a - m_b)(m_a - m_b)^T, which never
    subtracts large sums, so no global shift is needed.
    """
    iu = np.triu_indices(p)

    def run(batches):
        acc: dict[int, list] = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf.iloc[:, :p].to_numpy(dtype=np.float64)
            if n_splits == 0:
                slots = [(0, None)]
            else:
                member = pdf.iloc[:, p:].to_numpy(dtype=np.int8)
                slots = []
                for j in range(n_splits):
                    slots.append((2 * j, member[:, j] == 1))
                    slots.append((2 * j + 1, member[:, j] == 0))
            for slot, mask in slots:
                xg = x if mask is None else x[mask]
                nb = len(xg)
                if nb == 0:
                    continue
                mb = xg.mean(axis=0)
                cb = xg - mb
                mm = cb.T @ cb
                a = acc.get(slot)
                if a is None:
                    acc[slot] = [float(nb), mb, mm]
                    continue
                n, m, big = a
                d = mb - m
                total = n + nb
                big += mm + np.outer(d, d) * (n * nb / total)
                a[1] = m + d * (nb / total)
                a[0] = total
        for slot, (n, m, big) in acc.items():
            yield pd.DataFrame({"slot": [slot], "n": [n], "mean": [m], "m2": [big[iu]]})

    return run


def _recentre(group_mean: dict[int, np.ndarray], iu_i: np.ndarray, iu_j: np.ndarray):
    """Per partition: sum of each task's co-moment plus n_k d_k d_k^T (upper triangle)."""

    def run(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            for slot, rows in pdf.groupby("slot"):
                n = rows["n"].to_numpy(dtype=np.float64)
                d = np.stack(rows["mean"].to_numpy()) - group_mean[int(slot)]
                m2 = np.stack(rows["m2"].to_numpy()).sum(axis=0) + (n[:, None] * d[:, iu_i] * d[:, iu_j]).sum(axis=0)
                acc[int(slot)] = acc.get(int(slot), 0.0) + m2
        for slot, m2 in acc.items():
            yield pd.DataFrame({"slot": [slot], "m2": [m2]})

    return run


def _merge_across_tasks(parts: DataFrame, p: int) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Combine per-task (n, mean, co-moment) rows in Spark, exactly as pairs merge.

    Step one sums counts and count-weighted means per group; step two adds
    each task's co-moment plus n_k d_k d_k^T, d_k being its mean minus the
    group mean. Both steps read only the small table of per-task rows, which
    is written once (so the data pass runs once) and read twice.
    """
    with stored(parts, "moment-partials") as parts:
        return _merge_stored(parts, p)


def _merge_stored(parts: DataFrame, p: int) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    means = (
        parts.select("slot", "n", F.posexplode("mean").alias("i", "v"))
        .groupBy("slot", "i")
        .agg(F.sum(F.col("n") * F.col("v")).alias("s"), F.sum("n").alias("n"))
        .collect()
    )
    group_n: dict[int, float] = {}
    group_mean: dict[int, np.ndarray] = {}
    for r in means:
        group_n[r["slot"]] = r["n"]
        group_mean.setdefault(r["slot"], np.zeros(p))[r["i"]] = r["s"] / r["n"]
    if not group_mean:
        return {}
    iu_i, iu_j = np.triu_indices(p)
    n_parts = parts.rdd.getNumPartitions()
    folded = parts.coalesce(max(1, -(-n_parts // FOLD)))
    summed = (
        folded.mapInPandas(_recentre(group_mean, iu_i, iu_j), "slot int, m2 array<double>")
        .select("slot", F.posexplode("m2").alias("pos", "v"))
        .groupBy("slot", "pos")
        .agg(F.sum("v").alias("v"))
        .collect()
    )
    m2: dict[int, np.ndarray] = {}
    for r in summed:
        m2.setdefault(r["slot"], np.zeros(len(iu_i)))[r["pos"]] = r["v"]
    out = {}
    for slot, mean in group_mean.items():
        q = np.zeros((p, p))
        q[iu_i, iu_j] = m2.get(slot, np.zeros(len(iu_i)))
        q = q + np.triu(q, 1).T
        out[slot] = (group_n[slot], mean, q)
    return out


def block_moments(
    df: DataFrame,
    cols: list[str],
    splits: list[Column] | None = None,
) -> dict[int, Moments]:
    """Complete-case moments of ``cols`` in one pass over ``df``.

    ``splits`` are boolean columns (true = training side, null = on neither
    side); the result maps slot ``2*j`` / ``2*j+1`` to split j's training / test
    side, or slot 0 to all rows when no split is given. Rows must have no null or NaN in
    ``cols``; callers filter them first.

    Each task keeps moments about its own mean and the tasks are merged
    exactly, so the data is scanned once and no centring pass is needed.
    """
    p = len(cols)
    splits = splits or []
    values = [col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)]
    members = [F.coalesce(s.cast("tinyint"), F.lit(-1).cast("tinyint")).alias(f"m{j}") for j, s in enumerate(splits)]
    parts = df.select(*values, *members).mapInPandas(
        _merged_partials(p, len(splits)), "slot int, n double, mean array<double>, m2 array<double>"
    )
    merged = _merge_across_tasks(parts, p)
    result = {}
    slots = range(2 * len(splits)) if splits else [0]
    for slot in slots:
        if slot not in merged:
            result[slot] = Moments(0, np.full(p, np.nan), np.zeros((p, p)))
            continue
        n, mean, q = merged[slot]
        result[slot] = Moments(int(round(n)), mean, (q + q.T) / 2)
    return result


@dataclass
class PairwiseMoments:
    """Pairwise-complete counts and sample covariances."""

    n: np.ndarray
    cov: np.ndarray


def _pairwise_partials(p: int, target: int | None):
    """Per-task pairwise counts, pair means and co-moments about those means.

    Sums are taken around the task's first batch means (any nearby values
    serve); before leaving the task they are turned into counts ``n``, the
    mean ``u`` of the first column and ``v`` of the second over the rows where
    both are present, and the co-moment ``c`` about those means. Those merge
    across tasks exactly, pair by pair.
    """

    def run(batches):
        shift = nn = sa = sb = q = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            raw = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            if shift is None:
                with warnings.catch_warnings():
                    warnings.simplefilter("ignore", RuntimeWarning)
                    shift = np.nan_to_num(np.nanmean(raw, axis=0))
            x = raw - shift
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype(np.float64)
            if target is None:
                bn, bsa, bq = mf.T @ mf, x0.T @ mf, x0.T @ x0
                bsb = bsa.T
            else:
                mt, xt = mf[:, target], x0[:, target]
                bn, bsa, bsb, bq = mf.T @ mt, x0.T @ mt, mf.T @ xt, x0.T @ xt
            if nn is None:
                nn, sa, sb, q = bn, bsa, bsb, bq
            else:
                nn, sa, sb, q = nn + bn, sa + bsa, sb + bsb, q + bq
        if nn is None:
            return
        with np.errstate(invalid="ignore", divide="ignore"):
            safe = np.where(nn > 0, nn, 1.0)
            u = sa / safe
            v = sb / safe
            c = q - sa * sb / safe
        if target is None:
            su, sv = shift[:, None], shift[None, :]
        else:
            su, sv = shift, shift[target]
        u = np.where(nn > 0, u + su, 0.0)
        v = np.where(nn > 0, v + sv, 0.0)
        c = np.where(nn > 0, c, 0.0)
        vec = np.concatenate([nn.ravel(), u.ravel(), v.ravel(), c.ravel()])
        yield pd.DataFrame({"slot": [0], "stats": [vec]})

    return run


def _pair_recentre(size: int, big_u: np.ndarray, big_v: np.ndarray):
    def run(batches):
        acc = None
        for pdf in batches:
            st = np.stack(pdf["stats"].to_numpy())
            n, u, v, c = (st[:, i * size : (i + 1) * size] for i in range(4))
            part = (c + n * (u - big_u) * (v - big_v)).sum(axis=0)
            acc = part if acc is None else acc + part
        if acc is not None:
            yield pd.DataFrame({"slot": [0], "stats": [acc]})

    return run


def _pair_means(size: int):
    def run(batches):
        acc = None
        for pdf in batches:
            st = np.stack(pdf["stats"].to_numpy())
            n, u, v = (st[:, i * size : (i + 1) * size] for i in range(3))
            part = np.concatenate([n.sum(axis=0), (n * u).sum(axis=0), (n * v).sum(axis=0)])
            acc = part if acc is None else acc + part
        if acc is not None:
            yield pd.DataFrame({"slot": [0], "stats": [acc]})

    return run


def pairwise_moments(
    df: DataFrame,
    cols: list[str | Column],
    target: int | None = None,
) -> PairwiseMoments:
    """Sample covariances over the rows where both values are present.

    Null and NaN are missing. With ``target`` (an index into ``cols``) only
    each column's covariance with that one column is computed, an O(p) pass
    instead of O(p^2); the result then holds vectors of length p. One scan:
    each task keeps pair counts, pair means and co-moments, written once and
    merged exactly in two small passes over those per-task rows.
    """
    p = len(cols)
    size = p * p if target is None else p
    values = [nan_to_null(c).alias(f"x{i}") for i, c in enumerate(cols)]
    parts = df.select(*values).mapInPandas(_pairwise_partials(p, target), "slot int, stats array<double>")
    with stored(parts, "pair-partials") as parts:
        n_parts = parts.rdd.getNumPartitions()
        folded = parts.coalesce(max(1, -(-n_parts // FOLD)))
        first = _reduce(folded.mapInPandas(_pair_means(size), "slot int, stats array<double>")).get(0)
        if first is None:
            first = np.zeros(3 * size)
        n = first[:size]
        with np.errstate(invalid="ignore", divide="ignore"):
            big_u = np.where(n > 0, first[size : 2 * size] / n, 0.0)
            big_v = np.where(n > 0, first[2 * size :] / n, 0.0)
        second = _reduce(folded.mapInPandas(_pair_recentre(size, big_u, big_v), "slot int, stats array<double>")).get(0)
        if second is None:
            second = np.zeros(size)
    with np.errstate(invalid="ignore", divide="ignore"):
        c = second / (n - 1)
    if target is None:
        n = n.reshape(p, p)
        c = c.reshape(p, p)
        c = (c + c.T) / 2
    n = np.rint(n).astype(np.int64)
    c = np.where(n >= 2, c, np.nan)
    return PairwiseMoments(n, c)
