"""Holdout experiments: split, fit, score, repeat, compare.

A trial splits the rows with the keyed hash split, fits one model variant on
the training side and scores both sides. All of it comes from one data pass:
``block_moments`` computes each side's sufficient statistics, the fit runs on
the training side's p x p matrix on the driver, and both errors follow from
the fitted weights and each side's statistics. Because a row's side depends
only on the seed and its key, one scan can feed the statistics of every seed
at once: ten seeds, or three variants times ten seeds, cost a single scan of
the input however many rows there are.

Variants, as in the original job:

* ``raw``: least squares with intercept on the feature columns;
* ``scaled``: the same after standardising with training mean and sample
  standard deviation (constant columns become 0);
* ``pca``: standardise, project on the k leading principal components of the
  training covariance, and fit on the k scores.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regresskit.functions.columns import is_train
from regresskit.operators import linalg
from regresskit.operators.linalg import FitError, LinearFit
from regresskit.operators.moments import Moments, block_moments

VARIANTS = ("raw", "scaled", "pca")
DEFAULT_SEEDS = tuple(range(10))


@dataclass
class TrialResult:
    variant: str
    k: int | None
    seed: int
    n_train: int
    n_test: int
    train_rmse: float
    test_rmse: float
    time_ms: int
    fit: LinearFit | None = field(default=None, repr=False)


@dataclass
class SplitStats:
    """Training and test statistics of one seed's split."""

    seed: int
    train: Moments
    test: Moments


def split_stats(
    data: DataFrame,
    features: list[str],
    label: str,
    seeds,
    key: str,
    train_fraction: float = 0.7,
) -> dict[int, SplitStats]:
    """Both sides' statistics for every seed, from one pass over ``data``."""
    seeds = list(seeds)
    splits = [is_train(s, key, train_fraction) for s in seeds]
    moments = block_moments(data, list(features) + [label], splits)
    return {s: SplitStats(s, moments[2 * j], moments[2 * j + 1]) for j, s in enumerate(seeds)}


def fit_variant(train: Moments, p: int, variant: str, k: int | None = None, components=None) -> LinearFit:
    feat, label = list(range(p)), p
    if variant == "raw":
        return linalg.least_squares(train, feat, label)
    if variant == "scaled":
        return linalg.scaled_least_squares(train, feat, label)
    if variant == "pca":
        return linalg.pca_least_squares(train, feat, label, k or 3, components)
    raise ValueError(f"unknown variant {variant!r}; expected one of {VARIANTS}")


def score_split(stats: SplitStats, p: int, variant: str, k: int | None, fit: LinearFit | None = None):
    if stats.train.n == 0 or stats.test.n == 0:
        raise FitError(
            f"seed {stats.seed}: the split left {stats.train.n} training and {stats.test.n} test rows; both must be non-empty"
        )
    fit = fit or fit_variant(stats.train, p, variant, k)
    feat, label = list(range(p)), p
    return fit, fit.rmse(stats.train, feat, label), fit.rmse(stats.test, feat, label)


def _trial(stats: SplitStats, p: int, variant: str, k: int | None, elapsed_ms: float) -> TrialResult:
    t0 = time.perf_counter()
    fit, train_rmse, test_rmse = score_split(stats, p, variant, k)
    ms = elapsed_ms + (time.perf_counter() - t0) * 1000.0
    return TrialResult(
        variant, k if variant == "pca" else None, stats.seed, stats.train.n, stats.test.n,
        train_rmse, test_rmse, int(round(ms)), fit,
    )


def holdout_trial(
    data: DataFrame,
    features: list[str],
    label: str,
    seed: int = 0,
    variant: str = "raw",
    k: int | None = 3,
    key: str = "record_id",
) -> TrialResult:
    """One seeded trial: split, fit ``variant`` on the training side, score both sides."""
    t0 = time.perf_counter()
    stats = split_stats(data, features, label, [seed], key)[seed]
    return _trial(stats, len(features), variant, k, (time.perf_counter() - t0) * 1000.0)


def repeated_holdout(
    data: DataFrame,
    features: list[str],
    label: str,
    seeds=DEFAULT_SEEDS,
    variant: str = "raw",
    k: int | None = 3,
    key: str = "record_id",
    on_trial=None,
    shared_pass: bool = True,
) -> list[TrialResult]:
    """Trials for each seed, every stage refitted on that seed's training side.

    With ``shared_pass`` (the default) one scan of ``data`` yields every
    seed's training and test statistics, and the trials then fit one after
    another from them; each trial's ``time_ms`` is its own fit and scoring
    plus an equal share of the scan, so times stay comparable. Without it
    each trial scans ``data`` itself (pass a materialised ``data`` then, so
    the scans do not repeat its shuffles).
    ``on_trial`` is called with each finished result.
    """
    seeds = list(seeds)
    out = []
    if shared_pass:
        t0 = time.perf_counter()
        stats = split_stats(data, features, label, seeds, key)
        share = (time.perf_counter() - t0) * 1000.0 / max(len(seeds), 1)
        for s in seeds:
            r = _trial(stats[s], len(features), variant, k, share)
            if on_trial is not None:
                on_trial(r)
            out.append(r)
        return out
    for s in seeds:
        r = holdout_trial(data, features, label, s, variant, k, key)
        if on_trial is not None:
            on_trial(r)
        out.append(r)
    return out


def compare_variants(
    data: DataFrame,
    features: list[str],
    label: str,
    variants=(("raw", None), ("scaled", None), ("pca", 3)),
    seeds=DEFAULT_SEEDS,
    key: str = "record_id",
) -> list[TrialResult]:
    """Every variant on the same seeded splits, from one scan of ``data``.

    The scan yields each seed's training and test statistics; every
    (variant, seed) trial then refits all of its stages from them. A trial's
    ``time_ms`` is its own fit and scoring plus an equal share of the scan.
    """
    seeds = list(seeds)
    t0 = time.perf_counter()
    stats = split_stats(data, features, label, seeds, key)
    share = (time.perf_counter() - t0) * 1000.0 / max(len(seeds) * len(variants), 1)
    return [_trial(stats[s], len(features), v, k, share) for v, k in variants for s in seeds]


TRIAL_SCHEMA = T.StructType(
    [
        T.StructField("variant", T.StringType(), False),
        T.StructField("k", T.IntegerType(), True),
        T.StructField("seed", T.IntegerType(), False),
        T.StructField("n_train", T.LongType(), False),
        T.StructField("n_test", T.LongType(), False),
        T.StructField("train_rmse", T.DoubleType(), False),
        T.StructField("test_rmse", T.DoubleType(), False),
        T.StructField("time_ms", T.LongType(), False),
    ]
)


def trials_frame(spark: SparkSession, results: list[TrialResult]) -> DataFrame:
    """The trial table: one row per (variant, seed)."""
    rows = [
        (r.variant, r.k, r.seed, r.n_train, r.n_test, float(r.train_rmse), float(r.test_rmse), r.time_ms)
        for r in results
    ]
    return spark.createDataFrame(rows, TRIAL_SCHEMA)
