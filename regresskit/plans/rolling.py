"""A share model refitted for every publication day on the articles of the year before it.

Two tables under one folder keep what later refits need. ``articles`` holds each article's
latest crawl. ``days`` holds, for every merged batch, the moments of the articles that it
added to a publication day and of those that it took away, because a later crawl
replaced them. Moments of separate rows can be added and subtracted, so any window's fit
follows from the days alone, and no old record is read again for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regresskit.functions.columns import col, safe_log, utc_day
from regresskit.operators import linalg
from regresskit.operators import prepare as prep
from regresskit.operators.moments import Moments, combined
from regresskit.operators.whitening import whiten
from regresskit.plans import state_table
from regresskit.plans.article_data import articles
from regresskit.session import materialize, scratch_path

WINDOW_DAYS = 365
PUBLISHED = "published_at"
ORDER = (prep.CRAWL_TIME, prep.RECORD_KEY)
DAY_MOMENTS = "day date, added boolean, n long, mean binary, comoment binary"


def without(whole: Moments, part: Moments) -> Moments:
    """The moments of the rows of ``whole`` that are not in ``part``."""
    n = whole.n - part.n
    if part.n == 0 or n == 0:
        return whole if part.n == 0 else Moments(0, np.zeros(whole.p), np.zeros((whole.p, whole.p)))
    mean = (whole.n * whole.mean - part.n * part.mean) / n
    shift = part.mean - mean
    return Moments(n, mean, whole.comoment - part.comoment - np.outer(shift, shift) * (n * part.n / whole.n))


def together(parts: list[Moments], p: int) -> Moments:
    """The moments of many separate sets of ``p`` columns."""
    n = np.array([m.n for m in parts], dtype=float)
    if not n.sum():
        return Moments(0, np.zeros(p), np.zeros((p, p)))
    means = np.stack([m.mean for m in parts])
    mean = n @ means / n.sum()
    shifts = (means - mean) * np.sqrt(n)[:, None]
    return Moments(int(n.sum()), mean, np.sum([m.comoment for m in parts], axis=0) + shifts.T @ shifts)


def _rows(found: dict[tuple[date, bool], Moments]) -> pd.DataFrame:
    rows = [(day, added, m.n, m.mean.tobytes(), m.comoment.tobytes()) for (day, added), m in found.items()]
    return pd.DataFrame(rows, columns=["day", "added", "n", "mean", "comoment"])


def _moments(n: int, mean: bytes, comoment: bytes) -> Moments:
    mean = np.frombuffer(mean)
    return Moments(int(n), mean, np.frombuffer(comoment).reshape(len(mean), -1))


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: dict[tuple[date, bool], Moments] = {}
    for batch in batches:
        for day, added, *stored in batch.itertuples(index=False):
            own = _moments(*stored)
            found[day, added] = combined(found[day, added], own) if (day, added) in found else own
    yield _rows(found)


def day_moments(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Moments of ``columns`` for each value of ``day`` and ``added``."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[date, bool], Moments] = {}
        for batch in batches:
            for key, group in batch.groupby(["day", "added"]):
                x = group.iloc[:, 2:].to_numpy(float)
                centred = x - x.mean(0)
                own = Moments(len(x), x.mean(0), centred.T @ centred)
                found[key] = combined(found[key], own) if key in found else own
        yield _rows(found)

    values = [col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)]
    return rows.select("day", "added", *values).mapInPandas(measure, DAY_MOMENTS).repartition("day", "added").mapInPandas(_merged, DAY_MOMENTS)


def merge_records(records: DataFrame, root: str, batch_id: str, features: list[str]) -> bool:
    """Merge a batch of crawl records into the tables at ``root``; False if it was merged before.

    Batches may come in any order and hold replays. An article counts on the day of its
    latest crawl, if that one is valid and has a publication time. The batch's articles are
    written first. If the job stops before their days are, the next run adds those.
    """
    spark = records.sparkSession
    columns = [prep.ARTICLE_KEY, *ORDER, PUBLISHED, *features, prep.SHARES]
    state, part = f"{root}/articles", f"batch-{batch_id}"
    if state_table.find_part(spark, f"{root}/days", part):
        return False
    state_table.merge_batch(records.select(*map(col, columns)), state, batch_id)
    own = state_table.find_part(spark, state, part)
    newest = spark.read.parquet(own)
    crawl = F.struct(*map(col, ORDER))
    added, replaced = newest, newest.limit(0)
    if parts := [p for p in state_table.part_paths(spark, state) if p != own]:
        known = spark.read.parquet(*parts).join(newest.select(prep.ARTICLE_KEY), prep.ARTICLE_KEY, "left_semi")
        latest = materialize(prep.latest_per_key(known.select(*map(col, columns))), "known-crawls")
        before = latest.select(col(prep.ARTICLE_KEY), crawl.alias("_before"))
        after = newest.select(col(prep.ARTICLE_KEY), crawl.alias("_after"))
        added = newest.join(before, prep.ARTICLE_KEY, "left").where(F.col("_before").isNull() | (crawl > F.col("_before"))).select(*columns)
        replaced = latest.join(after, prep.ARTICLE_KEY).where(crawl < F.col("_after")).select(*columns)
    changes = added.withColumn("added", F.lit(True)).unionByName(replaced.withColumn("added", F.lit(False)))
    counted = changes.where(prep.valid_condition(features) & F.col(PUBLISHED).isNotNull())
    labelled = counted.withColumn(prep.LABEL, safe_log(prep.SHARES)).withColumn("day", utc_day(PUBLISHED))
    return state_table.write_part(day_moments(labelled, [*features, prep.LABEL]), f"{root}/days", part)


def stored_days(spark: SparkSession, root: str) -> dict[date, Moments]:
    """The moments of the articles that each publication day has now."""
    parts = spark.read.parquet(*state_table.part_paths(spark, f"{root}/days"))
    found = {(r["day"], r["added"]): _moments(r["n"], r["mean"], r["comoment"])
             for r in parts.repartition("day", "added").mapInPandas(_merged, DAY_MOMENTS).toLocalIterator()}
    days = {day: without(m, found[day, False]) if (day, False) in found else m for (day, added), m in found.items() if added}
    return {day: m for day, m in sorted(days.items()) if m.n}


def refits(spark: SparkSession, root: str, features: list[str], window: int = WINDOW_DAYS) -> DataFrame:
    """Errors of each day's articles under a model fitted on the ``window`` days before it.

    Starts ``window`` days after the first day with articles. Both errors are null where
    the earlier articles leave one of the day's predictions open. The driver holds one
    matrix for each day.
    """
    days = stored_days(spark, root)
    p = len(features)
    feat, rows = list(range(p)), []
    for day, test in days.items():
        if (day - min(days)).days < window:
            continue
        train = together([m for d, m in days.items() if day - timedelta(days=window) <= d < day], p + 1)
        errors = (None, None)
        if train.n and not whiten(train, feat).leaves_open(test, feat):
            fit = linalg.least_squares(train, feat, p)
            errors = fit.rmse(train, feat, p), fit.rmse(test, feat, p)
        rows.append((day, train.n, test.n, *errors))
    return spark.createDataFrame(rows, "day date, n_train bigint, n_test bigint, train_rmse double, test_rmse double")


def rolling_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the crawl records year by year into fresh tables, then refit for every day.

    The first year comes last and the second one twice, as late and repeated deliveries do.
    """
    source = articles(spark, data_dir)
    features = prep.feature_columns(source)
    year = F.year(prep.CRAWL_TIME)
    years = [r["y"] for r in source.select(year.alias("y")).distinct().orderBy("y").collect()]
    root = scratch_path(spark, "rolling-refit")
    for y in [*years[1:], *years[:1]]:
        merge_records(source.where(year == y), root, str(y), features)
    merge_records(source.where(year == years[-1]), root, "again", features)
    return materialize(refits(spark, root, features), "refits")
