"""The rolling refit against fits made directly on each window's articles."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from regresskit.operators import prepare as prep
from regresskit.plans import rolling
from regresskit.plans.article_data import articles


def test_empty_windows_and_unseen_values_have_no_error(spark, tmp_dir):
    rows = [
        (i, i, f"2020-01-{i + 1:02d} 00:00:00", f"2020-01-{i + 1:02d} 23:30:00", 10 * (i + 1), float(i % 2), float(i == 5))
        for i in (0, 1, 2, 3, 5, 20)
    ]
    names = f"{prep.RECORD_KEY} long, {prep.ARTICLE_KEY} long, {prep.CRAWL_TIME} string, published_at string, shares long, a double, b double"
    table = spark.createDataFrame(rows, names).withColumns({c: F.col(c).cast("timestamp") for c in (prep.CRAWL_TIME, "published_at")})
    rolling.merge_records(table, f"{tmp_dir}/r", "0", ["a", "b"])
    got = [(r["day"].day, r["n_train"], r["test_rmse"] is None) for r in rolling.refits(spark, f"{tmp_dir}/r", ["a", "b"], window=3).collect()]
    assert got == [(4, 3, False), (6, 2, True), (21, 0, True)]


def test_an_interrupted_merge_is_completed_from_its_stored_articles(spark, tmp_dir, monkeypatch):
    names = f"{prep.RECORD_KEY} long, {prep.ARTICLE_KEY} long, {prep.CRAWL_TIME} timestamp_ntz, published_at timestamp_ntz, shares long, a double"
    day = datetime(2020, 1, 1)
    table = spark.createDataFrame([(i, i, day, day, 10, float(i)) for i in range(3)], names)
    table = table.withColumns({c: F.col(c).cast("timestamp") for c in (prep.CRAWL_TIME, "published_at")})
    with monkeypatch.context() as stopped:
        stopped.setattr(rolling, "day_moments", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rolling.merge_records(table, f"{tmp_dir}/r", "0", ["a"])
    # The batch's articles are there and are not reduced and written again.
    monkeypatch.setattr(prep, "latest_per_key", lambda *_, **__: table.limit(0))
    assert rolling.merge_records(table, f"{tmp_dir}/r", "0", ["a"])
    assert [m.n for m in rolling.stored_days(spark, f"{tmp_dir}/r").values()] == [3]
