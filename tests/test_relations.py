"""Rank correlation, product covariances, stratified splits and streamed quartiles against direct computations."""

from hashlib import md5

import numpy as np
import pandas as pd
import pytest

from regresskit.operators import products, ranks
from regresskit.operators.strata import stratified_split
from regresskit.plans.article_data import measure_columns, model_data
from regresskit.streaming import jobs


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    md = model_data(spark, sf0001)
    return md.data.toPandas(), md.features


def test_ranks_of_ties_zeros_and_constants(spark):
    rows = [(i, v, w, 7.0) for i, (v, w) in enumerate([(-0.0, 1.0), (0.0, 2.0), (-1.0, 5.0), (3.0, 5.0), (3.0, 5.0)])]
    got = ranks.rank_correlation(spark.createDataFrame(rows, "id int, a double, b double, c double").repartition(3), ["a", "b", "c"], "id")
    want = np.corrcoef([2.5, 2.5, 1, 4.5, 4.5], [1, 2, 4, 4, 4])[0, 1]
    np.testing.assert_allclose(got, [[1, want, np.nan], [want, 1, np.nan], [np.nan] * 3], atol=1e-12)


@pytest.mark.parametrize("held", [products.HELD, 60])
def test_product_covariance_equals_numpy(spark, monkeypatch, held):
    monkeypatch.setattr(products, "HELD", held)
    monkeypatch.setattr(products, "PIECE", 30)
    monkeypatch.setattr(products, "CHUNK", 100)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(50, 4)) * [1, 1e3, 1e-13, 0] + [0, 1e5, 0, 0.3]
    y = rng.normal(size=50)
    names = ["a b", "c", "d", "e"]
    data = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y, strict=True)], [*names, "y"]).repartition(3)
    z = np.where([True, True, True, False], (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0, ddof=1), 1), 0)
    wide = {"y": y} | {n: z[:, i] for i, n in enumerate(names)}
    wide |= {f"{names[a]}*{names[b]}": z[:, a] * z[:, b] for a in range(4) for b in range(a, 4)}
    want = pd.DataFrame(wide).cov()
    got = products.product_covariance(data, names, "y").collect()
    order = list(wide)
    assert sorted((order.index(r[0]), order.index(r[1])) for r in got) == [(i, j) for i in range(15) for j in range(i, 15)]
    for r in got:
        assert r["cov"] == pytest.approx(want.loc[r[0], r[1]], rel=1e-9, abs=1e-12)


def test_small_strata(spark):
    rows = [(1, "a"), (2, "b"), (3, "b"), (4, None), (5, None), (6, None)]
    got = stratified_split(spark.createDataFrame(rows, "id int, kind string"), "kind", "id", [0], 10).toPandas()
    assert len(got) == 6 and set(got["side"]) == {"test"}


def test_quartiles_of_a_restarted_stream(spark, sf001, tmp_dir):
    source = spark.read.parquet(f"{sf001}/articles.parquet")
    names = measure_columns(source)
    halves = source.randomSplit([0.5, 0.5], 1)
    for i, half in enumerate([*halves, halves[0].limit(50)]):  # the last one replays records
        half.coalesce(2).write.parquet(f"{tmp_dir}/src/{i}")
        out = jobs.running_quartiles_stream(spark, f"{tmp_dir}/src/*", f"{tmp_dir}/out", f"{tmp_dir}/cp", batch_files=1)
    records = source.dropDuplicates(["record_id"]).toPandas()
    got = jobs.latest_snapshot(spark, out).orderBy("position").collect()
    assert [r["column"] for r in got] == names
    for r in got:
        values = np.sort(records[r["column"]].astype(float).dropna())
        n = len(values)
        assert r["count"] == n
        for share in (0.25, 0.5, 0.75):
            low, high = np.floor(share * (n - 1) - 0.01 * n), np.ceil(share * (n - 1) + 0.01 * n)
            assert values[max(int(low), 0)] <= r[f"q{int(100 * share)}"] <= values[min(int(high), n - 1)]


def test_rank_correlation_sends_common_values_once_a_block(spark):
    column = pd.DataFrame({"position": 0, "part": 1, "block": [0, 1]})
    held = [(np.array([1.0, 2.0]), np.array([4, 0], np.uint16)), (np.array([2.0]), np.array([2], np.uint16))]
    column["content"], column["counts"] = [v.tobytes() for v, _ in held], [c.tobytes() for _, c in held]
    got = ranks._rank_part(column, np.array([[0.0, 10.0]]))
    # After ten smaller values come five times 1.0 and, over both blocks, four times 2.0.
    assert [np.frombuffer(c).tolist() for c in got["content"]] == [[13.0, 17.5], [17.5]]
