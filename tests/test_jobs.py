"""Whole jobs: holdout runs on exports, resumable trials, keyed upserts and scoring."""

import pytest
from pyspark.sql import functions as F

from regresskit.operators import prepare as prep
from regresskit.plans import cleaning, export_jobs, scoring, state_table, trial_log
from regresskit.sources.tables import table_path


def test_holdout_job_writes_results_and_summary_once(spark, sf0001, tmp_dir):
    src = table_path(sf0001, "article_exports")
    paths = export_jobs.holdout_job(spark, src, f"{tmp_dir}/out", "raw", seeds=range(3))
    res = export_jobs.read_results(spark, paths["results"]).orderBy("SEED").collect()
    assert [r["SEED"] for r in res] == [0, 1, 2]
    summary = {r["summary"]: r["TEST_RMSE"] for r in export_jobs.read_summary(spark, paths["summary"]).collect()}
    assert list(summary) == ["count", "mean", "stddev", "min", "max"]
    tests = [r["TEST_RMSE"] for r in res]
    assert summary["count"] == "3"
    assert float(summary["mean"]) == pytest.approx(sum(tests) / 3, rel=1e-12)
    assert float(summary["max"]) == max(tests) and float(summary["min"]) == min(tests)
    with pytest.raises(Exception):
        export_jobs.holdout_job(spark, src, f"{tmp_dir}/out", "raw", seeds=range(3))
    scaled = export_jobs.holdout_job(spark, src, f"{tmp_dir}/scaled", "scaled", seeds=range(3))
    sres = export_jobs.read_results(spark, scaled["results"]).orderBy("SEED").collect()
    for a, b in zip(res, sres):
        assert b["TEST_RMSE"] == pytest.approx(a["TEST_RMSE"], rel=1e-6)


def test_resume_runs_only_missing_seeds(spark, sf0001, tmp_dir):
    root = f"{tmp_dir}/trials"
    first = scoring.resume_holdout(spark, sf0001, root, seeds=range(5), stop_after=2)
    assert first.count() == 2
    final = scoring.resume_holdout(spark, sf0001, root, seeds=range(5))
    rows = final.orderBy("seed").collect()
    assert [r["seed"] for r in rows] == [0, 1, 2, 3, 4]
    again = scoring.resume_holdout(spark, sf0001, root, seeds=range(5))
    assert again.count() == 5
    fresh = scoring.resume_holdout(spark, sf0001, f"{tmp_dir}/other", seeds=range(5))
    by_seed = {r["seed"]: r["test_rmse"] for r in fresh.collect()}
    for r in rows:
        assert r["test_rmse"] == pytest.approx(by_seed[r["seed"]], rel=1e-9)


def test_upsert_is_order_free_and_rerun_safe(spark, sf0001, tmp_dir):
    src = spark.read.parquet(table_path(sf0001, "articles"))
    want = {r["article_id"]: r["record_id"] for r in prep.latest_per_key(src).collect()}
    parts = src.randomSplit([0.3, 0.3, 0.4], seed=7)
    root = f"{tmp_dir}/state"
    for i, part in reversed(list(enumerate(parts))):
        state_table.merge_batch(part, root, f"b{i}")
    assert state_table.merge_batch(parts[0], root, "b0") is False
    state_table.merge_batch(parts[1], root, "again")
    got = {r["article_id"]: r["record_id"] for r in state_table.read_state(spark, root).collect()}
    assert got == want


def test_reads_after_compaction_cover_new_parts_only(spark, tmp_dir):
    root, read = f"{tmp_dir}/state", []
    table = lambda rows: spark.createDataFrame(rows, "article_id int, crawled_at int, record_id int")
    options = {"order": ("crawled_at", "record_id")}
    newest = {}
    for i in range(12):
        rows = [(a, (7 * i + a) % 12, i) for a in range(i % 3, 6)]
        newest = {a: max(newest.get(a, (-1, -1)), (at, r)) for a, at, r in rows} | {a: v for a, v in newest.items() if a < i % 3}
        state_table.merge_batch(table(rows), root, str(i), **options)
        state_table.compact(spark, root, least=3, **options)
        compacted, since, _ = state_table.table_parts(spark, root)
        read.append(len(compacted) + len(since))
        got = {r[0]: (r[1], r[2]) for r in state_table.read_state(spark, root, **options).collect()}
        assert got == newest
    assert read[:4] == [1, 2, 1, 2]
    assert max(read) <= 4
    # A batch stays known after its part was compacted.
    assert state_table.merge_batch(table([(0, 99, 99)]), root, "0", **options) is False


def test_interrupted_compaction_is_passed_over(spark, tmp_dir):
    options = {"order": ("crawled_at",)}
    batch = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "article_id int, crawled_at int")
    state_table.merge_batch(batch, tmp_dir, "a", **options)
    batch.limit(1).write.parquet(f"{tmp_dir}/compacted/rows/000000000001-left")
    assert sorted(map(tuple, state_table.read_state(spark, tmp_dir, **options).collect())) == [(1, 2), (2, 1)]
    assert not state_table.compact(spark, tmp_dir, **options)
    assert state_table.compact(spark, tmp_dir, least=1, **options)
    assert sorted(map(tuple, state_table.read_state(spark, tmp_dir, **options).collect())) == [(1, 2), (2, 1)]


def test_score_fresh_nulls_rows_with_missing_features(spark, odd_dir, tmp_dir):
    paths = scoring.score_fresh_job(spark, odd_dir, f"{tmp_dir}/fresh")
    pred = spark.read.parquet(paths["predictions"])
    fresh = spark.read.parquet(table_path(odd_dir, "fresh_articles"))
    assert pred.count() == fresh.select("fresh_id").distinct().count()
    fit, feats = scoring.load_model(spark, paths["model"])
    missing = fresh.where(F.exists(F.array(*[F.col(c).isNull() | F.isnan(c) for c in feats]), lambda x: x))
    miss_ids = {r[0] for r in missing.select("fresh_id").collect()}
    for r in pred.collect():
        assert (r["predicted_ln_shares"] is None) == (r["fresh_id"] in miss_ids)
        if r["predicted_ln_shares"] is not None:
            assert r["predicted_shares"] == pytest.approx(2.718281828459045 ** r["predicted_ln_shares"], rel=1e-12)


def test_results_round_trip_is_exact(spark, sf001):
    want = trial_log.run_results_table(spark, sf001)
    got = trial_log.results_csv_roundtrip(spark, sf001)
    assert sorted(got.collect()) == sorted(want.collect())


def test_split_sizes_agree_with_keyed_split(spark, sf0001):
    sizes = {r["seed"]: r for r in cleaning.split_sizes(spark, sf0001).collect()}
    sides = cleaning.keyed_split(spark, sf0001).groupBy("seed", "side").count().collect()
    for r in sides:
        key = "n_train" if r["side"] == "train" else "n_test"
        assert sizes[r["seed"]][key] == r["count"]


def test_clean_articles_job_writes_every_record_once(spark, odd_dir, tmp_dir):
    from regresskit.plans import cleaning

    clean = cleaning.valid_articles(spark, odd_dir, tmp_dir)
    written = [spark.read.parquet(f"{tmp_dir}/{t}").select("record_id") for t in ("valid_articles", "invalid_articles")]
    ids = sorted(r[0] for t in written for r in t.collect())
    assert ids == sorted(r[0] for r in cleaning.articles(spark, odd_dir).select("record_id").distinct().collect())
    assert clean.count() == written[0].count()
