"""Streams replayed over a table split into files, stopped and restarted."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from regresskit.operators import prepare as prep
from regresskit.plans import state_table
from regresskit.plans.article_data import measure_columns
from regresskit.operators import stats
from regresskit.sources.tables import table_path
from regresskit.streaming import jobs


def write_parts(df, folder, parts, order):
    """Write ``df`` as ``parts`` files, in ``order``, so a stream sees several batches."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_dedupe_stream_restarts_without_repeats(spark, odd_dir, tmp_dir):
    src = spark.read.parquet(table_path(odd_dir, "articles"))
    folder = f"{tmp_dir}/src"
    write_parts(src, folder, 4, ["crawled_at", "record_id"])
    out, cp = f"{tmp_dir}/out", f"{tmp_dir}/cp"
    stream = jobs.read_stream(spark, f"{folder}/part-00[12]")
    jobs.run(jobs.dedupe_stream(stream).writeStream.format("parquet").option("path", out).option("checkpointLocation", cp))
    first = spark.read.parquet(out).count()
    stream = jobs.read_stream(spark, f"{folder}/part-*", batch_files=1)
    jobs.run(jobs.dedupe_stream(stream).writeStream.format("parquet").option("path", out).option("checkpointLocation", cp))
    got = spark.read.parquet(out)
    assert got.count() > first
    assert got.count() == got.select("record_id").distinct().count() == src.select("record_id").distinct().count()


def test_latest_state_stream_equals_batch(spark, odd_dir, tmp_dir):
    src = spark.read.parquet(table_path(odd_dir, "articles"))
    folder = f"{tmp_dir}/src"
    write_parts(src, folder, 5, ["record_id"])
    root = jobs.latest_article_state_stream(spark, f"{folder}/part-*", f"{tmp_dir}/state", f"{tmp_dir}/cp")
    got = {r["article_id"]: r["record_id"] for r in state_table.read_state(spark, root).collect()}
    want = {r["article_id"]: r["record_id"] for r in prep.latest_per_key(src).collect()}
    assert got == want


def test_running_profile_and_covariance_streams_equal_batch(spark, odd_dir, tmp_dir):
    src = spark.read.parquet(table_path(odd_dir, "articles"))
    folder = f"{tmp_dir}/src"
    write_parts(src, folder, 3, ["record_id"])
    prof_root = jobs.running_profile_stream(spark, f"{folder}/part-*", f"{tmp_dir}/prof", f"{tmp_dir}/cp1")
    got = {r["column"]: r for r in jobs.latest_snapshot(spark, prof_root).collect()}
    records = prep.dedupe_records(src)
    want = {r["column"]: r for r in stats.moments_profile(records, measure_columns(src)).collect()}
    assert set(got) == set(want)
    for c, w in want.items():
        assert got[c]["count"] == w["count"]
        for k in ("mean", "stddev", "min", "max"):
            assert (got[c][k] is None) == (w[k] is None)
            if w[k] is not None:
                assert got[c][k] == pytest.approx(w[k], rel=1e-9, abs=1e-9)
    cov_root = jobs.label_covariance_stream(spark, f"{folder}/part-*", f"{tmp_dir}/cov", f"{tmp_dir}/cp2")
    got_cov = {r["column"]: r for r in jobs.latest_snapshot(spark, cov_root).collect()}
    want_cov = {r["column"]: r for r in stats.label_covariance(records, measure_columns(src), "shares").collect()}
    for c, w in want_cov.items():
        assert got_cov[c]["n"] == w["n"]
        assert got_cov[c]["cov"] == pytest.approx(w["cov"], rel=1e-8)


def test_half_written_part_is_passed_over_and_written_again(spark, tmp_dir):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_dir}/batch-7")
    assert state_table.part_paths(spark, tmp_dir) == []
    assert state_table.write_part(df, tmp_dir, "batch-7")
    assert not state_table.write_part(df, tmp_dir, "batch-7")
    assert spark.read.parquet(*state_table.part_paths(spark, tmp_dir)).count() == 1
