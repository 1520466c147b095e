"""Row and column preparation on small tables built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regresskit.operators import prepare as prep


def test_drop_and_select_by_exact_name(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "record_id long, ` timedelta` double, timedelta double")
    out = prep.drop_columns(df, ["timedelta", "not_there"])
    assert out.columns == ["record_id", " timedelta"]
    with pytest.raises(ValueError):
        prep.drop_columns(df, ["not_there"], strict=True)
    with pytest.raises(ValueError):
        prep.select_columns(df, ["record_id", "shares"])
    assert prep.select_columns(df, [" timedelta"]).columns == [" timedelta"]


def test_dedupe_keeps_one_copy_even_for_a_hot_key(spark):
    rows = [(1, 10.0)] * 500 + [(2, float("nan"))] * 3 + [(3, 1.0)]
    df = spark.createDataFrame(rows, "record_id long, v double").repartition(6)
    out = prep.dedupe_records(df).orderBy("record_id").collect()
    assert [r["record_id"] for r in out] == [1, 2, 3]


def test_latest_per_key_breaks_ties_by_record_id(spark):
    t = dt.datetime(2014, 1, 1)
    rows = [
        (1, 100, t, 5.0),
        (2, 100, t, 6.0),
        (3, 100, t - dt.timedelta(days=1), 7.0),
        (4, 200, t, None),
        (4, 200, t, None),
    ] + [(10 + i, 300, t - dt.timedelta(days=i), float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "record_id long, article_id long, crawled_at timestamp, shares double").repartition(4)
    out = {r["article_id"]: r for r in prep.latest_per_key(df).collect()}
    assert out[100]["record_id"] == 2 and out[200]["record_id"] == 4 and out[300]["record_id"] == 10
    assert prep.latest_per_key(df).columns == df.columns


def test_log_label_nulls_non_positive(spark):
    df = spark.createDataFrame([(1, 0), (2, -1), (3, None), (4, 1000)], "record_id long, shares long")
    out = {r["record_id"]: r["nl_shares"] for r in prep.log_label(df).collect()}
    assert out[1] is None and out[2] is None and out[3] is None
    assert out[4] == pytest.approx(6.907755279, abs=1e-9)


def test_valid_and_invalid_partition_every_record(spark, odd_dir):
    src = spark.read.parquet(f"{odd_dir}/articles.parquet")
    valid = prep.valid_articles(src)
    invalid = prep.invalid_articles(src)
    ids_v = {r[0] for r in valid.select("record_id").collect()}
    ids_i = {r[0] for r in invalid.select("record_id").collect()}
    ids_all = {r[0] for r in src.select("record_id").distinct().collect()}
    assert not ids_v & ids_i and ids_v | ids_i == ids_all
    assert valid.count() == len(ids_v) and invalid.count() == len(ids_i)
    reasons = {r["reason"] for r in invalid.select("reason").distinct().collect()}
    assert reasons <= {"shares_null", "shares_not_positive", "feature_null", "feature_nan"}
    feats = prep.feature_columns(src)
    bad = invalid.where(F.col("reason").startswith("feature")).collect()
    assert all(r["bad_column"] in feats for r in bad)


def test_assemble_features_with_spaces_and_dots(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 2.0), (2, None, 1.0), (3, float("nan"), 1.0), (1, 1.0, 2.0)], "record_id long, ` a` double, `a.b` double"
    )
    out = prep.assemble_features(df, [" a", "a.b"]).collect()
    assert [(r["record_id"], r["features"]) for r in out] == [(1, [1.0, 2.0])]


def test_attach_column_never_multiplies_rows(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (3, "z")], "k long, v string")
    derived = spark.createDataFrame([(1, 10.0), (1, 10.0), (2, 20.0)], "k long, d double")
    out = prep.attach_column(df, derived, "k")
    assert out.count() == 4
    assert {r["k"]: r["d"] for r in out.collect()} == {1: 10.0, 2: 20.0, 3: None}


def test_feature_list_of_the_article_table(spark, sf0001):
    src = spark.read.parquet(f"{sf0001}/articles.parquet")
    feats = prep.feature_columns(src)
    assert len(feats) == 55 and feats[0] == "n_tokens_title" and feats[-1] == "abs_title_sentiment_polarity"
    assert not set(feats) & set(prep.DROPPED_COLUMNS)
