"""Jobs without reference SQL against brute-force Python versions over collected odd-table rows."""

import math

from regresskit.operators import prepare as prep
from regresskit.plans import cleaning


def missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def test_invalid_reasons_follow_the_test_order(spark, odd_dir):
    src = spark.read.parquet(f"{odd_dir}/articles.parquet")
    feats = prep.feature_columns(src)
    want = {}
    for r in prep.dedupe_records(src).collect():
        shares = r["shares"]
        if shares is None:
            want[r["record_id"]] = ("shares_null", None)
        elif shares <= 0:
            want[r["record_id"]] = ("shares_not_positive", None)
        else:
            null_cols = [c for c in feats if r[c] is None]
            nan_cols = [c for c in feats if missing(r[c]) and r[c] is not None]
            if null_cols:
                want[r["record_id"]] = ("feature_null", null_cols[0])
            elif nan_cols:
                want[r["record_id"]] = ("feature_nan", nan_cols[0])
    got = {r["record_id"]: (r["reason"], r["bad_column"]) for r in cleaning.invalid_articles(spark, odd_dir).collect()}
    assert got == want
    assert {v[0] for v in want.values()} >= {"shares_null", "feature_null"}


def test_validation_report_counts(spark, odd_dir):
    src = spark.read.parquet(f"{odd_dir}/articles.parquet")
    cols = prep.numeric_columns(src)
    rows = prep.dedupe_records(src).collect()
    want = {}
    for c in cols:
        kind, lo, hi = cleaning.column_domain(c)
        nulls = nans = bad = 0
        for r in rows:
            v = r[c]
            if v is None:
                nulls += 1
            elif isinstance(v, float) and math.isnan(v):
                nans += 1
            elif kind == "set01":
                bad += v not in (0.0, 1.0)
            else:
                bad += (lo is not None and v < lo) or (hi is not None and v > hi)
        want[c] = (nulls, nans, bad)
    got = {r["column"]: (r["nulls"], r["nans"], r["out_of_domain"]) for r in cleaning.feature_validation_report(spark, odd_dir).collect()}
    assert got == want
    assert cleaning.column_domain("weekday_is_monday")[0] == "set01"
    assert cleaning.column_domain("max_negative_polarity")[1:] == (-1.0, 0.0)
    assert cleaning.column_domain("abs_title_subjectivity")[1:] == (0.0, 0.5)
    assert cleaning.column_domain("kw_min_avg")[1:] == (-1.0, None)
    assert cleaning.column_domain("num_hrefs")[1:] == (0.0, None)
