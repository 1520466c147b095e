"""CSV export parsing and CSV sinks on small made-up files."""

import os

import pytest

from regresskit.sources import csv_io

NAMES = ["url"] + [f"c{i}" for i in range(2, 62)]


def header(bom=False):
    text = ", ".join(NAMES)
    return ("﻿" if bom else "") + text


def data(url, base=1.0, last=100.0):
    vals = [f"{base + i}" for i in range(59)] + [f"{last}"]
    return ", ".join([url] + vals)


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up export lines for the test: headers, good lines and broken ones.
    rows = [
        ("a.csv", 1, header(bom=True)),
        ("a.csv", 2, data("http://x.example/1/") + "\r"),
        ("a.csv", 3, data("http://x.example/1/") + "\r"),
        ("a.csv", 4, '"http://x.example/2,extra/", ' + data("q")[3:]),
        ("a.csv", 5, data("http://x.example/3/").replace("5.0", "", 1)),
        ("a.csv", 6, data("http://x.example/4/").replace("7.0", "NaN", 1)),
        ("a.csv", 7, data("http://x.example/5/").replace("9.0", "n/a", 1)),
        ("a.csv", 8, data("http://x.example/6/")[:40]),
        ("b.csv", 1, header()),
        ("b.csv", 2, data("http://x.example/1/")),
        ("b.csv", 3, header()),
        ("b.csv", 4, data("http://x.example/7/", last=0.0)),
        ("b.csv", 5, data("http://x.example/8/", base=2.5e-3)),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_spaced_csv_trimmed_and_untrimmed(spark, tmp_dir):
    path = os.path.join(tmp_dir, "spaced.csv")
    with open(path, "w") as f:
        f.write("id, a, b,c, e\nx, 1.0, 5,7, \ny, 2.5, 6,8, 1.0\n")
    raw = csv_io.csv_scan(spark, path, trim=False)
    assert raw.columns == ["id", " a", " b", "c", " e"]
    assert [f.dataType.simpleString() for f in raw.schema.fields] == ["string", "double", "double", "int", "string"]
    trimmed = csv_io.csv_scan(spark, path)
    assert trimmed.columns == ["id", "a", "b", "c", "e"]
    assert [f.dataType.simpleString() for f in trimmed.schema.fields] == ["string", "double", "int", "int", "double"]


def test_csv_sink_refuses_existing_folder_and_round_trips_doubles(spark, tmp_dir):
    class T:
        def __init__(self, s):
            self.train_rmse, self.test_rmse, self.time_ms, self.seed = 0.1 + s / 3, 2.0 / 3 + s, 1000 + s, s

    res = csv_io.results_table(spark, [T(s) for s in range(4)])
    path = os.path.join(tmp_dir, "results")
    csv_io.csv_sink(res, path)
    with pytest.raises(Exception):
        csv_io.csv_sink(res, path)
    back = csv_io.csv_scan(spark, path, schema=csv_io.RESULTS_SCHEMA, header=False, trim=False)
    assert sorted(back.collect()) == sorted(res.collect())
    summary = {r["summary"]: r["TEST_RMSE"] for r in csv_io.test_rmse_summary(res).collect()}
    assert summary["count"] == "4" and float(summary["max"]) == pytest.approx(2.0 / 3 + 3)
