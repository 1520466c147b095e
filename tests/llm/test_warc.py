import gzip
import hashlib
from pathlib import Path

from regresskit.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, original string"
LONG = "<p>é\r\n\r\n</p>" * 200
PAGES = [
    (1, "http://a/1", LONG), (2, "http://a/2", "<b>short</b>"), (3, "http://a/3", "<b>short</b>"), (4, None, LONG),
    (5, "http://a/ 5\n", None), (6, "http://a/6", ""), (None, "http://a/7", LONG), (8, "u", "x" * 999), (9, "u", "x" * 999),
    (10, "u", "x" * 1000), (11, "u", "x" * 1000), (-12, "u", "WARC/1.1\r\n" * 90_000),
]


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "GAP_BYTES", 100)
    pages = spark.createDataFrame([(*p, "x", "y") for p in PAGES], SCHEMA).repartition(3)
    folder = f"file:{tmp_path}/archives"
    index = warc.write_archives(pages, folder)
    got = {r.page_id: r for r in warc.read_records(index, folder, payload=True).collect()}
    assert len(got) == len(PAGES)
    original = {1: 4, None: 4, 10: 11}
    for page_id, _, html in PAGES:
        raw, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert row.refers_to == original.get(page_id)
        assert row.record_type == ("revisit" if page_id in original else "response")
        assert row.payload == (None if page_id in original else raw)
    some = warc.read_records(index.filter("page_id in (2, 11)"), folder).collect()
    assert sorted(r.page_id for r in some) == [2, 11]
    archives = b"".join(gzip.decompress(f.read_bytes()) for f in Path(tmp_path, "archives").iterdir())
    assert archives.count(b"WARC-Type: ") == len(PAGES)


def test_empty_table(spark, tmp_path):
    index = warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert warc.read_records(index, str(tmp_path)).count() == 0


def test_reads_are_spread_by_archive_bytes(spark, tmp_path, monkeypatch):
    pages = spark.range(40).selectExpr("id as page_id", "'u' as url", "repeat(sha2(string(id), 256), 20) as html")
    index = warc.write_archives(pages.coalesce(1), str(tmp_path))
    size = sum(r["length"] for r in index.collect())
    monkeypatch.setattr(warc, "TASK_BYTES", size // 10)
    records = warc.read_records(index, str(tmp_path))
    per_task = records.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(per_task) == 40 and len(per_task) >= 10 and max(per_task) <= 8


def test_addresses():
    assert warc.arrow_uri("s3a://bucket/a") == "s3://bucket/a"
    assert warc.arrow_uri("file:/a/b") == warc.arrow_uri("file:///a/b") == "file:///a/b"
    assert warc.arrow_uri("/a/b") == "/a/b"
