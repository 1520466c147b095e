"""Reading folders of export files."""

from pathlib import Path

from regresskit.plans import export_jobs

# File contents made up for this test.
FILES = {
    "a b+c/one%20.csv": b"\xef\xbb\xbfurl, x\r\n\n  1,2 \n\"q\",\xc3\xa9\n",
    "a b+c/deep/two.csv": b"no line feed at the end",
    "three.csv": b"\n\n",
    "four.csv": b"\xef\xbb\xbfmarked\nlast",
    "long.csv": "".join(f"line {i}\r\n" for i in range(5000)).encode(),
}


def test_ingest_of_files_equals_ingest_of_table(spark, sf0001, tmp_dir):
    table = f"{sf0001}/article_exports.parquet"
    for name, rows in spark.read.parquet(table).toPandas().sort_values("line_no").groupby("file_name"):
        path = Path(tmp_dir, "files", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\n" for line in rows["line"]).encode())
    from_table = export_jobs.export_ingest_job(spark, table, f"{tmp_dir}/table")
    from_files = export_jobs.export_ingest_job(spark, f"{tmp_dir}/files", f"{tmp_dir}/out", files=True)
    for part in ("typed", "quarantine"):
        a, b = spark.read.parquet(from_table[part]), spark.read.parquet(from_files[part])
        assert a.count() == b.count() and a.exceptAll(b).isEmpty()
