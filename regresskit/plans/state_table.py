"""A keyed "latest record" table that batches and streams merge into.

The table is log-structured: each merged batch is reduced to its latest row
per key and written as its own immutable part folder, named by the batch id.
Reading the table takes the latest row per key over all parts, so:

* a batch merged again (same id) is skipped, and merging the same rows under
  another id changes nothing, because the latest row is a maximum;
* a late batch never overwrites a newer row, whatever the order of merges;
* a merge costs a write proportional to the batch, not to the table.

Reading is one aggregation whose partial phase keeps one candidate per key
per task. Compacting writes the current rows once and lists the parts that they stand
for, so that later reads take these rows and the parts merged since. The old parts
stay in place, because their names tell which batches were merged.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regresskit.operators import prepare as prep

#: A table is compacted when at least so many parts were merged since the last time.
COMPACT_PARTS = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def find_part(spark: SparkSession, root: str, name: str) -> str | None:
    """The path of the complete part ``name``, if there is one."""
    own = rf"{re.escape(name)}(-[0-9a-f]{{32}})?"
    return next((p for p in part_paths(spark, root) if re.fullmatch(own, p.rpartition("/")[2])), None)


def write_part(df: DataFrame, root: str, name: str) -> bool:
    """Write a part once; False if it is there already.

    A part counts once Spark has marked it complete. What an interrupted write left
    behind is passed over, and the part gets a folder of its own beside it.
    """
    spark = df.sparkSession
    if find_part(spark, root, name):
        return False
    fs, path, _ = _fs(spark, f"{root}/{name}")
    df.write.mode("errorifexists").parquet(f"{root}/{name}-{uuid.uuid4().hex}" if fs.exists(path) else f"{root}/{name}")
    return True


def stored_bytes(spark: SparkSession, path: str) -> int:
    fs, p, _ = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def part_paths(spark: SparkSession, root: str) -> list[str]:
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        q = st.getPath()
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(q, "_SUCCESS")):
            out.append(q.toString())
    return sorted(out)


def merge_batch(
    batch: DataFrame,
    root: str,
    batch_id: str,
    key: str = prep.ARTICLE_KEY,
    order: tuple[str, ...] = (prep.CRAWL_TIME, prep.RECORD_KEY),
    smallest: bool = False,
) -> bool:
    """Merge one batch of records into the table at ``root``; False if already merged.

    With ``smallest`` the table keeps the row with the least ``order`` per key
    (the first occurrence) instead of the greatest (the latest).
    """
    return write_part(prep.latest_per_key(batch, key, order, smallest), root, f"batch-{batch_id}")


def table_parts(spark: SparkSession, root: str) -> tuple[list[str], list[str], list[str]]:
    """What a read covers: the rows last compacted, if any, and the parts merged since; then the names of all other parts."""
    lists = part_paths(spark, f"{root}/compacted/parts")
    names = [r["part"] for r in spark.read.parquet(lists[-1]).collect()] if lists else []
    compacted = [f"{root}/compacted/rows/{p.rpartition('/')[2]}" for p in lists[-1:]]
    known = set(names)
    return compacted, [p for p in part_paths(spark, root) if p.rpartition("/")[2] not in known], names


def read_state(
    spark: SparkSession,
    root: str,
    key: str = prep.ARTICLE_KEY,
    order: tuple[str, ...] = (prep.CRAWL_TIME, prep.RECORD_KEY),
    smallest: bool = False,
) -> DataFrame:
    """The current table: the latest (or first) row per key over every committed part."""
    compacted, since, _ = table_parts(spark, root)
    if not compacted and not since:
        raise ValueError(f"no committed batch under {root}")
    rows = spark.read.parquet(*compacted, *since)
    return prep.latest_per_key(rows, key, order, smallest) if since else rows


def compact(
    spark: SparkSession,
    root: str,
    key: str = prep.ARTICLE_KEY,
    order: tuple[str, ...] = (prep.CRAWL_TIME, prep.RECORD_KEY),
    smallest: bool = False,
    least: int = COMPACT_PARTS,
) -> bool:
    """Write the current rows in one piece for later reads; False if that does not pay yet.

    It pays once ``least`` parts were merged since the last time and they hold as many
    bytes as the rows compacted then. Between two compactions a read thus covers little
    more than twice the table, and all compactions together write about as much as
    twice the merged batches. Only one process may compact a table at a time, but others can
    merge and read meanwhile.
    """
    compacted, since, names = table_parts(spark, root)
    if len(since) < least or sum(stored_bytes(spark, p) for p in since) < sum(stored_bytes(spark, p) for p in compacted):
        return False
    names += [p.rpartition("/")[2] for p in since]
    name = f"{len(names):012d}-{uuid.uuid4().hex}"
    rows = spark.read.parquet(*compacted, *since)
    prep.latest_per_key(rows, key, order, smallest).write.parquet(f"{root}/compacted/rows/{name}")
    # The list comes last: without it, the rows of an interrupted run are passed over.
    spark.createDataFrame([(n,) for n in names], "part string").coalesce(1).write.parquet(f"{root}/compacted/parts/{name}")
    return True


def upsert_article_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the article table into a fresh keyed table, month by month, newest month first.

    Records are delivered in monthly batches of crawl time and merged in
    reverse order, so every month after the first is a late batch; the first
    batch is then merged again, as a rerun would. The final table equals the
    latest crawl per article. Records without a crawl time are a batch of their own.
    """
    from regresskit.session import scratch_path
    from regresskit.sources.tables import read_table

    src = read_table(spark, data_dir, "articles")
    month = F.date_trunc("month", prep.CRAWL_TIME)
    months = [r[0] for r in src.select(month.alias("m")).distinct().orderBy(F.col("m").desc()).collect()]

    def delivered(start) -> DataFrame:
        if start is None:
            return src.where(F.col(prep.CRAWL_TIME).isNull())
        # A range of the stored column, so that Parquet can skip other months.
        return src.where((F.col(prep.CRAWL_TIME) >= start) & (F.col(prep.CRAWL_TIME) < F.lit(start) + F.expr("INTERVAL 1 MONTH")))

    root = scratch_path(spark, "article-state")
    for m in months:
        merge_batch(delivered(m), root, f"{m:%Y-%m}" if m else "undated")
        compact(spark, root)
    if months and months[0]:
        merge_batch(delivered(months[0]), root, f"{months[0]:%Y-%m}")
    return read_state(spark, root)
