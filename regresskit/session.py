"""Session-level helpers: where shared scratch data lives and how lineage is cut.

Long experiments read the same narrow input many times. Instead of keeping a
deep lineage (which a lost executor would have to replay) the input is written
once as Parquet under the folder the cluster names in ``spark.checkpoint.dir``
and read back. That folder is shared by all executors; a machine-local
temporary folder is only ever used when Spark runs in local mode and no
checkpoint folder is configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

#: Fits that may run at the same time.
AT_ONCE = 5


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, configuring one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="regresskit-checkpoint-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/regresskit-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    The result has no lineage beyond the written files, so later passes scan
    compact columnar data and an executor loss costs a re-read, not a replay of
    the shuffles that produced it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def stored(df: DataFrame, name: str = "table") -> Iterator[DataFrame]:
    """``materialize`` for the length of a ``with`` block, which removes the files when it ends.

    For inputs that are read several times but that no returned DataFrame reads.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    try:
        df.write.mode("errorifexists").parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def side_by_side(spark: SparkSession, work: Callable, items: Iterable, at_once: int = AT_ONCE) -> list:
    """``work`` for each item, several at a time, in the order of the items.

    For independent fits that run many short Spark jobs, which would leave most cores idle
    one after another.
    """
    with ThreadPool(at_once) as pool:
        return pool.map(inheritable_thread_target(spark)(work), items, chunksize=1)
