"""Exact de-duplication by sorting the corpus on its content.

Rows are range-partitioned on their normalised text, with splitters that Spark
samples, and sorted within each partition. Equal texts then stand next to each
other, and comparing each text with its neighbour finds the runs of equal ones.

A text copied into a large part of the corpus would fill one partition. Such
texts are found on a sample and their copies are dealt over several runs, by a
hash of the id. The runs are compared like all others and their smallest ids
are merged afterwards. The sample only decides how copies are spread; every row
is sorted and compared whatever the sample holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regresskit.llm.rows import BLANKS, text_of
from regresskit.session import materialize

#: Rows that the search for very common texts looks at, at least (on average).
SAMPLE_ROWS = 100_000
#: A text is dealt over several runs if it has this many copies in the sample.
COMMON_COPIES = 100
#: Large corpora are sampled so densely that texts with this many copies are found. There
#: are at most as many as the corpus has rows for each half of this, which bounds the broadcast.
MANY_COPIES = 100_000
#: Copies that one run should hold, about.
RUN_ROWS = 250


def normalised(column: str = "text"):
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(text_of(column), BLANKS, " ")


def common_texts(docs: DataFrame, text_column: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(digest, runs) of texts so common that their copies are dealt over several runs."""
    share = min(1.0, max(sample_rows / max(docs.count(), 1), 2 * COMMON_COPIES / MANY_COPIES))
    seen = docs.select(text_of(text_column).alias("_t")).sample(share, seed=1)
    return (
        seen.groupBy(F.unhex(F.sha2(normalised("_t"), 256)).alias("_common"))
        .count()
        .filter(F.col("count") >= COMMON_COPIES)
        .select("_common", F.ceil(F.col("count") / F.lit(share * RUN_ROWS)).alias("_runs"))
    )


def compare_neighbours(docs: DataFrame, id_column: str, text_column: str, payload: list) -> DataFrame:
    """Rows in content order; ``_text`` numbers the texts of a partition key and ``_first`` opens each one's run."""
    spark = docs.sparkSession
    common = F.broadcast(spark.createDataFrame(common_texts(docs, text_column).collect(), "_common binary, _runs long"))
    placed = (
        docs.select(F.col(f"`{id_column}`").alias("_id"), normalised(text_column).alias("_norm"), *payload)
        .withColumn("_digest", F.unhex(F.sha2("_norm", 256)))
        .join(common, F.col("_digest") == F.col("_common"), "left")
        .withColumn("_run", F.when(F.col("_runs") > 1, F.pmod(F.xxhash64("_id"), "_runs")).otherwise(F.lit(0)))
        .withColumn("_start", F.substring("_norm", 1, 24))
        .drop("_common")
        .repartitionByRange("_start", "_digest", "_run")
    )
    in_order = Window.partitionBy("_start", "_digest", "_run").orderBy("_norm", F.col("_id").asc_nulls_last())
    return placed.withColumn(
        "_first", ~F.coalesce(F.lag("_norm").over(in_order) == F.col("_norm"), F.lit(False))
    ).withColumn("_text", F.sum(F.col("_first").cast("long")).over(in_order))


def merge_runs(runs: DataFrame) -> DataFrame:
    """Smallest id and size of each text that was dealt over several runs: a row for each common text."""
    return (
        runs.filter("_runs > 1 and _first")
        .groupBy(F.col("_digest").alias("_merged"))
        .agg(F.min(F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_run")).alias("_least"), F.sum("_size").alias("_total"))
    )


def label_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest id among the rows with an equal text, and ``kept``
    is true on exactly one row of each group, one with that id. A null text counts
    as empty, and null ids come after all others. If a row is repeated, id
    included, one of the repeats is kept. An empty table gives an empty result.
    """
    text = Window.partitionBy("_start", "_digest", "_run", "_text")
    runs = materialize(
        compare_neighbours(docs, id_column, text_column, [])
        .withColumn("_size", F.count(F.lit(1)).over(text))
        .withColumn("_keep", F.min("_id").over(text))
        .select("_id", "_digest", "_run", "_runs", "_first", "_size", "_keep"),
        "content-runs",
    )
    labelled = runs.join(F.broadcast(merge_runs(runs)), F.col("_digest") == F.col("_merged"), "left")
    alone = F.col("_merged").isNull()
    return labelled.select(
        F.col("_id").alias("doc_id"),
        F.when(alone, F.col("_keep")).otherwise(F.col("_least._id")).alias("keep_id"),
        F.coalesce("_total", "_size").alias("group_size"),
        (F.col("_first") & (alone | (F.col("_run") == F.col("_least._run")))).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row, that with the smallest id, of each group of equal texts.

    Rows and columns are otherwise unchanged. Nulls and repeats are treated as in
    ``label_copies``.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    firsts = materialize(
        compare_neighbours(docs, id_column, text_column, [row])
        .filter("_first")
        .select("_id", "_digest", "_run", "_runs", "_first", F.lit(1).alias("_size"), "_row"),
        "content-runs",
    )
    merged = merge_runs(firsts)
    return (
        firsts.join(F.broadcast(merged), F.col("_digest") == F.col("_merged"), "left")
        .filter(F.col("_merged").isNull() | (F.col("_run") == F.col("_least._run")))
        .select("_row.*")
    )
