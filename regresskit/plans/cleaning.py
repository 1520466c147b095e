"""Article-table jobs: cleaning, labels, splits and table reports.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected. Replays (rows sharing ``record_id``) are
counted once wherever a job works per record.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regresskit.functions.columns import col, is_train, safe_log
from regresskit.operators import prepare as prep
from regresskit.operators import stats
from regresskit.plans.article_data import articles, measure_columns
from regresskit.session import materialize, scratch_path
from regresskit.sources.tables import table_path

SEEDS = tuple(range(10))


def keyed_split(spark: SparkSession, data_dir: str, seeds=SEEDS) -> DataFrame:
    """Side ('train' or 'test') of every valid record for each seed.

    u = first 8 hex digits of md5("<seed>:<record_id>") / 2^32; train when
    u < 0.7. The seeds are generated per row, not joined.
    """
    valid = prep.valid_articles(articles(spark, data_dir)).select(prep.RECORD_KEY)
    seeded = valid.select(F.explode(F.array(*[F.lit(s) for s in seeds])).alias("seed"), prep.RECORD_KEY)
    u_train = is_train(F.col("seed"), prep.RECORD_KEY)
    return seeded.select(
        F.col("seed").cast("int"), prep.RECORD_KEY, F.when(u_train, "train").otherwise("test").alias("side")
    )


def log_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id, shares and nl_shares = ln(shares) for every distinct record."""
    src = articles(spark, data_dir).select(prep.RECORD_KEY, prep.SHARES)
    return prep.log_label(prep.dedupe_records(src))


def attach_log_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with its record's log-share label.

    The label is a function of the record's shares, and rows sharing a
    record_id are whole copies, so deriving it per distinct record and
    joining it back equals deriving it on each row. The row-wise form keeps
    the plan a single scan: no de-duplication shuffle and no join, and a
    record copied many times costs nothing extra.
    """
    src = articles(spark, data_dir).select(prep.RECORD_KEY, prep.ARTICLE_KEY, prep.SHARES)
    return prep.log_label(src)


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record_id, all columns in table order."""
    return prep.dedupe_records(articles(spark, data_dir))


def latest_crawl_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's latest crawl (crawled_at, then the larger record_id)."""
    return prep.latest_per_key(articles(spark, data_dir))


# Value domains of the article columns, checked by the validation report.
# Patterns are matched in this order; the first match decides.
DOMAINS = (
    (("data_channel_is_*", "weekday_is_*", "is_weekend"), "set01", None, None),
    (
        (
            "lda_*", "n_unique_tokens", "n_non_stop_words", "n_non_stop_unique_tokens",
            "global_subjectivity", "global_rate_*", "rate_*", "title_subjectivity",
            "abs_title_sentiment_polarity", "*_positive_polarity",
        ),
        "range", 0.0, 1.0,
    ),
    (("abs_title_subjectivity",), "range", 0.0, 0.5),
    (("*_negative_polarity",), "range", -1.0, 0.0),
    (("global_sentiment_polarity", "title_sentiment_polarity"), "range", -1.0, 1.0),
    (("kw_min_min", "kw_avg_min", "kw_min_avg"), "range", -1.0, None),
)


def column_domain(name: str):
    from fnmatch import fnmatchcase

    for patterns, kind, lo, hi in DOMAINS:
        if any(fnmatchcase(name, p) for p in patterns):
            return kind, lo, hi
    return "range", 0.0, None


def feature_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: nulls, NaN values and non-missing values outside the column's domain."""
    src = prep.dedupe_records(articles(spark, data_dir))
    cols = measure_columns(src)
    entries = []
    for i, c in enumerate(cols):
        v = col(c).cast("double")
        kind, lo, hi = column_domain(c)
        if kind == "set01":
            bad = ~v.isin(0.0, 1.0)
        else:
            bad = F.lit(False)
            if lo is not None:
                bad = bad | (v < lo)
            if hi is not None:
                bad = bad | (v > hi)
        present = v.isNotNull() & ~F.isnan(v)
        entries.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column"),
                v.isNull().cast("int").alias("is_null"),
                (v.isNotNull() & F.isnan(v)).cast("int").alias("is_nan"),
                (present & bad).cast("int").alias("is_bad"),
            )
        )
    long = src.select(F.inline(F.array(*entries)))
    out = long.groupBy("position", "column").agg(
        F.sum("is_null").cast("long").alias("nulls"),
        F.sum("is_nan").cast("long").alias("nans"),
        F.sum("is_bad").cast("long").alias("out_of_domain"),
    )
    return out.orderBy("position").drop("position")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, distinct records, distinct articles and the column count."""
    src = articles(spark, data_dir)
    return stats.table_shape(src, [("n_records", prep.RECORD_KEY), ("n_articles", prep.ARTICLE_KEY)])


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n stored rows by crawl time, then record_id, with a rank."""
    return stats.head(articles(spark, data_dir), n, [prep.CRAWL_TIME, prep.RECORD_KEY])


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.schema_report(articles(spark, data_dir))


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature list F, in table order, with 1-based positions."""
    feats = prep.feature_columns(articles(spark, data_dir))
    schema = T.StructType([T.StructField("position", T.IntegerType(), False), T.StructField("column", T.StringType(), False)])
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(feats)], schema)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.select_columns(articles(spark, data_dir), [prep.RECORD_KEY, prep.SHARES])


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.drop_columns(articles(spark, data_dir))


def valid_articles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean and the rejected records, by default under the shared scratch folder; return the clean ones."""
    output_dir = output_dir or scratch_path(spark, "clean-articles")
    return spark.read.parquet(clean_articles_job(spark, table_path(data_dir, "articles"), output_dir)["valid_articles"])


def invalid_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.invalid_articles(articles(spark, data_dir))


def clean_articles_job(spark: SparkSession, source: str, output_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the clean model input and the rejected records as two Parquet tables.

    Both come from one de-duplicated, classified pass that is written once
    and then split, so the de-duplication shuffle runs a single time.
    """
    src = spark.read.parquet(source)
    feats = prep.feature_columns(src)
    reason, bad = prep.invalid_reason(feats)
    classified = prep.dedupe_records(
        src.select(
            prep.RECORD_KEY, prep.ARTICLE_KEY, prep.CRAWL_TIME, *[col(c) for c in feats],
            safe_log(prep.SHARES).alias(prep.LABEL), reason.alias("reason"), bad.alias("bad_column"),
        )
    )
    staged_path = scratch_path(spark, "classified")
    classified.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    paths = {"valid_articles": f"{output_dir}/valid_articles", "invalid_articles": f"{output_dir}/invalid_articles"}
    staged.where(F.col("reason").isNull()).drop("reason", "bad_column").write.mode(mode).parquet(paths["valid_articles"])
    staged.where(F.col("reason").isNotNull()).select(prep.RECORD_KEY, prep.ARTICLE_KEY, "reason", "bad_column").write.mode(
        mode
    ).parquet(paths["invalid_articles"])
    return paths


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    src = articles(spark, data_dir)
    return prep.assemble_features(src, prep.feature_columns(src))


def split_sizes(spark: SparkSession, data_dir: str, seeds=SEEDS) -> DataFrame:
    """Training and test record counts of the keyed split for each seed, in one pass."""
    valid = prep.valid_articles(articles(spark, data_dir)).select(prep.RECORD_KEY)
    sums = [F.sum(is_train(s, prep.RECORD_KEY).cast("long")).alias(f"t{s}") for s in seeds]
    counts = valid.agg(F.count(F.lit(1)).alias("n"), *sums)
    per_seed = F.array(*[F.struct(F.lit(s).alias("seed"), F.col(f"t{s}").alias("n_train")) for s in seeds])
    return counts.select("n", F.inline(per_seed)).select(
        F.col("seed").cast("int"), "n_train", (F.col("n") - F.col("n_train")).alias("n_test"), F.col("n").alias("n_total")
    )


def grouped_split_sizes(spark: SparkSession, data_dir: str, seeds=SEEDS) -> DataFrame:
    """The keyed split by article instead of record, and how uneven it gets.

    Records are first counted per article (a partial aggregate, so the hot
    article costs one row per task); every seed is then one more pass over
    that per-article table.
    """
    valid = prep.valid_articles(articles(spark, data_dir)).select(prep.ARTICLE_KEY)
    per_article = valid.groupBy(prep.ARTICLE_KEY).agg(F.count(F.lit(1)).alias("records"))
    exprs = [F.max("records").alias("largest"), F.sum("records").alias("all_records"), F.count(F.lit(1)).alias("all_articles")]
    for s in seeds:
        t = is_train(s, prep.ARTICLE_KEY)
        exprs += [
            F.sum(F.when(t, F.col("records")).otherwise(0)).alias(f"r{s}"),
            F.sum(t.cast("long")).alias(f"a{s}"),
        ]
    agg = per_article.agg(*exprs)
    per_seed = F.array(
        *[F.struct(F.lit(s).alias("seed"), F.col(f"r{s}").alias("tr"), F.col(f"a{s}").alias("ta")) for s in seeds]
    )
    return agg.select("largest", "all_records", "all_articles", F.inline(per_seed)).select(
        F.col("seed").cast("int"),
        F.col("tr").cast("long").alias("train_records"),
        (F.col("all_records") - F.col("tr")).cast("long").alias("test_records"),
        F.col("ta").cast("long").alias("train_articles"),
        (F.col("all_articles") - F.col("ta")).cast("long").alias("test_articles"),
        F.col("largest").cast("long").alias("largest_article_records"),
    )


def random_sides(rows: DataFrame, seeds: Iterable[int], train_share: float) -> DataFrame:
    """(seed, columns of ``rows``, side): ``randomSplit`` under several seeds, in one scan.

    Like ``randomSplit`` it draws one number per row, with the rows of each
    partition sorted so that a repeated task draws alike.
    """
    sides = [F.struct(F.lit(s).cast("int").alias("seed"), F.when(F.rand(s) < train_share, "train").otherwise("test").alias("side")) for s in seeds]
    drawn = rows.sortWithinPartitions(*rows.columns).withColumn("_sides", F.array(*sides))
    return drawn.select(*rows.columns, F.inline("_sides")).select("seed", *rows.columns, "side")


def unkeyed_random_split(spark: SparkSession, data_dir: str, seeds=SEEDS, train_share: float = 0.7) -> DataFrame:
    """The original job's keyless ``randomSplit`` of the clean records.

    Sides are seeded but depend on how the rows are partitioned, so the
    split is only repeatable for the same input layout; the keyed split is
    the repeatable one. One row per (seed, record_id) with its side.
    """
    valid = materialize(prep.valid_articles(articles(spark, data_dir)).select(prep.RECORD_KEY), "split-input")
    return random_sides(valid, seeds, train_share)
