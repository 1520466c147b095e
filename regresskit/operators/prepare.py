"""Row and column preparation: projections, de-duplication, labels, cleaning.

The article table holds one row per crawl delivery. Replayed deliveries
repeat a whole row under the same ``record_id``; re-crawls of an article get
their own ``record_id`` and share ``article_id``. Every operator here is a
plain DataFrame transformation, and the ones that must look across rows
(de-duplication, latest record per key) are aggregations whose partial
(map-side) phase collapses copies before the shuffle, so a key holding a
large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from regresskit.functions.columns import col, is_missing, safe_log

# The five columns the original job drops before modelling.
DROPPED_COLUMNS = ("url", "timedelta", "kw_min_min", "kw_avg_min", "kw_min_avg")
# Identifier and time columns of the article table: never features.
ID_COLUMNS = ("record_id", "article_id", "url", "published_at", "crawled_at")
RECORD_KEY = "record_id"
ARTICLE_KEY = "article_id"
CRAWL_TIME = "crawled_at"
SHARES = "shares"
LABEL = "nl_shares"


def drop_columns(df: DataFrame, names=DROPPED_COLUMNS, strict: bool = False) -> DataFrame:
    """Remove columns by exact name; unknown names are ignored unless ``strict``."""
    missing = [n for n in names if n not in df.columns]
    if strict and missing:
        raise ValueError(f"columns not in the table: {missing}")
    keep = [c for c in df.columns if c not in set(names)]
    return df.select(*[col(c) for c in keep])


def select_columns(df: DataFrame, names) -> DataFrame:
    """Project columns by exact name; a missing name is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.select(*[col(n) for n in names])


def feature_columns(df: DataFrame, label_source: str = SHARES, exclude=()) -> list[str]:
    """Model features: every column but identifiers, times, the label source and the dropped five."""
    skip = set(ID_COLUMNS) | set(DROPPED_COLUMNS) | {label_source, LABEL} | set(exclude)
    return [c for c in df.columns if c not in skip]


def numeric_columns(df: DataFrame, exclude=(RECORD_KEY, ARTICLE_KEY)) -> list[str]:
    """Numeric measurement columns in table order (identifiers excluded)."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in set(exclude)
    ]


def dedupe_records(df: DataFrame, key: str = RECORD_KEY) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are whole copies.

    ``dropDuplicates`` plans as an aggregation with a map-side partial phase,
    so a key copied many times is reduced to one row per task before the
    shuffle.
    """
    return df.dropDuplicates([key])


def latest_per_key(
    df: DataFrame,
    key: str = ARTICLE_KEY,
    order: tuple[str, ...] = (CRAWL_TIME, RECORD_KEY),
    smallest: bool = False,
) -> DataFrame:
    """The row with the greatest (or, with ``smallest``, least) ``order`` tuple per key.

    Expressed as ``max(struct(order..., row))`` per key: a partial aggregate
    keeps one candidate per key per task, so a hot key (one article crawled
    thousands of times) costs one row per task in the shuffle.
    """
    cols = df.columns
    packed = F.struct(*[col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*[col(c) for c in cols]).alias("row"))
    pick = F.min if smallest else F.max
    best = df.groupBy(col(key).alias("_key")).agg(pick(packed).alias("best"))
    return best.select(*[F.col("best.row").getField(c).alias(c) for c in cols])


def log_label(df: DataFrame, source: str = SHARES, output: str = LABEL, drop_source: bool = False) -> DataFrame:
    """Add ``output = ln(source)``; null where the source is null, zero or negative."""
    out = df.withColumn(output, safe_log(source))
    return out.drop(source) if drop_source else out


def attach_column(df: DataFrame, derived: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Attach columns of a table keyed by ``on`` to every row of ``df``.

    ``derived`` must hold at most one row per key, so no row of ``df`` is
    multiplied; it is reduced to one row per key first if it is not. Catalyst
    chooses broadcast or sort-merge from the sizes it sees, and adaptive
    execution splits skewed keys.
    """
    derived = derived.dropDuplicates([on])
    return df.join(derived, on=on, how=how)


def valid_condition(features: list[str], shares: str = SHARES) -> Column:
    cond = col(shares).isNotNull() & (col(shares) > 0)
    for c in features:
        cond = cond & ~is_missing(c)
    return cond


def invalid_reason(features: list[str], shares: str = SHARES) -> tuple[Column, Column]:
    """The first failed validity test and, for feature tests, the first bad column."""
    first_null = F.coalesce(*[F.when(col(c).isNull(), F.lit(c)) for c in features], F.lit(None).cast("string"))
    first_nan = F.coalesce(*[F.when(F.isnan(col(c)), F.lit(c)) for c in features], F.lit(None).cast("string"))
    reason = (
        F.when(col(shares).isNull(), F.lit("shares_null"))
        .when(col(shares) <= 0, F.lit("shares_not_positive"))
        .when(first_null.isNotNull(), F.lit("feature_null"))
        .when(first_nan.isNotNull(), F.lit("feature_nan"))
    )
    bad = F.when(reason == "feature_null", first_null).when(reason == "feature_nan", first_nan)
    return reason, bad


def valid_articles(articles: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Clean model input: one row per distinct valid record with ``nl_shares``.

    The validity filter runs before de-duplication (copies share every
    value, so they pass or fail together), which shrinks the shuffle.
    """
    features = features or feature_columns(articles)
    rows = articles.where(valid_condition(features))
    rows = rows.select(RECORD_KEY, ARTICLE_KEY, CRAWL_TIME, *[col(c) for c in features], safe_log(SHARES).alias(LABEL))
    return dedupe_records(rows)


def invalid_articles(articles: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Distinct records that cannot enter a model, with the first reason."""
    features = features or feature_columns(articles)
    reason, bad = invalid_reason(features)
    rows = articles.where(~valid_condition(features)).select(
        RECORD_KEY, ARTICLE_KEY, reason.alias("reason"), bad.alias("bad_column")
    )
    return dedupe_records(rows)


def model_input(articles: DataFrame, features: list[str] | None = None) -> DataFrame:
    """The narrow table the experiments read: keys, features and label."""
    features = features or feature_columns(articles)
    return valid_articles(articles, features).select(RECORD_KEY, ARTICLE_KEY, *features, LABEL)


def assemble_features(df: DataFrame, features: list[str], output: str = "features", key: str = RECORD_KEY) -> DataFrame:
    """Pack complete rows' features into one ordered ``array<double>``.

    Rows with a null or NaN feature get no row; no vector is partial or
    padded. Names with spaces or dots work because every reference is quoted.
    """
    complete = F.lit(True)
    for c in features:
        complete = complete & ~is_missing(c)
    return dedupe_records(
        df.where(complete).select(col(key), F.array(*[col(c).cast("double") for c in features]).alias(output)),
        key,
    )
