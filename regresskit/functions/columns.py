"""Column expressions shared by the operators.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 32: the first eight hex digits of an MD5 digest read as an unsigned
# 32-bit integer, divided by this, give a uniform number in [0, 1).
HASH_SPAN = 4294967296.0


def col(c: str | Column) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a value is null or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    """Cast to double and turn NaN into null, so aggregates skip it."""
    c = col(c).cast("double")
    return F.when(~F.isnan(c), c)


def safe_log(c: str | Column) -> Column:
    """Natural logarithm; null for null, zero or negative input (never -inf or NaN)."""
    c = col(c).cast("double")
    return F.when(c > 0, F.ln(c))


def utc_day(c: str | Column) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int"))


def split_u(seed: int | Column, key: str | Column) -> Column:
    """Uniform draw in [0, 1) from the MD5 of the text ``"<seed>:<key>"``.

    It depends only on the seed and the key, never on partitioning or order.
    """
    seed_text = F.lit(f"{seed}:") if isinstance(seed, int) else F.concat(seed.cast("string"), F.lit(":"))
    digest = F.md5(F.concat(seed_text, col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(HASH_SPAN)


def is_train(seed: int | Column, key: str | Column, train_fraction: float = 0.7) -> Column:
    return split_u(seed, key) < F.lit(train_fraction)
