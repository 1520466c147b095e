"""Numeric statistics of a text, used to build a regression table from documents.

Tokens are maximal runs of characters other than space, tab, carriage return
and line feed. Everything is a built-in string or array expression, so whole
texts are processed on the executors with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = "[^ \\t\\r\\n]+"


def doc_features(documents: DataFrame) -> DataFrame:
    """``doc_id``, four text statistics and the label ``ln_chars = ln(n_chars)``.

    Documents with a null text, a null or non-positive ``n_chars`` or no
    token are left out. Lengths count Unicode code points.
    """
    tokens = F.regexp_extract_all(F.col("text"), F.lit(TOKEN_PATTERN), 0)
    base = documents.where(F.col("text").isNotNull() & F.col("n_chars").isNotNull() & (F.col("n_chars") > 0)).select(
        F.inline(F.array(F.struct("doc_id", "text", "n_chars", tokens.alias("tokens"))))
    )
    # The generator above keeps the token extraction to once per document;
    # a plain projection would let the filter below inline it again.
    base = base.where(F.size("tokens") > 0)
    n_tok = F.size("tokens").cast("double")
    length = F.length("text").cast("double")
    newlines = length - F.length(F.regexp_replace("text", "\n", "")).cast("double")
    digits = length - F.length(F.regexp_replace("text", "[0-9]", "")).cast("double")
    return base.select(
        F.col("doc_id"),
        F.ln(n_tok).alias("ln_tokens"),
        (F.size(F.array_distinct("tokens")).cast("double") / n_tok).alias("uniq_ratio"),
        F.ln(newlines + 1.0).alias("ln_lines"),
        (digits / length).alias("digit_ratio"),
        F.ln(F.col("n_chars").cast("double")).alias("ln_chars"),
    )


DOC_FEATURES = ["ln_tokens", "uniq_ratio", "ln_lines", "digit_ratio"]
DOC_LABEL = "ln_chars"
