"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
#: A word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def held_out(id_column: str = "doc_id") -> Column:
    """True for the third of all ids whose CRC-32 leaves remainder 1; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(f"`{id_column}`").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front of it while a column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def labelled_ids(labels: DataFrame, label: str, id_column: str = "doc_id") -> DataFrame:
    """(_labelled, _label): the ids of the classes 0 and 1 that are neither null nor held out.

    An id counts once. One that is labelled both 0 and 1 is in neither class.
    """
    ids = labels.filter(F.col(f"`{id_column}`").isNotNull() & ~held_out(id_column)).select(
        F.col(f"`{id_column}`").alias("_labelled"), F.col(f"`{label}`").cast("int").alias("_label")
    )
    known = ids.filter(F.col("_label").isin(0, 1)).groupBy("_labelled").agg(F.min("_label").alias("_label"), F.max("_label").alias("_most"))
    return known.filter("_label = _most").drop("_most")


def class_sizes(labels: DataFrame, label: str, id_column: str = "doc_id") -> list[int]:
    """How many ids ``labelled_ids`` has of the classes 0 and 1."""
    sizes = {r["_label"]: r["count"] for r in labelled_ids(labels, label, id_column).groupBy("_label").count().collect()}
    return [sizes.get(c, 0) for c in (0, 1)]


def labelled_sample(labels: DataFrame, label: str, rows: int, sizes: list[int], id_column: str = "doc_id") -> DataFrame:
    """(_labelled, _label): about ``rows`` ids of each class 0 and 1, or all of a smaller class.

    ``sizes`` are those of ``class_sizes``. An id is taken if its hash lies below its class's
    share, so every task decides for itself, however the table is stored.
    """
    draw = F.pmod(F.xxhash64("_labelled"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    share = [min(rows / max(n, 1), 1.0) for n in sizes]
    return labelled_ids(labels, label, id_column).filter(draw < F.when(F.col("_label") == 1, share[1]).otherwise(share[0]))
