"""How quality filters overlap: what each removes, whatever order they are applied in.

A document is removed by the first filter that it fails, so an order's counts depend on
all filters before. The states of a run are the subsets of filters already applied, and
applying one more is an edge between two subsets. Spark reduces the corpus to the number
of documents for each combination of failed filters, which gives the removals on every
edge. Counting the orders that reach an edge and those that continue from it tells how
many orders use it. That weights the edges for a filter's Shapley value, its removals
over all orders, and each order's own steps are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regresskit.llm.rows import BLANKS, text_of
from regresskit.session import materialize

#: Bounds of the standard filters.
FEWEST_WORDS = 200
LEAST_DISTINCT = 50
MOST_CAPITALS = 3
SYMBOLS = r"[#$%&*|]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def standard_filters(text: str) -> dict[str, Column]:
    """Conditions under which the text in a column fails.

    A: it has few words. B: few of its words are distinct. C: many of its characters are
    capitals (both in percent). D: it holds a symbol that prose rarely has.
    """
    words = F.array_remove(F.split(text, BLANKS), "")
    letters = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < FEWEST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        "C": 100 * letters > MOST_CAPITALS * F.length(text),
        "D": F.col(text).rlike(SYMBOLS),
    }


def failure_counts(
    docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, part: str = "lang",
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Documents by part, failed filters, and labels: (part, failures, good, toxic, n).

    Bit i of ``failures`` stands for filter i. The last bit is the filter for copies, which
    a text fails if a smaller id has the same one. All copies of a text fail the same
    other filters, so it is enough to count them and to know whose id is smallest.
    """
    conditions = filters or standard_filters("_text")
    copies = 1 << len(conditions)
    failures = reduce(Column.__add__, [F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions.values())])
    facts = docs.select(
        F.col(f"`{id_column}`").alias("_id"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
        text_of(text_column).alias("_text"),
    ).select("_id", "part", F.unhex(F.sha2("_text", 256)).alias("_digest"), failures.alias("failures"))
    marks = labels.groupBy(F.col(f"`{id_column}`").alias("_labelled")).agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    marked = facts.join(marks, F.col("_id") == F.col("_labelled"), "left").fillna(0, ["good", "toxic"])
    kinds = ["part", "failures", "good", "toxic"]
    texts = materialize(
        marked.groupBy("_digest", *kinds).agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("_least")), "text-kinds"
    )
    first = F.min(F.struct(F.col("_least").isNull().alias("no_id"), "_least", *kinds)).alias("first")
    kept = texts.groupBy("_digest").agg(first).groupBy(*[F.col(f"first.{k}").alias(k) for k in kinds]).agg(F.count(F.lit(1)).alias("n"))
    as_copy = (F.col("failures") + copies).alias("failures")
    others = [F.col(k) for k in kinds if k != "failures"]
    moved = texts.select(*others, as_copy, "n").unionByName(kept.select(*others, as_copy, (-F.col("n")).alias("n")))
    return moved.unionByName(kept).groupBy(*kinds).agg(F.sum("n").alias("n")).filter("n != 0")


def order_counts(names: str) -> dict[tuple[int, int], int]:
    """For each edge (filters applied, next filter), the number of orders that use it."""
    k = len(names)
    states = sorted(range(1 << k), key=int.bit_count)
    reach, leave = dict.fromkeys(states, 0), dict.fromkeys(states, 0)
    reach[0] = leave[(1 << k) - 1] = 1
    edges = [(s, i) for s in states for i in range(k) if not s >> i & 1]
    for s, i in edges:
        reach[s | 1 << i] += reach[s]
    for s, i in reversed(edges):
        leave[s] += leave[s | 1 << i]
    return {(s, i): reach[s] * leave[s | 1 << i] for s, i in edges}


def audit_rows(part: str, counts: pd.DataFrame, names: str) -> Iterable[tuple]:
    """Every step of every order for one part, from its documents by failed filters."""
    failures, n = counts["failures"].to_numpy(), counts["n"].to_numpy()
    sizes = np.stack([n, n * counts["good"].to_numpy(), n * counts["toxic"].to_numpy()])
    uses = order_counts(names)
    removed = {(s, i): sizes[:, (failures & s == 0) & (failures >> i & 1 == 1)].sum(1) for s, i in uses}
    failed = [int(n[failures >> i & 1 == 1].sum()) for i in range(len(names))]
    alone = [int(n[failures == 1 << i].sum()) for i in range(len(names))]
    shapley = [int(sum(removed[e][0] * uses[e] for e in uses if e[1] == i)) for i in range(len(names))]
    for order in permutations(range(len(names))):
        state, kept = 0, int(n.sum())
        for step, i in enumerate(order, 1):
            here, good, toxic = map(int, removed[state, i])
            kept, state = kept - here, state | 1 << i
            yield part, "".join(names[j] for j in order), step, kept, here, failed[i] - here, alone[i], good, toxic, shapley[i]


AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, part: str = "lang",
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row for each part, order of the filters and step of that order.

    ``filters`` maps one-letter names to conditions on the column ``_text`` under which a
    text fails; without them the standard ones apply. The filter for copies comes last,
    under the next letter of the alphabet. Columns: kept (documents left after the step), removed
    (by the step), redundant (fail its filter, but were removed before), unique_fails (fail
    no other filter), good_lost and toxic_lost (removed, and labelled so), and shapley
    (removals of its filter, summed over all orders).

    A null part or text counts as empty. Rows that repeat an id and its text are copies of
    one another, and null ids come after all others. An id that is labelled twice counts as
    good or toxic if one of its labels says so. An empty table gives an empty result.
    """
    names = "".join(filters or "ABCD")
    names += chr(ord(max(names)) + 1)

    def audit(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(audit_rows(key[0], counts, names), columns=[c.split()[0] for c in AUDIT.split(", ")])

    return failure_counts(docs, labels, filters, part, id_column, text_column).groupBy("part").applyInPandas(audit, AUDIT)
