"""Mix overlapping sources to target weights with a min-cost flow.

Documents are aggregated by their membership pattern, the set of sources they
belong to. A flow network then routes words from patterns to source quotas.
Words of a pattern can be used again, but each further use costs more, so the
flow repeats as little text as the quotas allow. The network has a node for each
pattern and source, whatever the number of documents.

Each pattern's flow is turned into documents by a seeded hash: all of them as
often as the flow covers the pattern whole, then those with the smallest hashes.
The last of these is used in part, so that the quota is met exactly.
"""

from __future__ import annotations

import math
from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regresskit.llm.rows import WORD, text_of
from regresskit.session import materialize

#: Times a document may be used.
MOST_USES = 3
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Hash ranges that a pattern's documents are summed by, before the last one is ordered.
RANGES = 1 << 16


def capped_targets(total: int, sizes: list[int], weights: list[float], most_uses: int = MOST_USES) -> list[float]:
    """Shares of ``total`` by weight, none above ``most_uses`` times its source's size.

    What a source cannot take is shared among the others by weight, until none is above.
    """
    left, open_sources = float(total), set(range(len(sizes)))
    targets = [0.0] * len(sizes)
    while open_sources:
        weight = math.fsum(weights[i] for i in open_sources)
        full = {i for i in open_sources if left * weights[i] / weight > most_uses * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(most_uses * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources -= full
    return targets


def min_cost_flow(capacities: list[int], members: list[list[int]], quotas: list[int], most_uses: int = MOST_USES) -> list[int]:
    """Words to take from each pattern so that the quotas are met at the least repetition.

    ``members[p]`` are the sources of pattern ``p``. The k-th use of a word costs
    k - 1. Augments along cheapest paths until no quota can be raised further.
    """
    first_source, sink = 1 + len(capacities), 1 + len(capacities) + len(quotas)
    edges: list[list] = []  # to, capacity, cost; the reverse of edge e is e ^ 1
    out: list[list[int]] = [[] for _ in range(sink + 1)]

    def connect(a: int, b: int, capacity: int, cost: int) -> int:
        out[a].append(len(edges))
        edges.append([b, capacity, cost])
        out[b].append(len(edges))
        edges.append([a, 0, -cost])
        return len(edges) - 2

    uses = [[connect(0, 1 + p, c, k) for k in range(most_uses)] for p, c in enumerate(capacities)]
    for p, sources in enumerate(members):
        for s in sources:
            connect(1 + p, first_source + s, most_uses * capacities[p], 0)
    for s, quota in enumerate(quotas):
        connect(first_source + s, sink, quota, 0)
    while True:
        cost, via, queue = [math.inf] * (sink + 1), [-1] * (sink + 1), deque([0])
        cost[0] = 0
        while queue:
            node = queue.popleft()
            for e in out[node]:
                to, capacity, price = edges[e]
                if capacity and cost[node] + price < cost[to]:
                    cost[to], via[to] = cost[node] + price, e
                    queue.append(to)
        if via[sink] < 0:
            return [sum(edges[e ^ 1][1] for e in layers) for layers in uses]
        path, node = [], sink
        while node:
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount


def word_count(text_column: str = "text") -> Column:
    return F.regexp_count(text_of(text_column), F.lit(WORD)).cast("long")


def mix_sources(
    docs: DataFrame,
    sources: Column | None = None,
    weights: tuple[float, ...] = WEIGHTS,
    most_uses: int = MOST_USES,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row: doc_id, sources, size, source_size, target, taken.

    ``sources`` is an array column of the sources a document belongs to; by
    default its one ``source``. Sources are ordered by code point, null last, and
    weighted by ``weights``, repeating. ``size`` is the number of words, ``taken``
    how many of them the mix uses, repeats counted, at most ``most_uses`` times the
    size. ``source_size`` and ``target`` are those of the document's sources, summed.
    Null and empty texts have size 0 and are never used. Rows that repeat an id are
    documents of their own. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    sources = F.array(F.col("source").cast("string")) if sources is None else sources
    sized = materialize(
        docs.select(
            F.col(f"`{id_column}`").alias("doc_id"),
            F.array_sort(F.array_distinct(sources)).alias("sources"),
            word_count(text_column).alias("size"),
        ).withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id")),
        "sized-documents",
    )
    patterns = sized.groupBy("sources").agg(F.sum("size").alias("size")).orderBy("sources").collect()
    names = sorted({s for r in patterns for s in r["sources"]}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(names)}
    members = [[place[s] for s in r["sources"]] for r in patterns]
    capacities = [r["size"] for r in patterns]
    sizes = [sum(c for c, m in zip(capacities, members, strict=True) if i in m) for i in range(len(names))]
    total = sum(capacities)
    targets = capped_targets(total, sizes, [weights[i % len(weights)] for i in range(len(names))], most_uses)
    flow = min_cost_flow(capacities, members, [round(t) for t in targets], most_uses)

    plan = spark.createDataFrame(
        [
            (r["sources"], sum(sizes[i] for i in m), float(sum(targets[i] for i in m)), f // c if c else 0, f % c if c else 0)
            for r, m, c, f in zip(patterns, members, capacities, flow, strict=True)
        ],
        "_sources array<string>, source_size long, target double, _whole long, _rest long",
    )
    planned = sized.join(plan, F.col("sources").eqNullSafe(F.col("_sources"))).withColumn(
        "_range", F.shiftright("_hash", 48)
    )
    ranges = (
        planned.groupBy("sources", "_range", "_rest")
        .agg(F.sum("size").alias("_words"))
        .withColumn("_before", F.sum("_words").over(Window.partitionBy("sources").orderBy("_range")) - F.col("_words"))
        .filter("_before <= _rest and _before + _words > _rest")
        .select(F.col("sources").alias("_pattern"), F.col("_range").alias("_last"), "_before")
    )
    cut = planned.join(ranges, F.col("sources").eqNullSafe(F.col("_pattern")), "left")
    in_last = F.coalesce(F.col("_range") == F.col("_last"), F.lit(False))
    order = Window.partitionBy("sources").orderBy("_hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    done = F.col("_before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    last = cut.filter(in_last).withColumn("_part", F.least("size", F.greatest(F.lit(0), F.col("_rest") - done)))
    others = cut.filter(~in_last).withColumn(
        "_part", F.when(F.col("_range") < F.col("_last"), F.col("size")).otherwise(F.lit(0))
    )
    return last.unionByName(others).select(
        "doc_id",
        "sources",
        "size",
        "source_size",
        "target",
        (F.col("_whole") * F.col("size") + F.col("_part")).alias("taken"),
    )
