"""Connected components of a graph that is only ever held as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regresskit.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for the nodes of ``edges`` (a, b): the smallest node that each one reaches.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. Each round is written
    to shared storage, so a lost executor costs one round. Roots themselves are
    listed too; nodes with no edge to another node are not.
    """
    smallest = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    links = materialize(edges.filter("a != b").select(*smallest).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("low").alias("a"), "b").distinct()
        low = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(low, "b").select(F.col("low").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        links = materialize(small.filter("a != b").distinct(), "links")
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            nodes = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
            return nodes.unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
        before = after
