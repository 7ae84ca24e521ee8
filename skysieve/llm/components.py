"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``. Each pass points every node's larger
    neighbours at its smallest one, then its smaller neighbours too, which
    shortens all paths at once; passes end when every link joins a node to its
    component's smallest. Returns (node, component) for the nodes of links
    between different nodes, in rows once each.
    """
    links = kept(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    while True:
        both = links.unionAll(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        large = kept(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .filter("a != b").unionAll(least.select("a", F.col("least").alias("b"))).distinct())
        links = kept(small, "links")
        # A star: no node has two smaller neighbours, and no centre is a member.
        centres = links.select(F.col("b").alias("a")).distinct()
        if not (links.join(centres, "a", "left_semi").take(1)
                or links.groupBy("a").count().filter("count > 1").take(1)):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
