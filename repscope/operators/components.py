"""Connected components of a graph whose links are rows.

Links are rewired until every node points to the smallest one that it can reach. Two
steps take turns: nodes hand their larger neighbours to the smallest one, then all their
smaller neighbours and themselves. The number of rounds grows with the logarithm of the
graph's size. Only minima are gathered by node, so a node with very many links is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repscope.session import materialized


def connected(links: DataFrame) -> DataFrame:
    """Each linked node's ``id`` and ``component``, the smallest id that links lead to. ``links`` has a and b."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = materialized(links), None
    while (now := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct()
        links = materialized(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
