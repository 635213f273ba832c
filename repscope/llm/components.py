"""Connected components of a graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repscope.llm.sampling import small, stored


def _large_star(edges: DataFrame, rows: int) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return both.join(small(least, 2 * rows), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame, rows: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("least"))
    return (down.join(small(least, 2 * rows), "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(least).where("u <> v").distinct())


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Give every node of ``edges`` the smallest node that it is connected with.

    Returns id and component, both long. Self-links and repeated links add
    nothing; links with a null end are ignored. The two steps repeat until the
    links no longer change, about a logarithm of the longest path; each round is
    stored. No node's neighbours are gathered: they meet their smallest one by
    aggregation and a join, which Spark splits when a node has very many. While
    there are few links, that join shuffles nothing, so a round has few tasks.
    """
    nodes = edges.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).dropna()
    current, before = stored(nodes.where("u <> v").distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if state == before or not state[0]:
            break
        before, current = state, stored(_small_star(_large_star(current, state[0]), state[0]), "links")
    return current.union(current.select("v", "v").distinct()).toDF("id", "component")
