"""Positions in a total order without putting a whole group in one task.

A window with no ``partitionBy`` moves every row into one task, and a window
partitioned by a low-cardinality key (a handful of log partitions, say) keeps
the work in that many tasks. Instead, rows are range-partitioned on
(group, order) and checkpointed with their range, then numbered inside each range
and shifted by the row counts of the same group in earlier ranges. Ranges are cut at
sampled values, so rows and counts must both come from the one checkpoint. The counts table has one row per range and
group that meet, so it is small next to the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repscope.session import materialized


def row_number_within(df: DataFrame, group: list[str], order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1, 2, 3... within each ``group`` in the order ``order`` (which must
    break ties). With no group, the numbering is global."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialized(df.repartitionByRange(n, *[F.col(g) for g in group], *order)
                          .withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range", *group).orderBy(*order)))
    counts = ranged.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range", *group,
        F.sum("_n").over(Window.partitionBy(*group).orderBy("_range")
                         .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    if not group:
        # One row per range: a table bounded by the partition count.
        offsets = F.broadcast(offsets)
    return (local.join(offsets, ["_range", *group])
            .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local"))
            .drop("_range", "_local", "_before"))


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1, 2, 3... in the total order ``order`` (which must break ties)."""
    return row_number_within(df, [], order, name, partitions)
