"""Spreading CPU-heavy work over the cluster when the input is not already spread.

Parsing JSON bodies and HTML, tokenizing and model scoring cost far more
per row than a scan. A few large unsplittable files (one row group each)
would leave that work in a handful of tasks, so such scans are
hash-partitioned on a row key first. Inputs that already have at least one
partition per core, and inputs that already went through a shuffle, are
left alone: re-shuffling them would only move the data once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _has_shuffle(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Exchange" in plan or "AdaptiveSparkPlan" in plan


def spread(df: DataFrame, *keys: str) -> DataFrame:
    if df.isStreaming or _has_shuffle(df):
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    # A plan without a shuffle is a scan pipeline: its partition count is the
    # number of file splits, known without running anything.
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)
