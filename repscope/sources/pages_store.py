"""A current-pages table keyed by url, kept up to date by upserts.

The table is Parquet, partitioned by a hash bucket of the url. An upsert
reads only the buckets its new pages touch, merges them with the new
fetches (newest successful fetch per url wins, ties to the higher
page_id), cuts the lineage with ``checkpoint()`` and overwrites just those
buckets. Re-running an upsert with the same pages, in any order or split
into batches, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repscope.operators.catalog import latest_successful
from repscope.session import path_exists

CURRENT_PAGES_SCHEMA = ("url STRING, page_id BIGINT, fetched_at TIMESTAMP, department STRING, "
                        "html_length BIGINT, bucket INT")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int")


def read_current_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURRENT_PAGES_SCHEMA).parquet(path).drop("bucket")


def upsert_pages(spark: SparkSession, fetched: DataFrame, path: str, buckets: int = 64) -> None:
    """Merge a batch of fetched pages (the raw ``catalog_pages`` schema) into the table at ``path``."""
    incoming = latest_successful(fetched).withColumn("bucket", _bucket(buckets))
    if path_exists(spark, path):
        existing = spark.read.schema(CURRENT_PAGES_SCHEMA).parquet(path)
        touched = incoming.select("bucket").distinct()
        merged_input = existing.join(touched, "bucket", "left_semi").unionByName(incoming)
    else:
        merged_input = incoming
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    merged = (merged_input.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn")
              .checkpoint(eager=True))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
