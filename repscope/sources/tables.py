"""Declared schemas of the workload's raw tables and a reader for them.

Every table is read with its schema declared up front, so no file footer
or sample decides a column's type, and Catalyst prunes unread columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repscope.session import table_path

SCHEMAS = {
    "run_requests": "request_id BIGINT, requested_at TIMESTAMP, source STRING, conf STRING",
    "catalog_pages": ("page_id BIGINT, url STRING, department STRING, fetched_at TIMESTAMP, "
                      "status INT, html STRING"),
    "videos": ("video_id STRING, title STRING, channel_title STRING, published_at TIMESTAMP, "
               "latitude DOUBLE, longitude DOUBLE, relevance DOUBLE, view_count BIGINT"),
    "search_responses": ("search_id BIGINT, product STRING, country STRING, location STRING, "
                         "requested_at TIMESTAMP, status INT, body STRING"),
    "comment_pages": ("page_id BIGINT, video_id STRING, page_no INT, fetched_at TIMESTAMP, "
                      "status INT, body STRING, error STRING"),
    "messages": ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                 "timestamp TIMESTAMP, timestampType INT"),
    "scored_comments": ("product STRING, seq BIGINT, country STRING, updated_at STRING, "
                        "text STRING, sentiment INT"),
    "catalog_crawls": ("page_id BIGINT, url STRING, department STRING, fetched_at TIMESTAMP, "
                       "status INT, html STRING"),
    "comment_fetches": ("page_id BIGINT, video_id STRING, page_no INT, fetched_at TIMESTAMP, "
                        "status INT, body STRING, error STRING"),
    "scoring_runs": "run_id BIGINT, product STRING, started_at TIMESTAMP",
    "run_comments": ("run_id BIGINT, seq BIGINT, country STRING, updated_at STRING, text STRING, "
                     "sentiment INT"),
    "labeled_reviews": "review_id BIGINT, polarity INT, recommendations STRING, reviews STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
