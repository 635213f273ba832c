"""Serving run requests: reuse stored results, collect and score the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repscope.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
from repscope.operators.collect import (COLLECT_COMMENTS_SQL, PROCESS_RUN_REQUESTS_SQL, collect_comments,
                                        process_run_requests, resolve_product, split_requests)
from repscope.operators.messages import encode_messages
from repscope.operators.reports import reputation_summary
from repscope.operators.scoring import Scorer, hits_sql, word_list_scorer
from repscope.plans.reporting import write_dashboard_tables
from repscope.plans.scoring import score_messages
from repscope.session import materialized
from repscope.sources.log import read_topic, write_topic
from repscope.sources.results_store import read_results, stored_products, write_results


def collect_products(wanted: DataFrame, searches: DataFrame, pages: DataFrame, store_root: str,
                     log_target: str | None = None, scorer: Scorer = word_list_scorer) -> None:
    """Collect the ``wanted`` products (a ``product`` column) from saved responses, publish the
    messages (when ``log_target`` is given), score them and replace these products in the store."""
    rows = collect_comments(searches.join(wanted, "product", "left_semi"), pages, materialize=True)
    if log_target is not None:
        # Publish, then score what the log holds, as the scoring job would;
        # the collection plan runs once.
        write_topic(encode_messages(rows), log_target)
        scored = score_messages(read_topic(wanted.sparkSession, log_target), scorer)
    else:
        scored = scorer(rows.select("product", "seq", "country", "updated_at", "text"))
    write_results(scored, store_root, clear_products=wanted)


def refresh_requested(requests: DataFrame, stored: DataFrame, searches: DataFrame, pages: DataFrame,
                      store_root: str, log_target: str | None = None,
                      scorer: Scorer = word_list_scorer) -> DataFrame:
    """Resolve requests and collect products without stored results (see ``collect_products``).
    Returns the per-product request status."""
    status = process_run_requests(requests, stored)
    pending, _reused = split_requests(status)
    collect_products(pending.select("product"), searches, pages, store_root, log_target, scorer)
    return status


def requested_products(requests: DataFrame) -> DataFrame:
    """The distinct products that run requests name."""
    return requests.select(resolve_product(F.col("conf")).alias("product")).distinct()


def answer_products(products: DataFrame, searches: DataFrame, pages: DataFrame, store_root: str,
                    log_target: str | None = None, report_root: str | None = None,
                    scorer: Scorer = word_list_scorer) -> DataFrame:
    """The headline figures of ``products`` (a ``product`` column without nulls), from the store where it has them.

    Products that the store lacks are collected, scored and added to it, so a later call finds
    them there; rows of others are never touched. A failure leaves the store as it was. Returns
    product, origin ('stored', 'collected', or 'none' if no comment was found), total, positive and
    negative. ``report_root``, a new folder, gets the dashboard's tables for these products.
    """
    spark = products.sparkSession
    # The store changes below, so what it held is settled first.
    asked = materialized(products.distinct().join(
        stored_products(spark, store_root).select("product", F.lit(True).alias("stored")), "product", "left"))
    wanted = asked.where(F.col("stored").isNull()).select("product")
    if not wanted.isEmpty():
        collect_products(wanted, searches, pages, store_root, log_target, scorer)
    rows = read_results(spark, store_root, products=asked.select("product"))
    if report_root is not None:
        write_dashboard_tables(rows, report_root)
    figures = asked.join(reputation_summary(rows), "product", "left")
    origin = F.when(F.col("stored"), "stored").when(F.col("total") > 0, "collected").otherwise("none")
    return figures.select("product", origin.alias("origin"),
                          *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "positive", "negative")])


# SQL (DuckDB) stating the expected answers to all run requests, from a store that holds the stored comments.
ANSWER_RUN_REQUESTS_SQL = f"""
WITH collected AS (
  SELECT product, CASE WHEN text IS NOT NULL THEN CAST({hits_sql('text', POSITIVE_WORDS)} > {hits_sql('text', NEGATIVE_WORDS)} AS INTEGER) END AS sentiment
  FROM ({COLLECT_COMMENTS_SQL})
), rows AS (
  SELECT product, sentiment, 'stored' AS origin FROM scored_comments
  UNION ALL
  SELECT product, sentiment, 'collected' FROM collected
  WHERE product NOT IN (SELECT product FROM scored_comments WHERE product IS NOT NULL)
)
SELECT p.product, coalesce(any_value(r.origin), 'none') AS origin, count(r.product) AS total,
       count(*) FILTER (r.sentiment = 1) AS positive, count(*) FILTER (r.sentiment = 0) AS negative
FROM ({PROCESS_RUN_REQUESTS_SQL}) p LEFT JOIN rows r USING (product) GROUP BY p.product
"""
