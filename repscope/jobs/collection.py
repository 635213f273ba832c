"""Jobs over saved searches, comment pages, videos and run requests."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.operators import collect as C
from repscope.operators.messages import encode_messages
from repscope.operators.campaigns import comment_campaigns as find_campaigns
from repscope.operators import removals, timeline
from repscope.operators.history import comment_versions, merge_pages, read_history
from repscope.plans.refresh import answer_products, refresh_requested, requested_products
from repscope.session import work_path
from repscope.sources import results_store
from repscope.sources.log import write_topic
from repscope.sources.tables import read_table


def _searches(spark, data_dir):
    return read_table(spark, data_dir, "search_responses")


def _pages(spark, data_dir):
    return read_table(spark, data_dir, "comment_pages")


def parse_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_search_responses(_searches(spark, data_dir))


def parse_comment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_comment_pages(_pages(spark, data_dir))


def drop_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_failed_pages(_pages(spark, data_dir))


def _capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped comments, reading the parsed pages from a checkpoint (parsed once)."""
    pages = _pages(spark, data_dir)
    return C.cap_per_video(pages, latest=C.latest_pages(pages, materialize=True))


def cap_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    return _capped(spark, data_dir)


def top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_videos(_searches(spark, data_dir))


def tag_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = C.tag_comments(*C.selected_comments(_searches(spark, data_dir), _pages(spark, data_dir), materialize=True))
    return tagged.drop("page_no", "item_pos")


def country_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = C.tag_comments(*C.selected_comments(_searches(spark, data_dir), _pages(spark, data_dir), materialize=True))
    return C.country_quota(tagged).drop("page_no", "item_pos")


def message_index(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = C.collect_comments(_searches(spark, data_dir), _pages(spark, data_dir), materialize=True)
    return rows.select("product", "seq", "country", "video_rank", "comment_rank", "video_id")


def collect_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """A collection run for every searched product: the comment rows, also
    published as log messages to a folder under the checkpoint root."""
    rows = (C.collect_comments(_searches(spark, data_dir), _pages(spark, data_dir), materialize=True)
            .select("product", "seq", "country", "video_id", "updated_at", "text"))
    target = work_path(spark, "collected-messages")
    write_topic(encode_messages(rows), target)
    return rows


def video_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.video_coverage(_searches(spark, data_dir), _pages(spark, data_dir), materialize=True)


def comment_page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.comment_page_quality(_pages(spark, data_dir))


def process_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request status per product. Stored comments are reused as they are;
    products without them are collected from the saved responses, published,
    scored and written to a new store."""
    stored = read_table(spark, data_dir, "scored_comments")
    requests = read_table(spark, data_dir, "run_requests")
    refresh_requested(requests, stored, _searches(spark, data_dir), _pages(spark, data_dir),
                      work_path(spark, "results"), work_path(spark, "requested-messages"))
    return C.process_run_requests(requests, stored)


def pending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.pending_products(_searches(spark, data_dir), read_table(spark, data_dir, "scored_comments"))


def search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "run_requests")
    products = requests.select(C.resolve_product(F.col("conf")).alias("product"))
    return C.search_plan(products)


def videos_near_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.videos_near_anchor(read_table(spark, data_dir, "videos"), _searches(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.approx_distinct_authors(_pages(spark, data_dir))


def video_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-list sentiment of each selected video's collected comments."""
    return C.video_sentiment(C.collect_comments(_searches(spark, data_dir), _pages(spark, data_dir),
                                                materialize=True))


def answer_run_requests(spark: SparkSession, data_dir: str, store: str | None = None, product: str | None = None) -> DataFrame:
    """Headline figures of every requested product, or of ``product`` alone.

    ``store`` is a result store that lasts: products that it has are answered from it, all others are
    collected, scored and added. A store that does not exist yet starts with the stored comments.
    Messages and dashboard tables go to new folders beside it.
    """
    folder = store or work_path(spark, "answers")
    if results_store.stored_products(spark, folder).isEmpty():
        results_store.write_results(read_table(spark, data_dir, "scored_comments"), folder)
    products = requested_products(read_table(spark, data_dir, "run_requests")) if product is None else \
        spark.createDataFrame([(product,)], "product STRING")
    return answer_products(products, _searches(spark, data_dir), _pages(spark, data_dir), folder,
                           work_path(spark, "requested-messages"), work_path(spark, "requested-reports"))


def comment_history(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Merge all saved fetches into the history at ``history``, by default a new one, and read its versions."""
    root = history or work_path(spark, "comment-history")
    merge_pages(read_table(spark, data_dir, "comment_fetches"), root)
    return comment_versions(read_history(spark, root))


def comment_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns among the newest versions of all comments."""
    return find_campaigns(comment_history(spark, data_dir).where("valid_to IS NULL"))


def removed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments that were taken down from their videos."""
    return removals.removed_comments(read_table(spark, data_dir, "comment_fetches"))


def reputation_timeline(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Every product's reputation on each run date up to the newest fetch, one scorer judging them all."""
    newest = read_table(spark, data_dir, "comment_fetches").agg(F.unix_micros(F.max("fetched_at"))).first()[0]
    until = None if newest is None else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=newest)
    return timeline.reputation_timeline(_searches(spark, data_dir), comment_history(spark, data_dir, history), until)
