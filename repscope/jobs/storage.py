"""Jobs that store and read scored comments, and the streaming jobs.

Stores, stream outputs and checkpoints go to fresh folders under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.operators.messages import decode_messages
from repscope.plans.scoring import SCORED_COLUMNS, score_products as run_scoring
from repscope.session import table_path, work_path
from repscope.sources import results_store as store
from repscope.sources.tables import SCHEMAS, read_table
from repscope.streaming import jobs as S
from repscope.streaming.live import current_verdicts, follow_comments


def live_reputation(spark: SparkSession, data_dir: str, folder: str | None = None, max_files: int = 64) -> DataFrame:
    """Current verdicts after following the comment topic up to now.

    With a ``folder`` that lasts, the next call counts only what was sent since. A trigger takes at
    most ``max_files`` files, so a long backlog is worked off in steps.
    """
    folder = folder or work_path(spark, "live-reputation")
    follow_comments(S.read_log_stream(spark, table_path(data_dir, "messages"), max_files), folder)
    return current_verdicts(spark, folder)


def _seeded_store(spark: SparkSession, data_dir: str) -> str:
    root = work_path(spark, "results")
    store.write_results(read_table(spark, data_dir, "scored_comments"), root)
    return root


def read_results(spark: SparkSession, data_dir: str, product: str = "Zentrix Nova X2") -> DataFrame:
    """One product's rows from a store holding the stored scored comments."""
    root = _seeded_store(spark, data_dir)
    return store.read_results(spark, root, product=product,
                              columns=["product", "seq", "country", "updated_at", "text", "sentiment"])


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged comments (unscored) replace their products in a store seeded with stored comments."""
    root = _seeded_store(spark, data_dir)
    batch = (decode_messages(read_table(spark, data_dir, "messages"))
             .where(F.col("product").isNotNull())
             .select("product", "seq", "country", "updated_at", "text",
                     F.lit(None).cast("int").alias("sentiment")))
    store.write_results(batch, root)
    return store.read_results(spark, root, columns=["product", "seq", "country", "updated_at", "text",
                                                    "sentiment"])


def score_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log scored with the word-list scorer and stored per product, read back."""
    root = work_path(spark, "results")
    run_scoring(read_table(spark, data_dir, "messages"), root)
    return store.read_results(spark, root, columns=SCORED_COLUMNS)


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log scored incrementally into its own appended table, read back."""
    out, ck = work_path(spark, "scored-stream"), work_path(spark, "scored-stream-checkpoint")
    S.score_stream(S.read_log_stream(spark, table_path(data_dir, "messages")), out, ck)
    return spark.read.parquet(out).select(*SCORED_COLUMNS)


def stream_reputation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = work_path(spark, "reputation-counts"), work_path(spark, "reputation-counts-checkpoint")
    scored = S.read_stream(spark, table_path(data_dir, "scored_comments"), SCHEMAS["scored_comments"])
    S.run_versioned(S.reputation_counts(scored), out, ck)
    return S.read_latest(spark, out, ["product"]).select("product", "total", "positive", "negative")


def stream_hourly_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = work_path(spark, "hourly-counts"), work_path(spark, "hourly-counts-checkpoint")
    S.run_versioned(S.hourly_message_counts(S.read_log_stream(spark, table_path(data_dir, "messages"))), out, ck)
    return S.read_latest(spark, out, ["product", "window_start"]).select("product", "window_start", "n")


def stream_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    out, alerts = work_path(spark, "first-seen"), work_path(spark, "new-products")
    ck = work_path(spark, "first-seen-checkpoint")
    S.run_new_products(S.read_log_stream(spark, table_path(data_dir, "messages")), out, alerts, ck)
    return S.flatten_first_seen(S.read_latest(spark, out, ["product"]))
