"""Scoring run: the whole comment log -> scored rows stored per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repscope.llm.sampling import stored
from repscope.operators.messages import decode_messages, message_reason, split_valid
from repscope.operators.scoring import Scorer, word_list_scorer
from repscope.sources.results_store import write_results

SCORED_COLUMNS = ["partition", "offset", "product", "seq", "country", "updated_at", "text", "sentiment"]


def score_messages(messages: DataFrame, scorer: Scorer = word_list_scorer,
                   default_product: str | None = None, topic: str | None = "youtube") -> DataFrame:
    """Decode every message and add the scorer's sentiment; values without a
    product take ``default_product``. Every message gives one row, uncapped."""
    decoded = decode_messages(messages, topic)
    if default_product is not None:
        decoded = decoded.withColumn("product", F.coalesce("product", F.lit(default_product)))
    return scorer(decoded).select(*SCORED_COLUMNS)


def score_products(messages: DataFrame, store_root: str, scorer: Scorer = word_list_scorer,
                   default_product: str | None = None,
                   requested_products: DataFrame | None = None) -> DataFrame:
    """Score the log and replace each scored product's rows in the store.

    ``requested_products`` (a ``product`` column) are replaced too, so a
    requested product with no messages keeps no old rows. Returns the
    scored rows.
    """
    scored = score_messages(messages, scorer, default_product)
    write_results(scored, store_root, requested_products)
    return scored


def score_valid_messages(messages: DataFrame, store_root: str, quarantine_root: str,
                         scorer: Scorer = word_list_scorer) -> DataFrame:
    """Route messages breaking a validation rule, with their raw key, value and
    reason, to the quarantine table; score and store only valid ones. Returns every
    message's partition, offset and reason."""
    # Stored first: a filter on a reason that is still to be found parses each message once for every rule.
    checked = stored(message_reason(messages), "checked-messages")
    good, bad = split_valid(checked)
    bad.select("key", "value", "topic", "partition", "offset", "timestamp", "reason") \
        .write.mode("append").parquet(quarantine_root)
    write_results(score_messages(good, scorer), store_root)
    return checked.select("partition", "offset", "reason")
