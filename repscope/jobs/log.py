"""Jobs over the comment log (the ``messages`` table in the log's schema)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.operators import messages as M
from repscope.operators import scoring as S
from repscope.operators.restore import restore_products
from repscope.plans.scoring import score_valid_messages
from repscope.session import work_path
from repscope.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode_messages(_messages(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored comments re-encoded as log messages."""
    return M.encode_messages(read_table(spark, data_dir, "scored_comments"))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's validation reason; bad messages are written to a quarantine
    table and only valid ones are scored and stored."""
    return score_valid_messages(_messages(spark, data_dir), work_path(spark, "results"),
                                work_path(spark, "quarantine"))


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.message_quality_report(_messages(spark, data_dir))


def first_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.first_messages(M.decode_messages(_messages(spark, data_dir)), n=100)


def restore_message_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages written without a product, each with the product of the run that sent it."""
    return restore_products(_messages(spark, data_dir))


def union_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.union_comments(read_table(spark, data_dir, "scored_comments"),
                            M.decode_messages(_messages(spark, data_dir)))


def score_by_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = S.score_by_word_list(M.decode_messages(_messages(spark, data_dir)))
    return scored.select("partition", "offset", "product", "pos_hits", "neg_hits", "sentiment")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of the word-list logits [negative hits, positive hits] of each message."""
    hits = S.word_list_hits(M.decode_messages(_messages(spark, data_dir)))
    logits = F.when(F.col("text").isNotNull(),
                    F.array(F.col("neg_hits").cast("float"), F.col("pos_hits").cast("float")))
    return (hits.select("partition", "offset", logits.alias("logits"))
            .withColumn("class", S.predict_class(F.col("logits"))))
