"""Preparation of a document corpus for training, in five stages.

Documents of poor quality go; of near duplicates one stays; documents with benchmark
passages go; personal data gets pseudonyms; the rest is packed into sequences. Every
stage is a function of (spark, docs, data_dir) and works on all that the one before it
kept. Its result is written as Parquet and read again; a run with a folder of its own that
failed goes on after the last finished stage. Pseudonyms take their key from the session's
``spark.repscope.pseudonyms.secret``.

In every stage null texts count as empty and stay null, rows without an id are documents
of their own, other columns pass through, and an empty table gives an empty result.
Repeated rows are near duplicates, so one of them stays.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.llm.decontamination import without_leaks
from repscope.llm.near_duplicates import without_near_duplicates
from repscope.llm.packing import packed
from repscope.llm.pseudonyms import pseudonymized, session_key
from repscope.llm.quality import good_documents
from repscope.llm.sampling import table
from repscope.session import path_exists, work_path


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, table(spark, data_dir, "benchmark"))


def pseudonyms(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets; n_chars follows the text."""
    changed = pseudonymized(docs, session_key(spark))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("n_private") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return changed.select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048; each piece has its ids."""
    return packed(docs, ids=True)


STAGES = [("quality", quality), ("near duplicates", near_duplicates), ("decontamination", decontamination),
          ("pseudonyms", pseudonyms), ("packing", packing)]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``.

    ``folder`` names the run: another call with it rereads the stages that were finished. By
    default each call has a new one.
    """
    folder = folder or work_path(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        # A stage that broke off leaves its files; the next try writes beside them.
        tries = (f"{folder}/{number}-{name.replace(' ', '-')}/{k}" for k in count())
        path = next(p for p in tries if path_exists(spark, f"{p}/_SUCCESS") or not path_exists(spark, p))
        if not path_exists(spark, path):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
