"""Sentiment scorers and label helpers.

A scorer is any ``DataFrame -> DataFrame`` that adds an integer
``sentiment`` (1 positive, 0 negative, null exactly when ``text`` is null).
The word-list scorer is pure built-in expressions; model scorers
(MLlib pipeline, ONNX) plug in with the same shape.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repscope.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS, count_in, opinion_words

Scorer = Callable[[DataFrame], DataFrame]


def word_list_hits(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``pos_hits`` and ``neg_hits``: word-list token counts (null for null text)."""
    # A column of its own, so that each text is cut into tokens once for both lists.
    found = df.withColumn("_opinion_words", opinion_words(F.col(text_col)))
    return (found.withColumn("pos_hits", count_in(F.col("_opinion_words"), POSITIVE_WORDS))
            .withColumn("neg_hits", count_in(F.col("_opinion_words"), NEGATIVE_WORDS)).drop("_opinion_words"))


def word_list_sentiment(pos_hits: Column, neg_hits: Column) -> Column:
    """1 if there are more positive than negative hits, else 0; null if unknown."""
    return F.when(pos_hits.isNotNull() & neg_hits.isNotNull(),
                  (pos_hits > neg_hits).cast("int"))


def score_by_word_list(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``pos_hits``, ``neg_hits`` and ``sentiment`` from the word lists."""
    return (word_list_hits(df, text_col)
            .withColumn("sentiment", word_list_sentiment(F.col("pos_hits"), F.col("neg_hits"))))


def word_list_scorer(df: DataFrame) -> DataFrame:
    """The word-list scorer as a pluggable scorer (adds only ``sentiment``)."""
    return score_by_word_list(df).drop("pos_hits", "neg_hits")


def predict_class(logits: Column) -> Column:
    """0-based index of the largest logit, ties to the lowest; null for empty or null."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def label_name(sentiment: Column) -> Column:
    """'positive' for 1, 'negative' for any other value, null when unscored."""
    return F.when(sentiment == 1, "positive").when(sentiment.isNotNull(), "negative")


_HITS_SQL = """
  (SELECT count(*) FROM unnest(regexp_extract_all(lower({t}), '[\\p{{L}}\\p{{N}}_]+')) AS u(w)
   WHERE w IN ({words}))
"""


def hits_sql(text_expr: str, words) -> str:
    """DuckDB expression counting word-list tokens of ``text_expr``."""
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in words)
    return _HITS_SQL.format(t=text_expr, words=quoted)


def _word_list_sql(decoded_sql: str) -> str:
    return f"""
WITH d AS ({decoded_sql})
SELECT d.*,
  CASE WHEN text IS NOT NULL THEN CAST({hits_sql('text', POSITIVE_WORDS)} AS INTEGER) END AS pos_hits,
  CASE WHEN text IS NOT NULL THEN CAST({hits_sql('text', NEGATIVE_WORDS)} AS INTEGER) END AS neg_hits
FROM d
"""


def word_list_scored_sql(decoded_sql: str) -> str:
    """SQL (DuckDB) stating the expected result: decoded rows with word-list hits and sentiment."""
    return f"""
SELECT *, CASE WHEN text IS NOT NULL THEN CAST(pos_hits > neg_hits AS INTEGER) END AS sentiment
FROM ({_word_list_sql(decoded_sql)})
"""


def select_text(df: DataFrame) -> DataFrame:
    """Only the comment text."""
    return df.select("text")


def select_sentiment(df: DataFrame, scorer: Scorer = word_list_scorer) -> DataFrame:
    """Score the text and keep only the label."""
    return scorer(df).select("sentiment")
