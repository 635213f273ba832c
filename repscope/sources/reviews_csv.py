"""Labeled reviews as CSV: an exact round trip for quoted commas, quotes and newlines.

Fields holding a comma, quote or line break are quoted with doubled inner
quotes; null is an empty unquoted field and the empty string is ``""``.
Surrounding whitespace is data, never trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEWS_SCHEMA = "review_id BIGINT, polarity INT, recommendations STRING, reviews STRING"

_COMMON = {"header": "true", "quote": '"', "escape": '"',
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_labeled_reviews(reviews: DataFrame, path: str) -> None:
    reviews.select("review_id", "polarity", "recommendations", "reviews").write.options(**_COMMON).csv(path)


def read_labeled_reviews(spark: SparkSession, path: str, schema: str = REVIEWS_SCHEMA) -> DataFrame:
    """Read CSV with a declared schema and header; records may span lines.

    An unquoted empty field reads as null and ``""`` as the empty string
    (the null marker is set to a character that cannot occur unquoted).
    """
    return (spark.read.schema(schema).options(**_COMMON)
            .option("multiLine", "true").option("nullValue", "\u0000").option("emptyValue", "")
            .option("mode", "FAILFAST").csv(path))
