"""The comment log: encode rows as messages, decode and validate messages.

A message carries a JSON key ``{"index": seq}`` and a JSON value with
``updated_at``, ``text``, ``country`` and ``product``. Decoding keeps the
log position (partition, offset) so that every later step can order and
deduplicate exactly. Nothing here leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repscope.functions import jsonfields as J
from repscope.functions.anchors import ANCHOR_COUNTRIES
from repscope.operators.spread import spread

TOPIC = "youtube"
VALUE_FIELDS = ("updated_at", "text", "country", "product")


def _parsed(messages: DataFrame) -> DataFrame:
    value_text = J.utf8_text(F.col("value"))
    messages = spread(messages, "partition", "offset")
    return (messages
            .withColumn("_v", J.parse_fields(value_text, *VALUE_FIELDS))
            .withColumn("_k", J.parse_fields(J.utf8_text(F.col("key")), "index")))


def decode_messages(messages: DataFrame, topic: str | None = TOPIC, objects_only: bool = False) -> DataFrame:
    """Binary key/value -> typed comment columns, one row per message.

    Malformed values (null, invalid UTF-8, not a JSON object) give null in
    all four fields; a number becomes its decimal text and other non-string
    values become null. ``seq`` is the key's integer ``index``. With
    ``objects_only``, messages with malformed values are left out.
    """
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    p = _parsed(messages)
    if objects_only:
        p = p.where(F.col("_v").isNotNull())
    return p.select(
        "partition", "offset", "timestamp",
        J.integer_field(F.col("_k"), "index").alias("seq"),
        *[J.text_field(F.col("_v"), f).alias(f) for f in ("product", "country", "updated_at", "text")],
    )


def encode_messages(rows: DataFrame) -> DataFrame:
    """Comment rows -> (product, seq, key, value) messages.

    The value always holds all four fields, nulls written as JSON null.
    """
    value = F.to_json(F.struct(*[F.col(f) for f in VALUE_FIELDS]), {"ignoreNullFields": "false"})
    key = F.to_json(F.struct(F.col("seq").alias("index")), {"ignoreNullFields": "false"})
    return rows.select("product", "seq", key.cast("binary").alias("key"),
                       value.cast("binary").alias("value"))


def message_reason(messages: DataFrame) -> DataFrame:
    """Adds ``reason``: the first validation rule a message breaks, else 'ok'."""
    p = _parsed(messages)
    v = F.col("_v")
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(v.isNull(), "bad_json")
              .when(F.coalesce(J.json_type(v, "product") != "STRING", F.lit(True)), "no_product")
              .when(F.coalesce(J.json_type(v, "text") != "STRING", F.lit(True)), "bad_text")
              .when(~F.coalesce(J.string_field(v, "country").isin(*ANCHOR_COUNTRIES), F.lit(False)),
                    "bad_country")
              .when(J.integer_field(F.col("_k"), "index").isNull(), "bad_key")
              .otherwise("ok"))
    return p.withColumn("reason", reason).drop("_v", "_k")


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """(partition, offset, reason) for every message."""
    return message_reason(messages).select("partition", "offset", "reason")


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid messages, quarantined messages with raw key, value and reason), from messages with their ``reason``."""
    good = checked.where(F.col("reason") == "ok").drop("reason")
    bad = checked.where(F.col("reason") != "ok")
    return good, bad


def message_quality_report(messages: DataFrame) -> DataFrame:
    """Per log partition: volume, offsets, time range and malformed counts.

    ``resent`` counts messages whose key and value equal those of a message
    at a smaller offset: the smallest offset per (key, value) is an
    aggregate joined back, which adaptive execution broadcasts when small
    and splits when one message is re-sent very often.
    """
    p = _parsed(messages)
    v = F.col("_v")
    p = p.select(
        "key", "value", "partition", "offset", "timestamp",
        F.col("value").isNull().alias("null_value"),
        (F.col("value").isNotNull() & v.isNull()).alias("bad_json"),
        (v.isNotNull() & F.coalesce(J.json_type(v, "product") != "STRING", F.lit(True))).alias("no_product"),
    )
    both = F.col("key").isNotNull() & F.col("value").isNotNull()
    first = (p.where(both).groupBy("key", "value").agg(F.min("offset").alias("first_offset")))
    marked = (p.join(first, ["key", "value"], "left")
              .withColumn("resent", F.coalesce(F.col("offset") > F.col("first_offset"), F.lit(False))))
    return marked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"),
        F.count_if("null_value").alias("null_values"),
        F.count_if("bad_json").alias("bad_json"),
        F.count_if("no_product").alias("no_product"),
        F.count_if("resent").alias("resent"),
    )


def first_messages(decoded: DataFrame, n: int = 100) -> DataFrame:
    """At most the first ``n`` messages per product in log order (rank 1-based).

    A ``row_number`` limit: Spark runs a partial top-n per task before the
    shuffle, so a hot product moves at most ``n`` rows per task.
    """
    w = Window.partitionBy("product").orderBy("partition", "offset")
    return (decoded.where(F.col("product").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("product", "rank", "partition", "offset"))


def union_comments(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Stored rows then logged rows, aligned by name, every duplicate kept."""
    cols = ["product", "seq", "country", "updated_at", "text"]
    s = stored.select(F.lit("stored").alias("source"), *cols, "sentiment")
    d = decoded.select(F.lit("log").alias("source"), *cols, F.lit(None).cast("int").alias("sentiment"))
    return s.unionByName(d)


# SQL (DuckDB) stating the expected result for the decoded message view used by the queries below.
DECODED_MESSAGES_SQL = """
WITH raw AS (
  SELECT partition, "offset", "timestamp", key, value,
         try(decode(value)) AS s, try(decode(key)) AS ks
  FROM messages WHERE topic = 'youtube'
), obj AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j,
            CASE WHEN json_valid(ks) AND json_type(ks) = 'OBJECT' THEN ks END AS kj
  FROM raw
)
SELECT partition, "offset", "timestamp",
  CASE WHEN json_type(kj, '$.index') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(kj, '$.index') AS BIGINT) END AS seq,
  CASE WHEN json_type(j, '$.product') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.product') END AS product,
  CASE WHEN json_type(j, '$.country') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.country') END AS country,
  CASE WHEN json_type(j, '$.updated_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.updated_at') END AS updated_at,
  CASE WHEN json_type(j, '$.text') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.text') END AS text
FROM obj
"""

DECODE_MESSAGES_SQL = DECODED_MESSAGES_SQL

FIRST_MESSAGES_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
r AS (SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY partition, "offset") AS INTEGER) AS rank,
             partition, "offset" FROM d WHERE product IS NOT NULL)
SELECT * FROM r WHERE rank <= 100
"""

QUARANTINE_MESSAGES_SQL = """
WITH raw AS (
  SELECT partition, "offset", key, value, try(decode(value)) AS s, try(decode(key)) AS ks FROM messages
), obj AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j,
            CASE WHEN json_valid(ks) AND json_type(ks) = 'OBJECT' THEN ks END AS kj FROM raw
)
SELECT partition, "offset",
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN j IS NULL THEN 'bad_json'
       WHEN coalesce(json_type(j, '$.product'), 'NULL') <> 'VARCHAR' THEN 'no_product'
       WHEN coalesce(json_type(j, '$.text'), 'NULL') <> 'VARCHAR' THEN 'bad_text'
       WHEN json_type(j, '$.country') IS DISTINCT FROM 'VARCHAR'
            OR json_extract_string(j, '$.country') NOT IN ('Morocco', 'France', 'Japan', 'USA', 'South Africa') THEN 'bad_country'
       WHEN key IS NULL OR kj IS NULL OR json_type(kj, '$.index') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_key'
       ELSE 'ok' END AS reason
FROM obj
"""

MESSAGE_QUALITY_REPORT_SQL = """
WITH raw AS (
  SELECT partition, "offset", "timestamp", key, value, try(decode(value)) AS s FROM messages
), obj AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j FROM raw
), firsts AS (
  SELECT key, value, min("offset") AS first_offset FROM messages
  WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key, value
)
SELECT o.partition, count(*) AS messages, min(o."offset") AS min_offset, max(o."offset") AS max_offset,
  min(o."timestamp") AS min_ts, max(o."timestamp") AS max_ts,
  CAST(count(*) FILTER (WHERE o.value IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE o.value IS NOT NULL AND o.j IS NULL) AS BIGINT) AS bad_json,
  CAST(count(*) FILTER (WHERE o.j IS NOT NULL AND coalesce(json_type(o.j, '$.product'), 'NULL') <> 'VARCHAR') AS BIGINT) AS no_product,
  CAST(count(*) FILTER (WHERE f.first_offset IS NOT NULL AND o."offset" > f.first_offset) AS BIGINT) AS resent
FROM obj o LEFT JOIN firsts f ON o.key = f.key AND o.value = f.value
GROUP BY o.partition
"""

UNION_COMMENTS_SQL = f"""
SELECT 'stored' AS source, product, seq, country, updated_at, text, sentiment FROM scored_comments
UNION ALL
SELECT 'log' AS source, product, seq, country, updated_at, text, CAST(NULL AS INTEGER) AS sentiment
FROM ({DECODED_MESSAGES_SQL})
"""


def _scored_sql() -> str:
    from repscope.operators.scoring import word_list_scored_sql
    return word_list_scored_sql(DECODED_MESSAGES_SQL)


SCORE_BY_WORD_LIST_SQL = f"""
SELECT partition, "offset", product, pos_hits, neg_hits, sentiment FROM ({_scored_sql()})
"""

PREDICT_CLASS_SQL = f"""
SELECT partition, "offset",
  CASE WHEN text IS NOT NULL THEN [CAST(neg_hits AS FLOAT), CAST(pos_hits AS FLOAT)] END AS logits,
  CASE WHEN text IS NOT NULL THEN CAST(CASE WHEN pos_hits > neg_hits THEN 1 ELSE 0 END AS INTEGER) END AS class
FROM ({_scored_sql()})
"""

SCORED_MESSAGES_SQL = f"""
SELECT partition, "offset", product, seq, country, updated_at, text, sentiment FROM ({_scored_sql()})
"""

WRITE_RESULTS_SQL = f"""
WITH b AS (SELECT product, seq, country, updated_at, text, CAST(NULL AS INTEGER) AS sentiment
           FROM ({DECODED_MESSAGES_SQL}) WHERE product IS NOT NULL)
SELECT * FROM b
UNION ALL
SELECT product, seq, country, updated_at, text, sentiment FROM scored_comments
WHERE product NOT IN (SELECT product FROM b)
"""

HOURLY_MESSAGE_COUNTS_SQL = f"""
SELECT product, date_trunc('hour', "timestamp") AS window_start, count(*) AS n
FROM ({DECODED_MESSAGES_SQL}) GROUP BY ALL
"""

NEW_PRODUCTS_SQL = f"""
SELECT product, arg_min("timestamp", ("timestamp", partition, "offset")) AS first_ts,
       arg_min(partition, ("timestamp", partition, "offset")) AS first_partition,
       arg_min("offset", ("timestamp", partition, "offset")) AS first_offset, count(*) AS messages
FROM ({DECODED_MESSAGES_SQL}) WHERE product IS NOT NULL GROUP BY product
"""
