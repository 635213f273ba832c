"""Dashboard reports over stored scored comments.

All reports group by ``product`` (and country or week), so one job serves
every product at once. Each is a hash aggregate with a map-side partial
phase: a hot product is pre-aggregated inside every task before the
shuffle, so no task ever receives a product's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repscope.functions.anchors import anchor_latitude, anchor_longitude, is_anchor_country
from repscope.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
from repscope.operators.scoring import hits_sql, label_name, score_by_word_list

COMMENT_COLUMNS = ["product", "seq", "country", "updated_at", "text", "sentiment"]

def _pos():
    return F.col("sentiment") == 1


def _neg():
    return F.col("sentiment") == 0


def reputation_summary(scored: DataFrame) -> DataFrame:
    """Per product: total rows (unscored and unknown countries included), positive, negative."""
    return scored.groupBy("product").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_pos()).alias("positive"),
        F.count_if(_neg()).alias("negative"))


def verdict_color(positive, negative):
    """'green' only when positive outnumbers negative; ties (even 0-0) are 'red'."""
    return F.when(positive > negative, "green").otherwise("red")


def country_verdict(scored: DataFrame) -> DataFrame:
    """Per product and known country: counts, verdict color and anchor coordinates."""
    g = (scored.where(is_anchor_country(F.col("country")))
         .groupBy("product", "country")
         .agg(F.count_if(_pos()).alias("pos_count"), F.count_if(_neg()).alias("neg_count")))
    return g.select(
        "product", "country",
        anchor_latitude(F.col("country")).alias("latitude"),
        anchor_longitude(F.col("country")).alias("longitude"),
        "pos_count", "neg_count",
        verdict_color(F.col("pos_count"), F.col("neg_count")).alias("color"))


def attach_coordinates(scored: DataFrame) -> DataFrame:
    """Anchor latitude and longitude on each comment; unknown countries dropped."""
    return (scored.where(is_anchor_country(F.col("country")))
            .select("product", "seq", "country", "sentiment",
                    anchor_latitude(F.col("country")).alias("latitude"),
                    anchor_longitude(F.col("country")).alias("longitude")))


def sentiment_share(scored: DataFrame) -> DataFrame:
    """Per product, country and label: count and share of the scored rows (donut data)."""
    g = (scored.where(F.col("sentiment").isNotNull() & F.col("country").isNotNull())
         .groupBy("product", "country", "sentiment").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("product", "country")
    return g.withColumn("share", F.col("n") / F.sum("n").over(w))


def list_countries(scored: DataFrame) -> DataFrame:
    """Each product's countries in first-seen order; the first is the default."""
    g = (scored.where(F.col("country").isNotNull())
         .groupBy("product", "country").agg(F.min("seq").alias("first_seq")))
    w = Window.partitionBy("product").orderBy("first_seq", "country")
    return (g.withColumn("country_order", F.row_number().over(w))
            .withColumn("is_default", F.col("country_order") == 1))


def reputation_report(scored: DataFrame) -> DataFrame:
    """The dashboard's per product and country table (all countries as stored)."""
    g = scored.groupBy("product", "country").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_pos()).alias("positive"),
        F.count_if(_neg()).alias("negative"),
        F.count_if(F.col("sentiment").isNull()).alias("unscored"),
        F.min("seq").alias("first_seq"))
    scored_n = F.col("positive") + F.col("negative")
    return g.select(
        "product", "country", "total", "positive", "negative", "unscored",
        F.when(scored_n > 0, F.col("positive") / scored_n).alias("positive_share"),
        verdict_color(F.col("positive"), F.col("negative")).alias("color"),
        anchor_latitude(F.col("country")).alias("latitude"),
        anchor_longitude(F.col("country")).alias("longitude"),
        "first_seq")


def product_reputation_ranking(scored: DataFrame, min_scored: int = 20) -> DataFrame:
    """Products with at least ``min_scored`` scored rows, ranked by positive share."""
    from repscope.operators.ordering import global_row_number

    g = (scored.groupBy("product")
         .agg(F.count_if(_pos()).alias("positive"), F.count_if(_neg()).alias("negative"))
         .withColumn("scored", F.col("positive") + F.col("negative"))
         .where(F.col("scored") >= min_scored)
         .withColumn("positive_share", F.col("positive") / F.col("scored")))
    ranked = global_row_number(
        g, [F.col("positive_share").desc(), F.col("scored").desc(), F.col("product").asc()], "rank")
    return ranked.select("product", "positive", "negative", "positive_share",
                         F.col("rank").cast("int").alias("rank"))


def week_start(updated_at):
    """Monday (UTC) of the ISO week of an 'YYYY-MM-DDTHH:MM:SSZ' string; null if unparseable."""
    valid = F.try_to_timestamp(updated_at, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")).isNotNull()
    day = F.when(valid, F.try_to_date(F.substring(updated_at, 1, 10), "yyyy-MM-dd"))
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def sentiment_trend_weekly(scored: DataFrame) -> DataFrame:
    """Per product and ISO week of publication: positive, negative, unscored counts."""
    return (scored.withColumn("week_start", week_start(F.col("updated_at")))
            .where(F.col("week_start").isNotNull())
            .groupBy("product", "week_start").agg(
                F.count_if(_pos()).alias("positive"),
                F.count_if(_neg()).alias("negative"),
                F.count_if(F.col("sentiment").isNull()).alias("unscored")))


def duplicate_comments(scored: DataFrame) -> DataFrame:
    """Texts stored at least twice for a product, with row, country and seq counts."""
    return (scored.where(F.col("text").isNotNull())
            .groupBy("product", "text").agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct("country").alias("countries"),
                F.countDistinct("seq").alias("seqs"))
            .where(F.col("rows") >= 2))


def filter_comments(scored: DataFrame, country: str | None = None,
                    sentiment: int | None = None) -> DataFrame:
    """Rows equal to every given parameter (exact, case-sensitive); omitted ones don't filter."""
    out = scored
    if country is not None:
        out = out.where(F.col("country") == F.lit(country))
    if sentiment is not None:
        out = out.where(F.col("sentiment") == F.lit(sentiment))
    return out.select(*COMMENT_COLUMNS)


def with_label_name(scored: DataFrame) -> DataFrame:
    return scored.select("product", "seq", "sentiment", label_name(F.col("sentiment")).alias("label"))


def stored_products(scored: DataFrame) -> DataFrame:
    """Products that have stored rows, with their row counts."""
    return scored.groupBy("product").agg(F.count(F.lit(1)).alias("rows"))


def scorer_agreement(scored: DataFrame) -> DataFrame:
    """Per product: how often stored labels agree with the word-list scorer."""
    rows = (scored.where(F.col("text").isNotNull() & F.col("sentiment").isNotNull())
            .select("product", F.col("sentiment").alias("stored"), "text"))
    rows = score_by_word_list(rows)
    return (rows.groupBy("product").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("stored") == F.col("sentiment")).alias("agree"))
        .withColumn("agreement", F.col("agree") / F.col("compared")))


def preview_rows(scored: DataFrame, start: int = 78, n: int = 5) -> DataFrame:
    """Rows at 1-based positions start .. start+n-1 of the total order below.

    The order is product, seq, country, updated_at, text, sentiment,
    ascending, nulls first. Only the first ``start + n - 1`` rows are ever
    gathered (a bounded top-k), never the table.
    """
    order = [F.col(c).asc_nulls_first() for c in COMMENT_COLUMNS]
    top = scored.select(*COMMENT_COLUMNS).orderBy(*order).limit(start + n - 1)
    w = Window.orderBy(*order)
    return (top.withColumn("position", F.row_number().over(w).cast("bigint"))
            .where(F.col("position") >= start)
            .select("position", *COMMENT_COLUMNS))


def approx_comment_length_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product and country: count, approximate median and 90th percentile of text length."""
    return (scored.where(F.col("text").isNotNull() & F.col("country").isNotNull())
            .withColumn("len", F.length("text"))
            .groupBy("product", "country").agg(
                F.count(F.lit(1)).alias("n"),
                F.percentile_approx("len", [0.5, 0.9], accuracy).alias("q"))
            .select("product", "country", "n",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


# SQL (DuckDB) stating the expected result for the reports above, over a view named scored_comments.
REPUTATION_SUMMARY_SQL = """
SELECT product, count(*) AS total, CAST(count(*) FILTER (WHERE sentiment = 1) AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE sentiment = 0) AS BIGINT) AS negative
FROM scored_comments GROUP BY product
"""

_ANCHOR_VALUES_SQL = """
(VALUES ('Morocco', 34.02, -6.83), ('France', 48.86, 2.35), ('Japan', 35.68, 139.76),
        ('USA', 40.71, -74.01), ('South Africa', -26.2, 28.04)) AS a(country, latitude, longitude)
"""

COUNTRY_VERDICT_SQL = f"""
SELECT s.product, s.country, CAST(a.latitude AS DOUBLE) AS latitude, CAST(a.longitude AS DOUBLE) AS longitude,
       CAST(count(*) FILTER (WHERE s.sentiment = 1) AS BIGINT) AS pos_count, CAST(count(*) FILTER (WHERE s.sentiment = 0) AS BIGINT) AS neg_count,
       CASE WHEN count(*) FILTER (WHERE s.sentiment = 1) > count(*) FILTER (WHERE s.sentiment = 0) THEN 'green' ELSE 'red' END AS color
FROM scored_comments s JOIN {_ANCHOR_VALUES_SQL} ON s.country = a.country
GROUP BY s.product, s.country, a.latitude, a.longitude
"""

ATTACH_COORDINATES_SQL = f"""
SELECT s.product, s.seq, s.country, s.sentiment, CAST(a.latitude AS DOUBLE) AS latitude,
       CAST(a.longitude AS DOUBLE) AS longitude
FROM scored_comments s JOIN {_ANCHOR_VALUES_SQL} ON s.country = a.country
"""

SENTIMENT_SHARE_SQL = """
SELECT product, country, sentiment, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY product, country) AS share
FROM scored_comments WHERE sentiment IS NOT NULL AND country IS NOT NULL
GROUP BY product, country, sentiment
"""

LIST_COUNTRIES_SQL = """
SELECT product, country, min(seq) AS first_seq,
       CAST(row_number() OVER (PARTITION BY product ORDER BY min(seq), country) AS INTEGER) AS country_order,
       row_number() OVER (PARTITION BY product ORDER BY min(seq), country) = 1 AS is_default
FROM scored_comments WHERE country IS NOT NULL GROUP BY product, country
"""

REPUTATION_REPORT_SQL = f"""
SELECT s.product, s.country, count(*) AS total,
       CAST(count(*) FILTER (WHERE s.sentiment = 1) AS BIGINT) AS positive, CAST(count(*) FILTER (WHERE s.sentiment = 0) AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE s.sentiment IS NULL) AS BIGINT) AS unscored,
       CASE WHEN count(*) FILTER (WHERE s.sentiment IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE s.sentiment = 1) / count(*) FILTER (WHERE s.sentiment IN (0, 1)) END AS positive_share,
       CASE WHEN count(*) FILTER (WHERE s.sentiment = 1) > count(*) FILTER (WHERE s.sentiment = 0) THEN 'green' ELSE 'red' END AS color,
       CAST(any_value(a.latitude) AS DOUBLE) AS latitude, CAST(any_value(a.longitude) AS DOUBLE) AS longitude,
       min(s.seq) AS first_seq
FROM scored_comments s LEFT JOIN {_ANCHOR_VALUES_SQL} ON s.country = a.country
GROUP BY s.product, s.country
"""

PRODUCT_REPUTATION_RANKING_SQL = """
WITH g AS (
  SELECT product, CAST(count(*) FILTER (WHERE sentiment = 1) AS BIGINT) AS positive, CAST(count(*) FILTER (WHERE sentiment = 0) AS BIGINT) AS negative
  FROM scored_comments GROUP BY product
), f AS (SELECT *, positive + negative AS scored, positive / (positive + negative) AS positive_share
         FROM g WHERE positive + negative >= 20)
SELECT product, positive, negative, positive_share,
       CAST(row_number() OVER (ORDER BY positive_share DESC, scored DESC, product) AS INTEGER) AS rank
FROM f
"""

SENTIMENT_TREND_WEEKLY_SQL = """
WITH t AS (SELECT *, try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM scored_comments)
SELECT product, CAST(date_trunc('week', ts) AS DATE) AS week_start,
       CAST(count(*) FILTER (WHERE sentiment = 1) AS BIGINT) AS positive, CAST(count(*) FILTER (WHERE sentiment = 0) AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE sentiment IS NULL) AS BIGINT) AS unscored
FROM t WHERE ts IS NOT NULL GROUP BY product, week_start
"""

DUPLICATE_COMMENTS_SQL = """
SELECT product, text, count(*) AS rows, count(DISTINCT country) AS countries, count(DISTINCT seq) AS seqs
FROM scored_comments WHERE text IS NOT NULL GROUP BY product, text HAVING count(*) >= 2
"""

FILTER_COMMENTS_SQL = """
SELECT product, seq, country, updated_at, text, sentiment FROM scored_comments
WHERE country = 'France' AND sentiment = 1
"""

LABEL_NAME_SQL = """
SELECT product, seq, sentiment,
       CASE WHEN sentiment = 1 THEN 'positive' WHEN sentiment IS NOT NULL THEN 'negative' END AS label
FROM scored_comments
"""

STORED_PRODUCTS_SQL = "SELECT product, count(*) AS rows FROM scored_comments GROUP BY product"

SCORER_AGREEMENT_SQL = f"""
WITH r AS (
  SELECT product, sentiment,
         CASE WHEN {hits_sql('text', POSITIVE_WORDS)} > {hits_sql('text', NEGATIVE_WORDS)} THEN 1 ELSE 0 END AS word_label
  FROM scored_comments WHERE text IS NOT NULL AND sentiment IS NOT NULL
)
SELECT product, count(*) AS compared, CAST(count(*) FILTER (WHERE sentiment = word_label) AS BIGINT) AS agree,
       count(*) FILTER (WHERE sentiment = word_label) / count(*) AS agreement
FROM r GROUP BY product
"""

PREVIEW_ROWS_SQL = """
WITH o AS (
  SELECT row_number() OVER (ORDER BY product ASC NULLS FIRST, seq ASC NULLS FIRST, country ASC NULLS FIRST,
         updated_at ASC NULLS FIRST, text ASC NULLS FIRST, sentiment ASC NULLS FIRST) AS position, *
  FROM scored_comments
)
SELECT position, product, seq, country, updated_at, text, sentiment FROM o WHERE position BETWEEN 78 AND 82
"""

READ_RESULTS_SQL = """
SELECT product, seq, country, updated_at, text, sentiment FROM scored_comments WHERE product = 'Zentrix Nova X2'
"""
