"""A product's reputation over time: as it stood on past dates, and where opinion turned.

Searches and comment versions hold from one instant until a later one replaces them. Each
such stretch becomes a range of run dates, and comments only count where their range begins and
ends. So the work grows with the comments and with the rows of the result, not with their product.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repscope.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
from repscope.operators.collect import VIDEOS_PER_SEARCH, usable_searches
from repscope.operators.history import COMMENT_HISTORY_SQL
from repscope.operators.scoring import Scorer, hits_sql, word_list_scorer

#: The first scheduled run, and the days from one run to the next.
FIRST_RUN, DAYS_BETWEEN_RUNS = datetime(2023, 12, 11, tzinfo=UTC), 15


def _first_run_from(instant: Column, first: datetime, days: int) -> Column:
    """Number of the first run at or after an instant; null for null."""
    step = days * 86_400_000_000
    late = F.greatest(F.unix_micros(instant) - F.lit(int(first.timestamp()) * 1_000_000), F.lit(0))
    return F.when(instant.isNotNull(), F.ceil(late / F.lit(step)).cast("int"))


def reputation_timeline(searches: DataFrame, versions: DataFrame, until: datetime | None, scorer: Scorer = word_list_scorer,
                        first: datetime = FIRST_RUN, days: int = DAYS_BETWEEN_RUNS) -> DataFrame:
    """Per run date, product and country: comments known by then, and the verdict on them.

    ``versions`` are those of ``history.comment_versions``. Runs go on up to ``until``, the newest fetch;
    without any there are none. A run only knows what was searched and fetched at or before its date, and
    keeps comments that vanished since. Later searches and pages never change earlier dates.
    """
    runs = 0 if until is None else max(0, (until - first).days // days + 1)
    ranged = [_first_run_from(F.col("since"), first, days).alias("start"),
              F.least(_first_run_from(F.col("until"), first, days), F.lit(runs)).alias("end")]

    following = Window.partitionBy("product", "country").orderBy("requested_at", "search_id")
    chosen = (usable_searches(searches).where(F.col("product").isNotNull())
              .select("product", "country", "search_id", F.col("requested_at").alias("since"), F.lead("requested_at").over(following).alias("until"),
                      F.slice(F.array_distinct(F.filter("videos", lambda v: v.isNotNull())), 1, VIDEOS_PER_SEARCH).alias("videos"))
              .select("product", "country", "videos", *ranged).where(F.col("start") < F.col("end"))
              .select("product", "country", F.explode("videos").alias("video_id"), "start", "end"))

    known = (scorer(versions.select("video_id", "text", F.col("valid_from").alias("since"), F.col("valid_to").alias("until")))
             .select("video_id", "sentiment", *ranged).where(F.col("start") < F.col("end")))
    steps = (known.select("video_id", "sentiment", F.inline(F.array(F.struct(F.col("start").alias("run"), F.lit(1).alias("n")),
                                                                    F.struct(F.col("end").alias("run"), F.lit(-1).alias("n")))))
             .groupBy("video_id", "run").agg(F.sum("n").alias("comments"), F.sum(F.when(F.col("sentiment") == 1, F.col("n")).otherwise(0)).alias("positive"),
                                             F.sum(F.when(F.col("sentiment") == 0, F.col("n")).otherwise(0)).alias("negative")))
    # At most one row for each run: the numbers hold until the video's next row.
    so_far, following = Window.partitionBy("video_id").orderBy("run").rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("video_id").orderBy("run")
    figures = ["comments", "positive", "negative"]
    ranges = (steps.select("video_id", "run", F.lead("run", 1, runs).over(following).alias("next"), *[F.sum(c).over(so_far).alias(c) for c in figures])
              .where((F.col("comments") > 0) & (F.col("run") < F.col("next"))))
    # Ranges meet as they are, and only what they have in common becomes single runs. Spark takes lists that were
    # spread over rows for smaller than they are, so it is told not to gather a side and send it to every task.
    totals = (chosen.join(ranges.hint("merge"), "video_id").where((F.col("start") < F.col("next")) & (F.col("run") < F.col("end")))
              .select("product", "country", F.explode(F.expr("sequence(greatest(start, run), least(end, next) - 1)")).alias("run"), *figures)
              .groupBy("run", "product", "country").agg(*[F.sum(c).alias(c) for c in figures]))
    return totals.select(F.date_add(F.lit(first.date()), F.col("run") * days).alias("as_of"), "product", "country", *figures,
                         F.when(F.col("positive") > F.col("negative"), "green").otherwise("red").alias("color"))


def reputation_turns(scored: DataFrame) -> DataFrame:
    """Per product, the instant that best splits its comments into a better and a worse time.

    A split weighs how far its earlier part's positive comments differ from the product's share. The
    earliest of the heaviest splits counts. Products whose opinion never differed have no row, and neither
    unscored comments nor those without a valid time count. Running sums are taken over days, then within
    a day, so that no task gets all of a product.
    """
    instant = F.when(F.col("updated_at").endswith("Z"), F.try_to_timestamp("updated_at", F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    instants = (scored.where(F.col("sentiment").isin(0, 1)).select("product", "sentiment", instant.alias("at")).where(F.col("at").isNotNull())
                .groupBy("product", "at").agg(F.count(F.lit(1)).alias("n"), F.sum("sentiment").alias("p"))
                .withColumn("day", F.floor(F.unix_seconds("at") / 86400)))
    before = lambda *keys: Window.partitionBy("product", *keys).rowsBetween(Window.unboundedPreceding, -1)
    days = instants.groupBy("product", "day").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    whole = Window.partitionBy("product")
    days = days.select("product", "day", F.sum("n").over(whole).alias("all_n"), F.sum("p").over(whole).alias("all_p"),
                       *[F.coalesce(F.sum(c).over(before().orderBy("day")), F.lit(0)).alias(f"days_{c}") for c in "np"])
    splits = instants.select("product", "day", "at", *[F.coalesce(F.sum(c).over(before("day").orderBy("at")), F.lit(0)).alias(c) for c in "np"])
    splits = splits.join(days, ["product", "day"]).select("product", "at", "all_n", "all_p", (F.col("n") + F.col("days_n")).alias("n"),
                                                          (F.col("p") + F.col("days_p")).alias("p"))
    exact = lambda a, b: F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")
    weighed = splits.withColumn("weight", F.abs(exact("p", "all_n") - exact("n", "all_p"))).where("weight > 0")
    best = weighed.groupBy("product").agg(F.max(F.struct("weight", (-F.unix_micros("at")).alias("early"), "at", "n", "p", "all_n", "all_p")).alias("b"))
    return best.select("product", F.col("b.at").alias("turned_at"), F.col("b.p").alias("positive_before"), (F.col("b.n") - F.col("b.p")).alias("negative_before"),
                       (F.col("b.all_p") - F.col("b.p")).alias("positive_after"),
                       (F.col("b.all_n") - F.col("b.all_p") - F.col("b.n") + F.col("b.p")).alias("negative_after"),
                       F.expr("double(b.weight) / sqrt(double(b.all_n) * b.all_p * (b.all_n - b.all_p))").alias("strength"))


# SQL (DuckDB) stating both results; the first looks at each date by itself.
REPUTATION_TIMELINE_SQL = f"""
WITH dates AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2023-12-11 00:00:00+00', (SELECT max(fetched_at) FROM comment_fetches), INTERVAL 15 DAY)) AS d
), versions AS ({COMMENT_HISTORY_SQL}), known AS (
  SELECT d, video_id, text FROM dates JOIN versions ON valid_from <= d QUALIFY row_number() OVER (PARTITION BY d, comment_id ORDER BY version DESC) = 1
), scored AS (
  SELECT d, video_id, text, {hits_sql('text', POSITIVE_WORDS)} > {hits_sql('text', NEGATIVE_WORDS)} AS good FROM known
), counts AS (
  SELECT d, video_id, count(*) AS n, count(*) FILTER (text IS NOT NULL AND good) AS p, count(*) FILTER (text IS NOT NULL AND NOT good) AS q FROM scored GROUP BY ALL
), latest AS (
  SELECT d, product, country, body FROM dates JOIN search_responses ON requested_at <= d
  WHERE status = 200 AND product IS NOT NULL AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
  QUALIFY row_number() OVER (PARTITION BY d, product, country ORDER BY requested_at DESC, search_id DESC) = 1
), found AS (
  SELECT d, product, country, json_extract_string(body, '$.items[' || i || '].id.videoId') AS video_id, min(i) AS place
  FROM latest, range(CAST(coalesce(json_array_length(body, '$.items'), 0) AS BIGINT)) AS r(i) GROUP BY ALL
), videos_then AS (
  SELECT * FROM found WHERE video_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY d, product, country ORDER BY place) <= 5
)
SELECT CAST(d AS DATE) AS as_of, product, country, CAST(sum(n) AS BIGINT) AS comments, CAST(sum(p) AS BIGINT) AS positive, CAST(sum(q) AS BIGINT) AS negative,
       CASE WHEN sum(p) > sum(q) THEN 'green' ELSE 'red' END AS color
FROM videos_then JOIN counts USING (d, video_id) GROUP BY ALL
"""

REPUTATION_TURNS_SQL = """
WITH c AS (
  SELECT product, sentiment AS s, try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') AS moment FROM scored_comments WHERE sentiment IN (0, 1) AND moment IS NOT NULL
), t AS (SELECT product, count(*) AS n_all, sum(s) AS p_all FROM c GROUP BY product
), splits AS (
  SELECT i.product, i.moment, n_all, p_all, count(c.s) AS n, coalesce(sum(c.s), 0) AS p
  FROM (SELECT DISTINCT product, moment FROM c) i JOIN t ON i.product = t.product LEFT JOIN c ON c.product = i.product AND c.moment < i.moment GROUP BY ALL
), best AS (
  SELECT *, abs(p * n_all - n * p_all) AS weight FROM splits WHERE weight > 0 QUALIFY row_number() OVER (PARTITION BY product ORDER BY weight DESC, moment) = 1
)
SELECT product, moment::TIMESTAMP AT TIME ZONE 'UTC' AS turned_at, CAST(p AS BIGINT) AS positive_before, CAST(n - p AS BIGINT) AS negative_before,
       CAST(p_all - p AS BIGINT) AS positive_after, CAST(n_all - p_all - n + p AS BIGINT) AS negative_after,
       weight::DOUBLE / sqrt(n_all::DOUBLE * p_all::DOUBLE * (n_all - p_all)::DOUBLE) AS strength
FROM best
"""
