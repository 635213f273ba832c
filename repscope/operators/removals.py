"""Comments taken down from their videos, told from pages fetched again and again.

A video's comments are fetched in rounds, each from page 0 on. A comment is gone if a whole round began
after it was last seen. Only which round a page belongs to matters for that, so rounds are
numbered over small facts about pages, and comments meet them by page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repscope.functions import jsonfields as J
from repscope.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
from repscope.operators.collect import body_items
from repscope.operators.history import SIGHTINGS_SQL, item_string
from repscope.operators.scoring import Scorer, hits_sql, word_list_scorer
from repscope.operators.spread import spread
from repscope.session import materialized


def _facts(pages: DataFrame) -> DataFrame:
    """Each fetch once: its place, whether it is usable, whether more pages follow, and its comments."""
    body = F.when(F.col("status") == 200, J.parse_fields(F.col("body"), "items", "nextPageToken"))
    comments = F.transform(body_items(F.col("_j")), lambda item, at: F.struct(
        at.alias("position"), item_string(item, "$.id").alias("comment_id"),
        item_string(item, "$.snippet.topLevelComment.snippet.textOriginal").alias("text")))
    return (spread(pages, "page_id").withColumn("_j", body)
            .select("video_id", "page_no", "page_id", "fetched_at", F.col("_j").isNotNull().alias("usable"),
                    F.coalesce(F.schema_of_variant(F.col("_j")["nextPageToken"]) != "VOID", F.lit(False)).alias("more"), comments.alias("comments"))
            .dropDuplicates(["page_id"]))


def removed_comments(pages: DataFrame, scorer: Scorer = word_list_scorer) -> DataFrame:
    """Removed comments with their last text and its sentiment, when last seen and since when missing.

    A round is whole if each of its pages was fetched once, all are usable and only the last one names no
    next page. Failed and broken-off rounds prove nothing, and comments that came back are not removed.
    """
    facts = materialized(_facts(pages))
    order = Window.partitionBy("video_id").orderBy("fetched_at", "page_id").rowsBetween(Window.unboundedPreceding, 0)
    fetches = materialized(facts.drop("comments").withColumn("round", F.sum((F.col("page_no") == 0).cast("int")).over(order)))
    last = F.max("page_no")
    rounds = fetches.groupBy("video_id", "round").agg(
        F.min("fetched_at").alias("started_at"),
        ((F.count(F.lit(1)) == last + 1) & (F.countDistinct("page_no") == last + 1) & F.bool_and("usable")
         & (F.min(F.when(~F.col("more"), F.col("page_no"))) == last)).alias("whole"))
    # Newest first, the last value before a round is the next whole one after it.
    later = Window.partitionBy("video_id").orderBy(F.col("round").desc()).rowsBetween(Window.unboundedPreceding, -1)
    missing = rounds.select("video_id", "round", F.last(F.when(F.col("whole"), F.col("started_at")), ignorenulls=True).over(later)
                             .alias("missing_since")).where("missing_since IS NOT NULL")
    seen = (facts.where("usable").select("video_id", "fetched_at", "page_id", F.inline("comments")).where(F.col("comment_id").isNotNull())
            .groupBy("video_id", "comment_id").agg(F.max(F.struct("fetched_at", "page_id", "position", "text")).alias("last")))
    gone = (seen.select("video_id", "comment_id", "last.text", F.col("last.fetched_at").alias("last_seen_at"), "last.page_id")
            .join(fetches.select("page_id", "round"), "page_id").join(missing, ["video_id", "round"]))
    return scorer(gone).select("video_id", "comment_id", "text", "sentiment", "last_seen_at", "missing_since")


# SQL (DuckDB) stating the result: every comment is held against every whole round of its video.
REMOVED_COMMENTS_SQL = f"""
WITH {SIGHTINGS_SQL}, fetches AS (
  SELECT *, sum(CAST(page_no = 0 AS INTEGER)) OVER (PARTITION BY video_id ORDER BY fetched_at, page_id) AS round,
         status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS usable,
         CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.nextPageToken'), 'NULL') <> 'NULL' ELSE false END AS more
  FROM (SELECT DISTINCT * FROM comment_fetches)
), rounds AS (
  SELECT video_id, min((fetched_at, page_id)) AS start, min(fetched_at) AS started_at FROM fetches GROUP BY video_id, round
  HAVING list(page_no ORDER BY page_no) = range(max(page_no) + 1) AND bool_and(usable)
     AND coalesce(list(page_no) FILTER (NOT more), []) = [max(page_no)]
), last_seen AS (
  SELECT * FROM sightings WHERE comment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, comment_id ORDER BY fetched_at DESC, page_id DESC, i DESC) = 1
)
SELECT s.video_id, comment_id, text,
       CASE WHEN text IS NOT NULL THEN CAST({hits_sql('text', POSITIVE_WORDS)} > {hits_sql('text', NEGATIVE_WORDS)} AS INTEGER) END AS sentiment,
       fetched_at AS last_seen_at, min(started_at) AS missing_since
FROM last_seen s JOIN rounds r ON r.video_id = s.video_id AND r.start > (s.fetched_at, s.page_id) GROUP BY ALL
"""
