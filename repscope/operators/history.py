"""The history of comments, from pages fetched again and again.

A comment seen on a page at some time is a sighting. Its sightings in order of time fall
into versions, stretches with the same text. The stored history has a row for each version,
with its text once and all of its sightings, so pages merged later may still split a
version or join two: the result is the same in whatever order pages come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repscope.functions import jsonfields as J
from repscope.operators.collect import body_items
from repscope.operators.spread import spread
from repscope.sources import versions

_SIGHTING = "fetched_at: TIMESTAMP, page_id: BIGINT, position: INT, video_id: STRING, author: STRING"
HISTORY_SCHEMA = (f"comment_id STRING, version INT, text STRING, sightings ARRAY<STRUCT<{_SIGHTING}>>")
_ORDER = ["fetched_at", "page_id", "position"]


def item_string(item: Column, path: str) -> Column:
    """The value at ``path`` of an item if it is a string, else null."""
    value = F.try_variant_get(item, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(item, path, "string"))


def sightings(pages: DataFrame) -> DataFrame:
    """Each comment on each usable page: status 200 and a JSON object as its body.

    Items without an id that is a string are left out. Copies of a page give equal rows.
    """
    usable = spread(pages.where(F.col("status") == 200), "page_id").withColumn("_j", J.parse_fields(F.col("body"), "items"))
    items = usable.where(F.col("_j").isNotNull()).select("video_id", "fetched_at", "page_id", F.posexplode(body_items(F.col("_j"))).alias("position", "item"))
    snippet = "$.snippet.topLevelComment.snippet"
    return items.select(item_string(F.col("item"), "$.id").alias("comment_id"), item_string(F.col("item"), f"{snippet}.textOriginal").alias("text"),
                        "fetched_at", "page_id", "position", "video_id", item_string(F.col("item"), f"{snippet}.authorDisplayName").alias("author")) \
        .where(F.col("comment_id").isNotNull())


def merge_sightings(history: DataFrame, new: DataFrame) -> DataFrame:
    """The history with ``new`` sightings, in the same form.

    All steps follow one shuffle by comment; a comment has one sighting for each time it was fetched.
    """
    known = history.select("comment_id", "text", F.inline("sightings"))
    order = Window.partitionBy("comment_id").orderBy(*_ORDER)
    changed = (F.row_number().over(order) == 1) | ~F.col("text").eqNullSafe(F.lag("text").over(order))
    numbered = known.unionByName(new).withColumn("changed", changed).withColumn("version", F.sum(F.col("changed").cast("int")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    # Copies of a page, and pages merged before, are one sighting.
    seen = F.sort_array(F.collect_set(F.struct(*_ORDER, "video_id", "author")))
    return numbered.groupBy("comment_id", "version").agg(F.first("text").alias("text"), seen.alias("sightings"))


def comment_versions(history: DataFrame) -> DataFrame:
    """One row per version: where, by whom and when it was first seen, last seen, and replaced by the next."""
    first = F.col("sightings")[0]
    following = Window.partitionBy("comment_id").orderBy("version")
    return history.select(
        "comment_id", "version", first["video_id"].alias("video_id"), "text", first["author"].alias("author"),
        first["fetched_at"].alias("valid_from"), F.element_at("sightings", -1)["fetched_at"].alias("last_seen_at"),
        F.lead(first["fetched_at"]).over(following).alias("valid_to"))


def merge_pages(pages: DataFrame, root: str) -> None:
    """Merge saved pages into the history stored at ``root`` (a new folder at first).

    Every merge writes a complete new version of the history, so merge many pages at once. Failed
    and unparseable pages are skipped; a failed merge leaves the history as it was.
    """
    spark, merged = pages.sparkSession, False
    while not merged:
        number = versions.next_number(spark, root)
        merged = versions.publish(merge_sightings(read_history(spark, root), sightings(pages)), root, number)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history, as ``merge_sightings`` gives it."""
    return versions.read_version(spark, root, HISTORY_SCHEMA)


_STRING_AT = "CASE WHEN json_type(body, {path}) = 'VARCHAR' THEN json_extract_string(body, {path}) END"
_SNIPPET = "'$.items[' || i || '].snippet.topLevelComment.snippet.{name}'"

# SQL (DuckDB): the comments on all usable pages, and the expected history of all saved pages at once.
SIGHTINGS_SQL = f"""
pages AS (
  SELECT DISTINCT * FROM comment_fetches WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), sightings AS (
  SELECT {_STRING_AT.format(path="'$.items[' || i || '].id'")} AS comment_id, video_id, fetched_at, page_id, i,
         {_STRING_AT.format(path=_SNIPPET.format(name='textOriginal'))} AS text,
         {_STRING_AT.format(path=_SNIPPET.format(name='authorDisplayName'))} AS author
  FROM pages, range(CAST(coalesce(json_array_length(body, '$.items'), 0) AS BIGINT)) AS r(i)
)"""

COMMENT_HISTORY_SQL = f"""
WITH {SIGHTINGS_SQL}, marked AS (
  SELECT *, CAST(row_number() OVER w = 1 OR text IS DISTINCT FROM lag(text) OVER w AS INTEGER) AS changed
  FROM sightings WHERE comment_id IS NOT NULL WINDOW w AS (PARTITION BY comment_id ORDER BY fetched_at, page_id, i)
), numbered AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY comment_id ORDER BY fetched_at, page_id, i) AS INTEGER) AS version FROM marked
), versions AS (
  SELECT comment_id, version, first(video_id ORDER BY fetched_at, page_id, i) AS video_id, first(text ORDER BY fetched_at, page_id, i) AS text,
         first(author ORDER BY fetched_at, page_id, i) AS author, min(fetched_at) AS valid_from, max(fetched_at) AS last_seen_at
  FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY comment_id ORDER BY version) AS valid_to FROM versions
"""
