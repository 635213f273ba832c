"""Collection: saved searches and comment pages -> ordered, country-tagged comments.

The collector searched five videos per product around each anchor, read
each video's comment pages until it held 20 comments, and took whole
videos per country until the country held at least 20 comments. Here the
same rules run over saved responses for every product at once:

* bodies are parsed once per row as whole JSON objects, whose items are read
  one by one, so an odd item leaves the others as they are;
* per-page and per-video decisions are aggregates over page metadata,
  never a window over a video's comments;
* the 20-comment cap is a ``row_number`` limit, which Spark pre-applies in
  every task before the shuffle, so a heavily commented video moves at most
  20 rows per task;
* the per-country walk and the message numbering only see the selected
  videos (at most 5 per product and country, 20 comments each).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repscope.functions import jsonfields as J
from repscope.functions.anchors import (SEARCH_RADIUS_KM, anchor_array, anchor_ord,
                                        haversine_km)
from repscope.functions.text import strip_unicode
from repscope.operators.spread import spread
from repscope.session import materialized

ERROR_SCHEMA = "error STRUCT<code: STRING, errors: ARRAY<STRUCT<reason: STRING>>>"

DEFAULT_PRODUCT = "samsung S24"
VIDEOS_PER_SEARCH = 5
COMMENTS_PER_VIDEO = 20
COMMENTS_PER_COUNTRY = 20


def body_items(body: Column) -> Column:
    """The ``items`` array of a parsed response body as VARIANTs, null if it has none."""
    return F.try_variant_get(body["items"], "$", "array<variant>")


# ---------------------------------------------------------------- searches

def usable_searches(searches: DataFrame) -> DataFrame:
    """Successful searches whose body is a JSON object, with the video ids of all items in ``videos``."""
    body = J.parse_fields(F.col("body"), "items")
    return (spread(searches.where(F.col("status") == 200), "search_id")
            .withColumn("_j", body).where(F.col("_j").isNotNull())
            .withColumn("videos", F.transform(body_items(F.col("_j")),
                                              lambda item: F.try_variant_get(item, "$.id.videoId", "string"))))


def parse_search_responses(searches: DataFrame) -> DataFrame:
    """One row per returned item of each successful search, in response order."""
    return (usable_searches(searches)
            .select("search_id", "product", "country",
                    F.posexplode("videos").alias("item_pos", "video_id"))
            .select("search_id", F.col("item_pos").cast("int").alias("item_pos"), "product",
                    "country", "video_id"))


def top_videos(searches: DataFrame, k: int = VIDEOS_PER_SEARCH) -> DataFrame:
    """Per (product, country): the first ``k`` distinct videos of the latest usable search.

    The latest search is a ``row_number`` limit (pre-applied per task), and the
    de-duplication and cut to ``k`` happen inside each search's own item array.
    """
    vids = F.array_distinct(F.filter("videos", lambda v: v.isNotNull()))
    w = Window.partitionBy("product", "country").orderBy(F.col("requested_at").desc(),
                                                         F.col("search_id").desc())
    latest = (usable_searches(searches).where(F.col("product").isNotNull())
              .select("product", "country", "search_id", "requested_at", vids.alias("vids"))
              .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1))
    return (latest.select("product", "country", "search_id",
                          F.posexplode(F.slice("vids", 1, k)).alias("video_rank", "video_id"))
            .select("product", "country", F.col("video_rank").cast("int").alias("video_rank"),
                    "search_id", "video_id"))


# ---------------------------------------------------------------- comment pages

def _page_fetches(pages: DataFrame) -> DataFrame:
    """Every fetch with its outcome, the body parsed once into a compact ``comments`` array.

    Identical copies of a fetch need no de-duplication: they tie in the
    latest-fetch order, which keeps one of them.
    """
    body = J.parse_fields(F.col("body"), "items")
    ok = (F.col("status") == 200) & body.isNotNull()

    def field(item: Column, name: str) -> Column:
        return F.try_variant_get(item, f"$.snippet.topLevelComment.snippet.{name}", "string")

    comments = F.transform(body_items(body), lambda item: F.struct(
        field(item, "publishedAt").alias("updated_at"), field(item, "textOriginal").alias("text"),
        field(item, "authorDisplayName").alias("author"), field(item, "likeCount").alias("like_count")))
    return (spread(pages, "video_id", "page_no")
            .select("video_id", "page_no", "page_id", "fetched_at", ok.alias("ok"),
                    F.when(ok, comments).alias("comments")))


def latest_pages(pages: DataFrame, materialize: bool = False) -> DataFrame:
    """The latest fetch (fetched_at, then page_id) of each (video_id, page_no):
    (video_id, page_no, page_id, ok, comments).

    With ``materialize`` the table is checkpointed to the session's shared
    checkpoint folder: every later step reads the compact comment arrays
    instead of parsing the raw bodies again, and the lineage is cut, so a lost
    executor does not send the run back to the raw pages.
    """
    w = Window.partitionBy("video_id", "page_no").orderBy(F.col("fetched_at").desc(),
                                                          F.col("page_id").desc())
    latest = (_page_fetches(pages).withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .select("video_id", "page_no", "page_id", "ok", "comments"))
    if materialize:
        latest = materialized(latest)
    return latest


def disabled_videos(pages: DataFrame) -> DataFrame:
    """Videos with any fetch whose error says comments are disabled (reads only the error)."""
    err = F.from_json(F.col("error"), ERROR_SCHEMA)
    disabled = F.exists(err["error"]["errors"], lambda e: e["reason"] == "commentsDisabled")
    return pages.where(F.coalesce(disabled, F.lit(False))).select("video_id").distinct()


def comments_of(latest: DataFrame) -> DataFrame:
    """One row per top-level comment of the successful pages of ``latest``."""
    items = latest.where(F.col("ok")).select("video_id", "page_no", "page_id",
                                             F.posexplode("comments").alias("item_pos", "c"))
    return items.select(
        "video_id", "page_no", F.col("item_pos").cast("int").alias("item_pos"), "page_id",
        F.col("c.updated_at").alias("updated_at"), F.col("c.text").alias("text"),
        F.col("c.author").alias("author"),
        F.expr("try_cast(c.like_count AS BIGINT)").alias("like_count"))


def parse_comment_pages(pages: DataFrame) -> DataFrame:
    """One row per top-level comment of each page's latest, successful fetch."""
    return comments_of(latest_pages(pages))


def usable_pages(latest: DataFrame, disabled: DataFrame) -> DataFrame:
    """Per video, pages 0.. up to the first failed or missing one; none for disabled videos."""
    meta = latest.select("video_id", "page_no", "page_id", "ok",
                         F.coalesce(F.size("comments"), F.lit(0)).cast("int").alias("n_items"))
    nums = meta.select("video_id", "page_no")
    # The first missing page number: 0 when page 0 is absent, otherwise one past a
    # page whose successor is absent.
    gaps = (nums.join(nums.select("video_id", (F.col("page_no") - 1).alias("page_no")),
                      ["video_id", "page_no"], "left_anti")
            .select("video_id", (F.col("page_no") + 1).alias("stop")))
    per_video = (meta.groupBy("video_id").agg(
        F.min(F.when(~F.col("ok"), F.col("page_no"))).alias("first_failed"),
        F.bool_or(F.col("page_no") == 0).alias("has_first"))
        .join(gaps.groupBy("video_id").agg(F.min("stop").alias("first_missing")), "video_id", "left")
        .join(disabled.withColumn("disabled", F.lit(True)), "video_id", "left")
        .select("video_id",
                F.when(F.col("disabled").isNotNull() | ~F.col("has_first"), F.lit(0))
                .otherwise(F.least("first_failed", "first_missing"))
                .alias("n_kept")))
    return (meta.join(per_video, "video_id")
            .where(F.col("page_no") < F.col("n_kept"))
            .select("video_id", "page_no", "page_id", "n_items"))


def drop_failed_pages(pages: DataFrame) -> DataFrame:
    """Usable pages: per video, pages 0.. up to the first failed or missing one;
    none at all when any fetch says comments are disabled."""
    return usable_pages(latest_pages(pages), disabled_videos(pages))


def cap_per_video(pages: DataFrame, cap: int = COMMENTS_PER_VIDEO,
                  latest: DataFrame | None = None) -> DataFrame:
    """Each video's first ``cap`` comments in thread order across its usable pages."""
    latest = latest if latest is not None else latest_pages(pages)
    kept = usable_pages(latest, disabled_videos(pages)).select("video_id", "page_no", "page_id")
    comments = comments_of(latest).join(kept, ["video_id", "page_no", "page_id"], "left_semi")
    w = Window.partitionBy("video_id").orderBy("page_no", "item_pos")
    return (comments.withColumn("comment_rank", F.row_number().over(w))
            .where(F.col("comment_rank") <= cap)
            .select("video_id", F.col("comment_rank").cast("int").alias("comment_rank"),
                    "page_no", "item_pos", "updated_at", "text"))


# ---------------------------------------------------------------- selection

def tag_comments(videos: DataFrame, capped: DataFrame) -> DataFrame:
    """Selected videos x their capped comments: one row per (product, country, video) and comment."""
    return (videos.join(capped, "video_id")
            .select("product", "country", "video_rank", "video_id", "comment_rank",
                    "page_no", "item_pos", "updated_at", "text"))


def country_quota(tagged: DataFrame, quota: int = COMMENTS_PER_COUNTRY) -> DataFrame:
    """Whole videos in rank order while the country holds fewer than ``quota`` comments.

    The walk runs over per-video comment counts (at most five per product
    and country), then the chosen videos are joined back to their comments.
    """
    counts = tagged.groupBy("product", "country", "video_rank").agg(F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy("product", "country").orderBy("video_rank")
         .rowsBetween(Window.unboundedPreceding, -1))
    taken = (counts.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))
             .where(F.col("before") < quota)
             .select("product", "country", "video_rank"))
    return tagged.join(taken, ["product", "country", "video_rank"], "left_semi")


def message_index(quota_rows: DataFrame) -> DataFrame:
    """seq = 0, 1, 2... per product by anchor order, video rank, comment rank.

    A product's selection is bounded (five anchors x at most 39 comments),
    so the per-product window is small whatever the data volume.
    """
    w = Window.partitionBy("product").orderBy("anchor_ord", "video_rank", "comment_rank")
    return (quota_rows.withColumn("anchor_ord", anchor_ord(F.col("country")))
            .withColumn("seq", (F.row_number().over(w) - 1).cast("bigint"))
            .drop("anchor_ord"))


def selected_comments(searches: DataFrame, pages: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """The videos that searches selected (see ``top_videos``) and their capped comments.

    Only pages of these videos are parsed. ``materialize`` writes the selection and the
    parsed pages to the checkpoint folder, so that every later step reads them from there.
    """
    videos = top_videos(searches)
    videos = materialized(videos) if materialize else videos
    pages = spread(pages, "video_id", "page_no").join(videos.select("video_id").distinct(), "video_id", "left_semi")
    return videos, cap_per_video(pages, latest=latest_pages(pages, materialize))


def collect_comments(searches: DataFrame, pages: DataFrame, materialize: bool = False) -> DataFrame:
    """Saved searches and pages -> each product's ordered, country-tagged comments."""
    return message_index(country_quota(tag_comments(*selected_comments(searches, pages, materialize))))


def video_coverage(searches: DataFrame, pages: DataFrame, materialize: bool = False) -> DataFrame:
    """Per (product, country): videos found, videos with comments, videos and comments used."""
    found, capped = selected_comments(searches, pages, materialize)
    with_comments = capped.select("video_id").distinct()
    quota_rows = country_quota(tag_comments(found, capped))
    found_counts = (found.join(with_comments.withColumn("has", F.lit(True)), "video_id", "left")
                    .groupBy("product", "country").agg(
                        F.count(F.lit(1)).alias("videos_found"),
                        F.count_if(F.col("has").isNotNull()).alias("videos_with_comments")))
    used = quota_rows.groupBy("product", "country").agg(
        F.countDistinct("video_rank").alias("videos_used"),
        F.count(F.lit(1)).alias("comments_used"))
    return (found_counts.join(used, ["product", "country"], "left")
            .select("product", "country", "videos_found", "videos_with_comments",
                    F.coalesce("videos_used", F.lit(0)).alias("videos_used"),
                    F.coalesce("comments_used", F.lit(0)).alias("comments_used")))


def comment_page_quality(pages: DataFrame) -> DataFrame:
    """Fetches by status and error reason, counting distinct pages and videos."""
    body_ok = (F.col("status") == 200) & J.parse_fields(F.col("body"), "items").isNotNull()
    return (pages.select(
        "status", "page_id", "video_id",
        F.coalesce(F.when(F.col("error").isNotNull(), F.try_element_at(
            F.from_json(F.col("error"), ERROR_SCHEMA)["error"]["errors"], F.lit(1))["reason"]),
            F.when(body_ok, F.lit("ok")), F.lit("bad_body")).alias("reason"))
        .groupBy("status", "reason").agg(F.countDistinct("page_id").alias("pages"),
                                         F.countDistinct("video_id").alias("videos")))


# ---------------------------------------------------------------- requests and plans

def resolve_product(conf: Column, default_product: str = DEFAULT_PRODUCT) -> Column:
    """The requested product: the conf's product_name, trimmed, case kept;
    the default when conf is bad or the name is missing, not a string or blank."""
    v = J.parse_fields(conf, "product_name")
    name = strip_unicode(J.string_field(v, "product_name"))
    return F.when(F.length(name) > 0, name).otherwise(F.lit(default_product))


def process_run_requests(requests: DataFrame, stored: DataFrame,
                         default_product: str = DEFAULT_PRODUCT) -> DataFrame:
    """One row per resolved product: request count and span, and whether results are stored."""
    resolved = requests.withColumn("product", resolve_product(F.col("conf"), default_product))
    per_product = resolved.groupBy("product").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"))
    have = stored.select("product").distinct().withColumn("stored", F.lit(True))
    return (per_product.join(have, "product", "left")
            .withColumn("stored", F.coalesce("stored", F.lit(False))))


def split_requests(status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(products to collect and score, products whose stored results are reused)."""
    return status.where(~F.col("stored")), status.where(F.col("stored"))


def pending_products(searches: DataFrame, stored: DataFrame) -> DataFrame:
    """Searched products with no stored results yet."""
    per_product = (searches.where(F.col("product").isNotNull()).groupBy("product")
                   .agg(F.count(F.lit(1)).alias("searches"),
                        F.max("requested_at").alias("last_requested_at")))
    return per_product.join(stored.select("product").distinct(), "product", "left_anti")


def search_plan(products: DataFrame) -> DataFrame:
    """One search per distinct product and anchor, with its location string and radius."""
    return (products.select("product").distinct()
            .select("product", F.explode(anchor_array()).alias("a"))
            .select("product", "a.anchor_ord", "a.country", "a.location",
                    F.lit(SEARCH_RADIUS_KM).alias("radius_km")))


def _grams(text: Column, n: int) -> Column:
    """All (position, substring) pairs of length ``n`` of ``text`` (the whole text when shorter)."""
    length = F.char_length(text)
    return F.transform(F.sequence(F.lit(0), F.greatest(length - n, F.lit(0))),
                       lambda i: F.struct(i.alias("pos"), F.substring(text, i + 1, n).alias("gram")))


def videos_near_anchor(videos: DataFrame, searches: DataFrame,
                       radius_km: float = SEARCH_RADIUS_KM, gram: int = 8) -> DataFrame:
    """Videos within ``radius_km`` of an anchor whose title contains a searched product.

    The radius filter runs first (each video against the five literal
    anchors). The substring match is made an equi-join: each title position
    joins the products whose first ``gram`` characters (all of them, for
    shorter names) start there, and the match is confirmed with ``locate``
    at exactly the first occurrence. Long keys keep the candidates close to
    the true matches, and no title meets a product that shares no prefix.
    """
    near = (videos.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("video_id", "title", "relevance", "latitude", "longitude",
                    F.explode(anchor_array()).alias("a"))
            .withColumn("distance_km", haversine_km(F.col("a.latitude"), F.col("a.longitude"),
                                                    F.col("latitude"), F.col("longitude")))
            .where(F.col("distance_km") <= radius_km)
            .select("video_id", F.lower("title").alias("lt"), "relevance",
                    F.col("a.country").alias("country"), "distance_km"))
    products = (searches.where(F.col("product").isNotNull()).select("product").distinct()
                .withColumn("lp", F.lower("product"))
                .withColumn("n", F.least(F.char_length("lp"), F.lit(gram)))
                .withColumn("gram", F.substring("lp", 1, gram)))
    # The key lengths in use: at most ``gram`` small integers.
    lengths = sorted(r.n for r in products.select("n").distinct().collect())

    def tagged_grams(n):
        if n == 0:  # an empty name is in every title, first at its beginning
            return F.array(F.struct(F.lit(0).alias("n"), F.lit(0).alias("pos"), F.lit("").alias("gram")))
        return F.transform(_grams(F.col("lt"), n), lambda g: F.struct(
            F.lit(n).alias("n"), g["pos"].alias("pos"), g["gram"].alias("gram")))

    all_grams = F.flatten(F.array(*[tagged_grams(n) for n in lengths])) if lengths else F.array()
    title_grams = near.select("*", F.explode(all_grams).alias("g"))
    title_grams = title_grams.select("video_id", "lt", "relevance", "country", "distance_km",
                                     F.col("g.n").alias("n"), F.col("g.pos").alias("pos"),
                                     F.col("g.gram").alias("gram"))
    matched = (title_grams.join(products, ["n", "gram"])
               .where(F.expr("locate(lp, lt)") == F.col("pos") + 1))
    return matched.select("product", "country", "video_id", "distance_km", "relevance")


# SQL (DuckDB) stating the expected results of the collection rules, over views named like the tables.
_OBJ = "(CASE WHEN json_valid({c}) THEN json_type({c}) END = 'OBJECT')"

_SEARCH_CTES = f"""
usable AS (
  SELECT * FROM search_responses
  WHERE status = 200 AND {_OBJ.format(c='body')}
), items AS (
  SELECT search_id, product, country, requested_at, CAST(i AS INTEGER) AS item_pos,
         json_extract_string(body, '$.items[' || i || '].id.videoId') AS video_id
  FROM usable, range(CAST(coalesce(json_array_length(body, '$.items'), 0) AS BIGINT)) AS r(i)
), latest AS (
  SELECT search_id FROM usable WHERE product IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product, country ORDER BY requested_at DESC, search_id DESC) = 1
), firsts AS (
  SELECT product, country, search_id, video_id, min(item_pos) AS pos FROM items
  WHERE search_id IN (SELECT search_id FROM latest) AND video_id IS NOT NULL GROUP BY ALL
), top_videos AS (
  SELECT product, country, CAST(row_number() OVER (PARTITION BY product, country ORDER BY pos) - 1 AS INTEGER) AS video_rank,
         search_id, video_id FROM firsts QUALIFY video_rank < 5
)"""

_PAGE_CTES = f"""
fetches AS (SELECT DISTINCT * FROM comment_pages),
latest_pages AS (
  SELECT *, status = 200 AND coalesce({_OBJ.format(c='body')}, false) AS ok FROM fetches
  QUALIFY row_number() OVER (PARTITION BY video_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
), disabled AS (
  SELECT DISTINCT video_id FROM fetches
  WHERE CASE WHEN json_valid(error) THEN list_contains(json_extract_string(error, '$.error.errors[*].reason'), 'commentsDisabled') END
), kept_pages AS (
  SELECT l.video_id, l.page_no, l.page_id,
         CAST(coalesce(json_array_length(l.body, '$.items'), 0) AS INTEGER) AS n_items
  FROM latest_pages l
  WHERE l.video_id NOT IN (SELECT video_id FROM disabled)
    AND (SELECT count(*) FROM latest_pages q WHERE q.video_id = l.video_id AND q.page_no <= l.page_no AND q.ok) = l.page_no + 1
), page_comments AS (
  SELECT l.video_id, l.page_no, CAST(i AS INTEGER) AS item_pos, l.page_id,
    json_extract_string(l.body, '$.items[' || i || '].snippet.topLevelComment.snippet.publishedAt') AS updated_at,
    json_extract_string(l.body, '$.items[' || i || '].snippet.topLevelComment.snippet.textOriginal') AS text,
    json_extract_string(l.body, '$.items[' || i || '].snippet.topLevelComment.snippet.authorDisplayName') AS author,
    TRY_CAST(json_extract_string(l.body, '$.items[' || i || '].snippet.topLevelComment.snippet.likeCount') AS BIGINT) AS like_count
  FROM latest_pages l, range(CAST(coalesce(json_array_length(l.body, '$.items'), 0) AS BIGINT)) AS r(i)
  WHERE l.ok
), capped AS (
  SELECT c.video_id, CAST(row_number() OVER (PARTITION BY c.video_id ORDER BY c.page_no, c.item_pos) AS INTEGER) AS comment_rank,
         c.page_no, c.item_pos, c.updated_at, c.text
  FROM page_comments c JOIN kept_pages k USING (video_id, page_no, page_id)
  QUALIFY comment_rank <= 20
)"""

_SELECTION_CTES = """
tagged AS (
  SELECT t.product, t.country, t.video_rank, t.video_id, c.comment_rank, c.updated_at, c.text
  FROM top_videos t JOIN capped c USING (video_id)
), video_counts AS (
  SELECT product, country, video_rank, count(*) AS n FROM tagged GROUP BY ALL
), taken AS (
  SELECT product, country, video_rank FROM video_counts
  QUALIFY coalesce(sum(n) OVER (PARTITION BY product, country ORDER BY video_rank
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) < 20
), quota AS (
  SELECT g.* FROM tagged g JOIN taken USING (product, country, video_rank)
), indexed AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY
      CASE country WHEN 'Morocco' THEN 0 WHEN 'France' THEN 1 WHEN 'Japan' THEN 2 WHEN 'USA' THEN 3
                   WHEN 'South Africa' THEN 4 END, video_rank, comment_rank) - 1 AS seq
  FROM quota
)"""

PARSE_SEARCH_RESPONSES_SQL = f"""
WITH {_SEARCH_CTES}
SELECT search_id, item_pos, product, country, video_id FROM items
"""

TOP_VIDEOS_SQL = f"WITH {_SEARCH_CTES} SELECT * FROM top_videos"

PARSE_COMMENT_PAGES_SQL = f"WITH {_PAGE_CTES} SELECT * FROM page_comments"

DROP_FAILED_PAGES_SQL = f"WITH {_PAGE_CTES} SELECT * FROM kept_pages"

CAP_PER_VIDEO_SQL = f"WITH {_PAGE_CTES} SELECT * FROM capped"

TAG_COMMENTS_SQL = f"WITH {_SEARCH_CTES}, {_PAGE_CTES}, {_SELECTION_CTES} SELECT * FROM tagged"

COUNTRY_QUOTA_SQL = f"WITH {_SEARCH_CTES}, {_PAGE_CTES}, {_SELECTION_CTES} SELECT * FROM quota"

MESSAGE_INDEX_SQL = f"""
WITH {_SEARCH_CTES}, {_PAGE_CTES}, {_SELECTION_CTES}
SELECT product, seq, country, video_rank, comment_rank, video_id FROM indexed
"""

COLLECT_COMMENTS_SQL = f"""
WITH {_SEARCH_CTES}, {_PAGE_CTES}, {_SELECTION_CTES}
SELECT product, seq, country, video_id, updated_at, text FROM indexed
"""

VIDEO_COVERAGE_SQL = f"""
WITH {_SEARCH_CTES}, {_PAGE_CTES}, {_SELECTION_CTES}
SELECT t.product, t.country, count(*) AS videos_found,
       count(*) FILTER (WHERE t.video_id IN (SELECT video_id FROM capped)) AS videos_with_comments,
       coalesce(any_value(u.videos_used), 0) AS videos_used, coalesce(any_value(u.comments_used), 0) AS comments_used
FROM top_videos t LEFT JOIN (
  SELECT product, country, count(DISTINCT video_rank) AS videos_used, count(*) AS comments_used FROM quota GROUP BY ALL
) u USING (product, country)
GROUP BY t.product, t.country
"""

COMMENT_PAGE_QUALITY_SQL = f"""
SELECT status,
  coalesce(CASE WHEN error IS NOT NULL AND json_valid(error) THEN json_extract_string(error, '$.error.errors[0].reason') END,
           CASE WHEN status = 200 AND coalesce({_OBJ.format(c='body')}, false) THEN 'ok' ELSE 'bad_body' END) AS reason,
  count(DISTINCT page_id) AS pages, count(DISTINCT video_id) AS videos
FROM comment_pages GROUP BY ALL
"""

_RESOLVED_SQL = f"""
resolved AS (
  SELECT request_id, requested_at,
    CASE WHEN length(nm) > 0 THEN nm ELSE 'samsung S24' END AS product
  FROM (SELECT *, regexp_replace(
          CASE WHEN {_OBJ.format(c='conf')} AND json_type(conf, '$.product_name') = 'VARCHAR'
               THEN json_extract_string(conf, '$.product_name') END, '^\\s+|\\s+$', '', 'g') AS nm
        FROM run_requests)
)"""

PROCESS_RUN_REQUESTS_SQL = f"""
WITH {_RESOLVED_SQL}
SELECT product, count(*) AS requests, min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       product IN (SELECT product FROM scored_comments WHERE product IS NOT NULL) AS stored
FROM resolved GROUP BY product
"""

_ANCHORS_SQL = """
(VALUES (0, 'Morocco', 34.02, -6.83, '34.02,-6.83'), (1, 'France', 48.86, 2.35, '48.86,2.35'),
        (2, 'Japan', 35.68, 139.76, '35.68,139.76'), (3, 'USA', 40.71, -74.01, '40.71,-74.01'),
        (4, 'South Africa', -26.2, 28.04, '-26.2,28.04')) AS a(anchor_ord, country, latitude, longitude, location)
"""

SEARCH_PLAN_SQL = f"""
WITH {_RESOLVED_SQL}
SELECT p.product, CAST(a.anchor_ord AS INTEGER) AS anchor_ord, a.country, a.location, 100.0::DOUBLE AS radius_km
FROM (SELECT DISTINCT product FROM resolved) p CROSS JOIN {_ANCHORS_SQL}
"""

PENDING_PRODUCTS_SQL = """
SELECT product, count(*) AS searches, max(requested_at) AS last_requested_at FROM search_responses
WHERE product IS NOT NULL AND product NOT IN (SELECT product FROM scored_comments WHERE product IS NOT NULL)
GROUP BY product
"""

VIDEOS_NEAR_ANCHOR_SQL = f"""
WITH d AS (
  SELECT v.video_id, v.title, v.relevance, a.country,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(v.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(v.latitude)) * pow(sin(radians(v.longitude - a.longitude) / 2), 2))))
           AS distance_km
  FROM videos v CROSS JOIN {_ANCHORS_SQL}
  WHERE v.latitude IS NOT NULL AND v.longitude IS NOT NULL
)
SELECT p.product, d.country, d.video_id, d.distance_km, d.relevance
FROM d JOIN (SELECT DISTINCT product FROM search_responses WHERE product IS NOT NULL) p
  ON contains(lower(d.title), lower(p.product))
WHERE d.distance_km <= 100
"""


def top_nearby_videos(near: DataFrame, k: int = VIDEOS_PER_SEARCH) -> DataFrame:
    """Per (product, country): the ``k`` most relevant matching videos (ties by video_id),
    an alternative to saved search results as the input of ``tag_comments``.

    A ``row_number`` limit, pre-applied in every task before the shuffle."""
    w = Window.partitionBy("product", "country").orderBy(F.col("relevance").desc(), F.col("video_id"))
    return (near.withColumn("video_rank", (F.row_number().over(w) - 1).cast("int"))
            .where(F.col("video_rank") < k)
            .select("product", "country", "video_rank", F.lit(None).cast("bigint").alias("search_id"),
                    "video_id"))


def approx_distinct_authors(pages: DataFrame, method: str = "pairs", rsd: float = 0.01) -> DataFrame:
    """Per video: distinct non-null comment authors, in one aggregation pass.

    ``pairs`` (default) de-duplicates (video, author) pairs with a partial
    aggregate in every task, then counts per video: exact, and no heavier
    than the comments themselves. ``sketch`` uses HyperLogLog++ instead: a
    fixed-size sketch per video and task (about 16 KB at ``rsd`` 0.01),
    which pays off only for videos with many thousands of authors and is
    not exact at small counts.
    """
    authors = parse_comment_pages(pages).where(F.col("author").isNotNull()).select("video_id", "author")
    if method == "sketch":
        return (authors.groupBy("video_id")
                .agg(F.approx_count_distinct("author", rsd).cast("double").alias("authors")))
    return (authors.distinct().groupBy("video_id")
            .agg(F.count(F.lit(1)).cast("double").alias("authors")))

APPROX_DISTINCT_AUTHORS_SQL = f"""
WITH {_PAGE_CTES}
SELECT video_id, CAST(count(DISTINCT author) AS DOUBLE) AS authors FROM page_comments
WHERE author IS NOT NULL GROUP BY video_id
"""


def video_sentiment(collected: DataFrame, scorer=None) -> DataFrame:
    """Per product, country and video: collected comments and their sentiment split,
    to see which videos drive a country's verdict."""
    from repscope.operators.scoring import word_list_scorer

    scored = (scorer or word_list_scorer)(collected)
    return (scored.groupBy("product", "country", "video_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("sentiment") == 1).alias("positive"),
        F.count_if(F.col("sentiment") == 0).alias("negative"))
        .withColumn("positive_share", F.when(F.col("positive") + F.col("negative") > 0,
                                             F.col("positive") / (F.col("positive") + F.col("negative")))))


def _video_sentiment_sql() -> str:
    from repscope.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
    from repscope.operators.scoring import hits_sql

    return f"""
WITH {_SEARCH_CTES}, {_PAGE_CTES}, {_SELECTION_CTES},
s AS (
  SELECT product, country, video_id,
    CASE WHEN text IS NOT NULL THEN CASE WHEN {hits_sql('text', POSITIVE_WORDS)} > {hits_sql('text', NEGATIVE_WORDS)} THEN 1 ELSE 0 END END AS sentiment
  FROM indexed
)
SELECT product, country, video_id, count(*) AS comments,
       count(*) FILTER (WHERE sentiment = 1) AS positive, count(*) FILTER (WHERE sentiment = 0) AS negative,
       CASE WHEN count(*) FILTER (WHERE sentiment IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE sentiment = 1) / count(*) FILTER (WHERE sentiment IN (0, 1)) END AS positive_share
FROM s GROUP BY ALL
"""


VIDEO_SENTIMENT_SQL = _video_sentiment_sql()
