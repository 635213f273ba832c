"""The collector's rules on small hand-built pages and searches."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repscope.operators import collect as C
from tests.builders import pages_df, searches_df


def quota_rows(spark, counts):
    """Comments taken for one product and country whose ranked videos have ``counts`` comments."""
    vids = [f"v{i}" for i in range(len(counts))]
    pages = pages_df(spark, [(v, 0, n) for v, n in zip(vids, counts)])
    searches = searches_df(spark, [("P", "France", vids)])
    tagged = C.tag_comments(C.top_videos(searches), C.cap_per_video(pages))
    return C.country_quota(tagged).collect()


@pytest.mark.parametrize("counts, expected_rows, unused", [
    ([19, 50, 7], 39, {"v2"}),
    ([20, 5], 20, {"v1"}),
    ([10, 10, 10], 20, {"v2"}),
    ([0, 3, 0, 4, 5, 9], 12, {"v5"}),
])
def test_country_quota_takes_whole_videos(spark, counts, expected_rows, unused):
    rows = quota_rows(spark, counts)
    assert len(rows) == expected_rows
    assert not {r.video_id for r in rows} & unused


def plain_quota(counts, cap=20, quota=20, k=5):
    """The collector's loop, written directly."""
    taken = 0
    for n in counts[:k]:
        n = min(n, cap)
        if n == 0:
            continue
        if taken >= quota:
            break
        taken += n
    return taken


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=7))
def test_quota_matches_plain_loop(spark, counts):
    assert len(quota_rows(spark, counts)) == plain_quota(counts)


def test_disabled_page_drops_video(spark):
    pages = pages_df(spark, [("a", 0, 8), ("a", 1, "disabled")])
    assert C.cap_per_video(pages).count() == 0


def test_other_error_keeps_earlier_pages(spark):
    pages = pages_df(spark, [("a", 0, 8), ("a", 1, "failed"), ("a", 2, 30)])
    rows = C.cap_per_video(pages).collect()
    assert len(rows) == 8 and {r.page_no for r in rows} == {0}


def test_missing_page_stops_paging(spark):
    pages = pages_df(spark, [("a", 0, 5), ("a", 2, 30), ("b", 1, 30)])
    kept = {(r.video_id, r.page_no) for r in C.drop_failed_pages(pages).collect()}
    assert kept == {("a", 0)}


def test_cap_spans_pages_in_thread_order(spark):
    pages = pages_df(spark, [("a", 0, 0), ("a", 1, 15), ("a", 2, 50)])
    rows = sorted(C.cap_per_video(pages).collect(), key=lambda r: r.comment_rank)
    assert [r.comment_rank for r in rows] == list(range(1, 21))
    assert [(r.page_no, r.item_pos) for r in rows[14:16]] == [(1, 14), (2, 0)]


def test_video_found_for_two_countries_serves_both(spark):
    pages = pages_df(spark, [("v", 0, 3)])
    searches = searches_df(spark, [("P", "France", ["v"]), ("P", "Japan", ["v"])])
    rows = C.collect_comments(searches, pages).collect()
    assert sorted(r.country for r in rows) == ["France"] * 3 + ["Japan"] * 3
    # seq follows the anchor order: France (1) before Japan (2).
    assert [r.country for r in sorted(rows, key=lambda r: r.seq)] == ["France"] * 3 + ["Japan"] * 3
    assert sorted(r.seq for r in rows) == list(range(6))


def test_top_videos_dedupes_and_cuts_to_five(spark):
    searches = searches_df(spark, [("P", "USA", ["a", "b", "a", "c", "d", "e", "f"])])
    rows = sorted(C.top_videos(searches).collect(), key=lambda r: r.video_rank)
    assert [r.video_id for r in rows] == ["a", "b", "c", "d", "e"]


def test_search_plan_location_strings(spark):
    products = spark.createDataFrame([("x",), ("x",)], "product STRING")
    rows = {r.country: r.location for r in C.search_plan(products).collect()}
    assert rows == {"Morocco": "34.02,-6.83", "France": "48.86,2.35", "Japan": "35.68,139.76",
                    "USA": "40.71,-74.01", "South Africa": "-26.2,28.04"}


def test_run_request_defaults(spark):
    # Request configurations are made up for the test.
    confs = [None, "{}", '{"product_name": null}', '{"product_name": "  "}', '{"product_name": 5}',
             '{"product_name": " Nova X "}', '{"product_name": "nova x"}', '{"product_name": "Nova', "[1]"]
    rows = [(i, None, "api", c) for i, c in enumerate(confs)]
    requests = spark.createDataFrame(rows, "request_id BIGINT, requested_at TIMESTAMP, source STRING, conf STRING")
    stored = spark.createDataFrame([("Nova X",)], "product STRING")
    out = {r.product: (r.requests, r.stored) for r in C.process_run_requests(requests, stored).collect()}
    assert out == {"samsung S24": (7, False), "Nova X": (1, True), "nova x": (1, False)}


def test_refresh_collects_and_stores_pending_products(spark, scratch):
    from repscope.plans.refresh import refresh_requested
    from repscope.sources.results_store import read_results, write_results
    from tests.builders import scored_df

    # Requests, searches and pages are made up for the test.
    requests = spark.createDataFrame([(1, None, "api", '{"product_name": "P"}'), (2, None, "api", '{"product_name": "S"}')],
                                     "request_id BIGINT, requested_at TIMESTAMP, source STRING, conf STRING")
    stored = scored_df(spark, [("S", 0, "France", None, "old", 1)])
    root = f"{scratch}/store"
    write_results(stored, root)
    searches = searches_df(spark, [("P", "Japan", ["v1"]), ("S", "Japan", ["v1"])])
    pages = pages_df(spark, [("v1", 0, 4)])
    status = {r.product: r.stored for r in refresh_requested(requests, stored, searches, pages, root).collect()}
    assert status == {"P": False, "S": True}
    got = sorted((r.product, r.seq) for r in read_results(spark, root).collect())
    assert got == [("P", 0), ("P", 1), ("P", 2), ("P", 3), ("S", 0)]


def test_videos_near_anchor_matches_substrings_within_radius(spark):
    from datetime import datetime

    # Videos and searches are made up for the test; Paris is the France anchor.
    videos = spark.createDataFrame([
        ("v1", "Unboxing the NOVA X2 pro!", 48.86, 2.36),      # about 1 km away
        ("v2", "nova x2", 48.86, 4.0),                         # about 120 km away
        ("v3", "Ax2 review", 48.9, 2.3),
        ("v4", "Nova X2", None, None),
        ("v5", "x2 x2 x2", 35.68, 139.76),                     # Tokyo
    ], "video_id STRING, title STRING, latitude DOUBLE, longitude DOUBLE").select(
        "video_id", "title", F.lit("c").alias("channel_title"), F.lit(datetime(2024, 1, 1)).alias("published_at"),
        "latitude", "longitude", F.lit(0.5).alias("relevance"), F.lit(1).cast("bigint").alias("view_count"))
    searches = searches_df(spark, [("Nova X2 Pro", "France", []), ("X2", "France", []), (None, "USA", [])])
    got = sorted((r.product, r.country, r.video_id) for r in C.videos_near_anchor(videos, searches).collect())
    assert got == [("Nova X2 Pro", "France", "v1"), ("X2", "France", "v1"), ("X2", "France", "v3"),
                   ("X2", "Japan", "v5")]


def test_nearby_videos_ranked_by_relevance(spark):
    near = spark.createDataFrame(
        [("P", "France", f"v{i}", 1.0, r) for i, r in enumerate([0.1, 0.9, 0.5, 0.9, 0.2, 0.3, 0.05])],
        "product STRING, country STRING, video_id STRING, distance_km DOUBLE, relevance DOUBLE")
    rows = sorted(C.top_nearby_videos(near).collect(), key=lambda r: r.video_rank)
    assert [r.video_id for r in rows] == ["v1", "v3", "v2", "v5", "v4"]


page_state = st.one_of(st.integers(min_value=0, max_value=3), st.sampled_from(["failed", "disabled"]))


def plain_usable(videos):
    """The paging rule, written directly: stop at the first missing or failed page."""
    kept = set()
    for video, pages in videos.items():
        if "disabled" in pages.values():
            continue
        p = 0
        while p in pages and isinstance(pages[p], int):
            kept.add((video, p))
            p += 1
    return kept


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from(["a", "b", "c"]),
                       st.dictionaries(st.integers(min_value=0, max_value=5), page_state, min_size=1, max_size=5),
                       min_size=1, max_size=3))
def test_usable_pages_match_plain_rule(spark, videos):
    rows = [(v, p, content) for v, pages in videos.items() for p, content in pages.items()]
    kept = {(r.video_id, r.page_no) for r in C.drop_failed_pages(pages_df(spark, rows)).collect()}
    assert kept == plain_usable(videos)


def _with_body(df, bodies):
    """Replace the bodies of rows by id; the bodies are made up for the test."""
    key = df.columns[0]
    return df.withColumn("body", F.coalesce(*[F.when(F.col(key) == k, F.lit(v)) for k, v in bodies.items()], "body"))


def test_odd_items_and_text_after_the_body(spark):
    searches = _with_body(searches_df(spark, [("P", "France", ["a"])] * 3), {
        1: '{"items": [{"id": "chan"}, {"id": {"videoId": "v"}}, 5]}', 2: '{"items": []} rest', 3: '{"items": 1, "items": [{"id": {"videoId": "w"}}]}'})
    found = {(r.search_id, r.item_pos): r.video_id for r in C.parse_search_responses(searches).collect()}
    assert found == {(1, 0): None, (1, 1): "v", (1, 2): None, (3, 0): "w"}


def test_a_newest_search_without_items_gives_no_videos(spark):
    searches = _with_body(searches_df(spark, [("P", "France", ["a"]), ("P", "France", ["b"]), ("Q", "France", ["c"])]), {2: "{}"})
    assert [(r.product, r.video_id) for r in C.top_videos(searches).collect()] == [("Q", "c")]


def test_one_odd_comment_leaves_its_page_usable(spark):
    pages = _with_body(pages_df(spark, [("v", 0, 1), ("w", 0, 1)]), {
        1: '{"items": [7, {"snippet": {"topLevelComment": {"snippet": {"textOriginal": "fine"}}}}]}', 2: '{"items": []} rest'})
    assert [r.video_id for r in C.drop_failed_pages(pages).collect()] == ["v"]
    assert [(r.item_pos, r.text) for r in C.parse_comment_pages(pages).collect()] == [(0, None), (1, "fine")]
