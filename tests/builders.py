"""Small inputs built row by row for edge-case tests (all values are made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from repscope.sources.tables import SCHEMAS

T0 = datetime(2024, 1, 1)


def comment_body(texts, next_token=True, authors=None):
    items = []
    for i, t in enumerate(texts):
        snippet = {"textOriginal": t, "publishedAt": f"2024-01-01T00:00:{i:02d}Z",
                   "authorDisplayName": (authors[i] if authors else f"@u{i}"), "likeCount": i}
        items.append({"snippet": {"topLevelComment": {"snippet": snippet}}})
    body = {"items": items}
    if next_token:
        body["nextPageToken"] = "x"
    return json.dumps(body)


def error_body(reason: str, code: int = 403) -> str:
    return json.dumps({"error": {"code": code, "errors": [{"reason": reason}]}})


def pages_df(spark, pages):
    """pages: (video_id, page_no, n_comments | 'disabled' | 'failed') tuples."""
    rows = []
    for i, (video, page_no, content) in enumerate(pages):
        if content == "disabled":
            rows.append((i + 1, video, page_no, T0 + timedelta(seconds=i), 403, None, error_body("commentsDisabled")))
        elif content == "failed":
            rows.append((i + 1, video, page_no, T0 + timedelta(seconds=i), 500, None, error_body("backendError", 500)))
        else:
            texts = [f"{video} p{page_no} c{j}" for j in range(content)]
            rows.append((i + 1, video, page_no, T0 + timedelta(seconds=i), 200, comment_body(texts), None))
    return spark.createDataFrame(rows, SCHEMAS["comment_pages"])


def searches_df(spark, searches):
    """searches: (product, country, [video ids]) tuples, one search each."""
    rows = []
    for i, (product, country, vids) in enumerate(searches):
        body = json.dumps({"items": [{"id": {"kind": "youtube#video", "videoId": v}} for v in vids]})
        rows.append((i + 1, product, country, "0,0", T0 + timedelta(minutes=i), 200, body))
    return spark.createDataFrame(rows, SCHEMAS["search_responses"])


def scored_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["scored_comments"])


def messages_df(spark, values, keys=None):
    rows = []
    for i, v in enumerate(values):
        k = keys[i] if keys else json.dumps({"index": i}).encode()
        val = v if (v is None or isinstance(v, bytes)) else v.encode("utf-8")
        rows.append((k, val, "youtube", 0, i, T0 + timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, SCHEMAS["messages"])
