"""Catalog extraction and tree building on generated pages (made up for the tests)."""

from datetime import datetime, timedelta
from repscope.sources.pages_store import read_current_pages, upsert_pages
from repscope.sources.tables import SCHEMAS

BASE = "https://shop.example"
T0 = datetime(2024, 1, 1)


def page(body: str) -> str:
    return f"<!doctype html><html><head><style>.a{{}}</style></head><body>{body}</body></html>"


def links(*items):
    lis = "".join(f'<li class="x apb-browse-refinements-indent-2"><a href="{h}"><span dir="auto">{n}</span></a></li>'
                  for n, h in items)
    return f"<ul>{lis}</ul>"


def titles(cls, *names):
    return "".join(f'<div><span class="{cls}">{n}</span></div>' for n in names)


MAIN = "a-size-base-plus a-color-base a-text-normal"
FALLBACK = "a-size-medium a-color-base a-text-normal"


def pages_df(spark, pages):
    rows = [(i + 1, url, dept, T0 + timedelta(minutes=i), status, html)
            for i, (url, dept, status, html) in enumerate(pages)]
    return spark.createDataFrame(rows, SCHEMAS["catalog_pages"])


def test_upsert_is_idempotent_and_keeps_successes(spark, scratch):
    path = f"{scratch}/current"
    first = pages_df(spark, [(f"{BASE}/a", None, 200, page("x")), (f"{BASE}/b", None, 200, page("yy"))])
    later = spark.createDataFrame(
        [(10, f"{BASE}/a", None, T0 + timedelta(days=1), 503, None),
         (11, f"{BASE}/b", None, T0 + timedelta(days=1), 200, page("zzz"))], SCHEMAS["catalog_pages"])
    upsert_pages(spark, first, path, buckets=4)
    upsert_pages(spark, later, path, buckets=4)
    upsert_pages(spark, later, path, buckets=4)
    got = sorted((r.url, r.page_id) for r in read_current_pages(spark, path).collect())
    assert got == [(f"{BASE}/a", 1), (f"{BASE}/b", 11)]


def brute_force_parts(pdf):
    """Options, titles and links found with plain regular expressions (this markup is regular)."""
    import html as H
    import re

    opts, titles_, links_ = {}, {}, {}
    for url, h in zip(pdf.url, pdf.html):
        base = "/".join(url.split("/")[:3])
        m = re.search(r'<select id="searchDropdownBox"[^>]*>(.*?)(</select>|$)', h, re.S)
        if m:
            for i, o in enumerate(re.findall(r"<option[^>]*>(.*?)</option>", m.group(1), re.S)):
                opts[(url, i)] = H.unescape(o)
        main = re.findall(rf'<span class="{MAIN}">(.*?)</span>', h, re.S)
        fallback = re.findall(rf'<span class="{FALLBACK}">(.*?)</span>', h, re.S)
        for i, x in enumerate(main or fallback):
            titles_[(url, i)] = "".join(p.strip() for p in re.split(r"<[^>]+>", H.unescape(x)))
        for i, li in enumerate(re.findall(r'<li class="[^"]*apb-browse-refinements-indent-2[^"]*">(.*?)</li>', h, re.S)):
            span = re.search(r'<span dir="auto">(.*?)</span>', li, re.S)
            anchor = re.search(r"<a\b[^>]*?>", li)
            href = re.search(r'href="([^"]*)"', anchor.group(0)) if anchor else None
            name = H.unescape(span.group(1)).strip() if span else None
            if name and href:
                links_[(url, i)] = (name, base + H.unescape(href.group(1)))
    return opts, titles_, links_


def test_upsert_order_and_batching_do_not_matter(spark, scratch):
    fetches = [(f"{BASE}/{u}", None, status, page("x" * k) if status == 200 else None)
               for u, status, k in [("a", 200, 1), ("b", 200, 2), ("a", 503, 0), ("a", 200, 3), ("c", 404, 0),
                                    ("b", 200, 4)]]
    everything = pages_df(spark, fetches)
    rows = everything.collect()
    whole, split = f"{scratch}/whole", f"{scratch}/split"
    upsert_pages(spark, everything, whole, buckets=4)
    for i in (4, 2, 0):
        upsert_pages(spark, spark.createDataFrame(rows[i:i + 2], everything.schema), split, buckets=4)
    def got(path):
        return sorted(tuple(r) for r in read_current_pages(spark, path).collect())

    assert got(whole) == got(split)
