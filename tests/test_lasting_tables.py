"""Stores, histories and live verdicts over several runs, failures and restarts. All rows are made up for the test."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from repscope.functions.jsonfields import parse_fields
from repscope.operators.history import comment_versions, merge_pages, read_history
from repscope.plans.refresh import answer_products
from repscope.sources import results_store as store
from repscope.sources import versions
from repscope.sources.tables import SCHEMAS
from repscope.streaming import jobs as S
from repscope.streaming.live import current_verdicts, follow_comments
from tests.builders import messages_df, pages_df, scored_df, searches_df


def test_only_whole_json_objects_are_parsed(spark):
    good = ['{"a": 1}', ' {"b": [1, "]"]} ', "{}", '{"#end": "1"}', '{"a": 1, "a": 2}']
    bad = ['{"a": 1}] junk', '{"a": 1}, {"a": 2}', "{'a': 1}", '{"a": NaN}', '[{"a": 1}]', "1", "null", "", " ", '{"a": 1', '{"a": 1}}', '{"a": 01}']
    df = spark.createDataFrame([(t,) for t in good + bad + [None]], "text STRING")
    assert [r.ok for r in df.select(parse_fields(F.col("text"), "a").isNotNull().alias("ok")).collect()] == [True] * len(good) + [False] * (len(bad) + 1)


def stored(spark, root):
    return sorted((r.product or "", r.seq) for r in store.read_results(spark, root).collect())


def test_a_write_that_fails_leaves_the_store_as_it_was(spark, scratch, monkeypatch):
    root = f"{scratch}/store"
    store.write_results(scored_df(spark, [("A", 1, "France", None, "t", 1), (None, 2, "Japan", None, "t", 0)]), root)
    new = scored_df(spark, [(p, k, "USA", None, "new", 0) for p in "AB" for k in range(50)])
    halfway = new.repartition(5, "seq").withColumn("text", F.when(F.col("seq") == 33, F.raise_error(F.lit("breaks"))).otherwise(F.col("text")))
    with pytest.raises(Exception, match="breaks"):
        store.write_results(halfway, root)
    assert stored(spark, root) == [("", 2), ("A", 1)]

    def stops(*_):
        raise RuntimeError("stops before the switch")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(versions, "_switch", stops)
        store.write_results(new, root)
    assert stored(spark, root) == [("", 2), ("A", 1)]
    store.write_results(new, root)
    assert stored(spark, root) == [("", 2)] + [(p, k) for p in "AB" for k in range(50)]
    assert {tuple(r) for r in store.stored_products(spark, root).collect()} == {(None, 1), ("A", 50), ("B", 50)}
    assert stored(spark, f"{scratch}/none") == [] == store.read_results(spark, root, product="C").collect()


def test_writers_of_different_products_both_succeed(spark, scratch, monkeypatch):
    root, switch = f"{scratch}/store", versions._switch

    def after_another(*args):
        monkeypatch.setattr(versions, "_switch", switch)
        store.write_results(scored_df(spark, [("B", 1, "USA", None, "t", 1)]), root)
        return switch(*args)

    monkeypatch.setattr(versions, "_switch", after_another)
    store.write_results(scored_df(spark, [("A", 1, "USA", None, "t", 1)]), root)
    assert stored(spark, root) == [("A", 1), ("B", 1)]


def test_answers_come_from_the_store_the_second_time(spark, scratch):
    root = f"{scratch}/store"
    store.write_results(scored_df(spark, [("S", 0, "France", None, "old", 1), ("Other", 0, "USA", None, "t", 0)]), root)
    products = spark.createDataFrame([("P",), ("S",), ("Nothing",), ("S",)], "product STRING")
    searches = searches_df(spark, [("P", "Japan", ["v1"]), ("S", "Japan", ["v1"]), ("Q", "USA", ["v1"])])
    pages = pages_df(spark, [("v1", 0, 4)])
    first = {r.product: tuple(r)[1:] for r in answer_products(products, searches, pages, root, f"{scratch}/log", f"{scratch}/report").collect()}
    assert first["S"] == ("stored", 1, 1, 0) and first["Nothing"] == ("none", 0, 0, 0) and first["P"][:2] == ("collected", 4)
    assert {r.product for r in spark.read.parquet(f"{scratch}/report/product_summary").collect()} == {"P", "S"}
    again = {r.product: tuple(r)[1:] for r in answer_products(products, searches.limit(0), pages.limit(0), root).collect()}
    assert again == {**first, "P": ("stored", *first["P"][1:])}
    assert sorted(p for p, _ in set(stored(spark, root))) == ["Other", "P", "P", "P", "P", "S"]


def test_collection_parses_only_pages_of_selected_videos(spark):
    from repscope.operators.collect import collect_comments

    plan = collect_comments(searches_df(spark, [("P", "Japan", ["v1"])]), pages_df(spark, [("v1", 0, 4), ("v2", 0, 4)]))
    lines = plan._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    parsers = [k for k, line in enumerate(lines) if "topLevelComment" in line and "from_json" in line]
    assert parsers
    for k in parsers:
        below = lines[k + 1:]
        below = below[:next((j for j, line in enumerate(below) if depth(line) <= depth(lines[k])), len(below))]
        assert any("Join LeftSemi" in line and "video_id" in line for line in below)


def fetches(seed=3):
    """Pages of three comments whose texts change, change back and vanish, with failed and odd pages."""
    r, out = random.Random(seed), []
    for page in range(40):
        items = [{"id": c, "snippet": {"topLevelComment": {"snippet": {"textOriginal": r.choice(["x", "y", None]), "authorDisplayName": r.choice(["a", 5])}}}}
                 for c in r.sample(["c1", "c2", "c3", 7, None], r.randrange(4))]
        body = json.dumps({"items": items}) if page % 9 else r.choice(["{", "[]", None, '{"items": 3}'])
        out.append((page, f"v{page % 2}", 0, datetime(2024, 1, 1) + timedelta(hours=r.randrange(20)), 500 if page % 11 == 5 else 200, body, None))
    return out + out[3:6]


def expected_history(pages):
    seen = {}
    for page, video, _, at, status, body, _ in sorted(set(pages), key=lambda p: (p[3], p[0])):
        try:
            items = json.loads(body or "")["items"] if status == 200 else []
        except (ValueError, TypeError):
            continue
        for item in items if isinstance(items, list) else []:
            if isinstance(item["id"], str):
                snippet = item["snippet"]["topLevelComment"]["snippet"]
                author = snippet["authorDisplayName"] if isinstance(snippet["authorDisplayName"], str) else None
                own = seen.setdefault(item["id"], [])
                if own and own[-1][1] == snippet["textOriginal"]:
                    own[-1][4] = at
                else:
                    if own:
                        own[-1][5] = at
                    own.append([video, snippet["textOriginal"], author, at, at, None])
    return {(c, n, *version) for c, own in seen.items() for n, version in enumerate(own, 1)}


@pytest.mark.parametrize("seed", [1, 2])
def test_pages_merged_in_any_order_give_the_same_history(spark, scratch, seed):
    pages = fetches()
    random.Random(seed).shuffle(pages)
    cuts = [0, 5, 6, 25, len(pages)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        merge_pages(spark.createDataFrame(pages[a:b], SCHEMAS["comment_fetches"]), f"{scratch}/history")
    merge_pages(spark.createDataFrame(pages[2:9], SCHEMAS["comment_fetches"]), f"{scratch}/history")
    found = comment_versions(read_history(spark, f"{scratch}/history")).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected_history(pages)


def test_live_verdicts_count_a_comment_once_over_restarts(spark, scratch, monkeypatch):
    r = random.Random(6)
    texts = ["good", "bad", None, "great phone", ""]
    sent = [{"product": r.choice(["P", "Q", None]), "country": r.choice(["USA", "usa", None]), "text": r.choice(texts), "updated_at": r.choice(["1", None])}
            for _ in range(60)]
    publish, calls = versions.publish, []

    def fails_at_times(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stops before the counts are there")
        done = publish(*args)
        if len(calls) == 4:
            raise RuntimeError("stops after the counts are there")
        return done

    monkeypatch.setattr(versions, "publish", fails_at_times)
    failures = 0
    for k in range(0, 60, 15):
        messages_df(spark, [json.dumps(m) for m in sent[k:k + 15]] + ["junk"]).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        for _ in range(2):
            try:
                follow_comments(S.read_log_stream(spark, f"{scratch}/log", max_files=1), f"{scratch}/live")
            except Exception:
                failures += 1
    want = {}
    for product, country, text, _ in {tuple(m[c] for c in ("product", "country", "text", "updated_at")) for m in sent if m["product"]}:
        own = want.setdefault((product, country), [0, 0, 0, 0])
        own[0] += 1
        own[3 if text is None else 1 if text in ("good", "great phone") else 2] += 1
    found = {(v.product, v.country): [v.comments, v.positive, v.negative, v.unscored] for v in current_verdicts(spark, f"{scratch}/live").collect()}
    assert failures == 2 and found == want
    assert all((v.color == "green") == (v.positive > v.negative) for v in current_verdicts(spark, f"{scratch}/live").collect())
