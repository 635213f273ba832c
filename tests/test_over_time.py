"""Removed comments, restored products, typical comments and reputation over time, on rows made up for the tests."""

import json
import random
from datetime import UTC, datetime, timedelta
from fractions import Fraction

from repscope.operators.history import HISTORY_SCHEMA, comment_versions, merge_sightings, sightings
from repscope.operators.removals import removed_comments
from repscope.operators.restore import restore_products
from repscope.operators.timeline import reputation_timeline, reputation_turns
from repscope.operators.typical import typical_comments
from repscope.sources.tables import SCHEMAS
from tests.builders import scored_df, searches_df

T0 = datetime(2024, 1, 1)


def fetches(spark, pages, step=timedelta(hours=1)):
    """pages: (video, page_no, {comment: text} or None for a failed fetch, whether more follow), one after the other."""
    rows = []
    for k, (video, page_no, comments, more) in enumerate(pages):
        items = [{"id": c, "snippet": {"topLevelComment": {"snippet": {"textOriginal": t}}}} for c, t in (comments or {}).items()]
        body = None if comments is None else json.dumps({"items": items, "nextPageToken": "t" if more else None})
        rows.append((k, video, page_no, T0 + k * step, 500 if comments is None else 200, body, None))
    return spark.createDataFrame(rows + rows[:2], SCHEMAS["comment_fetches"])


def test_only_a_whole_later_round_shows_that_a_comment_is_gone(spark):
    found = removed_comments(fetches(spark, [
        ("v", 0, {"a": "great", "b": "bad", "c": None}, True), ("v", 1, {"d": "x", "e": "good"}, False),
        ("v", 0, {"a": "great"}, True),                                         # broken off: proves nothing
        ("v", 0, {"a": "great", "b": "awful"}, True), ("v", 1, None, False),      # failed
        ("v", 0, {"d": "moved"}, True), ("v", 1, {"b": "awful"}, False),          # whole: a, c and e are gone
        ("v", 0, {"e": "back"}, True), ("v", 1, {"d": "moved"}, False),           # whole: b is gone, e came back
        ("w", 0, {"z": "alone"}, False), ("w", 1, {}, False)]))                   # another video
    hour = lambda k: T0 + timedelta(hours=k)
    assert sorted(map(tuple, found.collect())) == [("v", "a", "great", 1, hour(3), hour(5)), ("v", "b", "awful", 0, hour(6), hour(7)),
                                                   ("v", "c", None, None, hour(0), hour(5))]
    assert removed_comments(spark.createDataFrame([], SCHEMAS["comment_fetches"])).count() == 0


def test_products_come_from_the_nearest_named_message(spark):
    r = random.Random(5)
    named = [(r.choice([0, 30, 59, 60, 61, 119.999999, 120, 180, 400, 401]) + r.randrange(3) * 1000, k % 3, k, r.choice(["P", "Q", "", "R"])) for k in range(40)]
    asked = [(r.randrange(0, 3000) + r.choice([0, 0.000001]), k % 2, 100 + k, None) for k in range(200)] + [(60, 0, 900, None), (-60, 1, 901, None)]
    rows = [(None, json.dumps({"text": "t"} if product is None else {"text": "t", "product": product}).encode(), "youtube", partition, offset,
             T0 + timedelta(seconds=at), 0) for at, partition, offset, product in named + asked]
    rows.append((None, b"no object", "youtube", 0, 999, T0, 0))
    found = {row.offset: row.product for row in restore_products(spark.createDataFrame(rows, SCHEMAS["messages"])).collect()}
    expected = {}
    for at, _, offset, _ in asked:
        micros = lambda seconds: round(seconds * 1_000_000)
        near = [(abs(micros(t) - micros(at)), t, partition, o, product) for t, partition, o, product in named if abs(micros(t) - micros(at)) <= 60_000_000]
        expected[offset] = min(near)[4] if near else None
    assert found == expected and None in expected.values()


def test_typical_comments_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(3)
    texts = [" ".join(r.choices(["camera", "Battery", "screen", "12", "the", "phones", "日本語"], k=r.randrange(1, 9))) for _ in range(130)]
    rows = [("P", k, None, None, text, 1) for k, text in enumerate(texts)] + [("P", 1, None, None, "only one", 0), ("P", 1, None, None, None, 0),
                                                                              ("P", 1, None, None, "", 0), ("Q", 1, None, None, "unscored", None)]
    words = {t: set(t.lower().split()) - {"12", "the"} for t in texts}
    words = {t: w for t, w in words.items() if w}
    mean = {a: sum(Fraction(2 * len(words[a] & words[b]), len(words[a]) + len(words[b])) for b in words if b != a) / (len(words) - 1) for a in words}
    score = {t: int(m * 10**6 + Fraction(1, 2)) / 10**6 for t, m in mean.items()}
    best = sorted(score, key=lambda t: (-score[t], t.encode()))[:3]
    found = sorted(map(tuple, typical_comments(scored_df(spark, rows)).collect()))
    assert found == [("P", 0, 1, "only one", 0.0, 1)] + [("P", 1, k + 1, t, score[t], texts.count(t)) for k, t in enumerate(best)]


def test_opinion_turns_where_the_split_weighs_most(spark):
    at = lambda day, hour=0: f"2024-01-{day:02d}T{hour:02d}:00:00Z"
    rows = [("P", at(1), 1), ("P", at(1, 5), 1), ("P", at(2), 1), ("P", at(2, 7), 0), ("P", at(9), 0), ("P", at(9), 1), ("P", "soon", 1), ("P", at(1), None),
            ("same", at(1), 1), ("same", at(2), 1)]
    make = lambda flip: scored_df(spark, [(p, 1, None, t, None, None if s is None else s ^ flip) for p, t, s in rows])
    (turn,), (other,) = (reputation_turns(make(flip)).collect() for flip in (0, 1))
    assert tuple(turn)[:6] == ("P", datetime(2024, 1, 2, 7), 3, 0, 1, 2) and abs(turn.strength - 6 / 48 ** 0.5) < 1e-12
    assert (other.turned_at, other.strength) == (turn.turned_at, turn.strength)


def test_later_pages_leave_earlier_dates_as_they_were(spark):
    pages = [("v", 0, {"a": "good", "b": "bad"}, False), ("v", 0, {"a": "awful"}, False), ("w", 0, {"c": None}, False), ("v", 0, {"d": "great", "a": "good"}, False)]
    searches = searches_df(spark, [("P", "France", ["v"]), ("P", "Japan", ["w", "v", "v"]), (None, "Japan", ["v"])])

    def timeline(n):
        versions = comment_versions(merge_sightings(spark.createDataFrame([], HISTORY_SCHEMA), sightings(fetches(spark, pages[:n], timedelta(days=20)))))
        until = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=20 * (n - 1))
        return {tuple(row) for row in reputation_timeline(searches, versions, until).collect()}

    whole = timeline(4)
    assert {(row[0].isoformat(), *row[2:]) for row in whole} == {
        ("2024-01-10", "France", 2, 1, 1, "red"), ("2024-01-10", "Japan", 2, 1, 1, "red"), ("2024-01-25", "France", 2, 0, 2, "red"),
        ("2024-01-25", "Japan", 2, 0, 2, "red"), ("2024-02-09", "France", 2, 0, 2, "red"), ("2024-02-09", "Japan", 2, 0, 2, "red"),
        ("2024-02-24", "France", 2, 0, 2, "red"), ("2024-02-24", "Japan", 3, 0, 2, "red")}
    assert all(timeline(n) <= whole for n in (1, 2, 3))
    assert reputation_timeline(searches, comment_versions(spark.createDataFrame([], HISTORY_SCHEMA)), None).count() == 0


def test_ranges_of_runs_meet_before_they_are_spread_over_runs(spark):
    pages = [("v", 0, {"a": "good", "b": "bad"}, False)]
    versions = comment_versions(merge_sightings(spark.createDataFrame([], HISTORY_SCHEMA), sightings(fetches(spark, pages, timedelta(days=20)))))
    found = reputation_timeline(searches_df(spark, [("P", "France", ["v"])]), versions, datetime(2034, 1, 1, tzinfo=UTC))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "sequence(" not in plan.split("Join")[-1]
    assert found.count() > 200
