"""Campaigns against a comparison of all pairs, on comments made up for the test."""

import random
import re

import pytest

from repscope.operators.campaigns import _alike, _marks, comment_campaigns
from repscope.operators.components import connected

COLUMNS = "comment_id STRING, video_id STRING, text STRING, author STRING"


def comments(seed):
    r = random.Random(seed)
    words = ["camera", "battery", "screen", "great", "terrible", "price", "would", "recommend", "this", "phone", "日本語", "😀"]
    out = []
    for _ in range(12):  # chains of edited copies, some of which connect only through others
        text = [r.choice(words) for _ in range(r.choice([6, 15, 40]))]
        for _ in range(r.choice([1, 3, 6, 10])):
            for _ in range(r.choice([0, 1, 1, 4])):
                text[r.randrange(len(text))] = r.choice(words)
            out.append("  ".join(text).upper() if r.random() < 0.2 else " ".join(text))
    out += [None, "", "short", "same text posted again and again", "Same text posted\nagain and again ", "same text posted again and again"]
    out += ["a" * 30, "a" * 300, "very long " * 3000]
    return [(f"c{k:03d}", f"v{k % 5}", text, r.choice([None, "ann", "bob", "Bob", "eve", "joe"])) for k, text in enumerate(out)]


def expected(rows):
    pieces = {}
    for comment, _, text, _ in rows:
        plain = re.sub(r"\s+", " ", (text or "").lower()).strip()
        if len(plain) >= 20:
            pieces[comment] = {plain[k:k + 8] for k in range(len(plain) - 7)}
    group = {c: c for c in pieces}
    for a in pieces:
        for b in pieces:
            shared = len(pieces[a] & pieces[b])
            if a < b and 2 * shared >= len(pieces[a] | pieces[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {c: new if g == old else g for c, g in group.items()}
    out = set()
    for comment, video, _, _ in rows:
        members = [r for r in rows if r[0] in group and comment in group and group[r[0]] == group[comment]]
        authors = {r[3] for r in members} - {None}
        if len(authors) >= 3:
            out.add((comment, group[comment], video, len(members), len(authors)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_campaigns_equal_a_comparison_of_all_pairs(spark, seed):
    rows = comments(seed)
    found = comment_campaigns(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(rows) != set()


def test_texts_of_few_words_leave_few_pairs_to_compare(spark):
    r = random.Random(3)
    hashes = {k: r.getrandbits(64) - 2**63 for k in range(2000)}
    sets = [r.sample(range(2000), r.choice([20, 60, 150, 400])) for _ in range(600)]
    sets += [s[:len(s) * 3 // 5] for s in sets[:50]]  # as similar as 0.6
    rows = [(k, k, [hashes[x] for x in s]) for k, s in enumerate(sets)]
    texts = spark.createDataFrame(rows, "text_id BIGINT, component BIGINT, pieces ARRAY<BIGINT>")
    pairs = {(min(p), max(p)) for p in _alike(_marks(texts, 0.5), 3, 0.5).collect()}
    assert {(k, 600 + k) for k in range(50)} <= pairs and len(pairs) < 200


def test_no_comments_have_no_campaigns(spark):
    assert comment_campaigns(spark.createDataFrame([], COLUMNS)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(1, 1), (3, 2), (2, 3), (3, 4)]
    found = dict(map(tuple, connected(spark.createDataFrame(links, "a INT, b INT")).collect()))
    assert found == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in range(7, 40)}, 2: 2, 3: 2, 4: 2}
