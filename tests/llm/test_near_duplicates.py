"""Classes of near duplicates against a comparison of all pairs, on small rows made up for the test."""

import random
import re

from repscope.llm import near_duplicates as N
from repscope.llm.components import components


def rows():
    """Copies, a group of edited copies around one origin, short texts and odd rows."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    origin = [word() for _ in range(150)]
    texts = []
    for _ in range(60):
        t = origin[:]
        for k in r.sample(range(150), r.choice([1, 2, 3, 4, 5])):
            t[k] = word()
        texts.append(" ".join(t))
    texts += [" ".join(origin), " ".join(origin).upper(), *[" ".join(word() for _ in range(40)) for _ in range(10)]]
    texts += [texts[-1], None, "", " \n\t", "a b", "A  b", "a b c", "same same same same same same same", "x" * 5000]
    return list(enumerate(texts, 10))


def shingles(text):
    w = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 16)
    data = rows()
    sets = {i: shingles(t) for i, t in data}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            n = len(sets[a] & sets[b])
            if a < b and n and 100 * n >= 75 * len(sets[a] | sets[b]):
                old, new = component[b], component[a]
                component = {k: min(old, new) if v in (old, new) else v for k, v in component.items()}
    df = spark.createDataFrame([(i, t, "x") for i, t in data] + [(None, "a b", "x")], "doc_id long, text string, component string")
    found = {r.doc_id: r for r in N.near_duplicates(df.repartition(5)).collect()}
    assert found.pop(None).kept
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_keeps_one_row_of_each_class(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "A b c"), (3, None), (None, "z")], "doc_id long, text string")
    assert sorted(map(tuple, N.without_near_duplicates(df).collect()), key=str) == [(1, "a b c"), (3, None), (None, "z")]


def test_an_empty_table_has_no_classes(spark):
    assert N.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_few_links_take_few_tasks(spark):
    """The driver keeps a record of every task, so joins of few links must not shuffle into all partitions."""
    links = spark.createDataFrame([(k, k + 1) for k in range(40)], "a long, b long")
    context, conf = spark.sparkContext, {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    context.setJobGroup("few-links", "components of a path")
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        found = components(links, "a", "b").collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, found)) == [(k, 0) for k in range(41)]
    seen = context.statusTracker()
    stages = {s for job in seen.getJobIdsForGroup("few-links") for s in seen.getJobInfo(job).stageIds}
    assert sum(info.numTasks for s in stages if (info := seen.getStageInfo(s))) < 2000
