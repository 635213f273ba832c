"""Operators on single texts, on small rows made up for the test: all values in them are invented."""

import re
import tracemalloc
import zlib
from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from repscope.llm import language, licenses, neighbours, packing, pseudonyms, quality, text, urls

ODD = [(1, None), (2, ""), (3, " \n"), (3, " \n"), (None, "no id"), (4, "ß" * 30000 + " end")]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("apply", [
    lambda d: language.identify(d, d.select(F.lit("xx").alias("lang"), "text")),
    lambda d: d.select(quality.scorer(d.select("text", F.lit(1).alias("quality")))("text")),
    lambda d: licenses.scan(d), lambda d: pseudonyms.pseudonymized(d, "k"),
])
def test_one_row_for_each_odd_row_and_none_for_an_empty_table(spark, apply):
    extra = frame(spark, ODD).withColumn("score", F.lit("x")).withColumn("letters", F.lit(1))
    assert apply(extra).count() == len(ODD)
    assert apply(extra.limit(0)).count() == 0


def test_contexts_code_every_byte_with_probabilities_that_add_up_to_one():
    counts = np.random.default_rng(1).poisson(0.3, (6, 6, 6)).astype(np.float32)
    counts[2] = 0
    assert np.allclose(np.exp2(-language.code_lengths(counts)).sum(axis=-1), 1, atol=1e-5)


def test_languages_are_told_apart(spark):
    known = frame(spark, [("aa", "lorem ipsum dolor sit amet " * 9), ("bb", "the quick brown fox jumps over " * 9)], "lang string, text string")
    found = language.identify(frame(spark, [(1, "ipsum dolor"), (2, "brown fox"), (3, "123")]), known)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "aa", 2: "bb", 3: "und"}


def test_interactions_equal_the_sum_over_pairs():
    r = np.random.default_rng(2)
    x, v = r.random((3, 7)), r.random((7, 4))
    pairs = [sum(a[i] * a[j] * v[i] @ v[j] for i in range(7) for j in range(i)) for a in x]
    assert np.allclose(quality.interactions(x, x**2, v), pairs)


def test_licence_templates(spark):
    texts = {1: "Licensed under the terms of the MIT License.", 2: "licensed under the GNU General Public License, version 3",
             3: "Licensed under the GNU Lesser General Public License, version 3", 4: "see CC-BY-NC and cc by nc"}
    found = {r.doc_id: r for r in licenses.scan(frame(spark, list(texts.items()))).collect()}
    assert [found[i].labels for i in texts] == ["mit", "gpl-3", "", "cc-by-nc"]
    assert (found[4].n_base, found[4].first_word, found[4].last_word, found[4].score) == (2, 1, 5, 0.5)


def test_pseudonyms_keep_format_and_links(spark):
    values = ["ann.lee7@mail3.example.com", "+1 (988) 555-2485", "4111 1111 1111 1111", "70.123.182.155", "123-45-6789", "2024-02-29"]
    clean = "Room 12, version 4.0.1, 4111 1111 1111 1112, 2023-02-29."
    rows = [(i, f"{v}, {clean} {v}") for i, v in enumerate(values)]
    for row in pseudonyms.pseudonymized(frame(spark, rows), "it's").collect():
        old, (new, again) = values[row.doc_id], row.text.split(f", {clean} ")
        assert new == again != old and row.n_private == 2
        if row.doc_id != 3:
            assert re.sub("[a-z]", "a", re.sub(r"\d", "9", new)).replace("aaa", "") == re.sub("[a-z]", "a", re.sub(r"\d", "9", old)).replace("aaa", "")
    card = next(r.text for r in pseudonyms.pseudonymized(frame(spark, rows[2:3]), "k").collect())[:19].replace(" ", "")
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(card[::-1])) % 10 == 0


def test_cards_beside_other_numbers(spark):
    card, plain = "4111 1111 1111 1111", "4111111111111111"
    # Card numbers made up for the test, with the number of cards in each text.
    texts = [(f"{card} 12/27", 1), (f"{plain} {plain}", 2), (f"2024 {card} 123", 1), (f"12 {plain} 7", 1), (f"7-{card.replace(' ', '-')}-12", 1),
             ("3782 822463 10005 1234", 1), (f"{card} 2024-02-29", 2), ("41111111 11111111", 1), ("4111 1111 1111 1112 12", 0), (f"0.{plain}", 0)]
    rows = sorted(pseudonyms.pseudonymized(frame(spark, [(i, t) for i, (t, _) in enumerate(texts)]), "k").collect())
    assert [r.n_private for r in rows] == [n for _, n in texts]
    new = rows[0].text[:19]
    assert rows[0].text == f"{new} 12/27" and rows[2].text == f"2024 {new} 123" and rows[6].text.startswith(new)
    assert rows[1].text[:16] == rows[1].text[17:] == rows[3].text[3:-2] != plain


def test_secrets_in_usual_notations(spark):
    # Names and values made up for the test.
    texts = ["PASSWORD={}", "API_KEY={}", "Password: {}", '{{"token": "{}", "n": 1}}', "Secret-Key = '{}'", "password={}"]
    for value in ("hunter2hunter2", "P@ssw0rd!x"):
        rows = sorted(pseudonyms.pseudonymized(frame(spark, [(i, t.format(value)) for i, t in enumerate(texts)]), "k").collect())
        new = rows[-1].text.removeprefix("password=")
        assert new != value and [(r.text, r.n_private) for r in rows] == [(t.format(new), 1) for t in texts]


def test_values_of_any_length_get_pseudonyms(spark):
    # Values made up for the test; an unbroken run of digits that long is no card number.
    n = 300_000
    texts = ["password=" + "ab" * n, "mail a@" + "b." * n + "example", "token: " + "x1" * n, "9" * n, "a-" * n, ("a." * n) + "@b.org"]
    rows = sorted(pseudonyms.pseudonymized(frame(spark, list(enumerate(texts))), "k").collect())
    assert [r.n_private for r in rows] == [1, 1, 1, 0, 0, 1]
    assert all(len(r.text) == len(t) and (r.text == t) == (r.n_private == 0) for r, t in zip(rows, texts, strict=True))


def test_plain_words_and_versions_stay(spark):
    text = 'Secret: something, token: Everything. version 1.2.3.4 and Release 10.0.0.1; password: "", api_key='
    assert tuple(pseudonyms.pseudonymized(frame(spark, [(1, text)]), "k").first()) == (1, text, 0)


def test_written_dates_keep_their_format(spark):
    for first, form in (("dd.MM.yyyy", "%d.%m.%Y"), ("MM/dd/yyyy", "%m/%d/%Y"), ("d-M-yyyy", "%d-%m-%Y")):
        days = spark.range(1500).selectExpr("id AS doc_id", f"date_format(date_add(DATE'1987-01-01', CAST(id AS INT)), '{first}') AS text")
        old, rows = {r.doc_id: r.text for r in days.collect()}, pseudonyms.pseudonymized(days, "k").collect()
        assert len({r.text for r in rows}) == 1500 and sum(r.n_private for r in rows) > 1490
        for r in rows:
            assert datetime.strptime(r.text, form) and re.sub(r"\d", "9", r.text) == re.sub(r"\d", "9", old[r.doc_id])
    other = frame(spark, [(1, "31.02.1987, 13/13/1987, 1.12.1987.4, 12/27")])
    assert pseudonyms.pseudonymized(other, "k").first().text == other.first().text


def test_number_permutation_is_one_to_one(spark):
    sql = pseudonyms._numbers("k", "t", "id DIV 13", 11, "id % 13", 13)
    assert spark.range(143).select(F.expr(sql)).distinct().count() == 143


def test_documents_are_packed_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"text": [str(k) for k in range(2500)]})
    parts = list(packing._few_rows(iter([batch, batch[:0]])))
    assert [len(b) for b in parts] == [1000, 1000, 500] and pa.Table.from_batches(parts)["text"].to_pylist() == batch["text"].to_pylist()


def test_packing_is_gapless_and_full():
    counts = np.zeros(101, np.int64)
    counts[[100, 60, 40, 30, 10, 7]] = [2, 5, 3, 4, 8, 1]
    made = packing.plan(counts)
    used = np.zeros(101, np.int64)
    for pattern, times in made:
        assert sum(pattern) <= 100 and times > 0
        np.add.at(used, pattern, times)
    assert (used == counts).all()
    assert sum(times for _, times in made) == -(-int(counts @ np.arange(101)) // 100)


def test_pieces_hold_the_tokenizers_ids(spark):
    import os

    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's 12 o'clock,\tÜBER all\n\n", "zero \0 byte", None, "", "word " * 70, "word word",
             "a<|endoftext|>b <|ENDOFTEXT|> c", "don't 'S x-'s ''s a'.b", "U.S.A. 3.14 (a-b)/c_d \"q\"?!", "a. \u0338 a.\u0301b \u00c0B.\u00e7,"]
    rows = packing.packed(frame(spark, list(enumerate(texts))), file, 64).collect()
    for i, text in enumerate(texts):
        ids = np.array([*Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [
            (s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes())) for s in range(0, len(ids), 64)]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert packing.packed(frame(spark, []), file).count() == 0


def test_neighbours_reach_nine_tenths_of_the_nearest(spark):
    x = np.random.default_rng(4).normal(size=(1500, 16)).astype(np.float32)
    x[700:900] = x[700]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    rows, hits = neighbours.nearest(df, "vec_id % 20 = 0").collect(), 0
    for q in range(0, 1500, 20):
        exact = (x.astype(float) * x[q].astype(float)).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -exact)) if i != q][:20]
        own = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21)) and all(r.score == pytest.approx(exact[r.vec_id], rel=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert len(rows) == 1500 and hits >= 0.9 * len(rows)
    few = neighbours.nearest(df.where("vec_id < 5 OR vec_id >= 9000"), "vec_id % 20 = 0").collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]


def test_url_rules_and_model(spark):
    cases = {"http://A.Example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
             "http://www.example.com/en/?q": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "x://b.net/es/#t": ("b.net", "/es/", "net/es/", "block"), "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "http://casino-bonus.example.org/free-spins": ("casino-bonus.example.org", "/free-spins", None, "block"),
             "no scheme": ("", "", None, None), None: ("", "", None, None)}
    model = urls.learn(spark.createDataFrame(list(urls.LABELLED), "url string, label int"))
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    for row, want in zip(sorted(urls.judge(pages, model).collect()), cases.values(), strict=True):
        assert tuple(row[1:4]) == want[:3] and (row.verdict == want[3] or want[3] is None and row.verdict in ("allow", "block"))


def test_verdicts_follow_the_given_urls(spark, scratch):
    # URLs made up for the test.
    spark.createDataFrame([(1, "http://apples.example/a"), (2, "http://pears.example/a")], "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    for bad in ("apples", "pears"):
        given = spark.createDataFrame([(f"http://{x}.example/b", int(x == bad)) for x in ("apples", "pears")], "url string, label int")
        assert [r.verdict for r in sorted(urls.page_verdicts(spark, scratch, given).collect())] == [("allow", "block")[x == bad] for x in ("apples", "pears")]


def test_tasks_give_back_memory_when_they_end(monkeypatch):
    seen = []
    pool = SimpleNamespace(release_unused=lambda: seen.append("released"))
    monkeypatch.setattr(text.pa, "default_memory_pool", lambda: pool)
    for batch in text.released(iter(["first", "second"])):
        seen.append(batch)
    assert seen == ["first", "second", "released"]


def test_learning_quality_holds_its_features_once(spark):
    # Texts made up for the test.
    texts = spark.range(4000).selectExpr("concat('word', id % 97, ' and word', id % 89) AS text", "CAST(id % 2 AS INT) AS quality")
    tracemalloc.start()
    try:
        quality.scorer(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 2 * 4000 * (quality.BUCKETS + 8) * 4
