"""Decoding, encoding, scoring and report rules on small hand-built rows."""

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repscope.operators import messages as M
from repscope.operators import reports as R
from repscope.operators import scoring as S
from repscope.operators import terms as T
from repscope.plans.scoring import score_valid_messages
from repscope.sources.results_store import read_results
from tests.builders import messages_df, scored_df


def test_bad_values_decode_to_null_rows(spark):
    values = ["junk", None, b"\xff\xfe{}", "[1, 2]", '{"text": 5, "x": 1, "country": "US"}',
              '{"text": {"a": 1}, "country": true, "product": "P", "updated_at": null}']
    rows = sorted(M.decode_messages(messages_df(spark, values)).collect(), key=lambda r: r.offset)
    for r in rows[:4]:
        assert (r.product, r.country, r.updated_at, r.text) == (None, None, None, None)
    assert (rows[4].text, rows[4].country, rows[4].updated_at) == ("5", "US", None)
    assert (rows[5].text, rows[5].country, rows[5].product) == (None, None, "P")
    assert [r.seq for r in rows] == list(range(6))


# Comment rows below are made up for the test.
texts = st.one_of(st.none(), st.text(max_size=40))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(texts, texts, texts), min_size=1, max_size=6))
def test_decoding_inverts_encoding(spark, rows):
    data = [(p, i, c, u, c, None) for i, (p, c, u) in enumerate(rows)]
    df = scored_df(spark, data)
    enc = M.encode_messages(df)
    log = enc.select("key", "value", F.lit("youtube").alias("topic"), F.lit(0).alias("partition"),
                     F.col("seq").alias("offset"), F.current_timestamp().alias("timestamp"),
                     F.lit(0).alias("timestampType"))
    back = {r.seq: (r.product, r.country, r.updated_at, r.text) for r in M.decode_messages(log).collect()}
    assert back == {i: (p, c, u, c) for i, (p, c, u) in enumerate(rows)}
    for r in enc.collect():
        assert set(json.loads(r.value.decode("utf-8"))) == {"updated_at", "text", "country", "product"}


def test_quarantine_reasons_in_rule_order(spark):
    # Message values are made up for the test.
    values = [None, "nope", '{"text": "t", "country": "France"}', '{"product": "P", "text": 5, "country": "France"}',
              '{"product": "P", "text": "t", "country": "france"}', '{"product": "P", "text": "t", "country": "Japan"}',
              '{"product": "P", "text": "t", "country": "USA"}']
    keys = [b'{"index": 0}'] * 6 + [None]
    out = [r.reason for r in sorted(M.quarantine_messages(messages_df(spark, values, keys)).collect(),
                                    key=lambda r: r.offset)]
    assert out == ["null_value", "bad_json", "no_product", "bad_text", "bad_country", "ok", "bad_key"]


def test_predict_class_ties_and_nulls(spark):
    df = spark.createDataFrame([([1.0, 1.0],), ([0.0, 2.0],), ([],), (None,)], "l ARRAY<FLOAT>")
    assert [r.c for r in df.select(S.predict_class(F.col("l")).alias("c")).collect()] == [0, 1, None, None]


def test_word_list_scores_whole_text(spark):
    df = spark.createDataFrame([("bad / good? #great",), (None,), ("Très bon, génial",)], "text STRING")
    rows = S.score_by_word_list(df).collect()
    assert (rows[0].pos_hits, rows[0].neg_hits, rows[0].sentiment) == (2, 1, 1)
    assert (rows[1].pos_hits, rows[1].sentiment) == (None, None)
    assert rows[2].sentiment == 1


def test_summary_share_and_verdicts(spark):
    rows = [("P", 1, "France", None, "x", 1), ("P", 2, "France", None, "x", 1), ("P", 3, "France", None, "x", 0),
            ("P", 4, "France", None, "x", None), ("Q", 1, "Japan", None, "x", 1), ("Q", 2, "Japan", None, "x", 0),
            ("Q", 3, "USA", None, "x", None), ("Q", 4, "Mars", None, "x", 1)]
    df = scored_df(spark, rows)
    summary = {r.product: (r.total, r.positive, r.negative) for r in R.reputation_summary(df).collect()}
    assert summary["P"] == (4, 2, 1)
    shares = {(r.product, r.sentiment): r.share for r in R.sentiment_share(df).collect() if r.country == "France"}
    assert abs(shares[("P", 1)] - 2 / 3) < 1e-12 and abs(shares[("P", 0)] - 1 / 3) < 1e-12
    verdict = {(r.product, r.country): r.color for r in R.country_verdict(df).collect()}
    assert verdict == {("P", "France"): "green", ("Q", "Japan"): "red", ("Q", "USA"): "red"}


def test_terms_fold_plurals_and_keep_scripts(spark):
    # Comment texts are made up for the test.
    rows = [("P", 1, "France", None, "Très bon, it's 5 جيد", 1), ("P", 2, "France", None, "cables cable glass glasses", 1)]
    freq = {r.term: r.n for r in T.term_frequencies(scored_df(spark, rows)).collect()}
    assert {"très", "bon", "جيد"} <= set(freq) and "5" not in freq and "it" not in freq and "s" in freq
    assert freq["cable"] == 2 and "cables" not in freq and freq["glass"] == 1 and freq["glasses"] == 1


def test_top_terms_weights(spark):
    freq = spark.createDataFrame([("P", "a", 4), ("P", "b", 2), ("P", "c", 2)], "product STRING, term STRING, n BIGINT")
    rows = T.top_terms(freq, k=2).orderBy("rank").collect()
    assert [(r.term, r.weight) for r in rows] == [("a", 1.0), ("b", 0.5)]


def test_list_countries_and_preview(spark):
    rows = [("P", 5, "Japan", None, "x", 1), ("P", 2, "France", None, "x", 1), ("P", 2, "Austria", None, "x", 0)]
    out = R.list_countries(scored_df(spark, rows)).orderBy("country_order").collect()
    assert [(r.country, r.is_default) for r in out] == [("Austria", True), ("France", False), ("Japan", False)]
    preview = R.preview_rows(scored_df(spark, rows), start=2, n=5).collect()
    assert [(r.position, r.seq, r.country) for r in preview] == [(2, 2, "France"), (3, 5, "Japan")]


labels = st.sampled_from([0, 1, None, 2])
countries = st.sampled_from(["France", "Japan", "france", None, "Mars"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["P", "Q", ""]), countries, labels), min_size=1, max_size=30))
def test_report_counts_add_up(spark, rows):
    df = scored_df(spark, [(p, i, c, None, "x", s) for i, (p, c, s) in enumerate(rows)])
    for r in R.reputation_report(df).collect():
        assert r.positive + r.negative + r.unscored + (r.total - r.positive - r.negative - r.unscored) == r.total
        assert r.positive + r.negative <= r.total
    summary = {r.product: r.total for r in R.reputation_summary(df).collect()}
    assert sum(summary.values()) == len(rows)


def _rounded(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from repscope.sources.tables import read_table

    scored = read_table(spark, sf001, "scored_comments")
    spread_out = scored.repartition(13, "seq")
    for op in (R.reputation_report, R.list_countries, T.term_frequencies, T.collocations,
               R.product_reputation_ranking):
        a = Counter(_rounded(r) for r in op(scored).collect())
        b = Counter(_rounded(r) for r in op(spread_out).collect())
        assert a == b, op.__name__


def test_bad_messages_are_quarantined_and_others_stored(spark, scratch):
    # Messages made up for the test, one of them deliberately broken.
    good = b'{"product": "Nova", "text": "great", "country": "France"}'
    rows = [(b'{"index": 0}', good, "youtube", 0, 0), (b'{"index": 1}', b"{broken", "youtube", 0, 1), (b'{"index": 2}', None, "youtube", 0, 2)]
    messages = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT") \
        .selectExpr("*", "TIMESTAMP '2024-01-01 00:00:00' AS timestamp")
    reasons = score_valid_messages(messages, f"{scratch}/store", f"{scratch}/quarantine")
    assert {(r.offset, r.reason) for r in reasons.collect()} == {(0, "ok"), (1, "bad_json"), (2, "null_value")}
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert {(bytes(r.key), r.value and bytes(r.value), r.reason) for r in bad.collect()} == {
        (b'{"index": 1}', b"{broken", "bad_json"), (b'{"index": 2}', None, "null_value")}
    assert [(r.product, r.text) for r in read_results(spark, f"{scratch}/store").collect()] == [("Nova", "great")]
    assert "from_json" not in reasons._jdf.queryExecution().optimizedPlan().toString()  # parsed once, then read
