"""Plan shapes that matter at scale."""

from repscope.jobs import log as JL
from repscope.jobs import reports as JR
from repscope.operators import collect as C
from repscope.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_list_path_has_no_python(spark, sf001):
    plan = plan_of(JR.scorer_agreement(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_prune_columns(spark, sf001):
    plan = plan_of(JR.reputation_summary(spark, sf001))
    assert "ReadSchema: struct<product:string,sentiment:int>" in plan


def test_cap_is_pre_limited_before_shuffle(spark, sf001):
    plan = plan_of(C.cap_per_video(read_table(spark, sf001, "comment_pages")))
    assert "WindowGroupLimit" in plan


def test_country_filter_pushed_to_scan(spark, sf001):
    plan = plan_of(JR.filter_comments(spark, sf001))
    assert "PushedFilters: [IsNotNull(country), IsNotNull(sentiment), EqualTo(country,France)" in plan


def test_hot_product_is_pre_aggregated_before_shuffle(spark, sf001):
    for df in (JR.reputation_summary(spark, sf001), JR.term_frequencies(spark, sf001),
               JR.sentiment_trend_weekly(spark, sf001)):
        assert "partial_count" in plan_of(df)


def test_top_terms_limit_runs_before_shuffle(spark, sf001):
    plan = plan_of(JR.top_terms(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_no_cross_products(spark, sf001):
    from repscope.jobs import collection as JC

    for df in (JC.videos_near_anchor(spark, sf001), JC.collect_comments(spark, sf001), JC.search_plan(spark, sf001)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_texts_are_cut_into_tokens_once(spark, sf001):
    terms = JR.term_frequencies(spark, sf001)
    assert plan_of(terms).count("regexp_extract_all(") == 1
    assert "Window" not in plan_of(terms)
    assert plan_of(JL.score_by_word_list(spark, sf001)).count("regexp_extract_all(") == 1
