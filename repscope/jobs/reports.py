"""Jobs over stored scored comments: the dashboard's reports and term tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repscope.operators import changes
from repscope.operators import reports as R
from repscope.operators import terms as T
from repscope.operators import timeline
from repscope.operators import typical
from repscope.plans.reporting import write_dashboard_tables
from repscope.session import file_names, work_path
from repscope.sources.results_store import read_results
from repscope.sources.tables import read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored comments: a table in ``data_dir``, or ``data_dir`` itself if it is a result store."""
    if file_names(spark, f"{data_dir}/products/heads"):
        return read_results(spark, data_dir, columns=R.COMMENT_COLUMNS)
    return read_table(spark, data_dir, "scored_comments")


def reputation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals per product."""
    return R.reputation_summary(_scored(spark, data_dir))


def country_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map markers: per product and known country, counts, color, coordinates."""
    return R.country_verdict(_scored(spark, data_dir))


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.attach_coordinates(_scored(spark, data_dir))


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_share(_scored(spark, data_dir))


def list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.list_countries(_scored(spark, data_dir))


def reputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the dashboard's tables (summary, verdicts, report, top terms) and
    returns the per product and country report."""
    paths = write_dashboard_tables(_scored(spark, data_dir), work_path(spark, "dashboard"))
    return spark.read.parquet(paths["country_report"])


def product_reputation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_reputation_ranking(_scored(spark, data_dir))


def reputation_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each product's reputation moved between its two latest scoring runs."""
    return changes.reputation_change(read_table(spark, data_dir, "scoring_runs"), read_table(spark, data_dir, "run_comments"))


def reputation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """When opinion of each product turned, with the figures before and after."""
    return timeline.reputation_turns(_scored(spark, data_dir))


def typical_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the positive and the negative comments that have most in common with the others."""
    return typical.typical_comments(_scored(spark, data_dir))


def sentiment_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_trend_weekly(_scored(spark, data_dir))


def duplicate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_comments(_scored(spark, data_dir))


def filter_comments(spark: SparkSession, data_dir: str, country: str = "France", sentiment: int = 1) -> DataFrame:
    """The dashboard's view of one country and one label."""
    return R.filter_comments(_scored(spark, data_dir), country=country, sentiment=int(sentiment))


def label_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.with_label_name(_scored(spark, data_dir))


def stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stored_products(_scored(spark, data_dir))


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.scorer_agreement(_scored(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.preview_rows(_scored(spark, data_dir), start=78, n=5)


def approx_comment_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_comment_length_quantiles(_scored(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.term_frequencies(_scored(spark, data_dir))


def terms_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.terms_by_country(_scored(spark, data_dir))


def terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.terms_by_sentiment(_scored(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_terms(T.term_frequencies(_scored(spark, data_dir)))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.collocations(_scored(spark, data_dir), materialize=True)


def approx_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_term_counts(_scored(spark, data_dir), materialize=True)


def country_term_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that set each country apart within a product's comments."""
    return T.country_term_contrast(_scored(spark, data_dir), materialize=True)
