"""Queries whose results are bounds or laws rather than fixed rows, checked by brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from repscope.operators import reports as R
from repscope.operators import terms as T
from repscope.operators.topics import comment_topic_clusters
from repscope.sources.tables import read_table


def test_length_quantiles_within_five_percent(spark, sf001):
    scored = read_table(spark, sf001, "scored_comments")
    got = {(r.product, r.country): r for r in R.approx_comment_length_quantiles(scored).collect()}
    pdf = scored.where(F.col("text").isNotNull() & F.col("country").isNotNull()).select(
        "product", "country", F.length("text").alias("n")).toPandas()
    for (product, country), lengths in pdf.groupby(["product", "country"])["n"]:
        values = np.sort(lengths.to_numpy())
        row = got[(product, country)]
        assert row.n == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            exact = values[math.ceil(q * len(values)) - 1]
            assert abs(est - exact) <= 0.05 * exact


def test_frequent_terms_bounds(spark, sf001):
    scored = read_table(spark, sf001, "scored_comments")
    exact = T.term_frequencies(scored).toPandas()
    approx = {(r.product, r.term): r.n for r in T.approx_term_counts(scored).collect()}
    totals = exact.groupby("product")["n"].sum()
    for row in exact.itertuples():
        share = row.n / totals[row.product]
        if share >= 0.01:
            assert abs(approx[(row.product, row.term)] - row.n) <= 0.05 * row.n
        if share < 0.005:
            assert (row.product, row.term) not in approx


def test_topic_shares_sum_to_one(spark, sf001):
    topics = comment_topic_clusters(read_table(spark, sf001, "scored_comments"), k=4)
    sums = topics.groupBy("product").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)
