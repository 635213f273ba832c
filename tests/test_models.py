"""Training, evaluation and batches."""

import numpy as np
from pyspark.sql import functions as F
from repscope.operators.ordering import row_number_within
from repscope.sources.reviews_csv import read_labeled_reviews, write_labeled_reviews


def test_csv_round_trip(spark, sf001, scratch):
    # The odd strings are made up for the test.
    rows = [(1, 1, None, 'a "quoted", comma\nnext line'), (2, 2, "", "  spaced  "), (3, None, "t", None)]
    df = spark.createDataFrame(rows, "review_id BIGINT, polarity INT, recommendations STRING, reviews STRING")
    write_labeled_reviews(df, f"{scratch}/csv")
    assert sorted(tuple(r) for r in read_labeled_reviews(spark, f"{scratch}/csv").collect()) == rows


def test_positions_are_complete_for_many_rows_and_extra_columns(spark):
    rows = spark.range(150_000).selectExpr("id", "id % 3 AS part", "repeat('x', CAST(id % 50 AS INT)) AS extra", "xxhash64(id) AS k")
    for group in ([], ["part"]):
        out = row_number_within(rows, group, [F.col("k"), F.col("id")], "n", 24)
        total = out.groupBy(*group).agg(F.count("*").alias("c"), F.countDistinct("n").alias("d"), F.min("n").alias("a"), F.max("n").alias("b"))
        assert all(r.c == r.d == r.b and r.a == 1 for r in total.collect())
