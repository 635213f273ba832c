"""Topics of discussion per product, beyond the word cloud.

Comments become TF-IDF vectors of all their terms, hashed into ``buckets``, and are
clustered with MLlib k-means on normalized vectors (cosine k-means). Every product then
reports how its comments spread over the topics, with the terms that weigh most in each
topic. Comments without any term are counted under a null topic.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repscope.functions.text import term_tokens
from repscope.operators.spread import spread
from repscope.session import materialized


def comment_topic_clusters(scored: DataFrame, k: int = 8, buckets: int = 1 << 13,
                           top_terms: int = 8, seed: int = 42) -> DataFrame:
    """(product, topic, comments, share, top_terms) for every product and topic it has."""
    # The documents feed several passes (IDF, k-means, assignment): tokenize once
    # and read them from the checkpoint folder.
    docs = materialized(spread(scored.where(F.col("text").isNotNull()))
                        .select("product", term_tokens(F.col("text")).alias("terms")))
    worded = docs.where(F.size("terms") > 0)
    features = Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=buckets),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
    ]).fit(worded)
    vectors = features.transform(worded)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic").fit(vectors)
    placed = materialized(kmeans.transform(vectors).select("product", "terms", "topic"))
    # A term's weight in a topic: its comments there, discounted by those in all topics.
    used = (placed.select("topic", F.explode(F.array_distinct("terms")).alias("term"))
            .groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n")))
    spread_out = used.groupBy("term").agg(F.sum("n").alias("everywhere"))
    best = Window.partitionBy("topic").orderBy(F.desc(F.col("n") * F.col("n") / F.col("everywhere")), "term")
    names = (used.join(spread_out, "term").withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") <= top_terms)
             .groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("_rn", "term")))["term"].alias("top_terms")))
    counts = (placed.select("product", "topic")
              .union(docs.where(F.size("terms") == 0).select("product", F.lit(None).cast("int")))
              .groupBy("product", "topic").agg(F.count(F.lit(1)).alias("comments")))
    return (counts.withColumn("share", F.col("comments") / F.sum("comments").over(Window.partitionBy("product")))
            .join(F.broadcast(names), "topic", "left")  # one row for each of the k topics
            .select("product", F.col("topic").cast("int").alias("topic"), "comments", "share", "top_terms"))
