"""Typical comments: those that have most in common with all others of their product and sentiment.

The likeness of two texts is twice their number of shared words, divided by the sum of their
numbers of words. A sum over all other texts needs no pairs: the texts that share a word matter only by
their number of words, so it is enough to count, for each word, how many texts of each length have it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repscope.functions.text import STOP_WORDS, term_tokens
from repscope.operators.spread import spread
from repscope.session import materialized


def typical_comments(scored: DataFrame, k: int = 3) -> DataFrame:
    """Per product and sentiment, the ``k`` texts with the highest mean likeness to the others, best first.

    Equal texts count once; ``copies`` says how often the text is stored. Texts without words, as for term
    counts, are left out. Scores have six decimals; ties go to the smaller text, and a text alone scores 0.
    """
    group = ["product", "sentiment"]
    distinct = (scored.where(F.col("sentiment").isin(0, 1) & F.col("text").isNotNull()).groupBy(*group, "text").agg(F.count(F.lit(1)).alias("copies")))
    texts = materialized(spread(distinct).withColumn("words", F.array_distinct(term_tokens(F.col("text")))).where(F.size("words") > 0)
                         .withColumn("digest", F.unhex(F.sha2("text", 256))).withColumn("length", F.size("words")))
    words = texts.select(*group, "digest", "length", F.explode("words").alias("word"))
    lengths = words.groupBy(*group, "word", "length").agg(F.count(F.lit(1)).alias("n"))
    # What one word adds to the sum of a text of some length; a word has few different lengths of text.
    with_word = lengths.groupBy(*group, "word").agg(F.collect_list(F.struct("length", "n")).alias("all"))
    shares = with_word.select(*group, "word", F.inline(F.transform("all", lambda own: F.struct(own["length"].alias("length"), F.aggregate(
        "all", F.lit(0.0), lambda total, other: total + 2 * other["n"] / (own["length"] + other["length"])).alias("share")))))
    sums = words.join(shares, [*group, "word", "length"]).groupBy(*group, "digest").agg(F.sum("share").alias("likeness"))
    others = texts.groupBy(*group).agg((F.count(F.lit(1)) - 1).alias("others"))
    # Each text is as like itself as can be, which is 1. The first rounding removes what adding up in another order may change.
    mean = F.when(F.col("others") > 0, F.round(F.round((F.col("likeness") - 1) / F.col("others"), 11), 6)).otherwise(F.lit(0.0))
    best = Window.partitionBy(*group).orderBy(F.col("score").desc(), "text")
    return (texts.select(*group, "digest", "text", "copies").join(sums, [*group, "digest"]).join(others, group).withColumn("score", mean)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(*group, "rank", "text", "score", "copies"))


# SQL (DuckDB) stating the result by comparing all pairs of texts.
TYPICAL_COMMENTS_SQL = f"""
WITH texts AS (
  SELECT product, sentiment, text, count(*) AS copies,
         list_distinct(list_filter(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+'),
                                   lambda w: w NOT IN ({", ".join(f"'{w}'" for w in STOP_WORDS)}) AND NOT regexp_full_match(w, '\\p{{Nd}}+'))) AS words
  FROM scored_comments WHERE sentiment IN (0, 1) AND text IS NOT NULL GROUP BY product, sentiment, text
), scores AS (
  SELECT a.product, a.sentiment, a.text, a.copies,
         round(round(coalesce(avg(2 * len(list_intersect(a.words, b.words)) / (len(a.words) + len(b.words))), 0), 11), 6) AS score
  FROM texts a LEFT JOIN texts b ON a.product = b.product AND a.sentiment = b.sentiment AND a.text <> b.text AND len(b.words) > 0
  WHERE len(a.words) > 0 GROUP BY ALL
)
SELECT product, sentiment, CAST(row_number() OVER (PARTITION BY product, sentiment ORDER BY score DESC, text) AS INTEGER) AS rank, text, score, copies
FROM scores QUALIFY rank <= 3
"""
