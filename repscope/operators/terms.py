"""Term counts and two-word phrases behind the word cloud.

Comments are tokenized row by row (never joined into one string), tokens
are counted with a partial aggregation per task, and plural folding is a
join of the aggregated counts with the product's own vocabulary, so the
work after the first shuffle is proportional to distinct terms, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repscope.functions.text import STOP_WORDS, is_term, term_tokens, tokens
from repscope.operators.spread import spread
from repscope.session import materialized

_STOP_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)


def _tokens(scored: DataFrame, group: list[str]) -> DataFrame:
    """(group..., token) for every kept token."""
    # Outer: for other explosions Spark may add a filter on the array's size, which would work out the tokens again.
    return (spread(scored.where(F.col("text").isNotNull() & F.col("product").isNotNull()))
            .select(*group, F.explode_outer(tokens(F.col("text"))).alias("token")).where(is_term(F.col("token"))))


def _singular_key(token: Column) -> Column:
    """The token, or for one ending in 's' (not 'ss') what stands before the 's'."""
    return F.when(token.endswith("s") & ~token.endswith("ss"),
                  F.expr("substring(token, 1, char_length(token) - 1)")).otherwise(token)


def _token_counts(scored: DataFrame, group: list[str]) -> DataFrame:
    """(group..., token, n) counts of kept tokens; rows with null text add nothing.

    Rows must name a product (stored comments always do). Stating it here
    makes every use of the counts the same plan, so Spark computes them once
    and reuses the shuffle for the vocabulary, the plural folds and the sums.
    """
    return _tokens(scored, group).groupBy(*group, "token").agg(F.count(F.lit(1)).alias("n"))


def with_terms(product_tokens: DataFrame) -> DataFrame:
    """Adds ``term`` to (product, token, ...) rows: a token ending in 's' (not 'ss')
    folds to its singular when the singular is also among the product's tokens.

    Each token has one singular key (itself, or itself without the final 's');
    a window over (product, key) holds at most the singular and its plural, so
    the check needs no second pass over the counts and no large partition.
    """
    token = F.col("token")
    has_singular = F.max((token == F.col("_key")).cast("int")).over(
        Window.partitionBy("product", "_key")) == 1
    return (product_tokens.withColumn("_key", _singular_key(token))
            .withColumn("term", F.when((token != F.col("_key")) & has_singular, F.col("_key"))
                        .otherwise(token))
            .drop("_key"))


def plural_folds(product_tokens: DataFrame) -> DataFrame:
    """(product, token, term) for the tokens that fold to a singular."""
    return (with_terms(product_tokens).where(F.col("term") != F.col("token"))
            .select("product", "token", "term"))


def _fold(counts: DataFrame, folds: DataFrame, group: list[str]) -> DataFrame:
    folded = (counts.join(folds, ["product", "token"], "left")
              .withColumn("term", F.coalesce(F.col("term"), F.col("token"))))
    return folded.groupBy(*group, "term").agg(F.sum("n").alias("n"))


def term_frequencies(scored: DataFrame) -> DataFrame:
    """(product, term, n) over all of a product's comments, plurals folded.

    A singular key has at most two tokens, the singular and its plural, so both are
    counted at once under it: one aggregation, and one shuffle of its partial counts.
    """
    token = F.col("token")
    counts = (_tokens(scored, ["product"]).groupBy("product", _singular_key(token).alias("key"))
              .agg(F.count_if(token == _singular_key(token)).alias("singular"), F.count(F.lit(1)).alias("n")))
    return counts.select("product", F.when(F.col("singular") > 0, F.col("key")).otherwise(F.concat("key", F.lit("s"))).alias("term"), "n")


def terms_by(scored: DataFrame, column: str) -> DataFrame:
    """(product, column, term, n), folding plurals over the product's whole vocabulary."""
    product_counts = _token_counts(scored, ["product"])
    counts = _token_counts(scored.where(F.col(column).isNotNull()), ["product", column])
    return _fold(counts, plural_folds(product_counts), ["product", column])


def terms_by_country(scored: DataFrame) -> DataFrame:
    return terms_by(scored, "country").select("product", "country", "term", "n")


def terms_by_sentiment(scored: DataFrame) -> DataFrame:
    return terms_by(scored, "sentiment").select("product", "sentiment", "term", "n")


def top_terms(frequencies: DataFrame, k: int = 200) -> DataFrame:
    """Each product's ``k`` most frequent terms (ties by term) weighted by the top count.

    The ``row_number`` limit runs a partial top-k in each task before the
    shuffle, so a product with a huge vocabulary moves at most k rows per task.
    """
    w = Window.partitionBy("product").orderBy(F.col("n").desc(), F.col("term").asc())
    top = frequencies.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(
        "product", F.col("rank").cast("int").alias("rank"), "term", "n",
        (F.col("n") / F.max("n").over(Window.partitionBy("product"))).alias("weight"))


def approx_term_counts(scored: DataFrame, min_share: float = 0.01, materialize: bool = False) -> DataFrame:
    """Each product's terms holding at least ``min_share`` of its term count.

    Counts come from one partially aggregated pass (exact, which is within
    any error bound); only terms at or above the share are returned.
    ``materialize`` checkpoints the counts so the totals reuse them.
    """
    freq = term_frequencies(scored)
    if materialize:
        freq = materialized(freq)
    totals = freq.groupBy("product").agg(F.sum("n").alias("total"))
    return (freq.join(totals, "product")
            .where(F.col("n") >= F.lit(min_share) * F.col("total"))
            .select("product", "term", F.col("n").cast("double").alias("n")))


def collocations(scored: DataFrame, min_count: int = 2, min_llr: float = 30.0,
                 materialize: bool = False) -> DataFrame:
    """Two-word phrases of consecutive kept tokens within one comment, kept by
    Dunning's log-likelihood ratio (G-test on the 2x2 contingency table).

    The pair counts feed four aggregates; ``materialize`` checkpoints them so
    the comments are tokenized once.
    """
    toks = (spread(scored.where(F.col("text").isNotNull()))
            .select("product", term_tokens(F.col("text")).alias("t"))
            .where(F.size("t") >= 2))
    pairs = toks.select("product", F.explode(F.zip_with(
        F.slice("t", 1, F.size("t") - 1), F.slice("t", 2, F.size("t") - 1),
        lambda a, b: F.struct(a.alias("w1"), b.alias("w2")))).alias("p"))
    c12 = (pairs.groupBy("product", F.col("p.w1").alias("w1"), F.col("p.w2").alias("w2"))
           .agg(F.count(F.lit(1)).alias("c12")))
    if materialize:
        c12 = materialized(c12)
    c1 = c12.groupBy("product", "w1").agg(F.sum("c12").alias("c1"))
    c2 = c12.groupBy("product", "w2").agg(F.sum("c12").alias("c2"))
    total = c12.groupBy("product").agg(F.sum("c12").alias("N"))
    cand = (c12.where(F.col("c12") >= min_count)
            .join(c1, ["product", "w1"]).join(c2, ["product", "w2"]).join(total, "product"))
    N = F.col("N").cast("double")
    o11 = F.col("c12").cast("double")
    o12 = F.col("c1") - F.col("c12")
    o21 = F.col("c2") - F.col("c12")
    o22 = F.col("N") - F.col("c1") - F.col("c2") + F.col("c12")
    r1, r2 = F.col("c1"), F.col("N") - F.col("c1")
    k1, k2 = F.col("c2"), F.col("N") - F.col("c2")

    def term(o, r, k):
        e = r.cast("double") * k.cast("double") / N
        return F.when(o > 0, o * F.log(o / e)).otherwise(F.lit(0.0))

    llr = 2 * (term(o11, r1, k1) + term(o12, r1, k2) + term(o21, r2, k1) + term(o22, r2, k2))
    return (cand.withColumn("llr", llr)
            .where(F.col("llr") >= min_llr)
            .select("product", F.concat_ws(" ", "w1", "w2").alias("phrase"),
                    F.col("c12").alias("n"), "llr"))


def g_test(a, b, c, d):
    """Log-likelihood ratio (G statistic) of the 2x2 table [[a, b], [c, d]]; 0 ln 0 = 0."""
    n = a + b + c + d
    cells = ((a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d))

    def term(o, row, col):
        o = o.cast("double")
        return F.when(o > 0, o * F.log(o * n / (row.cast("double") * col.cast("double")))).otherwise(0.0)

    return 2 * sum((term(o, r, k) for o, r, k in cells), F.lit(0.0))


def country_term_contrast(scored: DataFrame, min_count: int = 2, min_llr: float = 10.83,
                          materialize: bool = False) -> DataFrame:
    """Per product and country: terms used more there than in the product's other
    countries, kept when the log-likelihood ratio is at least ``min_llr``
    (10.83 is p < 0.001 for one degree of freedom). Plurals fold as in term counts.

    The term's count over all countries is a window over (product, term),
    which holds one row per country; the token totals per country come from
    one more aggregate (folding never changes a count), with the product
    total a window over its few country rows. No join sees raw comment rows
    and no window holds a product's whole vocabulary.
    """
    counts = terms_by_country(scored)
    if materialize:
        counts = materialized(counts)
        totals = counts.groupBy("product", "country").agg(F.sum("n").alias("t_country"))
    else:
        totals = (spread(scored.where(F.col("text").isNotNull() & F.col("country").isNotNull()))
                  .groupBy("product", "country")
                  .agg(F.sum(F.size(term_tokens(F.col("text")))).alias("t_country")))
    totals = totals.withColumn("t_all", F.sum("t_country").over(Window.partitionBy("product")))
    by_country = counts.withColumn("n_all", F.sum("n").over(Window.partitionBy("product", "term")))
    t = by_country.where(F.col("n") >= min_count).join(totals, ["product", "country"])
    a = F.col("n")
    b = F.col("n_all") - F.col("n")
    c = F.col("t_country") - F.col("n")
    d = F.col("t_all") - F.col("t_country") - b
    over = a * (b + d) > b * (a + c)
    return (t.withColumn("llr", g_test(a, b, c, d))
            .where(over & (F.col("llr") >= min_llr))
            .select("product", "country", "term", "n", "llr"))


# SQL (DuckDB) stating the expected result over a view named scored_comments.
_TOKENS_SQL = f"""
toks AS (
  SELECT s.*, t.token
  FROM scored_comments s,
       unnest(regexp_extract_all(lower(s.text), '[\\p{{L}}\\p{{N}}_]+')) AS t(token)
  WHERE s.text IS NOT NULL AND t.token NOT IN ({_STOP_SQL}) AND NOT regexp_full_match(t.token, '\\p{{Nd}}+')
), vocab AS (SELECT DISTINCT product, token FROM toks),
folds AS (
  SELECT v.product, v.token, left(v.token, length(v.token) - 1) AS term FROM vocab v
  WHERE v.token LIKE '%s' AND v.token NOT LIKE '%ss'
    AND EXISTS (SELECT 1 FROM vocab w WHERE w.product = v.product AND w.token = left(v.token, length(v.token) - 1))
), termed AS (
  SELECT toks.*, coalesce(folds.term, toks.token) AS term
  FROM toks LEFT JOIN folds ON toks.product = folds.product AND toks.token = folds.token
)"""

TERM_FREQUENCIES_SQL = f"""
WITH {_TOKENS_SQL}
SELECT product, term, count(*) AS n FROM termed GROUP BY product, term
"""

TERMS_BY_COUNTRY_SQL = f"""
WITH {_TOKENS_SQL}
SELECT product, country, term, count(*) AS n FROM termed WHERE country IS NOT NULL GROUP BY product, country, term
"""

TERMS_BY_SENTIMENT_SQL = f"""
WITH {_TOKENS_SQL}
SELECT product, sentiment, term, count(*) AS n FROM termed WHERE sentiment IS NOT NULL GROUP BY product, sentiment, term
"""

TOP_TERMS_SQL = f"""
WITH {_TOKENS_SQL}, f AS (SELECT product, term, count(*) AS n FROM termed GROUP BY product, term),
r AS (SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY n DESC, term) AS INTEGER) AS rank,
             term, n, n / max(n) OVER (PARTITION BY product) AS weight FROM f)
SELECT * FROM r WHERE rank <= 200
"""

COLLOCATIONS_SQL = f"""
WITH c AS (
  SELECT row_number() OVER () AS cid, product,
         list_filter(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+'),
                     lambda x: x NOT IN ({_STOP_SQL}) AND NOT regexp_full_match(x, '\\p{{Nd}}+')) AS t
  FROM scored_comments WHERE text IS NOT NULL
), p AS (
  SELECT product, t[i] AS w1, t[i + 1] AS w2 FROM c, range(1, len(t)) AS r(i) WHERE len(t) >= 2
), c12 AS (SELECT product, w1, w2, count(*) AS c12 FROM p GROUP BY ALL),
c1 AS (SELECT product, w1, sum(c12) AS c1 FROM c12 GROUP BY ALL),
c2 AS (SELECT product, w2, sum(c12) AS c2 FROM c12 GROUP BY ALL),
n AS (SELECT product, sum(c12) AS "N" FROM c12 GROUP BY ALL),
j AS (
  SELECT c12.product, c12.w1, c12.w2, c12.c12::DOUBLE AS o11, (c1 - c12)::DOUBLE AS o12, (c2 - c12)::DOUBLE AS o21,
         ("N" - c1 - c2 + c12)::DOUBLE AS o22, c1::DOUBLE AS r1, ("N" - c1)::DOUBLE AS r2, c2::DOUBLE AS k1,
         ("N" - c2)::DOUBLE AS k2, "N"::DOUBLE AS nn, c12.c12
  FROM c12 JOIN c1 USING (product, w1) JOIN c2 USING (product, w2) JOIN n USING (product)
  WHERE c12.c12 >= 2
), l AS (
  SELECT product, w1 || ' ' || w2 AS phrase, c12 AS n,
    2 * ((CASE WHEN o11 > 0 THEN o11 * ln(o11 / (r1 * k1 / nn)) ELSE 0 END)
       + (CASE WHEN o12 > 0 THEN o12 * ln(o12 / (r1 * k2 / nn)) ELSE 0 END)
       + (CASE WHEN o21 > 0 THEN o21 * ln(o21 / (r2 * k1 / nn)) ELSE 0 END)
       + (CASE WHEN o22 > 0 THEN o22 * ln(o22 / (r2 * k2 / nn)) ELSE 0 END)) AS llr
  FROM j
)
SELECT product, phrase, CAST(n AS BIGINT) AS n, llr FROM l WHERE llr >= 30
"""

COUNTRY_TERM_CONTRAST_SQL = f"""
WITH {_TOKENS_SQL},
bc AS (SELECT product, country, term, count(*) AS n FROM termed WHERE country IS NOT NULL GROUP BY ALL),
bp AS (SELECT product, term, sum(n) AS n_all FROM bc GROUP BY ALL),
tc AS (SELECT product, country, sum(n) AS t_country FROM bc GROUP BY ALL),
tp AS (SELECT product, sum(n) AS t_all FROM bc GROUP BY ALL),
j AS (
  SELECT bc.product, bc.country, bc.term, bc.n,
         bc.n::DOUBLE AS a, (n_all - bc.n)::DOUBLE AS b, (t_country - bc.n)::DOUBLE AS c,
         (t_all - t_country - (n_all - bc.n))::DOUBLE AS d
  FROM bc JOIN bp USING (product, term) JOIN tc USING (product, country) JOIN tp USING (product)
  WHERE bc.n >= 2
), l AS (
  SELECT *, a + b + c + d AS nn FROM j
)
SELECT * FROM (
SELECT product, country, term, n,
  2 * ((CASE WHEN a > 0 THEN a * ln(a * nn / ((a + b) * (a + c))) ELSE 0 END)
     + (CASE WHEN b > 0 THEN b * ln(b * nn / ((a + b) * (b + d))) ELSE 0 END)
     + (CASE WHEN c > 0 THEN c * ln(c * nn / ((c + d) * (a + c))) ELSE 0 END)
     + (CASE WHEN d > 0 THEN d * ln(d * nn / ((c + d) * (b + d))) ELSE 0 END)) AS llr
FROM l
WHERE a * (b + d) > b * (a + c)
) WHERE llr >= 10.83
"""
