"""URL filter: rules for hosts and paths, and a learned verdict for all other URLs.

The learned part is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs. All steps are SQL functions and
Spark ML transformers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.llm.sampling import table

#: (host, path, verdict): a rule holds for its host and all subdomains, for paths that begin with its path.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))

#: Made-up URLs of the kinds to keep (0) and to leave out (1).
LABELLED = (
    ("https://news.example.org/en/science/2024/water-on-mars", 0), ("https://www.library.example.org/books/history.html", 0),
    ("https://docs.example.net/guide/install", 0), ("https://blog.garden.example.net/de/rosen-schneiden", 0),
    ("https://school.example.edu/courses/algebra/", 0), ("https://wiki.example.org/wiki/Photosynthesis", 0),
    ("https://recipes.example.net/en/12213/lentil-soup", 0), ("https://museum.example.org/fr/collections", 0),
    ("https://forum.example.net/threads/bicycle-repair.html", 0), ("https://city.example.org/es/noticias/2023", 0),
    ("https://journal.example.org/articles/1999/4/12", 0), ("https://weather.example.net/en/forecast", 0),
    ("https://m.travel.example.org/de/35296.html", 0), ("https://health.example.org/en/31318/vaccines", 0),
    ("https://radio.example.net/en/20117", 0), ("https://parliament.example.org/debates/2021/", 0),
    ("https://m.theatre.example.net/en/627/", 0), ("https://rivers.example.org/en/584", 0),
    ("https://www.thornhill.example.net/de/786/", 0), ("https://blog.weather-station.example.org/fr/901.html", 0),
    ("https://thatcher.example.net/en/4821", 0), ("https://stations.example.org/es/77/", 0),
    ("https://m.popads.example.org/en/44", 1), ("http://www.clickads.example.net/de/830/", 1),
    ("https://bannerads.example.net/click?id=1", 1), ("https://ads.example.org/banner/728x90", 1),
    ("https://casino-bonus.example.net/free-spins", 1), ("https://best-casino.example.org/en/slots/win", 1),
    ("https://track.example.net/pixel/redirect", 1), ("https://pills-discount.example.org/buy-now", 1),
    ("https://xxx-videos.example.net/adult/free", 1), ("https://adult-cams.example.org/live", 1),
    ("https://click-tracker.example.net/out/track", 1), ("https://payday-loans.example.org/apply-now", 1),
    ("https://free-download-crack.example.net/keygen", 1), ("https://porn-tube.example.org/xxx", 1),
    ("https://poker-bets.example.net/bonus/casino", 1), ("https://adserver.example.org/ads/popup", 1),
    ("https://spam-links.example.net/seo/backlinks-buy", 1), ("https://replica-watches.example.org/cheap/buy", 1),
)
#: Lengths of n-grams and buckets that they are hashed to.
SIZES, BUCKETS = (3, 4, 5), 1 << 14


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: str) -> tuple[Column, Column]:
    """Host in lower case and path; both are empty if the URL is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return _lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, else null; of equally long ones the first."""
    def fits(rule: tuple) -> Column:
        return ((host == rule[0]) | host.endswith("." + rule[0])) & path.startswith(rule[1])
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    named = [F.when(fits(r), F.struct(F.lit(r[0] + r[1]).alias("rule"), F.lit(r[2]).alias("verdict"))) for r in ordered]
    return F.coalesce(*named, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, with numbers as one sign and the ends marked."""
    text = F.concat(F.lit("^"), F.regexp_replace(F.concat(host, _lower(path)), "[0-9]+", "0"), F.lit("$"))
    return reduce(F.concat, [F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1))),
                                         lambda i, n=n: text.substr(i, F.lit(n))) for n in SIZES])


def learn(labelled: DataFrame) -> PipelineModel:
    """Fit the regression on (url, label), where label 1 is to be blocked."""
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
    rows = hashing.transform(labelled.select(F.col("label").cast("double"), _grams(*url_parts("url")).alias("grams")))
    return PipelineModel([hashing, LogisticRegression(regParam=0.001, maxIter=50).fit(rows)])


def judge(pages: DataFrame, model: PipelineModel, rules: tuple = RULES) -> DataFrame:
    """Judge each page's URL: page_id, host, path, rule, verdict (allow or block) and score.

    The verdict is the rule's, or else ``block`` where the model's probability (score) is
    at least 0.5. Null URLs are judged as empty ones. Each row is judged for itself.
    """
    host, path = url_parts("url")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("found"),
                       _grams(F.col("host"), F.col("path")).alias("grams"))
    score = vector_to_array("probability")[1]
    return model.transform(rows).select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("score"))


def page_verdicts(spark: SparkSession, data_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Verdicts on all pages' URLs by the default rules and ``labelled`` URLs (url, label), by default ``LABELLED``."""
    if labelled is None:
        rows = ", ".join(f"('{url}', {label})" for url, label in LABELLED)
        labelled = spark.sql(f"SELECT * FROM VALUES {rows} AS labelled(url, label)")
    return judge(table(spark, data_dir, "pages"), learn(labelled))
