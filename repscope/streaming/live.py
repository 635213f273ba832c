"""Current verdicts from the comment topic, counting each comment once.

The stream's state remembers the digest of every comment seen, spread over all tasks
whatever the product, so a comment sent again is dropped however late it comes. Comments
are scored before they are dealt out; texts never leave the task that reads them. Each
trigger adds its counts, one row per product and country, to a new version of the
verdict table. A trigger that is repeated after a failure finds its version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.operators.messages import DECODED_MESSAGES_SQL, decode_messages
from repscope.operators.reports import verdict_color
from repscope.operators.scoring import Scorer, word_list_scored_sql, word_list_scorer
from repscope.sources import versions

_COUNTS = ["comments", "positive", "negative", "unscored"]
_TABLE = "product STRING, country STRING, " + ", ".join(f"{c} BIGINT" for c in _COUNTS)


def distinct_comments(messages: DataFrame, scorer: Scorer = word_list_scorer) -> DataFrame:
    """Scored messages with a product, those equal in product, country, updated_at and text only once.

    Works on streams, where the digests of all comments stay in the state.
    """
    # JSON keeps null, empty text and the borders between fields apart.
    same = F.to_json(F.struct("product", "country", "updated_at", "text"), {"ignoreNullFields": "false"})
    decoded = decode_messages(messages).where(F.col("product").isNotNull())
    return (scorer(decoded).select("product", "country", "sentiment", F.unhex(F.sha2(same, 256)).alias("digest"))
            .dropDuplicates(["digest"]).drop("digest"))


def _counted(comments: DataFrame) -> DataFrame:
    return comments.groupBy("product", "country").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(F.col("sentiment") == 1).alias("positive"),
        F.count_if(F.col("sentiment") == 0).alias("negative"), F.count_if(F.col("sentiment").isNull()).alias("unscored"))


def follow_comments(messages: DataFrame, folder: str, scorer: Scorer = word_list_scorer, available_now: bool = True):
    """Keep the verdict table in ``folder`` current while ``messages``, a stream, arrives.

    ``folder`` also has the stream's progress and state: another call with it goes on where
    the last one stopped, and must read the same stream. Returns the streaming query, which has
    ended if ``available_now`` (all that is there now, then stop).
    """
    spark, table = messages.sparkSession, f"{folder}/verdicts"

    def add(batch: DataFrame, batch_id: int) -> None:
        if versions.latest(spark, table)[0] > batch_id:
            # These counts were published before the stream stopped; its state still needs the comments.
            batch.write.format("noop").mode("overwrite").save()
            return
        # The batch belongs to the stream's own session.
        before = batch.sparkSession.createDataFrame([], _TABLE)
        if path := versions.latest(spark, table)[1]:
            before = batch.sparkSession.read.schema(_TABLE).parquet(path)
        total = before.unionByName(_counted(batch)).groupBy("product", "country").agg(*[F.sum(c).alias(c) for c in _COUNTS])
        versions.publish(total, table, batch_id + 1)

    writer = distinct_comments(messages, scorer).writeStream.outputMode("append").foreachBatch(add) \
        .option("checkpointLocation", f"{folder}/checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def current_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest verdicts: counts and color for each product and country, null and unknown ones included."""
    found = versions.read_version(spark, f"{folder}/verdicts", _TABLE)
    return found.withColumn("color", verdict_color(F.col("positive"), F.col("negative")))


# SQL (DuckDB) stating the expected verdicts of all messages at once.
LIVE_REPUTATION_SQL = f"""
WITH comments AS (
  SELECT DISTINCT product, country, updated_at, text, sentiment FROM ({word_list_scored_sql(DECODED_MESSAGES_SQL)}) WHERE product IS NOT NULL
)
SELECT product, country, count(*) AS comments, count(*) FILTER (sentiment = 1) AS positive,
       count(*) FILTER (sentiment = 0) AS negative, count(*) FILTER (sentiment IS NULL) AS unscored,
       CASE WHEN count(*) FILTER (sentiment = 1) > count(*) FILTER (sentiment = 0) THEN 'green' ELSE 'red' END AS color
FROM comments GROUP BY ALL
"""
