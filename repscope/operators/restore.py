"""Products for old messages that name none, taken from messages sent at about the same time.

A run sends its messages within seconds, so an unnamed message belongs to the product of the named
one nearest in time. Each instant is decided once, among the distinct instants of its stretch of time and
the nearest named ones of the two stretches beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repscope.operators.messages import DECODED_MESSAGES_SQL, TOPIC, decode_messages


def restore_products(messages: DataFrame, seconds: int = 60) -> DataFrame:
    """Every unnamed message with the product of the nearest named one, null if none is within ``seconds``.

    Unnamed messages hold a JSON object without a product. Of equally near messages the earlier counts, then
    that of the smaller partition and offset. Named messages may lie in any partition; unnamed ones decide nothing.
    """
    decoded = decode_messages(messages, TOPIC, objects_only=True)
    unnamed = decoded.where(F.col("product").isNull())
    at, width = F.unix_micros("timestamp"), seconds * 1_000_000
    instants = (decoded.select(at.alias("at"), F.struct("partition", "offset", "product").alias("message"), F.col("product").isNull().alias("unnamed"))
                .groupBy("at").agg(F.min(F.when(~F.col("unnamed"), F.col("message"))).alias("message"), F.bool_or("unnamed").alias("asked"))
                .withColumn("stretch", F.floor(F.col("at") / width)))
    named = F.when(F.col("message").isNotNull(), F.struct("at", "message"))
    edges = instants.groupBy("stretch").agg(F.min(named).alias("first"), F.max(named).alias("last")).where(F.col("first").isNotNull())
    beside = (edges.select(F.inline(F.array(F.struct((F.col("stretch") - 1).alias("stretch"), F.col("first").alias("edge")),
                                            F.struct((F.col("stretch") + 1).alias("stretch"), F.col("last").alias("edge")))))
              .select("edge.at", "edge.message", F.lit(False).alias("asked"), "stretch"))
    upto = Window.partitionBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    nearest = instants.unionByName(beside).select(
        "at", "asked", F.last(named, ignorenulls=True).over(upto.orderBy("at")).alias("before"),
        F.last(named, ignorenulls=True).over(upto.orderBy(F.col("at").desc())).alias("after")).where("asked")
    back, ahead = F.col("at") - F.col("before.at"), F.col("after.at") - F.col("at")
    chosen = F.when(F.coalesce(back <= ahead, back.isNotNull()), F.when(back <= width, F.col("before.message.product"))) \
        .otherwise(F.when(ahead <= width, F.col("after.message.product")))
    return (unnamed.drop("product").withColumn("at", at).join(nearest.select("at", chosen.alias("product")), "at", "left")
            .select("partition", "offset", "product", "seq", "country", "updated_at", "text"))


# SQL (DuckDB) stating the result by comparing each unnamed message with all named ones near it.
RESTORE_PRODUCTS_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL}), objects AS (
  SELECT partition, "offset" FROM messages WHERE CASE WHEN json_valid(try(decode(value))) THEN json_type(try(decode(value))) = 'OBJECT' END
), unnamed AS (SELECT * FROM decoded SEMI JOIN objects USING (partition, "offset") WHERE product IS NULL
), near AS (
  SELECT u.partition, u."offset", n.product FROM unnamed u JOIN decoded n
  ON n.product IS NOT NULL AND n.timestamp BETWEEN u.timestamp - INTERVAL 60 SECOND AND u.timestamp + INTERVAL 60 SECOND
  QUALIFY row_number() OVER (PARTITION BY u.partition, u."offset"
                             ORDER BY abs(epoch_us(n.timestamp) - epoch_us(u.timestamp)), n.timestamp, n.partition, n."offset") = 1
)
SELECT partition, "offset", near.product, seq, country, updated_at, text FROM unnamed LEFT JOIN near USING (partition, "offset")
"""
