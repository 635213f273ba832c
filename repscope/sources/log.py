"""The comment log as a source and a sink.

On a cluster with the Kafka connector the log is a topic; anywhere else it
is a folder of Parquet files in the same schema (key, value, topic,
partition, offset, timestamp, timestampType), which every reader here
accepts unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.operators.ordering import row_number_within
from repscope.sources.tables import SCHEMAS

LOG_SCHEMA = SCHEMAS["messages"]


def read_topic(spark: SparkSession, source: str, topic: str = "youtube",
               kafka_servers: str | None = None) -> DataFrame:
    """Bounded read of the whole retained log: a Kafka topic or a log-shaped folder."""
    if kafka_servers:
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return spark.read.schema(LOG_SCHEMA).parquet(source)


def write_topic(messages: DataFrame, target: str, topic: str = "youtube",
                partitions: int = 12, kafka_servers: str | None = None) -> None:
    """Publish (product, seq, key, value) messages.

    To Kafka only key and value are sent. To a folder, each product's
    messages go to one log partition (so they stay in order, as a keyed
    producer would place them) and get consecutive offsets there; offsets
    are numbered over ranges, so a large partition is not one task.
    """
    if kafka_servers:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
        return
    placed = messages.withColumn(
        "partition", F.pmod(F.xxhash64(F.coalesce("product", F.lit(""))), F.lit(partitions)).cast("int"))
    numbered = row_number_within(placed, ["partition"], [F.col("product"), F.col("seq")], "_n")
    (numbered.withColumn("offset", (F.col("_n") - 1).cast("bigint"))
     .select("key", "value", F.lit(topic).alias("topic"), "partition", "offset",
             F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
     .write.mode("errorifexists").parquet(target))
