"""Incremental versions of scoring and the headline counts.

Every stream keeps its source progress (and aggregation state) in a
checkpoint folder, so a stop and restart neither loses nor repeats input.

* ``score_stream`` appends scored rows to its own Parquet table through
  the file sink, whose commit log makes each micro-batch land exactly once.
* Aggregating streams run in update mode and write each micro-batch's
  changed keys to ``<out>/batch_id=<n>``; a rerun of batch n overwrites the
  same folder. ``read_latest`` returns each key's newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repscope.operators.messages import decode_messages
from repscope.operators.scoring import Scorer, word_list_scorer
from repscope.plans.scoring import SCORED_COLUMNS
from repscope.session import is_folder, path_exists
from repscope.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, table: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a stream: a folder to which files are added, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, table):
        return reader.parquet(table)
    folder, _, name = table.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_log_stream(spark: SparkSession, table: str, max_files: int | None = None,
                    kafka_servers: str | None = None, topic: str = "youtube",
                    max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The comment log as a stream: a Kafka topic, or a Parquet table in the log's schema.

    ``max_files`` and ``max_offsets_per_trigger`` bound each micro-batch when catching up on a
    large backlog, so one batch never has to hold the whole retained log.
    """
    if kafka_servers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                  .option("subscribe", topic).option("startingOffsets", "earliest"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    return read_stream(spark, table, SCHEMAS["messages"], max_files)


def _run(writer, available_now: bool = True):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def score_stream(messages: DataFrame, out: str, checkpoint: str, scorer: Scorer = word_list_scorer,
                 available_now: bool = True):
    """Decode and score only new messages and append them to the table at ``out``."""
    scored = scorer(decode_messages(messages)).select(*SCORED_COLUMNS)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _run(writer, available_now)


def _versioned(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def run_versioned(aggregated: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    writer = (aggregated.writeStream.outputMode("update").foreachBatch(_versioned(out))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Each key's row from the newest micro-batch that changed it."""
    df = spark.read.parquet(out)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


def reputation_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("product").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("sentiment") == 1).alias("positive"),
        F.count_if(F.col("sentiment") == 0).alias("negative"))


def hourly_message_counts(messages: DataFrame) -> DataFrame:
    """Messages per product and UTC hour of log time; late rows still count (no watermark)."""
    decoded = decode_messages(messages)
    return (decoded.groupBy("product", F.window("timestamp", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def product_first_seen(messages: DataFrame) -> DataFrame:
    """Per product: its earliest message by (timestamp, partition, offset) and its message count."""
    decoded = decode_messages(messages).where(F.col("product").isNotNull())
    return decoded.groupBy("product").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.count(F.lit(1)).alias("messages"))


ALERT_SCHEMA = ("product STRING, first STRUCT<timestamp: TIMESTAMP, partition: INT, offset: BIGINT>, "
                "batch_id INT")


def run_new_products(messages: DataFrame, out: str, alerts: str, checkpoint: str,
                     available_now: bool = True):
    """Keep per-product first-seen rows current, and emit each product once to ``alerts``."""
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        # Written once and read back: the stateful aggregate runs a single time.
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        fresh = spark.read.schema(batch.schema).parquet(f"{out}/batch_id={batch_id}").select("product", "first")
        if path_exists(spark, alerts):
            earlier = (spark.read.schema(ALERT_SCHEMA).parquet(alerts)
                       .where(F.col("batch_id") < batch_id).select("product"))
            fresh = fresh.join(earlier, "product", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")

    writer = (product_first_seen(messages).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def flatten_first_seen(latest: DataFrame) -> DataFrame:
    return latest.select("product", F.col("first.timestamp").alias("first_ts"),
                         F.col("first.partition").alias("first_partition"),
                         F.col("first.offset").alias("first_offset"), "messages")
