"""Publishing messages to a topic, one message per row, at least once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.schemas import TOPIC_MESSAGES
from gustline.session import list_folder


def _next_offset(spark: SparkSession, location: str, fmt: str) -> int:
    """The offset after the highest that a message folder holds."""
    if not list_folder(spark, location):
        return 0
    last = spark.read.format(fmt).schema(TOPIC_MESSAGES).load(location).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def publish(messages: DataFrame, location: str, topic: str, fmt: str = "parquet",
            partitions: int = 4, kafka_options: dict | None = None) -> None:
    """Write (key, value) rows as messages on `topic` and return when done.

    With Kafka the broker assigns partitions and offsets. A message folder is
    appended one Parquet file per task: partition is the task's slot among
    `partitions`, offset a unique id that grows within the task
    and from one publish to the next, and the
    timestamp the run's time, so the folder reads back like a Kafka source.
    """
    key = F.col("key").cast("binary")
    value = F.col("value").cast("binary")
    if fmt == "kafka":
        (messages.select(key.alias("key"), value.alias("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", location).option("topic", topic)
         .options(**(kafka_options or {})).save())
        return
    (messages.select(
        key.alias("key"), value.alias("value"), F.lit(topic).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + _next_offset(messages.sparkSession, location, fmt)).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
     .write.mode("append").format(fmt).save(location))
