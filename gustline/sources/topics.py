"""Message topics, read in batch or as a stream.

A topic lives either on a Kafka cluster (`fmt="kafka"`, `location` holding the
bootstrap servers) or, by default, in a folder of Parquet files holding the
Kafka source's columns (key, value, topic, partition, offset, timestamp,
timestampType), which Spark's file source streams file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.schemas import TOPIC_MESSAGES
from gustline.session import stream_location


def _kafka_topics(topic: str | None) -> dict[str, str]:
    """What to subscribe to: one topic, or all of the cluster."""
    return {"subscribe": topic} if topic else {"subscribePattern": ".*"}


def read_topic(spark: SparkSession, location: str, topic: str | None = None, fmt: str = "parquet",
               kafka_options: dict | None = None) -> DataFrame:
    """All messages a topic holds, as a batch DataFrame."""
    if fmt == "kafka":
        df = (spark.read.format("kafka").option("kafka.bootstrap.servers", location)
              .options(**_kafka_topics(topic)).option("startingOffsets", "earliest")
              .options(**(kafka_options or {})).load())
        return df
    df = spark.read.format(fmt).schema(TOPIC_MESSAGES).load(location)
    return df if topic is None else df.where(F.col("topic") == topic)


def stream_topic(spark: SparkSession, location: str, topic: str | None = None, fmt: str = "parquet",
                 starting: str = "earliest", fail_on_data_loss: bool = False,
                 max_files_per_trigger: int | None = None, kafka_options: dict | None = None) -> DataFrame:
    """A topic as a streaming DataFrame of messages.

    With Kafka, `starting` and `fail_on_data_loss` map to the connector's
    startingOffsets and failOnDataLoss. With a message folder, expired input
    is tolerated through ignoreMissingFiles, and starting at the end is done by
    the ingest job, which marks the backlog as read on its first start.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", location)
                  .options(**_kafka_topics(topic)).option("startingOffsets", starting)
                  .option("failOnDataLoss", str(fail_on_data_loss).lower())
                  .options(**(kafka_options or {})))
        return reader.load()
    reader = spark.readStream.format(fmt).schema(TOPIC_MESSAGES)
    if not fail_on_data_loss:
        reader = reader.option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, options = stream_location(spark, location)
    df = reader.options(**options).load(folder)
    return df if topic is None else df.where(F.col("topic") == topic)
