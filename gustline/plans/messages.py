"""Reports over topic messages, and decoding messages into table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.functions.messages import (
    decode_envelope,
    decode_object,
    envelope_fields,
    member_text,
    message_shape,
    payload_text,
    quarantine_reason,
)
from gustline.functions.signals import pack_signals
from gustline.functions.time import parse_reading_time, utc_date
from gustline.plans.reports import labelled_hourly_average
from gustline.schemas import RAW_HEADERS


def decode_messages(messages: DataFrame) -> DataFrame:
    """One signals-table row per message; payloads that are not envelopes give nulls.

    Works on batch and streaming frames alike.
    """
    return messages.select(decode_envelope(payload_text("value")).alias("m")).select(*envelope_fields("m"))


def misrouted_readings(messages: DataFrame) -> DataFrame:
    """Signals-table rows from raw readings among the messages, as their envelopes would have given them.

    The run stamp is the message's own time. Texts are kept exactly; a member that is
    absent or JSON null gives a null value. Works on batch and streaming frames alike.
    """
    text, fields = payload_text("value"), T.StructType([T.StructField(h, T.StringType()) for h in RAW_HEADERS.values()])
    raw = messages.where(message_shape(text) == "raw").select("timestamp", decode_object(text, fields).alias("m"))
    lines = raw.select("timestamp", *[member_text("m", h).alias(c) for c, h in RAW_HEADERS.items()])
    signal_ts = parse_reading_time("date_time")
    return lines.select(utc_date(signal_ts).alias("signal_date"), signal_ts.alias("signal_ts"),
                        utc_date("timestamp").alias("create_date"), F.col("timestamp").alias("create_ts"), pack_signals().alias("signals"))


def message_texts(messages: DataFrame) -> DataFrame:
    """Messages as (topic, partition, offset, value_text), payloads read as UTF-8."""
    return messages.select("topic", "partition", "offset", F.col("value").cast("string").alias("value_text"))


def topic_partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, timestamp range and null payloads."""
    return (messages.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
                 F.count_if(F.col("value").isNull()).alias("null_values")))


def topic_shape_counts(messages: DataFrame) -> DataFrame:
    """Messages per topic and shape: envelope, raw or other."""
    return (messages.select("topic", message_shape(payload_text("value")).alias("shape"))
            .groupBy("topic", "shape").agg(F.count(F.lit(1)).alias("messages")))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Payloads held by two or more messages of one topic, with their copies.

    Grouping on the payload bytes aggregates partially before the shuffle, so
    a payload sent a billion times (an empty one, say) is one record per task.
    """
    return (messages.where(F.col("value").isNotNull())
            .groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_timestamp"))
            .where(F.col("copies") >= 2)
            .select("topic", F.col("value").cast("string").alias("value_text"), "copies", "first_timestamp"))


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not envelopes, with the reason: empty, not_json or not_envelope."""
    return (messages.select("partition", "offset", "timestamp",
                            F.col("value").cast("string").alias("value_text"),
                            quarantine_reason("value").alias("reason"))
            .where(F.col("reason").isNotNull()))


def envelopes_only(messages: DataFrame) -> DataFrame:
    """The messages that are envelopes (the complement of the quarantine)."""
    return messages.where(quarantine_reason("value").isNull())


def topic_labelled_hourly_average(messages: DataFrame, dimension: DataFrame) -> DataFrame:
    """Labelled hourly averages computed from envelope messages, without the table."""
    return labelled_hourly_average(decode_messages(messages), dimension)
