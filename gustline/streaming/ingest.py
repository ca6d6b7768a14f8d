"""Ingest: land envelope messages from the signals topic in the signals table.

One checkpointed stream per table. The file sink (or Delta) logs every batch
id, so a restart resumes where the checkpoint says and a replayed batch is not
written twice. Nothing is shuffled except in the payload-deduplicating
variant, whose state lives in the checkpoint.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.plans.messages import decode_messages, envelopes_only, misrouted_readings, quarantine_bad_messages
from gustline.schemas import SIGNALS_TOPIC
from gustline.session import path_exists, write_once
from gustline.sinks.tables import stream_to_table
from gustline.sources.tables import RECOVERED
from gustline.sources.topics import read_topic, stream_topic


def _after_backlog(messages: DataFrame, location: str, topic: str, checkpoint: str, fmt: str) -> DataFrame:
    """Only messages past the end that each partition of a message folder had at the first start.

    The ends are saved beside the checkpoint before anything is read, in one
    atomic step, and every later start uses the same ones. An empty topic saves
    no ends, so all that arrives later is ingested.
    """
    spark, path = messages.sparkSession, f"{checkpoint}.start"
    if not path_exists(spark, path):
        ends = read_topic(spark, location, topic, fmt).groupBy("partition").agg(F.max("offset").alias("end")).collect()
        write_once(spark, path, json.dumps({str(r.partition): r.end for r in ends}))
    ends = json.loads(spark.read.text(path, wholetext=True).first()[0])
    if not ends:
        return messages
    end = F.create_map(*(F.lit(x) for p, offset in ends.items() for x in (int(p), offset)))[F.col("partition")]
    return messages.where(end.isNull() | (F.col("offset") > end))


def ingest_signals(spark: SparkSession, topic_location: str, table_path: str, checkpoint: str, *,
                   topic: str = SIGNALS_TOPIC, starting: str = "latest", fmt: str = "parquet",
                   table_format: str = "parquet", fail_on_data_loss: bool = False,
                   once_per_payload: bool = False, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None, kafka_options: dict | None = None,
                   partition_by: list[str] | None = None) -> StreamingQuery:
    """Start the ingest stream and return its handle.

    starting: "latest" skips what the topic holds at the first start (the
    default, as a tailing consumer); "earliest" lands the whole topic.
    fail_on_data_loss=False keeps ingesting when unread input expired.
    once_per_payload lands a payload delivered several times once, keeping a
    digest of each payload already seen in the checkpoint's state store.
    partition_by (for example ["signal_date"]) lays the table out for
    partition pruning by date-filtered reports.
    """
    messages = stream_topic(spark, topic_location, topic, fmt=fmt, starting=starting,
                            fail_on_data_loss=fail_on_data_loss,
                            max_files_per_trigger=max_files_per_trigger, kafka_options=kafka_options)
    if starting == "latest" and fmt != "kafka":
        messages = _after_backlog(messages, topic_location, topic, checkpoint, fmt)
    if once_per_payload:
        digest = F.coalesce(F.sha2("value", 256), F.lit(""))
        messages = messages.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")
    rows = decode_messages(messages)
    return stream_to_table(rows, table_path, checkpoint, table_format, trigger, partition_by=partition_by)


def ingest_signals_with_quarantine(spark: SparkSession, topic_location: str, table_path: str,
                                   quarantine_path: str, checkpoint: str, *, topic: str = SIGNALS_TOPIC,
                                   starting: str = "earliest", fmt: str = "parquet",
                                   table_format: str = "parquet", trigger: dict | None = None,
                                   kafka_options: dict | None = None) -> list[StreamingQuery]:
    """Land envelopes in the table and divert other messages, with a reason, to a quarantine.

    Two streams over the same topic, each with its own checkpoint under
    `checkpoint`, so each output is exactly once and together they account
    for every message.
    """
    messages = stream_topic(spark, topic_location, topic, fmt=fmt, starting=starting,
                            kafka_options=kafka_options)
    if starting == "latest" and fmt != "kafka":
        messages = _after_backlog(messages, topic_location, topic, checkpoint, fmt)
    landed = stream_to_table(decode_messages(envelopes_only(messages)), table_path,
                             f"{checkpoint}/table", table_format, trigger)
    diverted = stream_to_table(quarantine_bad_messages(messages), quarantine_path,
                               f"{checkpoint}/quarantine", "parquet", trigger)
    return [landed, diverted]


def recover_misrouted_readings(spark: SparkSession, topic_location: str, table_path: str, checkpoint: str, *,
                               topic: str = SIGNALS_TOPIC, fmt: str = "parquet", table_format: str = "parquet",
                               trigger: dict | None = None, kafka_options: dict | None = None) -> StreamingQuery:
    """Land raw readings that were sent to the signals topic as proper rows of the signals table.

    Runs beside the ingest with a checkpoint of its own, from the oldest message on. A
    Delta table takes both streams; a file-sink folder has a single writer, so the rows then go
    to a folder beside it, which `read_signals_table` reads too.
    """
    messages = stream_topic(spark, topic_location, topic, fmt=fmt, starting="earliest", kafka_options=kafka_options)
    path = table_path if table_format == "delta" else table_path + RECOVERED
    return stream_to_table(misrouted_readings(messages), path, checkpoint, table_format, trigger)
