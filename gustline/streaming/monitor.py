"""Console monitors of the topics: decoded rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.numbers import is_number_text
from gustline.functions.signals import pack_signals
from gustline.functions.time import parse_reading_time, utc_date
from gustline.plans.messages import decode_messages, message_texts
from gustline.schemas import MEASURE_COLUMNS, RAW_HEADERS, RAW_TOPIC, SIGNAL_KEYS, SIGNALS_TOPIC
from gustline.sources.topics import stream_topic

# Fields of a raw message decoded as text: the CSV headers.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(h, T.StringType(), True) for h in RAW_HEADERS.values()])


def print_and_keep(stream: DataFrame, checkpoint: str, keep_path: str | None = None,
                   num_rows: int = 20, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch to the console in append mode; optionally keep its rows.

    Kept rows go to `keep_path/batch_id=N`, overwritten when a batch is
    replayed, so a restart does not repeat them.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not keep_path:
            batch.show(num_rows, truncate=False)
            return
        folder = f"{keep_path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        batch.sparkSession.read.schema(batch.schema).parquet(folder).show(num_rows, truncate=False)

    writer = stream.writeStream.outputMode("append").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def envelope_stream(spark: SparkSession, topic_location: str, topic: str = SIGNALS_TOPIC, fmt: str = "parquet",
                    starting: str = "earliest", kafka_options: dict | None = None) -> DataFrame:
    """The signals topic decoded into the five table columns, as a stream."""
    return decode_messages(stream_topic(spark, topic_location, topic, fmt=fmt, starting=starting,
                                        kafka_options=kafka_options))


def monitor_envelope_topic(spark: SparkSession, topic_location: str, checkpoint: str, *,
                           topic: str = SIGNALS_TOPIC, fmt: str = "parquet", keep_path: str | None = None,
                           trigger: dict | None = None, kafka_options: dict | None = None) -> StreamingQuery:
    """Print envelopes decoded into table columns, beside the ingest, with their own checkpoint."""
    rows = envelope_stream(spark, topic_location, topic, fmt, "earliest", kafka_options)
    return print_and_keep(rows, checkpoint, keep_path, trigger=trigger)


def replay_stream(spark: SparkSession, topic_location: str, topic: str, fmt: str = "parquet",
                  kafka_options: dict | None = None) -> DataFrame:
    """A topic from its oldest message as (topic, partition, offset, value_text)."""
    return message_texts(stream_topic(spark, topic_location, topic, fmt=fmt, starting="earliest",
                                      kafka_options=kafka_options))


def raw_text_stream(spark: SparkSession, topic_location: str, topic: str = RAW_TOPIC, fmt: str = "parquet",
                    kafka_options: dict | None = None) -> DataFrame:
    """Raw messages decoded into the five CSV fields as text."""
    messages = stream_topic(spark, topic_location, topic, fmt=fmt, starting="earliest", kafka_options=kafka_options)
    decoded = messages.select(F.from_json(F.col("value").cast("string"), RAW_TEXT_SCHEMA).alias("m"))
    return decoded.select(*[F.col("m").getField(h).alias(c) for c, h in RAW_HEADERS.items()])


def raw_typed_stream(spark: SparkSession, topic_location: str, topic: str = RAW_TOPIC, fmt: str = "parquet",
                     time_pattern: str = "dd MM yyyy HH:mm", kafka_options: dict | None = None) -> DataFrame:
    """Raw messages decoded with a UTC timestamp and four decimal(38,10) measures.

    Text that is not a plain decimal once trimmed (`1,5`, `n/a`) gives null.
    """
    texts = raw_text_stream(spark, topic_location, topic, fmt, kafka_options)
    number = lambda c: F.when(is_number_text(c), F.trim(c).try_cast("decimal(38,10)")).alias(c)
    return texts.select(parse_reading_time("date_time", time_pattern).alias("date_time"), *map(number, MEASURE_COLUMNS))


def typed_envelopes(typed: DataFrame, run_ts=None) -> DataFrame:
    """Envelopes built on the consumer side from typed raw rows: dates, stamps and a decimal map."""
    stamp = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    return typed.select(
        utc_date("date_time").alias("signal_date"), *MEASURE_COLUMNS,
        utc_date(stamp).alias("create_date"), stamp.alias("create_ts"),
        F.col("date_time").alias("signal_ts"),
        pack_signals(SIGNAL_KEYS).alias("signals"))
