"""Reports kept current while the signals table grows.

The batch reports are reused on streaming frames. Aggregations keep their
groups in the checkpoint's state store and write the full result after each
micro-batch. The distinct count is a streaming aggregation by reading time
(combined map-side, so a time shared by a third of all rows costs one record
per task) whose state is bounded by the number of distinct times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.numbers import finite_number
from gustline.functions.time import utc_day_start
from gustline.operators.readings import explode_signals
from gustline.session import list_folder
from gustline.plans.messages import decode_messages
from gustline.plans.reports import generation_indicator, hourly_signal_average, labelled_readings


def live_hourly_signal_average(table_stream: DataFrame) -> DataFrame:
    """Hourly averages per signal over every row that has arrived (complete or update mode)."""
    return hourly_signal_average(table_stream)


def reading_time_sightings(table_stream: DataFrame) -> DataFrame:
    """Per reading time, the first and last micro-batch time it was seen in.

    Inside a stream current_timestamp is the micro-batch's time, so in update
    mode a time emitted with first_seen == last_seen is new in that batch.
    """
    arrival = F.current_timestamp()
    return (table_stream.select("signal_ts", arrival.alias("arrival")).groupBy("signal_ts")
            .agg(F.min("arrival").alias("first_seen"), F.max("arrival").alias("last_seen")))


def start_daily_distinct_timestamps(table_stream: DataFrame, folder: str, checkpoint: str,
                                    trigger: dict | None = None) -> StreamingQuery:
    """Keep distinct reading times per UTC day current; write the full result after each batch.

    Each batch adds the day counts of its new reading times to the previous
    result and writes `folder/batch_id=N`. A replayed batch recomputes the
    same folder from the same predecessor, so restarts do not double count.
    A row arriving weeks late still counts in its own day.
    """
    def fold_in(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_times = (batch.where(F.col("first_seen") == F.col("last_seen"))
                     .groupBy(utc_day_start("signal_ts").alias("signal_date"))
                     .agg(F.count("signal_ts").alias("Distinct")))
        earlier = [int(n.split("=", 1)[1]) for n in list_folder(spark, folder) if n.startswith("batch_id=")]
        earlier = [i for i in earlier if i < batch_id]
        if earlier:
            previous = spark.read.parquet(f"{folder}/batch_id={max(earlier)}")
            new_times = (previous.unionByName(new_times).groupBy("signal_date")
                         .agg(F.sum("Distinct").alias("Distinct")))
        (new_times.select("signal_date", F.col("Distinct").cast("bigint").alias("Distinct"))
         .write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}"))

    writer = (reading_time_sightings(table_stream).writeStream.outputMode("update").foreachBatch(fold_in)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def _newest(counts: DataFrame) -> DataFrame:
    """Of counts per signal and time (`readings`, `total`), those of each signal's newest time, added up."""
    return (counts.groupBy("signal_name", "latest_signal_ts").agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"))
            .groupBy("signal_name").agg(F.max_by(F.struct("latest_signal_ts", "readings", "total"), "latest_signal_ts").alias("newest"))
            .select("signal_name", "newest.*"))


def start_signal_status(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                        num_rows: int = 100) -> StreamingQuery:
    """Keep a board of every signal's newest reading; print the rows that each batch changes.

    The board is the only state: one row per signal, written to `folder/batch_id=N` after
    every batch. Readings of a batch are counted before they are shuffled and merged into the
    board of the batch before, so the order of arrival doesn't matter, and a batch that is replayed
    after a restart gives the same board again. `signal_status` reads a board.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        board = _newest(batch.where("latest_signal_ts is not null").select("signal_name", "latest_signal_ts", F.lit(1).cast("long").alias("readings"), F.col("number").cast("double").alias("total")))
        earlier = [int(n.split("=", 1)[1]) for n in list_folder(spark, folder) if n.startswith("batch_id=")]
        before = spark.read.schema(board.schema).parquet(f"{folder}/batch_id={max(i for i in earlier if i < batch_id)}") if any(i < batch_id for i in earlier) else board.limit(0)
        _newest(board.unionByName(before)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        now = spark.read.schema(board.schema).parquet(f"{folder}/batch_id={batch_id}")
        signal_status(now.exceptAll(before)).show(num_rows, truncate=False)

    rows = explode_signals(decode_messages(messages), F.col("signal_ts").alias("latest_signal_ts"), outer=True)
    numbers = rows.select("signal_name", "latest_signal_ts", finite_number("signal_value").alias("number")).where("number is not null")
    writer = numbers.writeStream.outputMode("append").foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def signal_status(board: DataFrame) -> DataFrame:
    """A board as people read it: each signal's newest time, its number of readings then and their mean."""
    return board.select("signal_name", "latest_signal_ts", "readings", (F.col("total") / F.col("readings")).alias("avg_signal_value"))


def live_generation_indicator(message_stream: DataFrame) -> DataFrame:
    """Active-power bands straight from topic messages, appended as they arrive."""
    return generation_indicator(decode_messages(message_stream))


def live_labelled_readings(table_stream: DataFrame, dimension: DataFrame) -> DataFrame:
    """Labelled readings of newly landed rows; the dimension is a static broadcast lookup."""
    return labelled_readings(table_stream, dimension)
