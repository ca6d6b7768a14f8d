"""End-to-end batch jobs: publish CSV readings to topics, backfill, curate and maintain the signals table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gustline.functions.signals import canonical_signals
from gustline.functions.time import utc_date
from gustline.operators.typed_readings import MEASURES, distinct_readings, typed_rows
from gustline.plans.publishing import backfill_rows, envelope_messages, raw_messages
from gustline.schemas import RAW_TOPIC, SIGNALS_COLUMNS, SIGNALS_TABLE, SIGNALS_TOPIC
from gustline.session import rename_folder
from gustline.sinks.tables import append_table, write_table
from gustline.sinks.topics import publish
from gustline.sources.readings import read_raw_readings


def publish_raw_readings(spark: SparkSession, csv_path: str, topic_location: str, *, topic: str = RAW_TOPIC,
                         fmt: str = "parquet", csv_format: str = "csv", kafka_options: dict | None = None) -> None:
    """Publish every CSV line unchanged as one JSON message; return after one pass."""
    raw = read_raw_readings(spark, csv_path, csv_format)
    publish(raw_messages(raw), topic_location, topic, fmt=fmt, kafka_options=kafka_options)


def publish_envelopes(spark: SparkSession, csv_path: str, topic_location: str, *, topic: str = SIGNALS_TOPIC,
                      run_ts: dt.datetime | str | None = None, fmt: str = "parquet", csv_format: str = "csv",
                      kafka_options: dict | None = None) -> None:
    """Publish each CSV line as an envelope message, all stamped with one run time."""
    raw = read_raw_readings(spark, csv_path, csv_format)
    publish(envelope_messages(raw, run_ts), topic_location, topic, fmt=fmt, kafka_options=kafka_options)


def backfill_signals_from_csv(spark: SparkSession, csv_path: str, table_path: str, *,
                              run_ts: dt.datetime | str | None = None, table_format: str = "parquet",
                              csv_format: str = "csv", partition_by: list[str] | None = None) -> None:
    """Append CSV lines to the signals table as envelope rows, without a topic."""
    raw = read_raw_readings(spark, csv_path, csv_format)
    append_table(backfill_rows(raw, run_ts), table_path, table_format, partition_by)


def curate_signals_table(table: DataFrame, readings_path: str, quarantine_path: str, table_format: str = "parquet") -> None:
    """Write the readings of the signals table once each, typed, and the rows without one to a quarantine.

    A measure missing under its short name is looked up under its CSV header. Rows without a time
    or without any number are set aside unchanged. The readings are partitioned by
    `reading_date`; their `copies` and the rows set aside add up to the rows of the table.
    """
    some_number = F.coalesce(*MEASURES.values()).isNotNull()
    rows = typed_rows(table, *SIGNALS_COLUMNS, header_fallback=True).withColumn("usable", F.col("signal_ts").isNotNull() & some_number)
    readings = distinct_readings(rows.where("usable")).select(
        utc_date("signal_ts").alias("reading_date"), "signal_ts", *MEASURES.values(), "first_create_ts", "last_create_ts", "copies")
    write_table(readings, readings_path, table_format, ["reading_date"])
    write_table(rows.where("not usable").select(*SIGNALS_COLUMNS), quarantine_path, table_format)


def partition_signals_table(table: DataFrame, path: str) -> DataFrame:
    """Write the signals table partitioned by its stored signal_date and return it, read back."""
    write_table(table, path, partition_by=["signal_date"])
    return table.sparkSession.read.schema(SIGNALS_TABLE).parquet(path).select(*SIGNALS_COLUMNS)


def _hashed(table: DataFrame) -> DataFrame:
    """`table` with two hashes of each row, `hash_1` and `hash_2`."""
    entries = F.to_json(canonical_signals("signals"), {"ignoreNullFields": "false"})  # tells null, empty and null-valued maps apart
    times = [x for c in SIGNALS_COLUMNS[:-1] for x in (F.col(c), F.col(c).isNull())]  # a hash skips nulls
    values = [*times, F.coalesce(entries, F.lit("-"))]
    return table.withColumns({f"hash_{seed}": F.xxhash64(F.lit(seed), *values) for seed in (1, 2)})


def _sums() -> list[Column]:
    """Number of hashed rows and sums of their hashes: equal for tables that hold the same rows in any order."""
    return [F.count(F.lit(1)).alias("rows"), *[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("hash_1", "hash_2")]]


def _contents(table: DataFrame) -> tuple:
    """The sums of a table, for which it is read once."""
    return tuple(_hashed(table).agg(*_sums()).first())


def compact_signals_table(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Rewrite the files of a signals table as fewer, larger ones under `new_path`, ordered by reading time.

    The new files are written beside `new_path` and checked against the old ones; only then
    are they moved there in one step. The old files are left alone, so readers can
    change over at any time. Spark sizes the files by its advisory partition size.
    The old rows are summed up while they are copied, so the check as a rule reads only the new files.
    Rows that an ingest appends meanwhile are not in the copy; the check would then fail.
    """
    old = spark.read.schema(SIGNALS_TABLE).parquet(table_path).select(*SIGNALS_COLUMNS)
    staged = f"{new_path}.staged"
    days = F.coalesce(F.unix_date(utc_date("signal_ts")), F.lit(-1))
    copied = Observation()
    rows = _hashed(old).observe(copied, *_sums()).drop("hash_1", "hash_2")
    write_table(rows.withColumn("__day", days).hint("rebalance", "__day").sortWithinPartitions("signal_ts").drop("__day"), staged)
    new = _contents(spark.read.schema(SIGNALS_TABLE).parquet(staged))
    # Spark has no sums of an empty table, and adds up rows twice that it read again after losing an executor
    same = new[0] > 0 and new == tuple(copied.get.values())
    if not same and new != _contents(old):
        raise RuntimeError(f"rows of {staged} differ from those of {table_path}")
    rename_folder(spark, staged, new_path)
