"""Named queries over a folder of tables.

Each function takes a SparkSession and a folder holding the tables as
`<name>.parquet` (raw_readings, topic_messages, signal_records, signal_names)
and returns a DataFrame; nothing is collected. Jobs that write (quarantines,
rewritten tables, streams) write under a new folder in the session's
checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline import jobs
from gustline.operators import readings as long_readings
from gustline.plans import audits, energy, expectations, messages, reports
from gustline.schemas import SIGNALS_TOPIC
from gustline.session import run_folder
from gustline.sinks.tables import stream_to_table, stream_versions, write_table
from gustline.sources.readings import read_raw_readings
from gustline.sources import tables as table_sources
from gustline.sources.topics import read_topic, stream_topic
from gustline.streaming import ingest, live, monitor
from gustline.streaming.common import AVAILABLE_NOW, latest_version, run_to_end, stream_table


# Functions below that locate or load a table rather than answer a query.
TABLE_HELPERS = ("table_path", "signal_records", "signal_names", "raw_readings", "topic_messages")


def table_path(base_dir: str, name: str) -> str:
    """Where a named table lives under `base_dir`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def signal_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_sources.read_signals_table(spark, table_path(base_dir, "signal_records"))


def signal_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_sources.read_signal_names(spark, table_path(base_dir, "signal_names"))


def raw_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw_readings(spark, table_path(base_dir, "raw_readings"), fmt="parquet")


def topic_messages(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    return read_topic(spark, table_path(base_dir, "topic_messages"), topic)


# Reports over the signals table.

def daily_distinct_timestamps(spark, base_dir):
    return reports.daily_distinct_timestamps(signal_records(spark, base_dir))


def approx_daily_distinct_timestamps(spark, base_dir):
    return reports.approx_daily_distinct_timestamps(signal_records(spark, base_dir))


def hourly_signal_average(spark, base_dir):
    return reports.hourly_signal_average(signal_records(spark, base_dir))


def labelled_hourly_average(spark, base_dir):
    return reports.labelled_hourly_average(signal_records(spark, base_dir), signal_names(spark, base_dir))


def labelled_readings(spark, base_dir):
    return reports.labelled_readings(signal_records(spark, base_dir), signal_names(spark, base_dir))


def generation_indicator(spark, base_dir):
    return reports.generation_indicator(signal_records(spark, base_dir))


def generation_band_counts(spark, base_dir):
    return reports.generation_band_counts(signal_records(spark, base_dir))


def daily_generation_band_counts(spark, base_dir):
    return reports.daily_generation_band_counts(signal_records(spark, base_dir))


def daily_signal_average(spark, base_dir):
    return reports.daily_signal_average(signal_records(spark, base_dir))


def date_hour_signal_average(spark, base_dir):
    return reports.date_hour_signal_average(signal_records(spark, base_dir))


def monthly_signal_average(spark, base_dir):
    return reports.monthly_signal_average(signal_records(spark, base_dir))


def signal_summary(spark, base_dir):
    return reports.signal_summary(signal_records(spark, base_dir))


def power_curve_by_wind_speed(spark, base_dir, width: float = 0.5):
    return reports.power_curve_by_wind_speed(signal_records(spark, base_dir), width)


def daily_missing_slots(spark, base_dir):
    return reports.daily_missing_slots(signal_records(spark, base_dir))


def signals_wide(spark, base_dir):
    return reports.signals_wide(signal_records(spark, base_dir))


def hourly_average_pivot(spark, base_dir):
    return reports.hourly_average_pivot(signal_records(spark, base_dir), signal_names(spark, base_dir))


def unmapped_signals(spark, base_dir):
    return reports.unmapped_signals(signal_records(spark, base_dir), signal_names(spark, base_dir))


def preview_rows(spark, base_dir, n: int = 20):
    return reports.preview_rows(signal_records(spark, base_dir), n)


def explode_signals(spark, base_dir):
    return long_readings.explode_signals(signal_records(spark, base_dir), "signal_ts")


def read_signals_table(spark, base_dir):
    return signal_records(spark, base_dir)


def regular_signal_series(spark, base_dir):
    return reports.regular_signal_series(signal_records(spark, base_dir))


def wind_rose(spark, base_dir):
    return reports.wind_rose(signal_records(spark, base_dir))


def hourly_signal_average_by_partition_day(spark, base_dir, first_day: str | None = None, last_day: str | None = None):
    """Write the signals table partitioned by its date and average each day and hour of that table."""
    table = jobs.partition_signals_table(signal_records(spark, base_dir), run_folder(spark, "signals_by_day"))
    return reports.hourly_signal_average_by_partition_day(table, first_day, last_day)


def monthly_energy_report(spark, base_dir):
    return energy.monthly_energy_report(signal_records(spark, base_dir))


def daily_energy_revisions(spark, base_dir):
    return energy.daily_energy_revisions(signal_records(spark, base_dir))


def power_shortfall_periods(spark, base_dir, ratio: float = 0.9):
    return energy.power_shortfall_periods(signal_records(spark, base_dir), ratio)


def score_expected_power(spark, base_dir, split: str = "2018-11-01T00:00:00Z"):
    return expectations.score_expected_power(signal_records(spark, base_dir), split)


def forecast_hourly_power(spark, base_dir, first_day: str = "2018-11-01"):
    return expectations.forecast_hourly_power(signal_records(spark, base_dir), first_day)


def abnormal_power_readings(spark, base_dir):
    return expectations.abnormal_power_readings(signal_records(spark, base_dir))


def curate_signals_table(spark, base_dir):
    """Write the typed readings and the quarantine of unusable rows; return the readings."""
    run = run_folder(spark, "curated")
    jobs.curate_signals_table(signal_records(spark, base_dir), f"{run}/readings", f"{run}/quarantine")
    readings = spark.read.parquet(f"{run}/readings")
    return readings.select("reading_date", *[c for c in readings.columns if c != "reading_date"])


# Audits.

def producer_run_summary(spark, base_dir):
    return audits.producer_run_summary(signal_records(spark, base_dir))


def arrival_lag_distribution(spark, base_dir):
    return audits.arrival_lag_distribution(signal_records(spark, base_dir))


def signal_date_mismatch(spark, base_dir):
    return audits.signal_date_mismatch(signal_records(spark, base_dir))


def duplicate_signal_records(spark, base_dir):
    return audits.duplicate_signal_records(signal_records(spark, base_dir))


def dedup_signal_records(spark, base_dir):
    """Write the deduplicated table as a new folder and return it, read back."""
    out = run_folder(spark, "signal_records_dedup")
    write_table(audits.dedup_signal_records(signal_records(spark, base_dir)), out)
    return table_sources.read_signals_table(spark, out)


def invalid_signal_records(spark, base_dir):
    """Write failing rows with their reason to a quarantine folder and return them."""
    out = run_folder(spark, "signal_records_quarantine")
    write_table(audits.invalid_signal_records(signal_records(spark, base_dir)), out)
    return spark.read.parquet(out)


def invalid_raw_readings(spark, base_dir):
    """Write failing raw lines with their reason to a quarantine folder and return them."""
    out = run_folder(spark, "raw_readings_quarantine")
    write_table(audits.invalid_raw_readings(raw_readings(spark, base_dir)), out)
    return spark.read.parquet(out)


def parse_event_time(spark, base_dir):
    return audits.parse_event_time(raw_readings(spark, base_dir))


def csv_daily_distinct_timestamps(spark, base_dir):
    return audits.csv_daily_distinct_timestamps(raw_readings(spark, base_dir))


def csv_labelled_hourly_average(spark, base_dir):
    return audits.csv_labelled_hourly_average(raw_readings(spark, base_dir), signal_names(spark, base_dir))


def reconcile_daily_coverage(spark, base_dir):
    return audits.reconcile_daily_coverage(raw_readings(spark, base_dir), signal_records(spark, base_dir))


# Topic reports.

def topic_partition_summary(spark, base_dir):
    return messages.topic_partition_summary(topic_messages(spark, base_dir))


def topic_shape_counts(spark, base_dir):
    return messages.topic_shape_counts(topic_messages(spark, base_dir))


def redelivered_messages(spark, base_dir):
    return messages.redelivered_messages(topic_messages(spark, base_dir))


def quarantine_bad_messages(spark, base_dir):
    """Write non-envelope messages with their reason to a quarantine folder and return them."""
    out = run_folder(spark, "topic_quarantine")
    write_table(messages.quarantine_bad_messages(topic_messages(spark, base_dir, SIGNALS_TOPIC)), out)
    return spark.read.parquet(out)


def topic_labelled_hourly_average(spark, base_dir):
    return messages.topic_labelled_hourly_average(topic_messages(spark, base_dir, SIGNALS_TOPIC),
                                                  signal_names(spark, base_dir))


# Streams over the topic table and the signals table, run until all input is read.

def ingest_signals_backfill(spark, base_dir):
    """Stream the whole signals topic from its oldest offset into a new table."""
    run = run_folder(spark, "ingest_backfill")
    q = ingest.ingest_signals(spark, table_path(base_dir, "topic_messages"), f"{run}/table",
                              f"{run}/checkpoint", starting="earliest", trigger=AVAILABLE_NOW)
    run_to_end(q)
    return table_sources.read_signals_table(spark, f"{run}/table")


def ingest_signals_once(spark, base_dir):
    """Stream the signals topic into a new table, landing each distinct payload once."""
    run = run_folder(spark, "ingest_once")
    q = ingest.ingest_signals(spark, table_path(base_dir, "topic_messages"), f"{run}/table",
                              f"{run}/checkpoint", starting="earliest", once_per_payload=True,
                              trigger=AVAILABLE_NOW)
    run_to_end(q)
    return table_sources.read_signals_table(spark, f"{run}/table")


def ingest_signals_with_quarantine(spark, base_dir):
    """Stream envelopes into a new table and other messages into a quarantine; return the table."""
    run = run_folder(spark, "ingest_quarantine")
    for q in ingest.ingest_signals_with_quarantine(
            spark, table_path(base_dir, "topic_messages"), f"{run}/table", f"{run}/quarantine",
            f"{run}/checkpoint", trigger=AVAILABLE_NOW):
        run_to_end(q)
    return table_sources.read_signals_table(spark, f"{run}/table")


def recover_misrouted_readings(spark, base_dir):
    """Stream raw readings out of the signals topic into a new signals table."""
    run = run_folder(spark, "recovered")
    run_to_end(ingest.recover_misrouted_readings(spark, table_path(base_dir, "topic_messages"), f"{run}/table",
                                                 f"{run}/checkpoint", trigger=AVAILABLE_NOW))
    return table_sources.read_signals_table(spark, f"{run}/table")


def live_signal_status(spark, base_dir):
    """Stream the signals topic into a board of every signal's newest reading; return the last board."""
    run = run_folder(spark, "signal_status")
    source = stream_topic(spark, table_path(base_dir, "topic_messages"), SIGNALS_TOPIC)
    run_to_end(live.start_signal_status(source, f"{run}/board", f"{run}/checkpoint", trigger=AVAILABLE_NOW))
    return live.signal_status(latest_version(spark, f"{run}/board"))


def monitor_envelope_topic(spark, base_dir):
    """Print decoded envelopes batch by batch and return every row printed."""
    run = run_folder(spark, "monitor_envelopes")
    q = monitor.monitor_envelope_topic(spark, table_path(base_dir, "topic_messages"), f"{run}/checkpoint",
                                       keep_path=f"{run}/rows", trigger=AVAILABLE_NOW)
    run_to_end(q)
    return spark.read.parquet(f"{run}/rows").drop("batch_id")


def replay_topic(spark, base_dir, topic: str = SIGNALS_TOPIC):
    """Replay one topic from its oldest message into a folder and return it."""
    run = run_folder(spark, "replay")
    rows = monitor.replay_stream(spark, table_path(base_dir, "topic_messages"), topic)
    run_to_end(stream_to_table(rows, f"{run}/rows", f"{run}/checkpoint", trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/rows")


def stream_generation_indicator(spark, base_dir):
    """Band active power straight from the signals topic, appended as messages arrive."""
    run = run_folder(spark, "live_bands")
    source = stream_topic(spark, table_path(base_dir, "topic_messages"), SIGNALS_TOPIC)
    q = stream_to_table(live.live_generation_indicator(source), f"{run}/rows", f"{run}/checkpoint",
                        trigger=AVAILABLE_NOW)
    run_to_end(q)
    return spark.read.parquet(f"{run}/rows")


def stream_labelled_readings(spark, base_dir):
    """Label readings of the signals table read as a stream; the dimension is static."""
    run = run_folder(spark, "live_labels")
    source = stream_table(spark, table_path(base_dir, "signal_records"))
    q = stream_to_table(live.live_labelled_readings(source, signal_names(spark, base_dir)), f"{run}/rows",
                        f"{run}/checkpoint", trigger=AVAILABLE_NOW)
    run_to_end(q)
    return spark.read.parquet(f"{run}/rows")


def stream_hourly_signal_average(spark, base_dir):
    """Keep hourly averages in streaming state; return the result after the last batch."""
    run = run_folder(spark, "live_hourly")
    source = stream_table(spark, table_path(base_dir, "signal_records"))
    q = stream_versions(live.live_hourly_signal_average(source), f"{run}/result", f"{run}/checkpoint",
                        trigger=AVAILABLE_NOW)
    run_to_end(q)
    return latest_version(spark, f"{run}/result")


def stream_daily_distinct_timestamps(spark, base_dir):
    """Keep distinct reading times per day in streaming state; return the latest result."""
    run = run_folder(spark, "live_daily_distinct")
    source = stream_table(spark, table_path(base_dir, "signal_records"))
    q = live.start_daily_distinct_timestamps(source, f"{run}/result", f"{run}/checkpoint", trigger=AVAILABLE_NOW)
    run_to_end(q)
    return latest_version(spark, f"{run}/result").select("signal_date", "Distinct")


def monitor_raw_topic(spark, base_dir):
    """Print the raw readings topic decoded as five text fields; return every row printed."""
    run = run_folder(spark, "monitor_raw")
    rows = monitor.raw_text_stream(spark, table_path(base_dir, "topic_messages"))
    run_to_end(monitor.print_and_keep(rows, f"{run}/checkpoint", f"{run}/rows", trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/rows").drop("batch_id")


def monitor_typed_topic(spark, base_dir):
    """Print the raw readings topic decoded with a UTC timestamp and decimal measures."""
    run = run_folder(spark, "monitor_typed")
    rows = monitor.raw_typed_stream(spark, table_path(base_dir, "topic_messages"))
    run_to_end(monitor.print_and_keep(rows, f"{run}/checkpoint", f"{run}/rows", trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/rows").drop("batch_id")


def stream_typed_envelopes(spark, base_dir, run_ts: str = "2019-01-01T00:00:00Z"):
    """Build envelopes on the consumer side from typed raw messages, stamped with one run time."""
    run = run_folder(spark, "typed_envelopes")
    typed = monitor.raw_typed_stream(spark, table_path(base_dir, "topic_messages"))
    rows = monitor.typed_envelopes(typed, run_ts)
    run_to_end(stream_to_table(rows, f"{run}/rows", f"{run}/checkpoint", trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/rows")


__all__ = [n for n in dir() if not n.startswith("_") and callable(globals()[n])
           and getattr(globals()[n], "__module__", "") == __name__]
