"""Data-quality audits of the signals table and the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import reading_number
from gustline.functions.signals import pack_signals
from gustline.functions.time import parse_reading_time, utc_date, utc_day_start, utc_hour
from gustline.operators.dedup import distinct_rows, duplicate_rows
from gustline.operators.labels import label_signals
from gustline.operators.readings import explode_signals
from gustline.operators.validation import raw_reading_problem, signal_record_problem
from gustline.schemas import RAW_COLUMNS, SIGNALS_COLUMNS


def producer_run_summary(table: DataFrame) -> DataFrame:
    """Per producer run stamp: rows, distinct reading times and their span."""
    return (table.groupBy("create_ts")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("signal_ts").alias("distinct_times"),
                 F.min("signal_ts").alias("first_signal_ts"), F.max("signal_ts").alias("last_signal_ts")))


def arrival_lag_distribution(table: DataFrame) -> DataFrame:
    """Rows per whole number of UTC days between reading time and producer run."""
    lag = F.datediff(utc_date("create_ts"), utc_date("signal_ts")).cast("int")
    return table.select(lag.alias("lag_days")).groupBy("lag_days").agg(F.count(F.lit(1)).alias("rows"))


def signal_date_mismatch(table: DataFrame) -> DataFrame:
    """Producer runs whose stored signal_date differs from the UTC date of signal_ts."""
    mismatch = F.col("signal_date").isNotNull() & F.col("signal_ts").isNotNull() \
        & (F.col("signal_date") != utc_date("signal_ts"))
    return (table.groupBy("create_ts")
            .agg(F.count_if(mismatch).alias("mismatched"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("mismatched") > 0))


def duplicate_signal_records(table: DataFrame) -> DataFrame:
    """Rows stored more than once, with their number of copies."""
    return duplicate_rows(table)


def dedup_signal_records(table: DataFrame) -> DataFrame:
    """The table with exact repeated rows removed, one of each kept."""
    return distinct_rows(table)


def invalid_signal_records(table: DataFrame) -> DataFrame:
    """Rows reports cannot use cleanly, each with its first problem as `reason`."""
    return (table.select(*SIGNALS_COLUMNS, signal_record_problem().alias("reason"))
            .where(F.col("reason").isNotNull()))


def invalid_raw_readings(raw: DataFrame) -> DataFrame:
    """Raw CSV lines with an unusable time or measure, with the reason."""
    return (raw.select(*RAW_COLUMNS, raw_reading_problem().alias("reason"))
            .where(F.col("reason").isNotNull()))


def parse_event_time(raw: DataFrame) -> DataFrame:
    """Each raw line's time text and its parsed UTC instant (null when unusable)."""
    return raw.select("date_time", parse_reading_time("date_time").alias("signal_ts"))


def csv_daily_distinct_timestamps(raw: DataFrame) -> DataFrame:
    """Distinct reading times per UTC day, straight from raw CSV lines."""
    ts = parse_reading_time("date_time")
    return (raw.select(ts.alias("signal_ts")).select(utc_day_start("signal_ts").alias("signal_date"), "signal_ts")
            .groupBy("signal_date").agg(F.count_distinct("signal_ts").alias("Distinct")))


def csv_labelled_hourly_average(raw: DataFrame, dimension: DataFrame,
                                label: str = "descriptive_signal_name") -> DataFrame:
    """Labelled hourly averages straight from raw CSV lines, without topic or table."""
    readings = raw.select(utc_hour(parse_reading_time("date_time")).alias("hour"),
                          pack_signals().alias("signals"))
    averages = (explode_signals(readings, "hour").groupBy("hour", "signal_name")
                .agg(F.avg(reading_number("signal_value")).alias("avg_signal_value")))
    return label_signals(averages, dimension, label=label).select("hour", label, "avg_signal_value")


def reconcile_daily_coverage(raw: DataFrame, table: DataFrame) -> DataFrame:
    """Distinct reading times per UTC day in the CSV against the table.

    Both sides are reduced to their distinct times, tagged and unioned, so one
    shuffle on the time replaces a join: each time then knows which sides hold
    it, and a second, small aggregation counts per day.
    """
    csv_times = (raw.select(parse_reading_time("date_time").alias("t")).where(F.col("t").isNotNull())
                 .select("t", F.lit(True).alias("in_csv"), F.lit(False).alias("in_table")))
    table_times = (table.select(F.col("signal_ts").alias("t")).where(F.col("t").isNotNull())
                   .select("t", F.lit(False).alias("in_csv"), F.lit(True).alias("in_table")))
    per_time = (csv_times.unionByName(table_times).groupBy("t")
                .agg(F.max("in_csv").alias("in_csv"), F.max("in_table").alias("in_table")))
    return (per_time.groupBy(utc_date("t").alias("day"))
            .agg(F.count_if("in_csv").alias("csv_times"), F.count_if("in_table").alias("table_times"),
                 F.count_if(F.col("in_csv") & ~F.col("in_table")).alias("only_in_csv"),
                 F.count_if(F.col("in_table") & ~F.col("in_csv")).alias("only_in_table")))
