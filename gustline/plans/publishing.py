"""Shaping raw readings into messages and envelope rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.messages import encode_json
from gustline.functions.signals import pack_signals
from gustline.functions.time import parse_reading_time, utc_date
from gustline.schemas import MEASURE_COLUMNS, RAW_HEADERS, SIGNALS_COLUMNS

# JSON options for published instants: ISO-8601 in UTC, to the millisecond.
JSON_OUT_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


def run_stamp(run_ts: dt.datetime | str | None = None) -> Column:
    """The instant stamped on every row of one producer run, cut to milliseconds.

    With no value given, the query's start time: Spark evaluates
    current_timestamp once per query, so all rows share it.
    """
    if run_ts is None:
        ts = F.current_timestamp()
    elif isinstance(run_ts, str):
        ts = F.to_timestamp(F.lit(run_ts))
    else:
        if run_ts.tzinfo is None:
            run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
        ts = F.timestamp_micros(F.lit(int(run_ts.timestamp() * 1_000_000)))
    return F.timestamp_millis(F.unix_millis(ts))


def raw_messages(raw: DataFrame) -> DataFrame:
    """Raw lines as messages: a null key and the five fields under their CSV headers.

    Null fields are left out of the JSON, text is never trimmed or converted.
    """
    fields = [F.col(c).alias(h) for c, h in RAW_HEADERS.items()]
    return raw.select(F.lit(None).cast("string").alias("key"), encode_json(*fields).alias("value"))


def envelope_rows(raw: DataFrame, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Raw lines with the envelope columns added: reading time, dates, run stamp, signals map."""
    signal_ts = F.timestamp_millis(F.unix_millis(parse_reading_time("date_time")))
    stamp = run_stamp(run_ts)
    return raw.select(
        *MEASURE_COLUMNS,
        utc_date(signal_ts).alias("signal_date"), signal_ts.alias("signal_ts"),
        utc_date(stamp).alias("create_date"), stamp.alias("create_ts"),
        pack_signals().alias("signals"))


def envelope_messages(raw: DataFrame, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Raw lines as envelope messages for the signals topic.

    The JSON holds the reading time as Date/Time, the four measures under
    their CSV headers, then signal_date, signal_ts, create_date, create_ts and
    the signals object; a null signal value stays JSON null.
    """
    env = envelope_rows(raw, run_ts)
    fields = [F.col("signal_ts").alias("Date/Time")]
    fields += [F.col(c).alias(RAW_HEADERS[c]) for c in MEASURE_COLUMNS]
    fields += [F.col(c) for c in SIGNALS_COLUMNS]
    return env.select(F.lit(None).cast("string").alias("key"),
                      F.to_json(F.struct(*fields), JSON_OUT_OPTIONS).alias("value"))


def backfill_rows(raw: DataFrame, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Signals-table rows built straight from raw lines, for history never published."""
    return envelope_rows(raw, run_ts).select(*SIGNALS_COLUMNS)
