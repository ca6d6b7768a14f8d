"""The four measures of signals-table rows as numbers, and readings stored once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import finite_number
from gustline.operators.readings import signal_value
from gustline.schemas import RAW_HEADERS, SIGNAL_KEYS

#: Names of the typed measures, keyed by the CSV measure column.
MEASURES = {
    "lv_activepower_kw": "active_power",
    "wind_speed_ms": "wind_speed",
    "theoretical_power_curve_kwh": "theoretical_power",
    "wind_direction_deg": "wind_direction",
}


def measure(column: str, header_fallback: bool = False) -> Column:
    """The measure of a CSV column as a 32-bit float, looked up under its short signal name.

    With `header_fallback` a map without that name is searched for the CSV header; a
    short name that holds a null or unreadable text stays null.
    """
    text = signal_value(SIGNAL_KEYS[column])
    if header_fallback:
        has_short = F.map_contains_key("signals", SIGNAL_KEYS[column])
        text = F.when(has_short, text).otherwise(signal_value(RAW_HEADERS[column]))
    return finite_number(text).alias(MEASURES[column])


def typed_rows(table: DataFrame, *keep: str, header_fallback: bool = False) -> DataFrame:
    """One row per table row: the `keep` columns and the four measures as numbers."""
    return table.select(*keep, *[measure(c, header_fallback) for c in MEASURES])


def distinct_readings(rows: DataFrame) -> DataFrame:
    """Typed rows equal in time and all measures (null equals null) as one reading, however often they were sent.

    Adds the first and last producer run that sent it and the number of rows. Rows are
    combined within each task before the shuffle, so a much repeated reading stays cheap.
    """
    return (rows.groupBy("signal_ts", *MEASURES.values())
            .agg(F.min("create_ts").alias("first_create_ts"), F.max("create_ts").alias("last_create_ts"),
                 F.count(F.lit(1)).alias("copies")))
