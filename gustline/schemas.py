"""Schemas and fixed names of the telemetry data model."""

from pyspark.sql import types as T

# CSV header of each raw reading column, keyed by the column name used in tables.
RAW_HEADERS = {
    "date_time": "Date/Time",
    "lv_activepower_kw": "LV ActivePower (kW)",
    "wind_speed_ms": "Wind Speed (m/s)",
    "theoretical_power_curve_kwh": "Theoretical_Power_Curve (KWh)",
    "wind_direction_deg": "Wind Direction (°)",
}
RAW_COLUMNS = list(RAW_HEADERS)
MEASURE_COLUMNS = RAW_COLUMNS[1:]

# Short signal names used as keys of the signals map, keyed by measure column.
SIGNAL_KEYS = {
    "lv_activepower_kw": "LV_ActivePower",
    "wind_speed_ms": "Wind_Speed",
    "theoretical_power_curve_kwh": "Theoretical_Power_Curve",
    "wind_direction_deg": "Wind_Direction",
}
ACTIVE_POWER = "LV_ActivePower"
WIND_SPEED = "Wind_Speed"
THEORETICAL_POWER = "Theoretical_Power_Curve"
WIND_DIRECTION = "Wind_Direction"

# Descriptive label of each short signal name (the four measured signals).
SIGNAL_LABELS = {
    "LV_ActivePower": "active_power_average",
    "Wind_Speed": "wind_speed_average",
    "Theoretical_Power_Curve": "theo_power_curve_average",
    "Wind_Direction": "wind_direction_average",
}

RAW_READINGS = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

SIGNALS_TABLE = T.StructType([
    T.StructField("signal_date", T.DateType(), True),
    T.StructField("signal_ts", T.TimestampType(), True),
    T.StructField("create_date", T.DateType(), True),
    T.StructField("create_ts", T.TimestampType(), True),
    T.StructField("signals", T.MapType(T.StringType(), T.StringType(), True), True),
])
SIGNALS_COLUMNS = [f.name for f in SIGNALS_TABLE.fields]

SIGNAL_NAMES = T.StructType([
    T.StructField("sig_name", T.StringType(), True),
    T.StructField("sig_mapping_name", T.StringType(), True),
])

# Records as a message topic hands them out (the Kafka source's columns).
TOPIC_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

RAW_TOPIC = "turbine-readings-raw"
SIGNALS_TOPIC = "turbine-signals"
