"""Readers: raw-reading CSV files, the signals table, the dimension and topics."""

from gustline.sources.readings import read_raw_readings, read_raw_readings_csv, read_raw_readings_inferred
from gustline.sources.tables import read_signal_names, read_signals_table, signal_dimension
from gustline.sources.topics import read_topic, stream_topic

__all__ = [
    "read_raw_readings", "read_raw_readings_csv", "read_raw_readings_inferred",
    "read_signal_names", "read_signals_table", "signal_dimension", "read_topic", "stream_topic",
]
