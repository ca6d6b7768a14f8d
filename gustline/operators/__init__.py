"""Reusable DataFrame operators: long readings, labels, duplicates, row checks."""

from gustline.operators.dedup import distinct_rows, duplicate_rows
from gustline.operators.readings import explode_signals, signal_entry, signal_number, signal_value
from gustline.operators.validation import raw_reading_problem, signal_record_problem

__all__ = [
    "distinct_rows", "duplicate_rows", "explode_signals",
    "raw_reading_problem", "signal_entry", "signal_number", "signal_record_problem", "signal_value",
]
