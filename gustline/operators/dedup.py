"""Exact duplicate rows of the signals table.

Spark cannot group or compare map columns, so rows are keyed by their map's
entries sorted by key. Grouping runs as a partial aggregation before the
shuffle, so a row repeated a billion times costs one record per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.signals import canonical_signals
from gustline.schemas import SIGNALS_COLUMNS

_KEY = ["signal_date", "signal_ts", "create_date", "create_ts", "__entries"]


def _counted(table: DataFrame) -> DataFrame:
    """Each distinct row with its number of copies; the map is one of those stored, so a repeated key stays."""
    keyed = table.select(*SIGNALS_COLUMNS, canonical_signals("signals").alias("__entries"))
    return keyed.groupBy(*_KEY).agg(F.any_value("signals").alias("signals"), F.count(F.lit(1)).alias("copies"))


def duplicate_rows(table: DataFrame) -> DataFrame:
    """Each row stored two or more times, once, with its number of copies."""
    return _counted(table).where("copies >= 2").select(*SIGNALS_COLUMNS, "copies")


def distinct_rows(table: DataFrame) -> DataFrame:
    """Each distinct row once; maps with the same entries in any order are equal."""
    return _counted(table).select(*SIGNALS_COLUMNS)
