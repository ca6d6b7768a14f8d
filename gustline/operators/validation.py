"""Row checks that decide what goes to a quarantine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.numbers import is_unreadable
from gustline.functions.time import parse_reading_time, utc_date
from gustline.schemas import MEASURE_COLUMNS


def raw_reading_problem() -> Column:
    """'bad_time', 'bad_value' or null for a raw CSV line.

    bad_time: the time is null or not exactly day-first text naming a real
    instant. bad_value: some measure has text that is not a number; a null
    measure alone is fine.
    """
    bad_value = F.lit(False)
    for c in MEASURE_COLUMNS:
        bad_value = bad_value | is_unreadable(F.col(c))
    return (F.when(parse_reading_time("date_time").isNull(), F.lit("bad_time"))
            .when(bad_value, F.lit("bad_value")))


def signal_record_problem() -> Column:
    """The first problem of a signals-table row, or null when reports can use it."""
    has_entries = F.coalesce(F.size("signals") > 0, F.lit(False))
    date_off = F.col("signal_date").isNull() | (F.col("signal_date") != utc_date("signal_ts"))
    bad_value = F.exists(F.map_values("signals"), lambda v: is_unreadable(v))
    return (F.when(F.col("signal_ts").isNull(), F.lit("no_time"))
            .when(~has_entries, F.lit("no_signals"))
            .when(date_off, F.lit("date_mismatch"))
            .when(bad_value, F.lit("bad_value")))
