"""Time expressions.

Reading times are UTC instants. The helpers below compute UTC calendar fields
from epoch microseconds, so results do not depend on the session time zone and
stay plain arithmetic inside whole-stage codegen.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first layout of the CSV reading time, e.g. "31 12 2018 23:50".
DAY_FIRST_PATTERN = "dd MM yyyy HH:mm"

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_reading_time(text, pattern: str = DAY_FIRST_PATTERN) -> Column:
    """Parse reading-time text laid out exactly as `pattern`, as a UTC instant.

    Padded text, other layouts and impossible dates (31 02 2018) give null
    instead of failing the job. The explicit +0000 offset pins the zone, so the
    session time zone does not matter. Spark would take longer years with a sign,
    so each letter of the pattern must stand for one digit.
    """
    shape = r"\A" + re.sub("[A-Za-z]", "[0-9]", re.escape(pattern).replace("\\ ", " ")) + r"\z"
    parsed = F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(pattern + " Z"))
    return F.when(_col(text).rlike(shape), parsed)


def utc_floor(ts, unit_micros: int) -> Column:
    """Floor an instant to a multiple of `unit_micros` since the epoch (UTC), in integer arithmetic."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_day_start(ts) -> Column:
    """Midnight UTC of the instant's day, as a timestamp."""
    return utc_floor(ts, MICROS_PER_DAY)


def utc_hour_start(ts) -> Column:
    """Start of the instant's UTC clock hour, as a timestamp."""
    return utc_floor(ts, MICROS_PER_HOUR)


def utc_slot_start(ts, minutes: int = 10) -> Column:
    """Start of the instant's `minutes`-long reading slot, as a timestamp."""
    return utc_floor(ts, minutes * MICROS_PER_MINUTE)


def _whole_units(ts, unit_micros: int) -> Column:
    micros = F.unix_micros(_col(ts))
    return (micros - F.pmod(micros, F.lit(unit_micros))) / F.lit(unit_micros)


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(_whole_units(ts, MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day (0-23) of an instant."""
    micros = F.unix_micros(_col(ts))
    within_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return ((within_day - F.pmod(within_day, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_month(ts) -> Column:
    """First day of the instant's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")
