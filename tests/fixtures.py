"""Small inputs built by the tests, with the awkward rows the reports must survive."""

import datetime as dt

from gustline.schemas import RAW_READINGS, SIGNAL_NAMES, SIGNALS_TABLE

# Edge-case CSV lines: every band boundary, a repeated line, one hour on two
# days, a missing value, a non-numeric value, an impossible date and float32 rounding.
EDGE_LINES = [
    ("01 01 2018 00:00", "-2.5", "2", "0", "350"),
    ("01 01 2018 00:10", "200", "4", "250", "10"),
    ("01 01 2018 00:10", "200", "4", "250", "10"),
    ("02 01 2018 00:00", "600", "6", "700", "30"),
    ("02 01 2018 13:50", "1000", "8", "1100", "180"),
    ("02 01 2018 13:40", None, "7", "900", "170"),
    ("31 12 2018 23:50", "n/a", "1", "0", "90"),
    ("31 02 2018 05:00", "199.999999", "3", "150", "45"),
]


def edge_raw(spark):
    return spark.createDataFrame(EDGE_LINES, RAW_READINGS)


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def table_rows(spark, rows):
    return spark.createDataFrame(rows, SIGNALS_TABLE)


def short_dimension(spark):
    from gustline.schemas import SIGNAL_LABELS
    return spark.createDataFrame(list(SIGNAL_LABELS.items()) + [("Gearbox_Oil_Temp", None)], SIGNAL_NAMES)
