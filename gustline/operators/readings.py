"""Long readings: the signals map turned into one row per entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import reading_number


def explode_signals(table: DataFrame, *keep: str, outer: bool = False) -> DataFrame:
    """One row per map entry: the `keep` columns plus signal_name and signal_value.

    A null or empty map gives no rows; an entry with a null value keeps its
    row. Catalyst drops null and empty maps before the generator runs, for which it
    computes the map once more. Where that is costly, as for maps parsed from
    messages, use `outer`: such a map then gives one row without name and value.
    """
    explode = F.explode_outer if outer else F.explode
    return table.select(*keep, explode("signals").alias("signal_name", "signal_value"))


def signal_entry(table: DataFrame, key: str, *keep: str) -> DataFrame:
    """Rows whose map holds `key`, with that entry as signal_name and signal_value.

    A map holds each key at most once, so this is the exploded form filtered
    to one name, computed without fanning every row out to all its entries.
    """
    return (table.where(F.map_contains_key("signals", key))
            .select(*keep, F.lit(key).alias("signal_name"),
                    F.element_at("signals", F.lit(key)).alias("signal_value")))


def signal_value(key: str, signals: str = "signals"):
    """The text under `key`, or null when the map is null or lacks the key."""
    return F.try_element_at(F.col(signals), F.lit(key))


def signal_number(key: str, signals: str = "signals"):
    """The number under `key` as a 32-bit float, or null."""
    return reading_number(signal_value(key, signals))
