"""Building and reading the signals map."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.schemas import SIGNAL_KEYS


def pack_signals(columns: dict | None = None) -> Column:
    """Map short signal names to the text of their measure columns.

    `columns` maps a measure column to its key; by default the four CSV
    measures under their short names. Values stay text, never converted.
    """
    columns = columns or SIGNAL_KEYS
    parts = []
    for column, key in columns.items():
        parts += [F.lit(key), F.col(column)]
    return F.create_map(*parts)


def canonical_signals(signals="signals") -> Column:
    """Map entries sorted by key: an orderable, groupable form of the map.

    Two maps holding the same (key, value) entries give equal arrays whatever
    their insertion order; a null map stays null and an empty map gives [].
    """
    c = F.col(signals) if isinstance(signals, str) else signals
    return F.sort_array(F.map_entries(c))
