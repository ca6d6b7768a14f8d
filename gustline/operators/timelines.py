"""Runs and gaps in time, found within short stretches and joined at their borders.

A window over a whole history would sort it in one task. Rows are therefore put in order
within single days first. Only what touches the border of a day goes on to stretches of
some months, then of some decades, and last to one of all times, which by then is tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.time import MICROS_PER_DAY, utc_floor

#: Lengths in days of the stretches before the last one, which holds all times.
STRETCHES = (1, 1 << 7, 1 << 14)


def _stretch(time: str, days: int | None) -> Column:
    return utc_floor(time, days * MICROS_PER_DAY) if days else F.lit(0).cast("timestamp")


def joined_runs(runs: DataFrame, *sums: str) -> DataFrame:
    """Runs (`start`, `end` and the columns `sums`), with those that touch joined into one.

    Runs must not overlap. A joined run adds up the `sums` of its parts.
    """
    inner = None
    for days in (*STRETCHES, None):
        at_border = F.lit(True)
        if inner:
            at_border = (F.col("start") == _stretch("start", inner)) | (F.col("end") == _stretch("end", inner))
        keyed = runs.withColumn("open", at_border).withColumn(
            "stretch", F.when(F.col("open"), _stretch("start", days)).otherwise(_stretch("start", inner or 1)))
        order = Window.partitionBy("open", "stretch").orderBy("start")
        begins = F.coalesce(F.lag("end").over(order) != F.col("start"), F.lit(True)).cast("int")
        keyed = keyed.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
        runs = (keyed.groupBy("open", "stretch", "run")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"), *[F.sum(c).alias(c) for c in sums])
                .select("start", "end", *sums))
        inner = days
    return runs


def with_following(rows: DataFrame, keys: list[str], time: str, name: str = "following",
                   stretches: tuple = (*STRETCHES, None)) -> DataFrame:
    """`rows` with the time of the next row of the same `keys`, null for the last; keys and time name a row.

    The last row of a stretch is followed by the first one of the next stretch that has
    any, which is found in the same way among the first rows of all stretches.
    """
    here = rows.withColumn("__stretch", _stretch(time, stretches[0]))
    order = Window.partitionBy(*keys, "__stretch").orderBy(time)
    found = here.withColumn(name, F.lead(time).over(order))
    if len(stretches) == 1:
        return found.drop("__stretch")
    firsts = here.groupBy(*keys, "__stretch").agg(F.min(time).alias(time))
    later = with_following(firsts.select(*keys, F.col("__stretch").alias("__of"), time), keys, time, f"{name}_later", stretches[1:])
    later = later.select(*keys, F.col("__of").alias("__stretch"), f"{name}_later")
    return (found.join(later, [*keys, "__stretch"])
            .withColumn(name, F.coalesce(name, f"{name}_later")).drop("__stretch", f"{name}_later"))
