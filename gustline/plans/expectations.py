"""What power to expect: from the wind, from past days, and which readings are unusual."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.time import MICROS_PER_DAY, utc_date, utc_hour_start
from gustline.operators.typed_readings import typed_rows

#: Cells of the power model: wind speeds in steps of 0.5 m/s, the last open, and directions in twelve sectors.
SPEED_STEP, SPEED_CELLS, SECTORS = 0.5, 60, 12
#: Readings that a cell needs for a value of its own.
LEAST_READINGS = 30


def _speed_cell(speed: Column) -> Column:
    return F.least(F.greatest(F.floor(speed.cast("double") / SPEED_STEP), F.lit(0)), F.lit(SPEED_CELLS - 1)).cast("int")


def _sector(direction: Column) -> Column:
    return F.least(F.floor(F.pmod(direction.cast("double"), F.lit(360.0)) * SECTORS / 360), F.lit(SECTORS - 1)).cast("int")


@dataclass(frozen=True)
class PowerModel:
    """Median power of each wind-speed cell and sector, speed by speed."""

    medians: tuple[float, ...]

    def expected(self, speed: Column, direction: Column) -> Column:
        """What the wind should give; equal winds give equal values, never null."""
        return F.get(F.array(*map(F.lit, self.medians)), _speed_cell(speed) * SECTORS + _sector(direction))


def learn_power(readings: DataFrame) -> PowerModel:
    """Fit a model on readings (`wind_speed`, `wind_direction`, `active_power`, none null).

    Medians are robust against curtailed and faulty readings. A cell with few readings
    takes the median of its speed; a speed without any, that of the nearest one which has.
    Only these medians, of a fixed number, reach the driver. Without readings all are 0.
    """
    found = (readings.rollup(_speed_cell(F.col("wind_speed")).alias("speed"), _sector(F.col("wind_direction")).alias("sector"))
             .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("active_power", 0.5, 10_000).cast("double").alias("median")).collect())
    cells = {(r.speed, r.sector): r.median for r in found if r.n >= LEAST_READINGS and r.speed is not None}
    speeds = {r.speed: r.median for r in found if r.speed is not None and r.sector is None}
    nearest = lambda s: speeds[min(speeds, key=lambda t: (abs(t - s), t))] if speeds else 0.0
    return PowerModel(tuple(cells.get((s, d), nearest(s)) for s in range(SPEED_CELLS) for d in range(SECTORS)))


def score_expected_power(table: DataFrame, split: str = "2018-11-01T00:00:00Z") -> DataFrame:
    """Readings from `split` on beside the power that readings before it teach to expect from the same wind."""
    rows = typed_rows(table, "signal_ts").select("signal_ts", "wind_speed", "wind_direction", "active_power").dropna()
    at = F.lit(split).cast("timestamp")
    model = learn_power(rows.where(F.col("signal_ts") < at))
    return rows.where(F.col("signal_ts") >= at).withColumn("expected_power", model.expected(F.col("wind_speed"), F.col("wind_direction")))


def forecast_hourly_power(table: DataFrame, first_day: str = "2018-11-01", days: int = 28, around: int = 2) -> DataFrame:
    """Mean power forecast for every UTC hour from `first_day` to the last day with readings, beside the actual one.

    The forecast is the mean of all readings of the `days` days before, taken from the
    same hour of day and the `around` hours on either side. Where there are none, it is the mean of
    everything before that day, and null only if nothing is. Readings are first summed by
    hour; what follows has a few rows per hour, whatever the size of the table.
    """
    rows = typed_rows(table, "signal_ts").where("signal_ts is not null")
    first = F.lit(first_day).cast("date")
    hours = (rows.groupBy(utc_hour_start("signal_ts").alias("hour_start"))
             .agg(F.sum(F.col("active_power").cast("double")).alias("total"), F.count("active_power").alias("n")))
    day = lambda time: F.unix_date(utc_date(time))
    hour = lambda time: (F.pmod(F.unix_micros(time), F.lit(MICROS_PER_DAY)) / (MICROS_PER_DAY // 24)).cast("int")

    spine = (rows.agg(F.max(utc_date("signal_ts")).alias("last")).where(F.col("last") >= first)
             .select(F.explode(F.sequence(first, F.col("last"))).alias("day"))
             .select(F.unix_date("day").alias("day"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    # each hour counts for those around it, and under hour -1 for the mean of everything
    targets = F.array(*(F.pmod(hour("hour_start") + i, F.lit(24)) for i in range(-around, around + 1)), F.lit(-1))
    past = hours.select(day("hour_start").alias("day"), F.explode(targets).alias("hour"), "total", "n").groupBy("day", "hour").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    asked = spine.unionByName(spine.select("day", F.lit(-1).alias("hour")).distinct()).withColumn("asked", F.lit(True))
    both = past.join(asked, ["day", "hour"], "full")
    by_day = Window.partitionBy("hour").orderBy("day")
    mean = lambda window: F.try_divide(F.sum("total").over(window), F.sum("n").over(window))
    means = both.select("day", "hour", "asked", mean(by_day.rangeBetween(-days, -1)).alias("recent"), mean(by_day.rangeBetween(Window.unboundedPreceding, -1)).alias("ever")).where("asked")
    fallback = means.where("hour = -1").select("day", "ever")
    forecast = (means.where("hour >= 0").select("day", "hour", "recent").join(fallback, "day")
                .select(F.timestamp_seconds(F.col("day").cast("long") * 86400 + F.col("hour") * 3600).alias("hour_start"),
                        F.coalesce("recent", "ever").alias("forecast_power")))
    actual = hours.select("hour_start", F.try_divide("total", "n").alias("actual_power"))
    return forecast.join(actual, "hour_start", "left")


def _ranked(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Counted values with `before`, the number of rows of their group that are lower."""
    lower = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return values.withColumn("before", F.coalesce(F.sum("n").over(lower), F.lit(0)))


def power_quartiles(readings: DataFrame) -> DataFrame:
    """Exact first and third quartile (`q1`, `q3`) of `active_power` for each `bin`.

    In n sorted rows they stand at positions n/4 and 3n/4, rounded up. Rows are counted by
    whole kilowatts first, which tells the kilowatt of each quartile; only values in those are
    counted one by one. So no group of rows is ever sorted, and equal values are one row.
    """
    counts = readings.groupBy("bin", F.floor("active_power").alias("kw")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("bin"))
    places = F.explode(F.array(*(F.struct(F.lit(q).alias("q"), F.ceil(F.col("total") * q / 4).alias("place")) for q in (1, 3)))).alias("at")
    sought = (_ranked(counts, ["bin"], "kw").withColumn("total", total).select("*", places)
              .where("at.place > before and at.place <= before + n")
              .select("bin", "kw", F.col("at.q").alias("q"), (F.col("at.place") - F.col("before")).alias("place")))
    values = (readings.withColumn("kw", F.floor("active_power")).join(sought.select("bin", "kw").distinct(), ["bin", "kw"], "left_semi")
              .groupBy("bin", "kw", "active_power").agg(F.count(F.lit(1)).alias("n")))
    found = _ranked(values, ["bin", "kw"], "active_power").join(sought, ["bin", "kw"]).where("place > before and place <= before + n")
    value = lambda q: F.max(F.when(F.col("q") == q, F.col("active_power"))).cast("double").alias(f"q{q}")
    return found.groupBy("bin").agg(value(1), value(3))


def abnormal_power_readings(table: DataFrame, width: float = 0.5, reach: float = 1.5) -> DataFrame:
    """Readings whose power lies more than `reach` quartile distances outside the quartiles at their wind speed."""
    rows = (typed_rows(table, "signal_ts").where("wind_speed is not null and active_power is not null")
            .select("signal_ts", "wind_speed", "active_power", F.floor(F.col("wind_speed").cast("double") / width).alias("bin")))
    distance = reach * (F.col("q3") - F.col("q1"))
    limits = power_quartiles(rows).select("bin", (F.col("q1") - distance).alias("lower_limit"), (F.col("q3") + distance).alias("upper_limit"))
    return (rows.join(limits, "bin").where("active_power < lower_limit or active_power > upper_limit")
            .select("signal_ts", "wind_speed", "active_power", "lower_limit", "upper_limit"))
