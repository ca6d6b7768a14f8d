"""Energy reports: what was delivered, what the wind allowed, and when it fell short.

A reading stands for ten minutes, so kilowatts divided by six are kilowatt-hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.time import utc_date, utc_month, utc_slot_start
from gustline.operators.timelines import joined_runs
from gustline.operators.typed_readings import distinct_readings, typed_rows

READINGS_PER_HOUR = 6


def monthly_energy_report(table: DataFrame) -> DataFrame:
    """Energy delivered and expected per UTC month and, with a null month, in total.

    Readings sent again by a later run count once. A month of a table without usable
    readings has no row, nor has the total.
    """
    usable = F.col("signal_ts").isNotNull() & F.col("active_power").isNotNull() & F.col("theoretical_power").isNotNull()
    readings = distinct_readings(typed_rows(table, "signal_ts", "create_ts").where(usable))
    energy = lambda power: F.sum(F.col(power).cast("double")) / READINGS_PER_HOUR
    months = (readings.withColumn("month", utc_month("signal_ts")).rollup("month")
              .agg(F.count(F.lit(1)).alias("readings"), energy("active_power").alias("delivered_kwh"),
                   energy("theoretical_power").alias("expected_kwh")))
    return months.where("readings > 0").withColumn("performance", F.try_divide("delivered_kwh", "expected_kwh"))


def daily_energy_revisions(table: DataFrame) -> DataFrame:
    """The energy figure of each UTC day after every producer run that added readings to it.

    A reading is known from the first run that sent it. Runs that only resend known
    readings give no row. The running sum is over the runs of one day.
    """
    usable = F.col("signal_ts").isNotNull() & F.col("create_ts").isNotNull() & F.col("active_power").isNotNull()
    readings = distinct_readings(typed_rows(table, "signal_ts", "create_ts").where(usable))
    runs = (readings.groupBy(utc_date("signal_ts").alias("day"), F.col("first_create_ts").alias("create_ts"))
            .agg(F.count(F.lit(1)).alias("added_readings"), F.sum(F.col("active_power").cast("double")).alias("added")))
    until_then = Window.partitionBy("day").orderBy("create_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.select("day", "create_ts", "added_readings",
                       (F.sum("added").over(until_then) / READINGS_PER_HOUR).alias("delivered_kwh"))


def power_shortfall_periods(table: DataFrame, ratio: float = 0.9, least_expected: float = 200.0) -> DataFrame:
    """Periods of consecutive ten-minute slots in which delivered power stayed below `ratio` of the expected.

    Slots in which less than `least_expected` kW were expected never count as short, and a
    slot without readings ends a period. Slots are joined to periods within days first,
    then across midnight, so no task sees the whole history.
    """
    usable = F.col("signal_ts").isNotNull() & F.col("active_power").isNotNull() & F.col("theoretical_power").isNotNull()
    slots = (typed_rows(table, "signal_ts").where(usable).groupBy(utc_slot_start("signal_ts").alias("start"))
             .agg(F.avg("active_power").alias("delivered"), F.avg("theoretical_power").alias("expected")))
    short = slots.where((F.col("expected") >= least_expected) & (F.col("delivered") < ratio * F.col("expected")))
    runs = short.select("start", (F.col("start") + F.expr("interval 10 minutes")).alias("end"), F.lit(1).cast("long").alias("slots"),
                        ((F.col("expected") - F.col("delivered")) / READINGS_PER_HOUR).alias("lost_energy_kwh"))
    return (joined_runs(runs, "slots", "lost_energy_kwh")
            .select(F.col("start").alias("start_ts"), F.col("end").alias("end_ts"), "slots", "lost_energy_kwh"))
