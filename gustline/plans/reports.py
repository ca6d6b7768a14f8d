"""Reports over the signals table.

Each report takes the table (and, where it labels, the dimension) and returns
a DataFrame; nothing is collected. Reading times are UTC instants. Readings
become numbers through `reading_number`: trimmed plain-decimal text rounded to
a 32-bit float, anything else skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.bands import generation_band
from gustline.functions.numbers import finite_number, is_unreadable, reading_number
from gustline.functions.time import MICROS_PER_MINUTE, utc_date, utc_day_start, utc_hour, utc_hour_start, utc_month, utc_slot_start
from gustline.operators.labels import label_signals
from gustline.operators.readings import explode_signals, signal_entry, signal_number
from gustline.operators.timelines import with_following
from gustline.operators.typed_readings import typed_rows
from gustline.schemas import ACTIVE_POWER, SIGNAL_LABELS, THEORETICAL_POWER, WIND_SPEED
from gustline.session import checkpoint_root

# Precision of the approximate distinct count: 2^14 registers, about 0.8% error.
HLL_LG_CONFIG_K = 14


def daily_distinct_timestamps(table: DataFrame) -> DataFrame:
    """Distinct reading times per UTC day, exactly.

    The day is signal_ts floored to midnight UTC (a timestamp); the stored
    signal_date is not used. Null times form one row counting 0. Spark plans
    the distinct count as a partial dedup of (day, time) before the shuffle,
    so repeated and resent readings shrink map-side.
    """
    return (table.select(utc_day_start("signal_ts").alias("signal_date"), "signal_ts")
            .groupBy("signal_date").agg(F.count_distinct("signal_ts").alias("Distinct")))


def approx_daily_distinct_timestamps(table: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Distinct reading times per UTC day from an HLL sketch, in one pass.

    Each task keeps one fixed-size sketch per day and only sketches are
    shuffled, so the cost does not grow with repeats. The sketch keeps exact
    lists for small days, so counts of a few dozen are exact.
    """
    sketch = F.hll_sketch_agg(F.unix_micros("signal_ts"), lg_config_k)
    return (table.select(utc_day_start("signal_ts").alias("signal_date"), "signal_ts")
            .groupBy("signal_date")
            .agg(F.hll_sketch_estimate(sketch).alias("Distinct")))


def hourly_readings(table: DataFrame) -> DataFrame:
    """Long readings with the UTC hour of day: (hour, signal_name, signal_value)."""
    return explode_signals(table.select(utc_hour("signal_ts").alias("hour"), "signals"), "hour")


def hourly_signal_average(table: DataFrame) -> DataFrame:
    """Average of each signal per UTC hour of day, pooled over all dates."""
    return (hourly_readings(table)
            .groupBy("hour", "signal_name")
            .agg(F.avg(reading_number("signal_value")).alias("avg_signal_value")))


def labelled_hourly_average(table: DataFrame, dimension: DataFrame,
                            label: str = "descriptive_signal_name") -> DataFrame:
    """Hourly averages under descriptive labels instead of signal names.

    Aggregating first leaves at most 25 rows per signal name to label, so the
    join is a broadcast of the small dimension against a small result.
    """
    averages = hourly_signal_average(table)
    return (label_signals(averages, dimension, label=label)
            .select("hour", label, "avg_signal_value"))


def labelled_readings(table: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every reading with its hour, its text unchanged and its label (null if none)."""
    return (label_signals(hourly_readings(table), dimension)
            .select("hour", "signal_name", "signal_value", "sig_mapping_name"))


def generation_indicator(table: DataFrame, key: str = ACTIVE_POWER) -> DataFrame:
    """Band every active-power reading: Low, Medium, High, Exceptional or null."""
    return (signal_entry(table, key)
            .withColumn("generation_indicator", generation_band(reading_number("signal_value"))))


def generation_band_counts(table: DataFrame, key: str = ACTIVE_POWER) -> DataFrame:
    """Active-power readings per generation band, the null band included."""
    return (generation_indicator(table, key).groupBy("generation_indicator")
            .agg(F.count(F.lit(1)).alias("readings")))


def daily_generation_band_counts(table: DataFrame, key: str = ACTIVE_POWER) -> DataFrame:
    """Active-power readings per UTC day of signal_ts and generation band."""
    return (signal_entry(table, key, "signal_ts")
            .select(utc_date("signal_ts").alias("day"),
                    generation_band(reading_number("signal_value")).alias("generation_indicator"))
            .groupBy("day", "generation_indicator").agg(F.count(F.lit(1)).alias("readings")))


def daily_signal_average(table: DataFrame) -> DataFrame:
    """Average of each signal per UTC day, with the number of usable readings."""
    return (explode_signals(table.select(utc_date("signal_ts").alias("day"), "signals"), "day")
            .select("day", "signal_name", reading_number("signal_value").alias("v"))
            .groupBy("day", "signal_name")
            .agg(F.avg("v").alias("avg_signal_value"), F.count("v").alias("readings")))


def date_hour_signal_average(table: DataFrame) -> DataFrame:
    """Average of each signal per UTC clock hour of each date."""
    return (explode_signals(table.select(utc_hour_start("signal_ts").alias("hour_start"), "signals"), "hour_start")
            .groupBy("hour_start", "signal_name")
            .agg(F.avg(reading_number("signal_value")).alias("avg_signal_value")))


def monthly_signal_average(table: DataFrame) -> DataFrame:
    """Mean, lowest and highest reading of each signal per UTC calendar month."""
    return (explode_signals(table.select(utc_month("signal_ts").alias("month"), "signals"), "month")
            .select("month", "signal_name", reading_number("signal_value").alias("v"))
            .groupBy("month", "signal_name")
            .agg(F.avg("v").alias("avg_signal_value"), F.min("v").alias("min_signal_value"),
                 F.max("v").alias("max_signal_value")))


def signal_summary(table: DataFrame) -> DataFrame:
    """Profile of every signal name: entries, nulls, unreadable texts and numeric range."""
    return (explode_signals(table)
            .select("signal_name", "signal_value", reading_number("signal_value").alias("v"))
            .groupBy("signal_name")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(F.col("signal_value").isNull()).alias("null_values"),
                 F.count_if(is_unreadable("signal_value")).alias("non_numeric"),
                 F.min("v").alias("min_value"), F.max("v").alias("max_value"),
                 F.avg("v").alias("avg_value")))


def power_curve_by_wind_speed(table: DataFrame, width: float = 0.5) -> DataFrame:
    """Delivered and theoretical power per wind-speed bin: the empirical power curve."""
    wind = signal_number(WIND_SPEED).cast("double")
    rows = (table.select(wind.alias("wind"), signal_number(ACTIVE_POWER).alias("power"),
                         signal_number(THEORETICAL_POWER).alias("theoretical"))
            .where(F.col("wind").isNotNull() & F.col("power").isNotNull()))
    return (rows.select((F.floor(F.col("wind") / F.lit(width)) * F.lit(width)).cast("double").alias("bin_start"),
                        "power", "theoretical")
            .groupBy("bin_start")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("power").alias("avg_active_power"),
                 F.avg("theoretical").alias("avg_theoretical_power")))


def daily_missing_slots(table: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """Covered and missing reading slots of each UTC day, days without readings included.

    Slots are deduplicated per day by a partial aggregation. The per-day
    counts (one row per day) are checkpointed to the session's checkpoint
    folder, so the day spine from the first to the last day and the join run
    on that small result and the table is scanned once.
    """
    slots_per_day = 24 * 60 // slot_minutes
    checkpoint_root(table.sparkSession)
    covered = (table.where(F.col("signal_ts").isNotNull())
               .select(utc_slot_start("signal_ts", slot_minutes).alias("slot"))
               .select(utc_date("slot").alias("day"), "slot")
               .groupBy("day").agg(F.count_distinct("slot").alias("covered_slots"))
               .checkpoint(eager=True))
    spine = (covered.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
             .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    return (spine.join(covered, "day", "left")
            .select("day", F.coalesce("covered_slots", F.lit(0)).cast("bigint").alias("covered_slots"))
            .withColumn("missing_slots", F.lit(slots_per_day) - F.col("covered_slots")))


def regular_signal_series(table: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """One row per signal and reading slot from its first to its last number, none left out.

    A slot without numbers has 0 readings and the value of the slot before. The means per
    slot are checkpointed, so that later steps don't scan the table again; a gap is filled
    where it begins, in steps, however long it is.
    """
    checkpoint_root(table.sparkSession)
    step, chunk = slot_minutes * MICROS_PER_MINUTE, 4096
    entries = explode_signals(table.where("signal_ts is not null"), "signal_ts").select("signal_name", utc_slot_start("signal_ts", slot_minutes).alias("slot_start"), finite_number("signal_value").alias("number"))
    slots = (entries.where("number is not null").groupBy("signal_name", "slot_start")
             .agg(F.count("number").alias("readings"), F.avg("number").alias("signal_value")).checkpoint(eager=True))
    gap = F.coalesce((F.unix_micros("following") - F.unix_micros("slot_start")) / step, F.lit(1)).cast("long")
    chunks = with_following(slots, ["signal_name"], "slot_start").withColumn("gap", gap).withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("gap") - 1, F.lit(chunk).cast("long"))))
    filled = chunks.withColumn("nth", F.explode(F.sequence("from", F.least("gap", F.col("from") + chunk) - 1)))
    return filled.select("signal_name", F.timestamp_micros(F.unix_micros("slot_start") + F.col("nth") * step).alias("slot_start"),
                         F.when(F.col("nth") == 0, F.col("readings")).otherwise(0).alias("readings"), "signal_value")


def wind_rose(table: DataFrame, sectors: int = 12, speed_step: int = 5) -> DataFrame:
    """How often the wind blows from each sector at each strength, and the mean power it brings.

    Sectors are centred on multiples of their width, so the first one reaches around north.
    """
    width = 360 // sectors
    rows = typed_rows(table).where("wind_direction between 0 and 360 and wind_speed >= 0")
    sector = (F.floor((F.col("wind_direction").cast("double") + width / 2) / width) % sectors * width).cast("int")
    strength = (F.floor(F.col("wind_speed").cast("double") / speed_step) * speed_step).cast("int")
    counts = (rows.groupBy(sector.alias("sector_deg"), strength.alias("speed_from"))
              .agg(F.count(F.lit(1)).alias("readings"), F.avg("active_power").alias("avg_active_power")))
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy())  # over the few rows of the rose
    return counts.select("sector_deg", "speed_from", "readings", share.alias("share"), "avg_active_power")


def hourly_signal_average_by_partition_day(table: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Average of each signal per stored signal_date and UTC hour, for all days or those from `first_day` to `last_day`.

    On a table partitioned by signal_date a range reads only the folders of its days.
    Without a range, rows without a date are a day of their own.
    """
    if first_day:
        table = table.where(F.col("signal_date") >= F.lit(first_day).cast("date"))
    if last_day:
        table = table.where(F.col("signal_date") <= F.lit(last_day).cast("date"))
    return (explode_signals(table.select("signal_date", utc_hour("signal_ts").alias("hour"), "signals"), "signal_date", "hour")
            .groupBy("signal_date", "hour", "signal_name").agg(F.avg(finite_number("signal_value")).alias("avg_signal_value")))


def signals_wide(table: DataFrame) -> DataFrame:
    """One wide row per table row with the four measures as numbers."""
    return table.select(
        "signal_ts", "create_ts",
        signal_number(ACTIVE_POWER).alias("active_power"),
        signal_number(WIND_SPEED).alias("wind_speed"),
        signal_number(THEORETICAL_POWER).alias("theoretical_power"),
        signal_number("Wind_Direction").alias("wind_direction"))


def hourly_average_pivot(table: DataFrame, dimension: DataFrame, labels=tuple(SIGNAL_LABELS.values())) -> DataFrame:
    """Labelled hourly averages, one row per hour and one column per label.

    Sums and counts per hour and signal name are labelled, not single readings;
    the short and header forms of a signal then pool under one label.
    """
    value = reading_number("signal_value")
    sums = hourly_readings(table).groupBy("hour", "signal_name").agg(F.sum(value).alias("total"), F.count(value).alias("n"))
    labelled = label_signals(sums, dimension, label="label").where(F.col("label").isin(*labels))
    of = lambda column, lab: F.sum(F.when(F.col("label") == lab, F.col(column)))
    return labelled.groupBy("hour").agg(*[F.try_divide(of("total", lab), of("n", lab)).alias(lab) for lab in labels])


def unmapped_signals(table: DataFrame, dimension: DataFrame) -> DataFrame:
    """Signal names the dimension cannot label, with their number of entries."""
    counts = explode_signals(table).groupBy("signal_name").agg(F.count(F.lit(1)).alias("entries"))
    return (label_signals(counts, dimension, label="label")
            .where(F.col("label").isNull()).select("signal_name", "entries"))


def preview_rows(table: DataFrame, n: int = 20) -> DataFrame:
    """At most n rows of the table, in no fixed order (a quick look, as `show` gives)."""
    return table.limit(n)
