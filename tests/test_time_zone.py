"""Results do not depend on the session time zone: reading times are UTC instants."""

import pytest
from pyspark.sql import functions as F

from gustline import queries


def _as_epoch(df):
    cols = [F.unix_micros(F.col(f"`{f.name}`")).alias(f.name) if f.dataType.simpleString() == "timestamp"
            else F.col(f"`{f.name}`") for f in df.schema.fields]
    return sorted(map(str, df.select(*cols).collect()))


@pytest.mark.parametrize("name", ["daily_distinct_timestamps", "hourly_signal_average", "parse_event_time",
                                  "daily_generation_band_counts", "monthly_signal_average", "arrival_lag_distribution",
                                  "topic_labelled_hourly_average", "csv_daily_distinct_timestamps"])
def test_same_result_in_any_session_zone(spark, data_dir, name):
    base = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    in_utc = _as_epoch(getattr(queries, name)(spark, base))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        elsewhere = _as_epoch(getattr(queries, name)(spark, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc
