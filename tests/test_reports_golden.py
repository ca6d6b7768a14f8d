"""Reports on small hand-built inputs with known answers."""

import datetime as dt

import pytest

from gustline.plans import audits, reports
from gustline.plans.publishing import backfill_rows
from gustline.sources.tables import signal_dimension
from tests.fixtures import edge_raw, short_dimension, table_rows, utc

RUN = "2019-01-01T00:00:00Z"


@pytest.fixture
def edge_table(spark):
    return backfill_rows(edge_raw(spark), RUN)


def test_explode_counts_every_entry(spark, edge_table):
    from gustline.operators.readings import explode_signals
    assert explode_signals(edge_table, "signal_ts").count() == 32


def test_generation_bands_follow_float32_rounding(spark, edge_table):
    rows = reports.generation_indicator(edge_table).collect()
    by_value = sorted((r.signal_value or "", r.generation_indicator) for r in rows)
    assert by_value == sorted([
        ("-2.5", "Low"), ("200", "Medium"), ("200", "Medium"), ("600", "High"),
        ("1000", "Exceptional"), ("", None), ("n/a", None), ("199.999999", "Medium")])


def test_band_counts_sum_to_entries(spark, edge_table):
    counts = {r.generation_indicator: r.readings for r in reports.generation_band_counts(edge_table).collect()}
    assert counts == {"Low": 1, "Medium": 3, "High": 1, "Exceptional": 1, None: 2}


def test_daily_distinct_counts_repeats_once(spark, edge_table):
    got = {r.signal_date: r.Distinct for r in reports.daily_distinct_timestamps(edge_table).collect()}
    assert got == {dt.datetime(2018, 1, 1): 2, dt.datetime(2018, 1, 2): 3,
                   dt.datetime(2018, 12, 31): 1, None: 0}


def test_hourly_average_pools_dates(spark, edge_table):
    got = {(r.hour, r.signal_name): r.avg_signal_value for r in reports.hourly_signal_average(edge_table).collect()}
    assert len(got) == 16
    assert got[(0, "LV_ActivePower")] == pytest.approx(249.375)
    assert got[(0, "Wind_Direction")] == pytest.approx(100.0)
    assert got[(13, "Wind_Speed")] == pytest.approx(7.5)
    assert got[(23, "LV_ActivePower")] is None
    assert got[(None, "LV_ActivePower")] == pytest.approx(200.0)


def test_labels_keep_unmapped_rows(spark):
    rows = table_rows(spark, [
        (None, utc(2018, 1, 1, 5), None, None, {"LV_ActivePower": "1", "lv_activepower": "2", "Gearbox_Oil_Temp": "3"}),
        (None, None, None, None, None),
        (None, None, None, None, {}),
    ])
    out = reports.labelled_readings(rows, short_dimension(spark)).collect()
    assert sorted((r.signal_name, r.sig_mapping_name) for r in out) == [
        ("Gearbox_Oil_Temp", None), ("LV_ActivePower", "active_power_average"), ("lv_activepower", None)]
    unmapped = {r.signal_name: r.entries for r in reports.unmapped_signals(rows, short_dimension(spark)).collect()}
    assert unmapped == {"lv_activepower": 1, "Gearbox_Oil_Temp": 1}


def test_header_keyed_dimension_labels_nothing_in_short_maps(spark, edge_table):
    out = reports.labelled_readings(edge_table, signal_dimension(spark, "header"))
    assert out.where("sig_mapping_name IS NOT NULL").count() == 0
    assert reports.labelled_readings(edge_table, signal_dimension(spark, "short")) \
        .where("sig_mapping_name IS NULL").count() == 0


def test_numbers_are_plain_decimals_only(spark):
    from gustline.functions.numbers import reading_number
    texts = ["1.5", " 2 ", "1.5f", "NaN", "inf", "n/a", "", "1,5", "−1", "-0", "3e-7", "+4", "1." + "0" * 300]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", reading_number("t").alias("n")).collect())
    assert got["1.5"] == 1.5 and got[" 2 "] == 2.0 and got["+4"] == 4.0
    assert got["1." + "0" * 300] == 1.0
    assert got["3e-7"] == pytest.approx(3e-7)
    for bad in ["1.5f", "NaN", "inf", "n/a", "", "1,5", "−1"]:
        assert got[bad] is None, bad


def test_invalid_records_take_first_problem(spark):
    rows = table_rows(spark, [
        (None, None, None, None, {"a": "1"}),
        (dt.date(2018, 1, 1), utc(2018, 1, 1, 3), None, None, None),
        (dt.date(2018, 1, 2), utc(2018, 1, 1, 3), None, None, {"a": "x"}),
        (dt.date(2018, 1, 1), utc(2018, 1, 1, 3), None, None, {"a": "x", "b": None}),
        (dt.date(2018, 1, 1), utc(2018, 1, 1, 3), None, None, {"a": " 1 ", "b": None}),
    ])
    reasons = sorted(r.reason for r in audits.invalid_signal_records(rows).collect())
    assert reasons == ["bad_value", "date_mismatch", "no_signals", "no_time"]


def test_duplicates_ignore_map_order(spark):
    ts = utc(2018, 1, 1, 0, 10)
    rows = table_rows(spark, [
        (None, ts, None, None, {"a": "1", "b": None}),
        (None, ts, None, None, {"b": None, "a": "1"}),
        (None, ts, None, utc(2019, 1, 1), {"a": "1", "b": None}),
        (None, None, None, None, None),
        (None, None, None, None, None),
    ])
    dups = audits.duplicate_signal_records(rows).collect()
    assert sorted(r.copies for r in dups) == [2, 2]
    deduped = audits.dedup_signal_records(rows)
    assert deduped.count() == 3
    assert audits.dedup_signal_records(deduped).count() == 3


def test_missing_slots_fill_empty_days(spark):
    rows = table_rows(spark, [
        (None, utc(2018, 1, 1, 0, 0), None, None, None),
        (None, utc(2018, 1, 1, 0, 5, 3), None, None, None),
        (None, utc(2018, 1, 3, 23, 50), None, None, None),
        (None, None, None, None, None),
    ])
    got = [(r.day, r.covered_slots, r.missing_slots) for r in reports.daily_missing_slots(rows).orderBy("day").collect()]
    assert got == [(dt.date(2018, 1, 1), 1, 143), (dt.date(2018, 1, 2), 0, 144), (dt.date(2018, 1, 3), 1, 143)]
    empty = table_rows(spark, [(None, None, None, None, None)])
    assert reports.daily_missing_slots(empty).count() == 0


def test_reconcile_counts_each_side(spark):
    raw = edge_raw(spark)
    table = table_rows(spark, [
        (None, utc(2018, 1, 1, 0, 0), None, None, None),
        (None, utc(2018, 1, 5, 0, 0), None, None, None),
    ])
    got = {r.day: tuple(r)[1:] for r in audits.reconcile_daily_coverage(raw, table).collect()}
    assert got[dt.date(2018, 1, 1)] == (2, 1, 1, 0)
    assert got[dt.date(2018, 1, 5)] == (0, 1, 0, 1)
    assert got[dt.date(2018, 1, 2)] == (3, 0, 3, 0)


def test_preview_is_bounded(spark, edge_table):
    assert reports.preview_rows(edge_table, 3).count() == 3
    assert reports.preview_rows(edge_table, 100).count() == 8
    assert reports.preview_rows(edge_table.limit(0), 20).count() == 0
