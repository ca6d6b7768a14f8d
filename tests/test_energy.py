"""Energy, expectation and timeline reports against plain loops over small tables made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gustline import jobs, queries
from gustline.operators.timelines import joined_runs, with_following
from gustline.plans import energy, expectations, reports
from gustline.plans.messages import decode_messages
from gustline.schemas import SIGNALS_COLUMNS
from gustline.session import list_folder
from gustline.sinks.topics import publish
from gustline.sources.tables import read_signals_table
from gustline.sources.topics import stream_topic
from gustline.streaming import live
from gustline.streaming.common import AVAILABLE_NOW, latest_version, run_to_end
from gustline.streaming.ingest import ingest_signals, recover_misrouted_readings
from tests.fixtures import table_rows, utc

SLOT = dt.timedelta(minutes=10)


def _row(ts, power=None, theoretical=None, speed=None, direction=None, created=None):
    names = {"LV_ActivePower": power, "Theoretical_Power_Curve": theoretical, "Wind_Speed": speed, "Wind_Direction": direction}
    return (ts and ts.date(), ts, None, created, {k: str(v) for k, v in names.items() if v is not None})


def _bag(df):
    return sorted(map(str, df.collect()))


def test_shortfall_periods_equal_a_plain_loop(spark):
    rng = random.Random(3)
    start, rows, short = utc(2018, 2, 27, 20), [], []
    for i in range(144 * 200):  # a run of 140 days, days with gaps, and single slots
        late = i < 144 * 140 + 17 or rng.random() < 0.6
        if i > 144 * 141 and rng.random() < 0.1:
            continue
        rows.append(_row(start + i * SLOT + dt.timedelta(seconds=rng.randrange(600)), 500 if late else 950, 1000))
        short += [i] if late else []
    expected, begin = [], None
    for i, j in zip(short, [*short[1:], None]):
        begin = i if begin is None else begin
        if j != i + 1:
            expected.append((start + begin * SLOT, start + (i + 1) * SLOT, i + 1 - begin))
            begin = None
    found = energy.power_shortfall_periods(table_rows(spark, rows)).orderBy("start_ts").collect()
    stamp = lambda t: t.astimezone(dt.timezone.utc) if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    seconds = energy.power_shortfall_periods(table_rows(spark, rows)).select(F.unix_seconds("start_ts"), F.unix_seconds("end_ts"), "slots").collect()
    assert sorted(map(tuple, seconds)) == [(int(stamp(a).timestamp()), int(stamp(b).timestamp()), n) for a, b, n in expected]
    assert found[0].slots > 144 * 140 and found[0].lost_energy_kwh == pytest.approx(found[0].slots * 500 / 6)
    assert energy.power_shortfall_periods(table_rows(spark, [])).count() == 0


def test_rows_are_followed_over_gaps_of_any_length(spark):
    rng = random.Random(4)
    times = {k: sorted({rng.choice([rng.randrange(10 ** 5), rng.randrange(10 ** 9)]) for _ in range(60)}) for k in "ab"}
    rows = spark.createDataFrame([(k, t) for k, ts in times.items() for t in ts], "k string, s long").select("k", F.timestamp_seconds("s").alias("t"))
    found = with_following(rows, ["k"], "t").select("k", F.unix_seconds("t"), F.unix_seconds("following")).collect()
    assert {tuple(r) for r in found} == {(k, t, n) for k, ts in times.items() for t, n in zip(ts, [*ts[1:], None])}
    assert joined_runs(rows.limit(0).select(F.col("t").alias("start"), F.col("t").alias("end"))).count() == 0


def test_series_has_every_slot_and_carries_values_on(spark):
    rows = [_row(utc(2018, 1, 1, 23, 55), speed=4), _row(utc(2018, 1, 1, 23, 51), speed=6), _row(utc(2018, 3, 9, 7), speed="n/a"), _row(utc(2018, 3, 9, 6), speed=9), _row(None, speed=1)]
    found = reports.regular_signal_series(table_rows(spark, rows)).orderBy("slot_start").select(F.unix_seconds("slot_start").alias("at"), "readings", "signal_value").collect()
    assert [r.at for r in found] == list(range(int(utc(2018, 1, 1, 23, 50).timestamp()), int(utc(2018, 3, 9, 6).timestamp()) + 1, 600))
    assert [tuple(r)[1:] for r in (found[0], found[1], found[-2], found[-1])] == [(2, 5.0), (0, 5.0), (0, 5.0), (1, 9.0)]


def test_resent_readings_change_no_energy(spark, data_dir):
    table = queries.signal_records(spark, f"{data_dir}/sf0.001")
    later = table.withColumn("create_ts", F.lit("2030-01-01T00:00:00Z").cast("timestamp"))
    for report in (energy.monthly_energy_report, energy.daily_energy_revisions):
        assert _bag(report(table.union(later)).select(F.col("*"))) == _bag(report(table))
    assert energy.monthly_energy_report(table.limit(0)).count() == 0


def test_expected_power_is_learned_from_the_past_alone(spark, data_dir):
    table = queries.signal_records(spark, f"{data_dir}/sf0.01")
    split = "2018-11-01T00:00:00Z"
    scored = expectations.score_expected_power(table, split)
    past = table.where(F.col("signal_ts") < F.lit(split).cast("timestamp"))
    constant = queries.reports.signals_wide(past).where("wind_speed is not null and wind_direction is not null").agg(F.avg("active_power")).first()[0]
    error, guess, empty = scored.agg(F.avg(F.abs(F.col("expected_power") - F.col("active_power"))), F.avg(F.abs(F.lit(constant) - F.col("active_power"))), F.count_if(F.col("expected_power").isNull())).first()
    assert error <= guess / 2 and not empty
    changed = past.union(table.where(F.col("signal_ts") >= F.lit(split).cast("timestamp")).limit(50))
    assert set(_bag(expectations.score_expected_power(changed, split))) <= set(_bag(scored))
    nothing = expectations.score_expected_power(table_rows(spark, [_row(utc(2019, 1, 1), 5, None, 7, 20)])).collect()
    assert [r.expected_power for r in nothing] == [0.0]


def test_forecasts_use_earlier_days_and_beat_yesterday(spark, data_dir):
    table = queries.signal_records(spark, f"{data_dir}/sf0.01")
    rows = expectations.forecast_hourly_power(table).select(F.unix_seconds("hour_start").alias("at"), "forecast_power", "actual_power").collect()
    assert sorted(r.at for r in rows) == list(range(int(utc(2018, 11, 1).timestamp()), int(utc(2019, 1, 1).timestamp()), 3600))
    actual = {r.at: r.actual_power for r in rows}
    both = [r for r in rows if r.actual_power is not None and actual.get(r.at - 86400) is not None]
    mean = lambda xs: sum(xs) / len(xs)
    assert mean([abs(r.forecast_power - r.actual_power) for r in both]) <= 0.9 * mean([abs(actual[r.at - 86400] - r.actual_power) for r in both])
    until = expectations.forecast_hourly_power(table.where("signal_ts < '2018-12-05T13:00:00Z'")).select(F.unix_seconds("hour_start").alias("at"), "forecast_power").collect()
    known = {r.at: r.forecast_power for r in rows}
    assert len(until) == 35 * 24 and all(r.forecast_power == pytest.approx(known[r.at]) for r in until)
    old = expectations.forecast_hourly_power(table_rows(spark, [_row(utc(2018, 1, 1, 4), 12), _row(utc(2018, 11, 1, 4), 50)])).collect()
    assert {r.forecast_power for r in old} == {12.0} and len(old) == 24


def test_quartiles_equal_those_of_sorted_rows(spark):
    rng = random.Random(5)
    rows = [(b, rng.choice([0.25, -3.5, rng.randrange(1000) / 8])) for b in range(9) for _ in range(rng.randint(1, 90))]
    groups = defaultdict(list)
    for b, p in rows:
        groups[b].append(p)
    found = expectations.power_quartiles(spark.createDataFrame(rows, "bin long, active_power float"))
    at = lambda ps, q: sorted(ps)[-(-q * len(ps) // 4) - 1]
    assert {r.bin: (r.q1, r.q3) for r in found.collect()} == {b: (at(ps, 1), at(ps, 3)) for b, ps in groups.items()}


def test_wind_from_the_north_is_one_sector(spark):
    rows = [_row(None, p, None, 4.9, d) for d, p in ((350, 1), (360, 2), (10, 6), (15, None), (344.9, 3), (361, 9))]
    rose = {r.sector_deg: (r.readings, r.avg_active_power, r.share) for r in reports.wind_rose(table_rows(spark, rows)).collect()}
    assert rose == {0: (3, 3.0, 0.6), 30: (1, None, 0.2), 330: (1, 3.0, 0.2)}


def test_curated_copies_and_quarantine_add_up(spark, data_dir, scratch):
    table = queries.signal_records(spark, f"{data_dir}/odd").where("signal_date is null or signal_date < '2018-01-20'")
    jobs.curate_signals_table(table, f"{scratch}/readings", f"{scratch}/quarantine")
    readings, aside = spark.read.parquet(f"{scratch}/readings"), spark.read.parquet(f"{scratch}/quarantine")
    assert aside.columns == SIGNALS_COLUMNS and aside.count() > 0
    assert readings.agg(F.sum("copies")).first()[0] + aside.count() == table.count()


def test_a_range_of_days_reads_only_their_folders(spark, data_dir, scratch):
    table = queries.signal_records(spark, f"{data_dir}/sf0.01").where("signal_date is null or signal_date between '2018-06-01' and '2018-06-20'")
    by_day = jobs.partition_signals_table(table, scratch)
    some = reports.hourly_signal_average_by_partition_day(by_day, "2018-06-03", "2018-06-05")
    everything = reports.hourly_signal_average_by_partition_day(by_day)
    assert _bag(some) == _bag(everything.where("signal_date between '2018-06-03' and '2018-06-05'")) and some.count()
    assert everything.where("signal_date is null").count()
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(signal_date" in plan


def test_compaction_changes_files_and_no_row(spark, data_dir, scratch):
    table = queries.signal_records(spark, f"{data_dir}/odd")
    table.repartition(40).write.parquet(f"{scratch}/small")
    jobs.compact_signals_table(spark, f"{scratch}/small", f"{scratch}/large")
    jobs.compact_signals_table(spark, f"{scratch}/large", f"{scratch}/again")
    files = lambda name: sum(n.endswith(".parquet") for n in list_folder(spark, f"{scratch}/{name}"))
    assert files("small") == 40 and files("large") < 10
    assert _bag(read_signals_table(spark, f"{scratch}/again")) == _bag(table)
    differing = jobs._contents(table_rows(spark, [(None, None, None, None, m) for m in (None, {}, {"a": None})]))
    assert differing != jobs._contents(table_rows(spark, [(None, None, None, None, m) for m in (None, {}, {})]))
    day, time = dt.date(2018, 1, 1), utc(2018, 1, 1)
    moved = [(day, None, None, None, None), (None, None, day, None, None), (None, time, None, None, None), (None, None, None, time, None)]
    assert len({jobs._contents(table_rows(spark, [row])) for row in moved}) == 4


def test_compaction_reads_old_rows_once_and_notices_lost_ones(spark, scratch, monkeypatch):
    rows = [(None, None, None, None, None), (None, utc(2018, 1, 1), None, None, {"a": None, "b": "1"})]
    table_rows(spark, rows * 2).repartition(3).write.parquet(f"{scratch}/small")
    table_rows(spark, []).write.parquet(f"{scratch}/none")
    summed, contents, write_table = [], jobs._contents, jobs.write_table
    monkeypatch.setattr(jobs, "_contents", lambda table: summed.extend(table.inputFiles()) or contents(table))
    jobs.compact_signals_table(spark, f"{scratch}/small", f"{scratch}/large")
    assert summed and all("/large.staged/" in file for file in summed)
    assert read_signals_table(spark, f"{scratch}/large").count() == 4
    jobs.compact_signals_table(spark, f"{scratch}/none", f"{scratch}/none-large")
    assert read_signals_table(spark, f"{scratch}/none-large").count() == 0
    monkeypatch.setattr(jobs, "write_table", lambda table, path: write_table(table.where("signal_ts is not null"), path))
    with pytest.raises(RuntimeError, match="differ"):
        jobs.compact_signals_table(spark, f"{scratch}/small", f"{scratch}/lost")
    assert not list_folder(spark, f"{scratch}/lost")


def _messages(spark, values):
    return spark.createDataFrame([(None, v.encode()) for v in values], "key binary, value binary")


def test_status_board_in_any_order_and_over_a_restart(spark, scratch, capfd):
    value = '{"signal_ts":"2018-01-%02dT00:00:00Z","signals":{"a":"%s","b":2.50}}'
    parts = [[value % (3, 1), value % (9, 4)], [value % (9, 6), value % (1, 99), "junk"], [value % (2, 7)]]
    boards = []
    for name, order in (("one", parts), ("other", parts[::-1])):
        for part in order:
            publish(_messages(spark, part), f"{scratch}/{name}", "turbine-signals")
            run_to_end(live.start_signal_status(stream_topic(spark, f"{scratch}/{name}"), f"{scratch}/{name}-board", f"{scratch}/{name}-check", AVAILABLE_NOW))
        boards.append(_bag(live.signal_status(latest_version(spark, f"{scratch}/{name}-board"))))
    assert boards[0] == boards[1] and len(boards[0]) == 2
    assert "readings=2, avg_signal_value=5.0" in boards[0][0] and "avg_signal_value=2.5" in boards[0][1]


def test_status_board_parses_each_message_once(spark, scratch):
    day = '{"signal_ts":"2018-01-0%dT00:00:00Z","signals":%s}'
    values = [day % (1, '{"a":"2","b":null}'), day % (2, "{}"), day % (3, "null"), '{"signals":{"a":"9","timeless":"1"}}', "junk"]
    publish(_messages(spark, values), f"{scratch}/topic", "turbine-signals")
    query = run_to_end(live.start_signal_status(stream_topic(spark, f"{scratch}/topic"), f"{scratch}/board", f"{scratch}/check", AVAILABLE_NOW))
    assert [tuple(r) for r in latest_version(spark, f"{scratch}/board").select("signal_name", F.unix_date(F.to_date("latest_signal_ts")), "readings", "total").collect()] == [("a", 17532, 1, 2.0)]
    parsing = [line for line in query._jsq.explainInternal(False).splitlines() if "from_json" in line]
    assert len(parsing) == 1 and "Filter" not in parsing[0]


def test_recovered_readings_join_the_ingested_ones(spark, scratch):
    raw = '{"Date/Time":"%s","LV ActivePower (kW)":"1.50","Wind Speed (m/s)":7.10,"Wind Direction (°)":null}'
    publish(_messages(spark, [raw % "01 02 2018 03:10", raw % "1 2 2018", '{"signals":{"a":"1"}}', "junk"]), f"{scratch}/topic", "turbine-signals")
    table = f"{scratch}/table"
    recover = lambda: run_to_end(recover_misrouted_readings(spark, f"{scratch}/topic", table, f"{scratch}/recover", trigger=AVAILABLE_NOW))
    recover()
    assert read_signals_table(spark, table).count() == 2
    run_to_end(ingest_signals(spark, f"{scratch}/topic", table, f"{scratch}/ingest", starting="earliest", trigger=AVAILABLE_NOW))
    recover()
    rows = read_signals_table(spark, table)
    assert rows.count() == 2 + 4
    texts = {"LV_ActivePower": "1.50", "Wind_Speed": "7.10", "Theoretical_Power_Curve": None, "Wind_Direction": None}
    assert [r.signals for r in rows.where("create_ts is not null").collect()] == [texts] * 2
    assert rows.where("signal_ts = '2018-02-01T03:10:00Z' and signal_date = '2018-02-01'").count() == 1


def test_member_texts_are_kept_as_written(spark):
    texts = {"a": "1.50", "b": "1e3", "c": "123456789012345678901", "d": "-0.0", "e": '{"x":1.50,"y":[2.0,"3"]}', "f": "true", "g": 'says "1.50", 2.0'}
    member = lambda k, v: f'"{k}":"{v.replace(chr(34), chr(92) + chr(34))}"' if k == "g" else f'"{k}":{v}'
    value = '{"signals":{' + ",".join(member(k, v) for k, v in texts.items()) + "}}"
    found = decode_messages(_messages(spark, [value, '{"signals":{"a":NaN}}'])).collect()
    assert [r.signals for r in found] == [texts, None]
