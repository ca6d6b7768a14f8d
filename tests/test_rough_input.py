"""Rare texts in CSV fields and messages, and topics followed from their end. All input is made up."""

import pytest
from pyspark.sql import functions as F

from gustline.functions.messages import is_json_object
from gustline.functions.numbers import is_number_text
from gustline.functions.time import parse_reading_time
from gustline.operators.dedup import distinct_rows, duplicate_rows
from gustline.schemas import RAW_HEADERS, RAW_READINGS, RAW_TOPIC, SIGNALS_TOPIC
from gustline.session import list_folder
from gustline.sinks.tables import stream_to_console
from gustline.sinks.topics import publish
from gustline.sources.readings import read_raw_readings_csv
from gustline.sources.tables import read_signals_table
from gustline.sources.topics import read_topic, stream_topic
from gustline.streaming.common import AVAILABLE_NOW, run_to_end
from gustline.streaming.ingest import ingest_signals, ingest_signals_with_quarantine
from gustline.streaming.monitor import raw_text_stream, raw_typed_stream, typed_envelopes


def _messages(spark, values):
    return spark.createDataFrame([(None, v.encode()) for v in values], "key binary, value binary")


def _envelope(i):
    return '{"signal_ts":"2018-01-01T00:00:00.000Z","signals":{"a":"%d"}}' % i


def test_quotes_and_line_breaks_in_csv_fields(spark, scratch):
    lines = [('say ""hi""', "a,b", 'x "y"', "two\nlines", None), ("01 01 2018 00:00", '"', "1", "2", "")]
    raw = spark.createDataFrame(lines, RAW_READINGS)
    raw.select(*[raw[c].alias(h) for c, h in RAW_HEADERS.items()]).write.option("header", "true").option("escape", '"').csv(scratch)
    assert sorted(map(tuple, read_raw_readings_csv(spark, scratch, multi_line=True).collect()), key=str) == sorted(lines, key=str)


def test_numbers_and_times_by_their_whole_text(spark):
    df = spark.createDataFrame([("1.5", "01 01 2018 00:00"), ("1.5\n", "01 01 +12018 00:00"), ("1,5", "1 1 2018 00:00")], "n string, t string")
    found = df.select(is_number_text("n").alias("n"), parse_reading_time("t").isNotNull().alias("t")).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False), (False, False)]


@pytest.mark.parametrize("text, one", [
    ('{"signals":{"a":"1"}}', True), (' {"a":1} ', True), ('{"a":"1","a":"2"}', True), ("{}", True), ('{"a":1}{"a":2}', False), ('{"a":1},{"a":2}', False),
    ('{"a":1} trailing', False), ('{"a":1}] x', False), ("{'a':1}", False), ("[1]", False), ("1", False), ("", False), ("null", False), ('{"a":', False), (None, False)])
def test_exactly_one_json_object(spark, text, one):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_object("t")).first()[0] is one


def test_rows_whose_map_repeats_a_key(spark):
    repeated = spark.createDataFrame([('{"a":"1","a":"2"}',)] * 2, "t string").select(
        F.lit(None).cast("date").alias("signal_date"), F.lit(None).cast("timestamp").alias("signal_ts"), F.lit(None).cast("date").alias("create_date"),
        F.lit(None).cast("timestamp").alias("create_ts"), F.from_json("t", "map<string,string>").alias("signals"))
    assert distinct_rows(repeated).count() == 1
    assert duplicate_rows(repeated).select("copies").first()[0] == 2


def test_typed_monitor_reads_plain_decimals_only(spark, scratch):
    head = '{"Date/Time":"%s","LV ActivePower (kW)":"%s","Wind Speed (m/s)":"%s"}'
    publish(_messages(spark, [head % ("01 02 2018 03:10", " 7.25 ", "7,61"), "no json"]), scratch, RAW_TOPIC)
    for name, rows in (("typed", raw_typed_stream(spark, scratch)), ("text", raw_text_stream(spark, scratch))):
        run_to_end(rows.writeStream.format("memory").queryName(name).trigger(**AVAILABLE_NOW).start())
    typed = sorted(map(tuple, spark.table("typed").selectExpr("cast(date_time as string)", "cast(lv_activepower_kw as string)", "wind_speed_ms").collect()), key=str)
    assert typed == [("2018-02-01 03:10:00", "7.2500000000", None), (None, None, None)]
    assert {r.wind_speed_ms for r in spark.table("text").collect()} == {"7,61", None}


def test_envelopes_built_by_the_consumer(spark, scratch):
    value = '{"Date/Time":"%s","LV ActivePower (kW)":"%s","Wind Speed (m/s)":"7"}'
    publish(_messages(spark, [value % ("28 02 2018 23:50", "-1.25"), value % ("31 02 2018 00:00", "n/a")]), scratch, RAW_TOPIC)
    rows = typed_envelopes(raw_typed_stream(spark, scratch), "2019-01-02T03:04:05Z")
    run_to_end(rows.writeStream.format("memory").queryName("envelopes").trigger(**AVAILABLE_NOW).start())
    found = sorted((str(r.signal_date), r.at, str(r.create_date), r.created, str(r.lv_activepower_kw), {k: v and float(v) for k, v in r.signals.items()})
                   for r in spark.table("envelopes").withColumn("at", F.unix_seconds("signal_ts")).withColumn("created", F.unix_seconds("create_ts")).collect())
    signals = {"LV_ActivePower": -1.25, "Wind_Speed": 7.0, "Theoretical_Power_Curve": None, "Wind_Direction": None}
    assert found == [("2018-02-28", 1519861800, "2019-01-02", 1546398245, "-1.2500000000", signals), ("None", None, "2019-01-02", 1546398245, "None", signals | {"LV_ActivePower": None})]


def test_topic_followed_from_an_empty_start(spark, scratch):
    topic, table, checkpoint = f"{scratch}/topic", f"{scratch}/table", f"{scratch}/checkpoint"
    publish(_messages(spark, []), topic, SIGNALS_TOPIC)
    follow = lambda: run_to_end(ingest_signals(spark, topic, table, checkpoint, trigger=AVAILABLE_NOW))
    follow()
    publish(_messages(spark, map(_envelope, range(20))), topic, SIGNALS_TOPIC)
    publish(_messages(spark, map(_envelope, range(20, 30))), topic, SIGNALS_TOPIC)
    follow()
    follow()
    assert read_signals_table(spark, table).count() == 30
    assert read_topic(spark, topic).select("partition", "offset").distinct().count() == 30


def test_start_survives_a_crash_before_the_first_batch(spark, scratch):
    topic, checkpoint = f"{scratch}/topic", f"{scratch}/checkpoint"
    publish(_messages(spark, map(_envelope, range(20))), topic, SIGNALS_TOPIC)
    with pytest.raises(Exception):  # a table format that doesn't exist: the start is saved, no batch is committed
        ingest_signals(spark, topic, f"{scratch}/table", checkpoint, table_format="nonesuch", trigger=AVAILABLE_NOW)
    publish(_messages(spark, [*map(_envelope, range(7)), "bad"]), topic, SIGNALS_TOPIC)
    run_to_end(ingest_signals(spark, topic, f"{scratch}/table", checkpoint, trigger=AVAILABLE_NOW))
    assert read_signals_table(spark, f"{scratch}/table").count() == 8
    for query in ingest_signals_with_quarantine(spark, topic, f"{scratch}/t2", f"{scratch}/q2", checkpoint, starting="latest", trigger=AVAILABLE_NOW):
        run_to_end(query)
    assert (read_signals_table(spark, f"{scratch}/t2").count(), spark.read.parquet(f"{scratch}/q2").count()) == (7, 1)


@pytest.mark.parametrize("mode", ["append", "update"])
def test_console_prints_every_message(spark, scratch, mode):
    publish(_messages(spark, map(_envelope, range(5))), f"{scratch}/topic", SIGNALS_TOPIC)
    query = run_to_end(stream_to_console(stream_topic(spark, f"{scratch}/topic"), f"{scratch}/checkpoint", mode, trigger=AVAILABLE_NOW))
    assert sum(p["numInputRows"] for p in query.recentProgress) == 5


@pytest.mark.parametrize("strict", [False, True])
def test_files_that_vanish_after_their_batch_was_listed(spark, scratch, strict):
    topic = f"{scratch}/topic"
    for i in range(2):
        publish(_messages(spark, [_envelope(i)]).coalesce(1), topic, SIGNALS_TOPIC)

    def lose_one(batch, _):
        name = next(n for n in list_folder(spark, topic) if n.endswith(".parquet"))
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{topic}/{name}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)
        batch.write.mode("overwrite").parquet(f"{scratch}/rows")

    query = stream_topic(spark, topic, fail_on_data_loss=strict).writeStream.foreachBatch(lose_one).option("checkpointLocation", f"{scratch}/c").trigger(**AVAILABLE_NOW).start()
    if strict:
        with pytest.raises(Exception, match="FILE_NOT_EXIST|FileNotFound|does not exist"):
            run_to_end(query)
    else:
        run_to_end(query)
        assert spark.read.parquet(f"{scratch}/rows").count() == 1
