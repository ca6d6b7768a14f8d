"""Encoding and decoding messages: round trips and malformed payloads."""

import json

from pyspark.sql import functions as F

from gustline.functions.messages import message_shape, payload_text, quarantine_reason
from gustline.plans.messages import decode_messages, quarantine_bad_messages, topic_shape_counts
from gustline.plans.publishing import backfill_rows, envelope_messages, raw_messages
from gustline.schemas import RAW_HEADERS, TOPIC_MESSAGES
from tests.fixtures import EDGE_LINES, edge_raw

RUN = "2019-01-01T00:00:00Z"


def _topic(spark, payloads, topic="turbine-signals"):
    import datetime as dt
    ts = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(None, None if p is None else p.encode("utf-8"), topic, 0, i, ts, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


def test_raw_messages_parse_back_to_the_line(spark):
    # Padded and empty text, made up for the test, must survive unchanged.
    lines = EDGE_LINES + [(" 01 01 2018 00:00", " 5 ", "", None, "1,5"), (None, None, None, None, None)]
    raw = spark.createDataFrame(lines, edge_raw(spark).schema)
    out = raw_messages(raw).collect()
    assert all(r.key is None for r in out)
    decoded = [tuple(json.loads(r.value).get(h) for h in RAW_HEADERS.values()) for r in out]
    assert sorted(decoded, key=str) == sorted(lines, key=str)
    assert json.loads([r.value for r in out if "Date/Time" not in r.value][0]) == {}


def test_envelopes_decode_to_backfill_rows(spark):
    raw = edge_raw(spark)
    env = envelope_messages(raw, RUN).select(F.col("value").cast("binary").alias("value"))
    decoded = decode_messages(env)
    expected = backfill_rows(raw, RUN)
    assert sorted(map(str, decoded.collect())) == sorted(map(str, expected.collect()))
    first = json.loads(envelope_messages(raw, RUN).first().value)
    assert first["create_ts"] == "2019-01-01T00:00:00.000Z"
    assert set(first["signals"]) == {"LV_ActivePower", "Wind_Speed", "Theoretical_Power_Curve", "Wind_Direction"}


def test_malformed_payloads_decode_to_null_rows(spark):
    # Payloads made up for the test: raw-shaped, not JSON, an array, empty, null, truncated.
    payloads = ['{"Date/Time":"01 01 2018 00:00","LV ActivePower (kW)":"1"}', "plain text", "[1,2,3]", "", None,
                '{"signals":{"a":"1"', '{"signals":"LV_ActivePower=0","signal_ts":"2018-01-01T00:10:00.000Z"}',
                '{"signal_ts":"2018-01-01T00:10:00.000Z","signals":{"a":1.50,"b":null}}']
    rows = decode_messages(_topic(spark, payloads)).collect()
    assert sum(1 for r in rows if all(v is None for v in r)) == 6
    partial = [r for r in rows if r.signal_ts is not None and r.signals is None]
    assert len(partial) == 1
    full = [r for r in rows if r.signals is not None][0]
    assert full.signals == {"a": "1.50", "b": None}


def test_only_dates_and_instants_are_times(spark):
    # Envelope times made up for the test; the first three name an instant.
    times = ['"2018-01-01T00:10:00.000Z"', '"2018-01-01T05:40:00+05:30"', '"2018-01-01T00:10Z"',
             "1514764800", '"2018"', '"2018-01-01T00:10:00"', '"2018-13-01T00:10:00Z"', '" 2018-01-01T00:10:00Z"', "null"]
    rows = decode_messages(_topic(spark, [f'{{"signal_ts":{t},"signals":{{"a":"1"}}}}' for t in times]))
    assert [r.t for r in rows.select(F.unix_seconds("signal_ts").alias("t")).collect()] == [1514765400] * 3 + [None] * 6
    dates = ['"2018-01-31"', '"2018-02-31"', '"2018"', "17532", '"2018-01-31T00:00:00Z"']
    rows = decode_messages(_topic(spark, [f'{{"signal_date":{d},"signals":{{"a":"1"}}}}' for d in dates])).collect()
    assert [str(r.signal_date) for r in rows] == ["2018-01-31"] + ["None"] * 4
    assert all(r.signals == {"a": "1"} for r in rows)


def test_quarantine_reasons_and_shapes(spark):
    payloads = ['{"signals":{"a":"1"}}', '{"signals":{}}', '{"Date/Time":"x"}', '{"other":1}', "[1]", "oops", "",
                None, '{"signals":"text"}']
    topic = _topic(spark, payloads)
    reasons = [r.reason for r in quarantine_bad_messages(topic).orderBy("offset").collect()]
    assert reasons == ["not_envelope", "not_envelope", "not_json", "not_json", "empty", "empty", "not_envelope"]
    shapes = {r.shape: r.messages for r in topic_shape_counts(topic).collect()}
    assert shapes == {"envelope": 2, "raw": 1, "other": 6}


def test_payload_text_rejects_invalid_utf8(spark):
    df = spark.createDataFrame([(bytearray(b"\xff\xfe{}"),), (bytearray(b'{"a":1}'),)], "value binary")
    got = [r.t for r in df.select(payload_text("value").alias("t")).collect()]
    assert got == [None, '{"a":1}']
    assert [r.r for r in df.select(quarantine_reason("value").alias("r")).collect()] == ["not_json", "not_envelope"]
    assert [r.s for r in df.select(message_shape(payload_text("value")).alias("s")).collect()] == ["other", "other"]


def test_without_a_name_all_topics_are_read():
    from gustline.sources.topics import _kafka_topics
    assert _kafka_topics("turbine-signals") == {"subscribe": "turbine-signals"}
    assert _kafka_topics(None) == {"subscribePattern": ".*"}
