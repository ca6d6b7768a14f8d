"""Round-trip and count-preserving laws on generated rows."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.operators.readings import explode_signals
from gustline.plans.messages import decode_messages
from gustline.plans.publishing import backfill_rows, envelope_messages, raw_messages
from gustline.plans.reports import labelled_readings
from gustline.schemas import RAW_HEADERS, RAW_READINGS
from tests.fixtures import short_dimension

# Text fields made up for the test: numbers, padding, junk and awkward characters.
field = st.one_of(st.none(), st.sampled_from(["", " ", "n/a", "NaN", "1,5", "−2", "0", "-0.5", " 12.25 ", "3e-7"]),
                  st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8))
time_text = st.one_of(st.none(), st.sampled_from(["01 01 2018 00:00", "31 02 2018 05:00", "2018-03-04 10:20",
                                                  "15 06 2018 13:50 ", "29 02 2016 23:59"]))
line = st.tuples(time_text, field, field, field, field)
lines = st.lists(line, min_size=1, max_size=12)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=lines)
def test_pack_then_explode_keeps_every_value(spark, rows):
    raw = spark.createDataFrame(rows, RAW_READINGS)
    table = backfill_rows(raw, "2019-01-01T00:00:00Z")
    entries = sorted(map(tuple, explode_signals(table).select("signal_name", "signal_value").collect()), key=str)
    names = ["LV_ActivePower", "Wind_Speed", "Theoretical_Power_Curve", "Wind_Direction"]
    expected = sorted(((n, r[i + 1]) for r in rows for i, n in enumerate(names)), key=str)
    assert entries == expected


@SETTINGS
@given(rows=lines)
def test_raw_encode_then_parse_keeps_the_line(spark, rows):
    out = raw_messages(spark.createDataFrame(rows, RAW_READINGS)).collect()
    parsed = sorted((tuple(json.loads(r.value).get(h) for h in RAW_HEADERS.values()) for r in out), key=str)
    assert parsed == sorted(rows, key=str)


@SETTINGS
@given(rows=lines)
def test_envelope_encode_then_decode_keeps_the_row(spark, rows):
    raw = spark.createDataFrame(rows, RAW_READINGS)
    messages = envelope_messages(raw, "2019-01-01T00:00:00Z").select(F.col("value").cast("binary").alias("value"))
    decoded = sorted(map(str, decode_messages(messages).collect()))
    assert decoded == sorted(map(str, backfill_rows(raw, "2019-01-01T00:00:00Z").collect()))


@SETTINGS
@given(rows=lines)
def test_labelling_keeps_the_row_count(spark, rows):
    table = backfill_rows(spark.createDataFrame(rows, RAW_READINGS), "2019-01-01T00:00:00Z")
    assert labelled_readings(table, short_dimension(spark)).count() == explode_signals(table).count() == 4 * len(rows)
