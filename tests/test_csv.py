"""CSV input keeps every field's text exactly."""

from gustline.schemas import RAW_HEADERS, RAW_READINGS
from gustline.sources.readings import read_raw_readings, read_raw_readings_csv, read_raw_readings_inferred


def test_csv_text_round_trip(spark, scratch):
    # Lines made up for the test: padding, empty text, nulls, decimal comma, odd minus sign.
    lines = [("01 01 2018 00:00", " 5 ", "", None, "1,5"), ("31 02 2018 05:00", "−2", "n/a", "NaN", "1." + "0" * 200),
             (None, None, None, None, None), ("2018-03-04 10:20", "3", "4", "5", "6")]
    raw = spark.createDataFrame(lines, RAW_READINGS)
    (raw.select(*[raw[c].alias(h) for c, h in RAW_HEADERS.items()]).coalesce(1).write
     .option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(scratch))
    back = read_raw_readings_csv(spark, scratch)
    assert back.columns == list(RAW_HEADERS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(lines, key=str)


def test_line_breaks_stay_in_their_field(spark, scratch):
    # Texts made up for the test.
    lines = [("two\nlines", "carriage\rreturn", "both\r\n", "\u0001", "end"), ("01 01 2018 00:00", "1", None, "", "2")]
    raw = spark.createDataFrame(lines, RAW_READINGS)
    raw.select(*[raw[c].alias(h) for c, h in RAW_HEADERS.items()]).write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(scratch)
    assert sorted(map(tuple, read_raw_readings(spark, scratch).collect()), key=str) == sorted(lines, key=str)


def test_inferred_types_and_values(spark, scratch):
    lines = [("01 01 2018 00:00", "380.5", "5", "416", "n/a"), ("01 01 2018 00:10", None, "6", "7.25", "12")]
    raw = spark.createDataFrame(lines, RAW_READINGS)
    raw.select(*[raw[c].alias(h) for c, h in RAW_HEADERS.items()]).coalesce(1).write.option("header", "true").csv(scratch)
    found = read_raw_readings_inferred(spark, scratch)
    assert found.columns == list(RAW_HEADERS.values())
    assert [t for _, t in found.dtypes] == ["string", "double", "int", "double", "string"]
    assert sorted(map(tuple, found.collect())) == [("01 01 2018 00:00", 380.5, 5, 416.0, "n/a"), ("01 01 2018 00:10", None, 6, 7.25, "12")]
