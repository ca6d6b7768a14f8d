"""Raw readings: CSV files with a header, every field kept as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.schemas import RAW_HEADERS

# Reader options that keep each field's text exactly: no trimming, an unquoted
# empty field is null and a quoted empty field ("") is empty text. The null
# marker is a text that no field holds, because with an empty marker Spark
# would turn "" into null as well.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001null\u0001",
    "mode": "PERMISSIVE",
    "enforceSchema": "false",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
}


def read_raw_readings_csv(spark: SparkSession, path: str, headers: dict = RAW_HEADERS,
                          multi_line: bool = True) -> DataFrame:
    """Read raw-reading CSV files, every column as text, named as in tables.

    The schema is given (all strings), so Spark does not scan the data to infer
    it; the header is checked against the expected names, and each CSV header
    is renamed to its table column name. Line breaks inside quoted fields are
    kept, for which Spark reads each file in one task. Few very large files are read
    faster without `multi_line`, if no field of theirs holds a line break.
    """
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h in headers.values()])
    df = spark.read.options(**CSV_TEXT_OPTIONS, multiLine=multi_line).schema(schema).csv(path)
    return df.select(*[F.col(f"`{h}`").alias(c) for c, h in headers.items()])


def read_raw_readings_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read raw-reading CSV files with types inferred from the data, for a first look.

    Inference costs an extra pass; a lower `sampling_ratio` shortens it, but a value that the
    sampled rows' type doesn't fit becomes null. The day-first time
    stays text because it matches no timestamp layout Spark infers.
    """
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("samplingRatio", str(sampling_ratio)).csv(path))


def read_raw_readings(spark: SparkSession, path: str, fmt: str = "csv", multi_line: bool = True) -> DataFrame:
    """Raw readings from CSV files, or from a columnar copy with the table's column names."""
    if fmt == "csv":
        return read_raw_readings_csv(spark, path, multi_line=multi_line)
    return spark.read.format(fmt).load(path).select(*RAW_HEADERS)
