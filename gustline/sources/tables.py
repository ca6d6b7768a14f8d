"""The signals table and the signal-name dimension."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gustline.schemas import SIGNAL_LABELS, SIGNAL_NAMES, SIGNALS_COLUMNS, RAW_HEADERS, SIGNAL_KEYS
from gustline.session import path_exists


#: What is appended to a table's path for the folder of its second writer: a file-sink folder can have only one.
RECOVERED = ".recovered"


def read_signals_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The latest committed snapshot of the signals table, recovered readings included.

    A folder written by Spark's file sink is read through its commit log, so
    files of a batch still being written are not seen; with `fmt="delta"` the
    Delta log decides the snapshot. Readings recovered from misrouted messages lie
    in a folder beside the table, if there are any.
    """
    paths = [path]
    if fmt != "delta" and path_exists(spark, path + RECOVERED):
        paths = [p for p in (path, path + RECOVERED) if path_exists(spark, p)]
    parts = [spark.read.format(fmt).load(p).select(*SIGNALS_COLUMNS) for p in paths]
    return reduce(DataFrame.unionByName, parts)


def read_signal_names(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The signal-name dimension (sig_name, sig_mapping_name) stored as a table."""
    return spark.read.format(fmt).load(path).select("sig_name", "sig_mapping_name")


def signal_dimension(spark: SparkSession, keying: str = "short") -> DataFrame:
    """The four measured signals and their labels, built from literals.

    `keying="short"` keys them by the map keys the producer writes;
    `keying="header"` by the CSV headers.
    """
    if keying == "short":
        rows = list(SIGNAL_LABELS.items())
    elif keying == "header":
        rows = [(RAW_HEADERS[c], SIGNAL_LABELS[k]) for c, k in SIGNAL_KEYS.items()]
    else:
        raise ValueError(f"unknown keying {keying!r}")
    return spark.createDataFrame(rows, SIGNAL_NAMES)
