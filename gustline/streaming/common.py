"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gustline.schemas import SIGNALS_TABLE
from gustline.session import list_folder, stream_location

# Run until everything available now is processed, then stop.
AVAILABLE_NOW = {"availableNow": True}


def stream_table(spark: SparkSession, path: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The signals table as a stream of the rows appended to it.

    For a folder written by the file sink, only committed files are read.
    """
    reader = spark.readStream.format(fmt).schema(SIGNALS_TABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, options = stream_location(spark, path)
    return reader.options(**options).load(folder)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query


def latest_version(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The newest `batch_id=N` result that a versioned stream sink has finished writing."""
    ids = [int(n.split("=", 1)[1]) for n in list_folder(spark, folder)
           if n.startswith("batch_id=") and "_SUCCESS" in list_folder(spark, f"{folder}/{n}")]
    if not ids:
        raise FileNotFoundError(f"no result written under {folder}")
    return spark.read.format(fmt).load(f"{folder}/batch_id={max(ids)}")
