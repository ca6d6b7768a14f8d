"""Reading input tables and writing intermediate ones to the shared run folder."""

from __future__ import annotations

import ctypes
import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.session import run_folder

#: ASCII white space; everything between is a word.
WORD = r"[^\x20\x09-\x0D]+"
#: Folders written inside the innermost `passing_tables`; null outside of any.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet under the shared checkpoint root and read back.

    Later steps read the files, so a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Tables that `written` makes inside are deleted at the end.

    Gives a function that works like `written` for a table that is to outlive them. It belongs
    to the surrounding `passing_tables`, if there is one.
    """
    around, made = _passing.get(), []

    def kept(df: DataFrame, name: str) -> DataFrame:
        inner = _passing.set(around)
        try:
            return written(df, name)
        finally:
            _passing.reset(inner)

    outer = _passing.set(made)
    try:
        yield kept
    finally:
        _passing.reset(outer)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@lru_cache(maxsize=1)
def _package_archive() -> str:
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    return shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="gustline-"), "gustline"), "zip", root, "gustline")


@lru_cache(maxsize=8)
def _send_package(application: str) -> None:
    SparkSession.getActiveSession().sparkContext.addPyFile(_package_archive())


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """`df.mapInArrow`, with this package sent along so that Python workers can import it wherever they run.

    Workers are used again by later tasks, so each task gives its free memory back when it ends.
    """
    _send_package(df.sparkSession.sparkContext.applicationId)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return df.mapInArrow(mapped, schema)


def release_memory() -> None:
    """Return memory that Arrow and the C library hold without using it to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_digest(id_col: str, text_col: str) -> list[Column]:
    """`d1`, `d2`: 96 bits that tell documents apart by id and text; null in either counts as a value."""
    return [F.xxhash64(F.col(id_col), F.col(text_col)).alias("d1"), F.hash(F.col(text_col), F.col(id_col)).alias("d2")]


def distinct_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`row`, `d1`, `d2` of each document; rows equal in id and text come once."""
    rows = docs.select(F.struct("*").alias("row"), *document_digest(id_col, text_col))
    nth = F.row_number().over(Window.partitionBy("d1", "d2").orderBy(F.lit(1)))
    return rows.withColumn("nth", nth).where("nth = 1").drop("nth")


def batches_of(batch: pa.RecordBatch, column: int, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """`batch` in parts whose texts in `column` have about `size` bytes, one text at least."""
    offsets = np.frombuffer(batch.column(column).buffers()[1], np.int32)[batch.column(column).offset:][:batch.num_rows + 1].astype(np.int64)
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
