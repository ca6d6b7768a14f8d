"""Session-level helpers: where jobs keep checkpoints and the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this must be set to storage every executor reaches; jobs keep
    streaming checkpoints and written tables under it. Only a local session
    without the setting gets a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gustline-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/gustline/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its (Hadoop-compatible) file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one atomic step: it is there whole or not at all."""
    part, fs = _fs(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(part)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(part, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)):
        raise FileExistsError(path)


def rename_folder(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a folder to a path that is still free, in one step where the file system can."""
    source, fs = _fs(spark, path)
    if path_exists(spark, new_path) or not fs.rename(source, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_path)):
        raise FileExistsError(new_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def stream_location(spark: SparkSession, path: str) -> tuple[str, dict]:
    """Folder and reader options that stream the data at `path`.

    Spark's file stream source watches a folder. A table stored as a single
    file is streamed from its parent folder, filtered to that file's name.
    """
    p, fs = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return str(p.getParent().toString()), {"pathGlobFilter": str(p.getName())}
    return path, {}
