"""Writing the signals table and other outputs, in batch or from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def append_table(rows: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Append a batch of rows to a table folder, creating it on first use.

    `partition_by` (for example ["signal_date"]) lays files out by value, so
    reports filtered on that column read only the matching folders.
    """
    writer = rows.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_table(rows: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write rows as a new table folder; an existing folder is an error, never replaced.

    With `partition_by`, rows of one value are brought together first, so that each value
    gets few files; Spark splits values with very many rows over several tasks.
    """
    writer = (rows.hint("rebalance", *partition_by) if partition_by else rows).write.mode("errorifexists").format(fmt)
    (writer.partitionBy(*partition_by) if partition_by else writer).save(path)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def stream_to_table(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    trigger: dict | None = None, query_name: str | None = None,
                    partition_by: list[str] | None = None) -> StreamingQuery:
    """Append each micro-batch to a table, exactly once per batch.

    The file sink (or Delta) records each batch id in its own log, so a batch
    replayed after a restart is not written twice. `partition_by` lays the
    files out by value for partition pruning.
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start(path)


def stream_to_console(stream: DataFrame, checkpoint: str, mode: str = "append", num_rows: int = 20,
                      trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch (its first `num_rows` rows) to the console."""
    writer = (stream.writeStream.format("console").outputMode(mode)
              .option("checkpointLocation", checkpoint).option("numRows", str(num_rows))
              .option("truncate", "false"))
    return _trigger(writer, trigger).start()


def stream_versions(stream: DataFrame, folder: str, checkpoint: str, mode: str = "complete",
                    trigger: dict | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Write the full result of a stateful stream after each micro-batch.

    Each batch goes to its own `batch_id=N` folder, overwritten if the batch
    is replayed, so the newest folder is always the current result.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{folder}/batch_id={batch_id}")

    writer = (stream.writeStream.outputMode(mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()
