"""Work on groups of rows in which every two rows have to meet."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.tables import written


def pairs_of_blocks(members: DataFrame, group: str, order: str, size: int) -> DataFrame:
    """`members` with `work`: groups of at most 2 * `size` rows in which every two rows of one `group` meet.

    A group is dealt into blocks by a hash of `order`; each pair of its blocks is one
    piece of work, so a very large group spreads over many tasks.
    """
    counts = written(members.groupBy(group).count().withColumn("blocks", F.ceil(F.col("count") / size).cast("int")).drop("count"), "group_blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (members.join(counts, group).withColumn("block", F.pmod(F.xxhash64(order), F.col("blocks")).cast("int")).select("*", other)
            .withColumn("work", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))).drop("block", "blocks", "other"))


def sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list[pa.Scalar]]]:
    """Groups of two rows or more from batches sorted by their first column: the values of the other columns."""
    group, rows = None, []
    for batch in batches:
        for g, *row in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
            if g != group:
                if len(rows) > 1:
                    yield [list(x) for x in zip(*rows)]
                group, rows = g, []
            rows.append(row)
    if len(rows) > 1:
        yield [list(x) for x in zip(*rows)]
