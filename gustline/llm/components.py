"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.tables import passing_tables, written


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("lowest"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """`node` and `root`, the lowest node of its component, for every node that has an edge to another.

    Edges are rewired in turn: a node's higher neighbours to its lowest one, then its
    lower neighbours to the lowest of them, until only stars are left. Each round is
    written to the shared folder; nothing is collected but the number and a checksum of edges.
    """
    now = written(edges.select(F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b")).where("a > b").distinct(), "edges")
    state = None
    while True:
        with passing_tables(edges.sparkSession) as kept:
            # now: edges from a node a to a lower one b
            both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
            lowest = written(_lowest(both), "lowest_neighbours")  # so that the join can split a node of very many edges
            large = (both.join(lowest, "a").where("b > a")
                     .select(F.col("b").alias("a"), F.least("lowest", "a").alias("b")).distinct())
            large = written(large, "edges")
            now = kept(large.join(_lowest(large), "a").select(F.when(F.col("b") == F.col("lowest"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                              F.col("lowest").alias("b")).distinct(), "edges")
        before, state = state, tuple(now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
