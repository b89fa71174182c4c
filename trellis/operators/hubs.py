"""Edges spread over partitions so that no vertex, however many edges it has, fills one.

The edges of a source with many of them are split into blocks by a hash of their target, and the
edge table is partitioned by (src, block). A value sent along a source's edges goes once to each
of its blocks. A block holds at least one millionth of all edges, so fewer than a million sources
have several blocks: their table can always be broadcast.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.operators.iterate import partitions_for

BLOCK_EDGES = 2_000
MOST_HUBS = 1_000_000


class SplitEdges:
    """Persisted edges with a `block` column, and the means to send values along them."""

    def __init__(self, edges: DataFrame):
        edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
        rows = self.rows = edges.count()
        size = max(BLOCK_EDGES, -(-rows // MOST_HUBS))
        blocks = F.ceil(F.col("edges") / F.lit(size)).cast("int")
        self.hubs = (edges.groupBy("src").agg(F.count("*").alias("edges")).filter(F.col("edges") > size)
                     .select("src", blocks.alias("blocks")).persist(StorageLevel.MEMORY_AND_DISK))
        self.extra = self.hubs.agg(F.sum("blocks")).first()[0] or 0
        block = F.pmod(F.xxhash64("dst"), F.coalesce("blocks", F.lit(1))).cast("int") if self.extra else F.lit(0)
        self.edges = (self._with_blocks(edges).withColumn("block", block).drop("blocks")
                      .repartition(partitions_for(edges.sparkSession, rows), "src", "block").persist(StorageLevel.MEMORY_AND_DISK))
        self.edges.count()
        edges.unpersist()

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.hubs), "src", "left") if self.extra else df

    def senders(self, values: DataFrame) -> DataFrame:
        """`values` (src, ...) with one row for every block of its source."""
        if not self.extra:
            return values.withColumn("block", F.lit(0))
        last = F.coalesce("blocks", F.lit(1)) - 1
        return self._with_blocks(values).withColumn("block", F.explode(F.sequence(F.lit(0), last))).drop("blocks")

    def release(self) -> None:
        self.edges.unpersist()
        self.hubs.unpersist()
