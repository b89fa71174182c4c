"""Queries over rings of nodes (ring_slots): ring links, elected leaders and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators.components import component_leaders as leaders_of
from trellis.operators.graph import ring_edges as link_rings
from trellis.session import scratch_path
from trellis.sinks.text import read_back_lines, vertex_value_lines, write_lines
from trellis.sources.tables import read_table


def _slots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ring_slots")


def ring_edges(spark: SparkSession, folder: str) -> DataFrame:
    return link_rings(_slots(spark, folder))


def component_leaders(spark: SparkSession, folder: str) -> DataFrame:
    slots = _slots(spark, folder)
    return leaders_of(link_rings(slots), slots.select(F.col("node_id").alias("id")))


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    slots = _slots(spark, folder)
    labels = leaders_of(link_rings(slots), slots.select(F.col("node_id").alias("id")))
    placed = slots.select(F.col("node_id").alias("id"), "ring_id").distinct().join(labels, "id")
    return placed.groupBy("leader").agg(F.countDistinct("id").alias("members"),
                                        F.countDistinct("ring_id").alias("rings"))


def write_leader_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "leader-lines")
    write_lines(vertex_value_lines(component_leaders(spark, folder), "leader"), output)
    return read_back_lines(spark, output)


def ring_election_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Leader lines: every node learns the largest id of its ring (rings sharing a node merge)."""
    return write_leader_lines(spark, folder, output)


def ring_order_check(spark: SparkSession, folder: str) -> DataFrame:
    slots = _slots(spark, folder)
    repeated = (slots.groupBy("ring_id", "pos", "node_id", "delay").agg(F.count("*").alias("copies"))
                .filter(F.col("copies") > 1)
                .select("ring_id", "node_id", F.lit("repeated_row").alias("problem"), "copies"))
    at_pos = slots.select("ring_id", "pos", "node_id").distinct()
    crowded = (at_pos.groupBy("ring_id", "pos").agg(F.count("*").alias("copies"))
               .filter(F.col("copies") > 1))
    shared = (at_pos.join(crowded, ["ring_id", "pos"])
              .select("ring_id", "node_id", F.lit("shared_pos").alias("problem"), "copies"))
    placements = slots.select("ring_id", "node_id").distinct()
    spread = (placements.groupBy("node_id").agg(F.count("*").alias("copies"))
              .filter(F.col("copies") > 1))
    multi = (placements.join(spread, "node_id")
             .select("ring_id", "node_id", F.lit("multi_ring").alias("problem"), "copies"))
    return repeated.unionByName(shared).unionByName(multi)
