"""Queries over the weighted networks: arcs (directed), edge_lines (text) and cables (undirected)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators.components import component_leaders
from trellis.operators.graph import symmetrize, vertices
from trellis.operators.iterate import materialize
from trellis.operators import paths
from trellis.operators import spanning as sp
from trellis.session import scratch_path
from trellis.sinks.text import read_back_lines, vertex_value_lines, write_lines, write_table
from trellis.sources.edge_list import edge_line_rejects as line_rejects, parse_edge_lines
from trellis.sources.tables import read_table

ARC_SOURCE = 1
LINE_SOURCE = 2
MAX_HOPS = 6
GROUPS = 25
LANDMARKS = 16


def _arcs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "arcs").select("src", "dst", "weight")


def arc_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return vertices(_arcs(spark, folder))


def shortest_distances(spark: SparkSession, folder: str) -> DataFrame:
    return paths.shortest_distances(_arcs(spark, folder), ARC_SOURCE).select("id", "dist")


def shortest_path_tree(spark: SparkSession, folder: str) -> DataFrame:
    return paths.shortest_path_tree(_arcs(spark, folder), ARC_SOURCE)


def hop_limited_distances(spark: SparkSession, folder: str) -> DataFrame:
    return paths.hop_limited_distances(_arcs(spark, folder), ARC_SOURCE, MAX_HOPS)


def negative_cycle_check(spark: SparkSession, folder: str) -> DataFrame:
    reachable_negative, any_negative = paths.negative_cycle_flags(_arcs(spark, folder), ARC_SOURCE)
    return spark.createDataFrame([(reachable_negative, any_negative)],
                                 "reachable_negative boolean, any_negative boolean")


def landmark_distance_job(spark: SparkSession, folder: str, output: str | None = None,
                          landmarks: DataFrame | None = None) -> DataFrame:
    """Least weights from and to each of `landmarks` (id), by default the LANDMARKS nodes with the most arcs.

    Fails, writing nothing, if a landmark can reach a negative cycle or be reached from one.
    """
    output = output or scratch_path(spark, "landmark-distances")
    arcs = _arcs(spark, folder)
    if landmarks is None:
        ends = F.explode(F.array_distinct(F.array("src", "dst"))).alias("id")
        landmarks = arcs.select(ends).groupBy("id").count().orderBy(F.desc("count"), "id").limit(LANDMARKS)
    landmarks = materialize(landmarks.select("id").distinct())
    away = paths.landmark_distances(arcs, landmarks).withColumnRenamed("dist", "dist_from")
    flipped = arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    back = paths.landmark_distances(flipped, landmarks).withColumnRenamed("dist", "dist_to")
    # a row for every node and landmark is the job's result, and landmarks are few
    every = vertices(arcs, extra=landmarks).withColumn("landmark", F.explode(
        F.lit([r["id"] for r in landmarks.collect()]).cast("array<bigint>")))
    write_table(every.join(away, ["landmark", "id"], "left").join(back, ["landmark", "id"], "left")
                .select("landmark", "id", "dist_from", "dist_to"), output)
    return spark.read.parquet(output)


def distance_rounds(spark: SparkSession, folder: str) -> DataFrame:
    dist = paths.shortest_distances(_arcs(spark, folder), ARC_SOURCE).filter(F.col("dist").isNotNull())
    return dist.agg(F.count("*").alias("reached"), F.max("hops").cast("bigint").alias("rounds"),
                    F.sum("dist").cast("bigint").alias("total"))


def unreachable_nodes(spark: SparkSession, folder: str) -> DataFrame:
    arcs = _arcs(spark, folder)
    reached = paths.reachable(arcs, ARC_SOURCE)
    out_arcs = arcs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_arcs"))
    in_arcs = arcs.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_arcs"))
    return (vertices(arcs).join(reached.filter("reached"), "id", "left_anti")
            .join(out_arcs, "id", "left").join(in_arcs, "id", "left")
            .select("id", F.coalesce("out_arcs", F.lit(0)).alias("out_arcs"),
                    F.coalesce("in_arcs", F.lit(0)).alias("in_arcs")))


def write_distance_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "distance-lines")
    write_lines(vertex_value_lines(shortest_distances(spark, folder), "distance"), output)
    return read_back_lines(spark, output)


# The text edge list.

def _edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edge_lines")


def read_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    return parse_edge_lines(_edge_lines(spark, folder))


def edge_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return line_rejects(_edge_lines(spark, folder))


def edge_line_distances(spark: SparkSession, folder: str) -> DataFrame:
    edges = parse_edge_lines(_edge_lines(spark, folder))
    return paths.shortest_distances(edges, LINE_SOURCE).select("id", "dist")


def edge_ingest_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed edges from edge-list text at `<output>/edges`, bad lines at `<output>/quarantine`."""
    output = output or scratch_path(spark, "edge-ingest")
    lines = _edge_lines(spark, folder)
    write_table(line_rejects(lines), f"{output}/quarantine")
    write_table(parse_edge_lines(lines), f"{output}/edges")
    return spark.read.parquet(f"{output}/edges")


def edge_distance_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Distance lines from the text edge list; fails, writing nothing, on a reachable negative cycle."""
    output = output or scratch_path(spark, "edge-distances")
    lines = _edge_lines(spark, folder)
    dist = paths.shortest_distances(parse_edge_lines(lines), LINE_SOURCE)
    write_table(line_rejects(lines), f"{output}/quarantine")
    write_lines(vertex_value_lines(dist, "distance"), f"{output}/lines")
    return read_back_lines(spark, f"{output}/lines")


# The cable network.

def _cables(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cables")


def _canonical(spark: SparkSession, folder: str) -> DataFrame:
    return sp.canonical_edges(_cables(spark, folder), "end_a", "end_b", "cost")


def _cable_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return vertices(_cables(spark, folder), "end_a", "end_b")


def symmetrize_cables(spark: SparkSession, folder: str) -> DataFrame:
    cables = _cables(spark, folder).select("cable_id", F.col("end_a").alias("src"),
                                           F.col("end_b").alias("dst"), "cost", "delay")
    return symmetrize(cables).select("cable_id", "src", "dst", "cost", "delay")


def cable_pair_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    cables = _cables(spark, folder)
    return (cables.groupBy(F.least("end_a", "end_b").alias("src"), F.greatest("end_a", "end_b").alias("dst"))
            .agg(F.count("*").alias("cables"), F.min("cost").alias("min_cost"), F.max("cost").alias("max_cost"))
            .filter(F.col("cables") >= 2))


def min_outgoing_edges(spark: SparkSession, folder: str) -> DataFrame:
    return sp.min_outgoing_edges(_canonical(spark, folder))


def labelled_min_outgoing_edges(spark: SparkSession, folder: str) -> DataFrame:
    edges = _canonical(spark, folder)
    labels = vertices(edges).select("id", F.pmod("id", F.lit(GROUPS)).alias("component"))
    return sp.min_outgoing_edges(edges, labels)


def minimum_spanning_forest(spark: SparkSession, folder: str) -> DataFrame:
    return sp.minimum_spanning_forest(_canonical(spark, folder))


def classify_edges(spark: SparkSession, folder: str) -> DataFrame:
    edges = _canonical(spark, folder)
    return sp.classify_edges(edges, sp.minimum_spanning_forest(edges))


def tree_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    forest = sp.minimum_spanning_forest(_canonical(spark, folder))
    return sp.tree_neighbors(forest, _cable_vertices(spark, folder))


def write_tree_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "tree-lines")
    write_lines(vertex_value_lines(tree_neighbors(spark, folder), "tree"), output)
    return read_back_lines(spark, output)


def cable_tree_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Tree lines of the minimum spanning forest of the cable network."""
    return write_tree_lines(spark, folder, output)


def cable_component_leaders(spark: SparkSession, folder: str) -> DataFrame:
    cables = _cables(spark, folder).select(F.col("end_a").alias("src"), F.col("end_b").alias("dst"))
    return component_leaders(cables)


def forest_summary(spark: SparkSession, folder: str) -> DataFrame:
    forest = sp.minimum_spanning_forest(_canonical(spark, folder))
    return sp.forest_summary(forest, cable_component_leaders(spark, folder))


def forest_diameter_bound(spark: SparkSession, folder: str) -> DataFrame:
    """Merge rounds and pointer doublings that the spanning tree of every cable piece takes."""
    _, merges = sp.merge_rounds(_canonical(spark, folder))
    return sp.merge_effort(merges, cable_component_leaders(spark, folder))


def cable_backup_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The backup table of the cable network: what each forest edge's failure cuts off, and its cheapest stand-in."""
    output = output or scratch_path(spark, "cable-backups")
    edges = _canonical(spark, folder)
    forest = sp.minimum_spanning_forest(edges)
    write_table(sp.forest_backups(edges, forest, cable_component_leaders(spark, folder)), output)
    return spark.read.parquet(output)
