"""Jobs that start from graph text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.session import scratch_path
from trellis.sinks.text import write_table
from trellis.sources.adjacency_list import adjacency_line_rejects, parse_adjacency_lines
from trellis.sources.adjacency_matrix import matrix_adjacency
from trellis.sources.edge_list import edge_line_rejects, parse_edge_lines
from trellis.sources.lines import number_lines


def import_graph_files(spark: SparkSession, friends: str, matrix: str, edges: str,
                       output: str | None = None) -> DataFrame:
    """One edge table from text files in three layouts, each given by its path.

    (layout, line_no, src, dst, weight, delay): layout is 'friends' (adjacency lists), 'matrix'
    (adjacency matrix) or 'edges' (edge list); weight and delay are null but in 'edges'. An id that
    a friend line repeats gives one edge. The table is stored under `output`/edges. Malformed lines
    go to `output`/quarantine (layout, line_no, text). A matrix that isn't square fails the job.
    """
    output = output or scratch_path(spark, "graph-import")
    friend_lines = number_lines(spark, friends).withColumnRenamed("line_no", "line_id")
    edge_lines = number_lines(spark, edges).withColumnRenamed("line_no", "line_id")
    rows = number_lines(spark, matrix).select(F.col("line_no").alias("row_no"), F.col("line").alias("cells"))
    none = F.lit(None).cast("bigint")

    rejects = [lines.select(F.lit(layout).alias("layout"), F.col("line_id").alias("line_no"), F.col("line").alias("text"))
               for layout, lines in (("friends", adjacency_line_rejects(friend_lines)),
                                     ("edges", edge_line_rejects(edge_lines)))]
    write_table(rejects[0].unionByName(rejects[1]), f"{output}/quarantine")

    listed = parse_adjacency_lines(friend_lines).select(
        F.lit("friends").alias("layout"), F.col("line_id").alias("line_no"), F.col("id").alias("src"),
        F.explode(F.array_distinct("neighbors")).alias("dst"), none.alias("weight"), none.alias("delay"))
    cells = matrix_adjacency(rows).select(
        F.lit("matrix").alias("layout"), F.col("id").alias("line_no"), F.col("id").alias("src"),
        F.explode("neighbors").alias("dst"), none.alias("weight"), none.alias("delay"))
    weighted = parse_edge_lines(edge_lines).select(
        F.lit("edges").alias("layout"), F.col("line_id").alias("line_no"), "src", "dst", "weight", "delay")
    write_table(listed.unionByName(cells).unionByName(weighted), f"{output}/edges")
    return spark.read.parquet(f"{output}/edges")
