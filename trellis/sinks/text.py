"""Writing results as text lines or tables.

Writers never replace existing data: a target that already exists is an error,
so a caller's folder is never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.format import (
    distance_line, leader_line, rank_line, suggestion_line, tree_line)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the `line` column as a text folder."""
    lines.select("line").write.mode("errorifexists").text(path)


def read_back_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def suggestion_lines(lists: DataFrame) -> DataFrame:
    """(line) from suggestion lists (id, suggestions array<struct<rank, candidate, ...>>)."""
    return lists.select(suggestion_line(F.col("id"), F.col("suggestions.candidate")).alias("line"))


def write_suggestions(lists: DataFrame, path: str) -> None:
    write_lines(suggestion_lines(lists), path)


def vertex_value_lines(df: DataFrame, layout: str) -> DataFrame:
    """(line) for one of the layouts: rank (id, rank), distance (id, dist),
    tree (id, neighbors), leader (id, leader)."""
    if layout == "rank":
        line = rank_line(F.col("id"), F.col("rank"))
    elif layout == "distance":
        line = distance_line(F.col("id"), F.col("dist"))
    elif layout == "tree":
        line = tree_line(F.col("id"), F.col("neighbors"))
    elif layout == "leader":
        line = leader_line(F.col("id"), F.col("leader"))
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return df.select(line.alias("line"))


def write_vertex_values(df: DataFrame, path: str, layout: str) -> None:
    write_lines(vertex_value_lines(df, layout), path)
