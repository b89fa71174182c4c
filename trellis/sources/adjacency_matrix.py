"""Adjacency-matrix text: row i is vertex i, and its j-th comma-separated cell
(counted from 0) is an edge i -> j exactly when the cell text is '1', untrimmed.

The matrix must be square: a row whose cell count differs from the row count
fails the job. The row count enters the plan as a scalar subquery, so the check
needs no separate pass on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.sources.lines import number_lines


def _cells() -> F.Column:
    return F.split(F.col("cells"), ",")


def matrix_adjacency(rows: DataFrame) -> DataFrame:
    """(id, neighbors array<bigint>) for matrix rows (row_no, cells); fails if not square."""
    n = rows.select(F.count("*")).scalar()
    targets = F.filter(F.transform(_cells(), lambda c, i: F.when(c == "1", i.cast("bigint"))),
                       lambda x: x.isNotNull())
    checked = F.when(F.size(_cells()) == n, targets).otherwise(
        F.raise_error(F.concat(F.lit("adjacency matrix is not square: row "),
                               F.col("row_no").cast("string"), F.lit(" has "),
                               F.size(_cells()).cast("string"), F.lit(" cells"))))
    return rows.select(F.col("row_no").alias("id"), checked.cast("array<bigint>").alias("neighbors"))


def matrix_edges(rows: DataFrame) -> DataFrame:
    """(src, dst) for every '1' cell."""
    return (rows.select(F.col("row_no").alias("src"), F.posexplode(_cells()).alias("pos", "cell"))
            .filter(F.col("cell") == "1")
            .select("src", F.col("pos").cast("bigint").alias("dst")))


def matrix_cell_report(rows: DataFrame) -> DataFrame:
    """(row_no, col, cell, problem): cells other than '0' or '1', and rows of the wrong width."""
    n = rows.select(F.count("*")).scalar()
    bad_cells = (rows.select("row_no", F.posexplode(_cells()).alias("col", "cell"))
                 .filter(~F.col("cell").isin("0", "1"))
                 .select("row_no", F.col("col").cast("bigint"), "cell", F.lit("cell").alias("problem")))
    bad_rows = (rows.filter(F.size(_cells()) != n)
                .select("row_no", F.lit(None).cast("bigint").alias("col"),
                        F.lit(None).cast("string").alias("cell"), F.lit("width").alias("problem")))
    return bad_cells.unionByName(bad_rows)


def read_adjacency_matrix(spark: SparkSession, path: str) -> DataFrame:
    """(id, neighbors) for a matrix stored as text lines at `path`."""
    rows = number_lines(spark, path).select(F.col("line_no").alias("row_no"),
                                            F.col("line").alias("cells"))
    return matrix_adjacency(rows)
