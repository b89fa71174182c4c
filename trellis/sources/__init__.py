"""Readers for tables and for the text layouts of graphs."""

from trellis.sources.tables import read_table
from trellis.sources.adjacency_matrix import (
    matrix_adjacency, matrix_cell_report, matrix_edges, read_adjacency_matrix)
from trellis.sources.edge_list import parse_edge_lines, edge_line_rejects, read_edge_list

__all__ = [
    "read_table",
     "matrix_adjacency",
    "matrix_cell_report", "matrix_edges", "read_adjacency_matrix", "parse_edge_lines",
    "edge_line_rejects", "read_edge_list",
]
