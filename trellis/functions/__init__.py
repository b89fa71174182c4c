"""Column expressions shared by readers, operators and writers."""
from trellis.functions.format import (
    distance_line, leader_line, rank_line, suggestion_line, tree_line)

__all__ = [ "distance_line", "leader_line",
           "rank_line", "suggestion_line", "tree_line"]
