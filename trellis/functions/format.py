"""Text layouts of results, one line per row.

These are the established text layouts that downstream readers of the results expect:
  rank      ('<id>', <rank>)            rank with 12 digits after the point
  distance  <id>: <dist>                'inf' for an unreachable vertex
  tree      [<id>, [], [<a>, <b>]]      forest neighbours; the middle list is always empty
  leader    Node <id> : leader<leader>
  suggest   ID:<id>_  <a>,<b>,<c>       or '<id>_' for a user with no friends
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_line(id_col: Column, rank_col: Column) -> Column:
    return F.format_string("('%d', %.12f)", id_col, rank_col)


def distance_line(id_col: Column, dist_col: Column) -> Column:
    return F.concat(id_col.cast("string"), F.lit(": "),
                    F.coalesce(dist_col.cast("string"), F.lit("inf")))


def _join_ids(array_col: Column, sep: str) -> Column:
    return F.array_join(F.transform(array_col, lambda x: x.cast("string")), sep)


def tree_line(id_col: Column, neighbors_col: Column) -> Column:
    return F.concat(F.lit("["), id_col.cast("string"), F.lit(", [], ["),
                    _join_ids(neighbors_col, ", "), F.lit("]]"))


def leader_line(id_col: Column, leader_col: Column) -> Column:
    return F.concat(F.lit("Node "), id_col.cast("string"), F.lit(" : leader"),
                    leader_col.cast("string"))


def suggestion_line(id_col: Column, candidates_col: Column) -> Column:
    """`candidates_col` is the array of suggested ids in rank order."""
    return F.when(F.size(candidates_col) > 0,
                  F.concat(F.lit("ID:"), id_col.cast("string"), F.lit("_  "),
                           _join_ids(candidates_col, ","))
                  ).otherwise(F.concat(id_col.cast("string"), F.lit("_")))
