"""Connected components labelled by their largest vertex id.

Local contraction (Łącki, Mirrokni and Włodarczyk, 2018): each round draws an order of the
vertices, and every vertex moves to the first of itself and its neighbours, then once more to where
that one moved. Edges follow their ends; those whose ends met go, and so do repeated ones. A constant
share of the vertices is expected to vanish in each round, whatever the graph looks like and however its ids
are laid out, so O(log n) rounds leave one vertex of each component. Following the moves from the
last round back to the first then tells where every vertex ended.

Every step is a group-by with partial aggregation or an equi-join on a key with one row on the
small side, so a hub vertex is split by adaptive skew-join handling rather than collected in one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.operators.graph import vertices as endpoint_vertices
from trellis.operators.iterate import fit_shuffles, looked_up, materialize, restores_shuffles


def _moves(edges: DataFrame, count: int, draw: int) -> DataFrame:
    """(id, to) for both ends of every edge (a, b): where the order number `draw` moves them."""
    def place(vertex: str):
        return F.xxhash64(vertex, F.lit(draw))

    sides = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                              F.struct(F.col("b").alias("id"), F.col("a").alias("other"))))
    first = (edges.select(sides.alias("side")).select("side.*")
             .groupBy("id").agg(F.max_by("other", place("other")).alias("other")))
    once = first.select("id", F.when(place("other") > place("id"), F.col("other")).otherwise(F.col("id")).alias("to"))
    once = once.persist(StorageLevel.MEMORY_AND_DISK)
    then = once.select(F.col("id").alias("to"), F.col("to").alias("then"))
    moves = materialize(once.join(looked_up(then, 2 * count), "to").select("id", F.col("then").alias("to")))
    once.unpersist()
    return moves


@restores_shuffles
def component_leaders(edges: DataFrame, all_vertices: DataFrame | None = None) -> DataFrame:
    """(id, leader, is_leader): leader is the largest id connected to id, ignoring direction.

    `edges` has columns src, dst; vertices are their endpoints plus `all_vertices` (id).
    """
    left = materialize(edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                       .filter(F.col("a") < F.col("b")).distinct())
    rounds: list[tuple[DataFrame, int]] = []
    while count := left.count():
        fit_shuffles(left, count)
        moves = _moves(left, count, len(rounds))
        rounds.append((moves, 2 * count))
        a, b = (looked_up(moves.select(F.col("id").alias(end), F.col("to").alias(f"{end}_to")), 2 * count) for end in "ab")
        left = materialize(left.join(a, "a").join(b, "b").filter("a_to <> b_to").select(
            F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct())

    if rounds:
        fit_shuffles(edges, rounds[0][1])
    ids = endpoint_vertices(edges.select("src", "dst"), extra=all_vertices)
    if not rounds:
        return materialize(ids.select("id", F.col("id").alias("leader"), F.lit(True).alias("is_leader")))
    ended, rows = rounds[-1]
    for moves, more in reversed(rounds[:-1]):
        later = looked_up(ended.select(F.col("id").alias("to"), F.col("to").alias("end")), rows)
        ended, rows = moves.join(later, "to", "left").select("id", F.coalesce("end", "to").alias("to")), more
    ended = materialize(ended)
    leaders = ended.groupBy("to").agg(F.max("id").alias("leader"))
    named = ended.join(looked_up(leaders, rows), "to").select("id", "leader")
    return materialize(ids.join(looked_up(named, rows), "id", "left")
                       .select("id", F.coalesce("leader", "id").alias("leader"))
                       .withColumn("is_leader", F.col("id") == F.col("leader")))


@restores_shuffles
def join_components(known: DataFrame, edges: DataFrame) -> DataFrame:
    """What `edges` (src, dst) add to `known`, rows (id, leader) that each connect an id to a larger one or itself.

    Every end of an edge is followed through `known` to its leader, and the leaders that the edges
    connect are joined. Returned are rows (id, leader) for new ids, for leaders that gave way to a larger
    one, and for ends that took more than one step to their leader. These last keep later ways short.
    The work grows with `edges`, apart from reading `known` once a step. An end may be null: the
    edge then only adds its other end.
    """
    ends = endpoint_vertices(edges.select("src", "dst")).withColumn("leader", F.col("id"))
    n = ends.count()
    fit_shuffles(edges, n)

    def with_next(ends: DataFrame) -> DataFrame:
        at = looked_up(ends.select(F.col("leader").alias("id")).distinct(), n)
        steps = (known.join(at, "id", "left_semi").groupBy(F.col("id").alias("leader"))
                 .agg(F.max("leader").alias("next")))
        return materialize(ends.join(looked_up(steps, n), "leader", "left"))

    moved = with_next(ends).withColumn("first", F.col("next"))
    while not moved.filter(F.col("next") > F.col("leader")).isEmpty():
        moved = with_next(moved.select("id", "first", F.coalesce("next", "leader").alias("leader")))
    ends = moved.select("id", "first", "leader")

    src, dst = (ends.select(F.col("id").alias(end), F.col("leader").alias(f"{end}_leader")) for end in ("src", "dst"))
    between = (edges.join(looked_up(src, n), "src").join(looked_up(dst, n), "dst")
               .select(F.col("src_leader").alias("src"), F.col("dst_leader").alias("dst")))
    joined = component_leaders(between, ends.select("leader")).select(F.col("id").alias("old"), "leader")
    of_ends = (ends.withColumnRenamed("leader", "old").join(looked_up(joined, n), "old")
               .filter(~F.col("leader").eqNullSafe(F.col("first"))).select("id", "leader"))
    of_leaders = joined.filter(F.col("old") != F.col("leader")).select(F.col("old").alias("id"), "leader")
    return of_ends.unionByName(of_leaders).distinct()


def component_sizes(labels: DataFrame) -> DataFrame:
    """(leader, members) from (id, leader)."""
    return labels.groupBy("leader").agg(F.countDistinct("id").alias("members"))
