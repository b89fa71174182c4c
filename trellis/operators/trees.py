"""Rooted trees over a forest's edges, and what is left of a network when a tree edge fails.

A tree is rooted by walking round it: every edge is walked once each way, and after arriving at a
vertex the walk leaves to its next neighbour. These steps form one long list per tree. Pointer doubling finds
each step's distance from the end of its list in as many joins as the list's length has binary
digits, however deep the tree is. A vertex's subtree is what the walk visits between entering and
leaving it, so two numbers per vertex tell sizes and who is above whom.

An edge outside the forest can replace every tree edge on the path between its ends. That path is
cut into a few stretches of 1, 2, 4, ... edges upwards, each stretch keeps its least edge, and those
are handed down from longer stretches to their halves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.operators.graph import ring_edges, symmetrize
from trellis.operators.iterate import fit_shuffles, looked_up, restores_shuffles, steady_union, stored


@restores_shuffles
def root_trees(forest: DataFrame, leaders: DataFrame) -> DataFrame:
    """(id, parent, leader, enter, leave, below) for every vertex but the roots, which are the trees' leaders.

    `forest` has each edge (src, dst) once; `leaders` (id, leader) covers its vertices. `below` counts the
    vertices of the subtree of `id`, itself included; it holds exactly those of the tree that are entered from
    `enter` to `leave`.
    """
    both = symmetrize(forest.select("src", "dst"))
    # arriving at a vertex from one neighbour, the walk goes on to the next, as in a ring
    turns = ring_edges(both.withColumn("delay", F.lit(0)), ring="dst", pos="src", node="src")
    size = both.count()
    fit_shuffles(forest, size)
    roots = leaders.filter("id = leader").select(F.col("id").alias("ring_id"))
    first = both.groupBy(F.col("src").alias("ring_id")).agg(F.min("dst").alias("first")).join(roots, "ring_id")
    steps = (turns.join(looked_up(first, size), "ring_id", "left")
             .withColumn("onward", F.col("first").isNull() | (F.col("dst") != F.col("first")))  # else the walk ends
             .select(F.col("src").alias("a"), F.col("ring_id").alias("b"),
                     F.when(F.col("onward"), F.col("ring_id")).alias("to_a"), F.when(F.col("onward"), F.col("dst")).alias("to_b"),
                     F.col("onward").cast("bigint").alias("left")))
    steps = stored(steps)
    while steps.filter("to_a IS NOT NULL").count():
        ahead = steps.select(F.col("a").alias("to_a"), F.col("b").alias("to_b"), F.col("to_a").alias("next_a"),
                             F.col("to_b").alias("next_b"), F.col("left").alias("more"))
        moved = (steps.filter("to_a IS NOT NULL").join(looked_up(ahead, size), ["to_a", "to_b"])
                 .select("a", "b", F.col("next_a").alias("to_a"), F.col("next_b").alias("to_b"),
                         (F.col("left") + F.col("more")).alias("left")))
        steps = stored(steady_union(moved, steps.filter("to_a IS NULL")))
    down = F.max(F.struct("left", F.col("b").alias("id"), F.col("a").alias("parent"))).alias("down")
    pairs = steps.groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).agg(down, F.min("left").alias("up"))
    tree = pairs.select("down.id", "down.parent", (-F.col("down.left")).alias("enter"), (-F.col("up")).alias("leave"),
                        F.expr("(down.left - up + 1) div 2").alias("below"))
    return stored(tree.join(looked_up(leaders.select("id", "leader"), size), "id"))


def _is_above(goal: str) -> Column:
    return F.col(goal).between(F.col("enter"), F.col("leave"))


@restores_shuffles
def cheapest_replacements(tree: DataFrame, others: DataFrame) -> DataFrame:
    """(id, edge struct<weight, src, dst>): the least of `others` that joins the subtree of `id` to the rest.

    `tree` comes from `root_trees`; `others` (src, dst, weight) are the edges outside the forest, between vertices of
    one tree each. A vertex whose tree edge nothing can replace has no row.
    """
    n = tree.count()
    fit_shuffles(tree, n + others.count())
    ranges = tree.select(F.col("id").alias("above"), "enter", "leave")
    lifts = []  # the vertex 1, 2, 4, ... edges further up; no roots
    lift = stored(tree.select("id", F.col("parent").alias("above")).join(looked_up(ranges, n), "above"))
    while rows := lift.count():
        lifts.append((lift, rows))
        upper = looked_up(lift.select(F.col("id").alias("above"), F.col("above").alias("top"), "enter", "leave"), rows)
        lift = stored(lift.select("id", "above").join(upper, "above").select(
            "id", F.col("top").alias("above"), "enter", "leave"))

    edge = F.struct("weight", "src", "dst").alias("edge")
    ends = F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("goal")),
                             F.struct(F.col("dst").alias("id"), F.col("src").alias("goal"))))
    entered = tree.select(F.col("id").alias("goal"), F.col("enter").alias("at"))
    own = looked_up(tree.select("id", "enter", "leave"), n)
    # a root is entered before all others; a vertex above the goal has no edge on the path
    climbers = stored(
        others.select(edge, ends.alias("end")).select("edge", "end.*").join(looked_up(entered, n), "goal", "left")
        .withColumn("at", F.coalesce("at", F.lit(-(1 << 62)))).join(own, "id").filter(~_is_above("at")).select("id", "at", "edge"))
    covered = []
    for lift, rows in reversed(lifts):
        climbers = stored(climbers.join(looked_up(lift, rows), "id", "left").withColumn(
            "climbs", F.coalesce(~_is_above("at"), F.lit(False))).select("id", "above", "climbs", "at", "edge"))
        covered.append(_least(climbers.filter("climbs").select("id", "edge")))
        climbers = climbers.select(F.when(F.col("climbs"), F.col("above")).otherwise(F.col("id")).alias("id"), "at", "edge")
    found = covered[0] if covered else None
    for (lift, rows), shorter in zip(reversed(lifts[:-1]), covered[1:]):
        upper = found.join(looked_up(lift.select("id", "above"), rows), "id").select(F.col("above").alias("id"), "edge")
        found = stored(_least(steady_union(found, upper, shorter)))
    last = climbers.select("id", "edge")  # the edge below the vertex where both sides of the path meet
    return _least(found.unionByName(last) if found else last)


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("edge").alias("edge"))
