"""Strongly connected components of a directed graph, by colours (Orzan, 2004).

Every vertex sends a label along its edges and keeps the greatest that arrives: its colour. Vertices of
one component get the same colour, and what can reach the colour's own vertex without leaving the colour is
exactly that vertex's component. It is taken out, edges between colours go, and the rest is coloured again.

Labels begin with the smaller number of edges in or out, so that the well-linked core usually wins at once, then
a hash: on a long path each pass then splits what is left at random, and log n passes are expected, not n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.operators.graph import degrees, vertices
from trellis.operators.hubs import SplitEdges
from trellis.operators.iterate import RoundState, fit_shuffles, looked_up, materialize, restores_shuffles
from trellis.operators.paths import reachable


@restores_shuffles
def spread_greatest(edges: DataFrame, start: DataFrame) -> DataFrame:
    """(id, label): the greatest label of `start` (id, label) among a vertex and all that lead to it over `edges`.

    Vertices without a label may have null. Only those whose label grew in a round send in the next one.
    """
    split = SplitEdges(edges.select("src", "dst"))
    fit_shuffles(edges, split.rows)
    state = RoundState(start.select("id", "label", F.col("label").isNotNull().alias("grew")))
    growing = state.df.filter("grew").count()
    while growing:
        sent = split.senders(state.df.filter("grew").select(F.col("id").alias("src"), F.col("label").alias("sent")))
        offers = (looked_up(sent, growing + split.extra).join(split.edges, ["src", "block"]).groupBy(F.col("dst").alias("id")).agg(F.max("sent").alias("sent")))
        grew = F.coalesce(F.col("sent") > F.col("label"), F.col("sent").isNotNull())
        pending = state.advance(state.df.drop("grew").join(offers.hint("shuffle_hash"), "id", "left").select(
            "id", F.greatest("label", "sent").alias("label"), grew.alias("grew")))
        growing = pending.filter("grew").count()
        state.settle()
    split.release()
    return state.close().select("id", "label")


def strong_components(edges: DataFrame) -> DataFrame:
    """(id, component): the largest vertex of those that `id` can reach and be reached from, itself included."""
    ids = materialize(vertices(edges.select("src", "dst")))
    n = ids.count()
    left = materialize(edges.select("src", "dst").filter("src <> dst").distinct())
    found = edges.sparkSession.createDataFrame([], "id bigint, root bigint")
    while not left.isEmpty():
        label = F.struct(F.least("in_degree", "out_degree").alias("links"), F.xxhash64("id").alias("draw"), F.col("id").alias("id"))
        colours = spread_greatest(left, degrees(left).select("id", label.alias("label")))
        colour = colours.select("id", F.col("label.id").alias("root"))
        ends = [looked_up(colour.select(F.col("id").alias(end), F.col("root").alias(f"{end}_root")), n) for end in ("src", "dst")]
        inside = materialize(left.join(ends[0], "src").join(ends[1], "dst").filter("src_root = dst_root").select("src", "dst"))
        roots = colour.select("id", F.when(F.col("id") == F.col("root"), F.col("root")).alias("label"))
        closed = spread_greatest(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")), roots).filter(
            "label IS NOT NULL").select("id", F.col("label").alias("root"))
        found = found.unionByName(closed)
        gone = [looked_up(closed.select(F.col("id").alias(end)), n) for end in ("src", "dst")]
        left = materialize(inside.join(gone[0], "src", "left_anti").join(gone[1], "dst", "left_anti"))
    names = found.groupBy("root").agg(F.max("id").alias("component"))
    named = found.join(looked_up(names, n), "root").select("id", "component")
    return materialize(ids.join(looked_up(named, n), "id", "left").select("id", F.coalesce("component", "id").alias("component")))


def regions(edges: DataFrame) -> DataFrame:
    """(id, component, region): where each vertex lies around the largest strongly connected component.

    That is the 'core' (of equally large ones the one with the larger vertex); 'in' can reach it, 'out' is
    reached from it, 'other' neither.
    """
    found = strong_components(edges)
    core = found.groupBy("component").count().orderBy(F.desc("count"), F.desc("component")).first()
    if core is None:
        return found.withColumn("region", F.lit("other"))
    n, flipped = found.count(), edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    after, before = (looked_up(reachable(way, core["component"]).filter("reached").select("id", F.lit(True).alias(name)), n)
                     for way, name in ((edges, "after"), (flipped, "before")))
    region = (F.when(F.col("component") == core["component"], "core").when(F.col("before"), "in")
              .when(F.col("after"), "out").otherwise("other"))
    return found.join(after, "id", "left").join(before, "id", "left").select("id", "component", region.alias("region"))
