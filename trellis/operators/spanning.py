"""Minimum spanning forests (Borůvka, 1926) over undirected weighted edges.

Edges are canonical (src, dst) with src < dst; self-loops are dropped and parallel
edges keep their least weight. Edges are ordered totally by (weight, src, dst), so
the forest is unique: an edge belongs to it exactly when it is not the greatest edge
of any cycle, and equal weights need no special care.

Each round every component picks its least outgoing edge. Following the picks from
component to component, edges only get smaller, so every merged group has exactly
one edge picked from both sides; the group is rooted at the component that holds that
edge's dst, and pointer doubling carries the root to every member in O(log depth) joins.
The edge table carries component labels, is relabelled through the small
component-to-root map and loses its internal edges every round, so it shrinks while
the number of components at least halves.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.operators.graph import vertices as endpoint_vertices
from trellis.operators.iterate import RoundState, fit_shuffles, looked_up, materialize, restores_shuffles
from trellis.operators.trees import cheapest_replacements, root_trees


def canonical_edges(edges: DataFrame, src: str = "src", dst: str = "dst",
                    weight: str = "weight") -> DataFrame:
    """(src, dst, weight): src < dst, self-loops dropped, least weight per pair."""
    return (edges.select(F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst"),
                         F.col(weight).alias("weight"))
            .filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.min("weight").alias("weight")))


def _lightest_leaving(labelled: DataFrame) -> DataFrame:
    """(component, other, has_dst, weight, src, dst) from (ca, cb, weight, src, dst) with ca != cb.

    `has_dst` tells whether `component`, not `other`, holds the edge's dst.
    """
    sides = F.explode(F.array(
        F.struct(F.col("ca").alias("component"), F.col("cb").alias("other"), F.lit(False).alias("has_dst")),
        F.struct(F.col("cb").alias("component"), F.col("ca").alias("other"), F.lit(True).alias("has_dst"))))
    picks = (labelled.select(sides.alias("side"), "weight", "src", "dst")
             .groupBy(F.col("side.component").alias("component"))
             .agg(F.min(F.struct("weight", "src", "dst", "side.other", "side.has_dst")).alias("e")))
    return picks.select("component", "e.other", "e.has_dst", "e.weight", "e.src", "e.dst")


def min_outgoing_edges(edges: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """(component, src, dst, weight): the least edge leaving each labelled group.

    `edges` are canonical (src, dst, weight). Without `labels` (id, component) every
    vertex is its own group; edges inside a group are ignored.
    """
    if labels is None:
        labelled = edges.select(F.col("src").alias("ca"), F.col("dst").alias("cb"), "weight", "src", "dst")
    else:
        la = labels.select(F.col("id").alias("src"), F.col("component").alias("ca"))
        lb = labels.select(F.col("id").alias("dst"), F.col("component").alias("cb"))
        labelled = (edges.join(la, "src").join(lb, "dst")
                    .filter(F.col("ca") != F.col("cb"))
                    .select("ca", "cb", "weight", "src", "dst"))
    return _lightest_leaving(labelled).select("component", "src", "dst", "weight")


def _jump(pointers: DataFrame, n: int) -> DataFrame:
    hop = looked_up(pointers.select(F.col("component").alias("ptr"), F.col("ptr").alias("next"),
                                       F.col("depth").alias("more")), n)
    return pointers.join(hop, "ptr").select("component", F.col("next").alias("ptr"),
                                            (F.col("depth") + F.col("more")).alias("depth"))


def _roots(picks: DataFrame, n: int) -> DataFrame:
    """(component, root, depth) for the pointer forest component -> other of one round's picks."""
    pointers = picks.select("component", F.col("other").alias("ptr"), "has_dst")
    back = pointers.select(F.col("component").alias("ptr"), F.col("ptr").alias("back"))
    is_root = (F.col("back") == F.col("component")) & F.col("has_dst")
    rooted = (pointers.join(looked_up(back, n), "ptr", "left")
              .select("component", F.when(is_root, F.col("component")).otherwise(F.col("ptr")).alias("ptr"),
                      F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth")))
    # each step is checkpointed, so the next plan starts from a plain scan instead of
    # nesting every earlier step's cached plan
    current = materialize(rooted)
    while True:
        # three doublings per action: stop once the third leaves every pointer in place
        four = _jump(_jump(current, n), n)
        eight = _jump(four, n).withColumnRenamed("ptr", "ptr8").join(
            four.select("component", F.col("ptr").alias("ptr4")), "component")
        jumped = materialize(eight.select("component", F.col("ptr8").alias("ptr"), "depth",
                                          (F.col("ptr8") != F.col("ptr4")).alias("moved")))
        moved = jumped.filter("moved").count()
        current = jumped.drop("moved")
        if moved == 0:
            break
    return current.select("component", F.col("ptr").alias("root"), "depth")


@restores_shuffles
def merge_rounds(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The minimum spanning forest of canonical edges (src, dst, weight), and how it grew: (round, root, depth).

    There is a row for each group of components that one round merges: the component it is rooted at,
    called by a vertex in it, and how many picked edges its farthest component is away from that.
    """
    spark = edges.sparkSession
    labelled = edges.select(F.col("src").alias("ca"), F.col("dst").alias("cb"), "weight", "src", "dst")
    state = RoundState(labelled, interval=1)
    chosen: list[DataFrame] = []
    merges = spark.createDataFrame([], "round int, root bigint, depth bigint")
    while left := state.df.count():
        fit_shuffles(edges, left)
        picks = _lightest_leaving(state.df).persist(StorageLevel.MEMORY_AND_DISK)
        chosen.append(picks)
        n = picks.count()  # one for each component that is left
        roots = _roots(picks, n)
        merges = merges.unionByName(roots.groupBy("root").agg(F.max("depth").alias("depth"))
                                    .withColumn("round", F.lit(len(chosen))))
        ra = roots.select(F.col("component").alias("ca"), F.col("root").alias("ra"))
        rb = roots.select(F.col("component").alias("cb"), F.col("root").alias("rb"))
        relabelled = (state.df.join(looked_up(ra, n), "ca", "left").join(looked_up(rb, n), "cb", "left")
                      .select(F.coalesce("ra", "ca").alias("ca"), F.coalesce("rb", "cb").alias("cb"),
                              "weight", "src", "dst")
                      .filter(F.col("ca") != F.col("cb")))
        state.advance(relabelled)
        state.settle()
    forest = spark.createDataFrame([], "src bigint, dst bigint, weight bigint")
    for part in chosen:
        forest = forest.unionByName(part.select("src", "dst", "weight"))
    forest = materialize(forest.distinct())
    for part in chosen:
        part.unpersist()
    return forest, merges


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """(src, dst, weight) of the minimum spanning forest of canonical edges."""
    return merge_rounds(edges)[0]


def merge_effort(merges: DataFrame, leaders: DataFrame) -> DataFrame:
    """(component, vertices, rounds, doublings): what the spanning tree of each connected piece took.

    `merges` comes from `merge_rounds`, `leaders` (id, leader) names the pieces. A round's merges run side by side,
    so the deepest of a piece decides how many pointer doublings the round needs for it.
    """
    # ceil(log2(depth)) is the number of binary digits of depth - 1
    digits = F.when(F.col("depth") > 1, F.length(F.bin(F.col("depth") - 1))).otherwise(0)
    rounds = (merges.join(leaders.select(F.col("id").alias("root"), "leader"), "root")
              .groupBy("leader", "round").agg(F.max(digits).alias("doublings"))
              .groupBy(F.col("leader").alias("component"))
              .agg(F.count("*").alias("rounds"), F.sum("doublings").alias("doublings")))
    sizes = leaders.groupBy(F.col("leader").alias("component")).agg(F.count("*").alias("vertices"))
    return sizes.join(rounds, "component", "left").select(
        "component", "vertices", F.coalesce("rounds", F.lit(0)).cast("bigint").alias("rounds"),
        F.coalesce("doublings", F.lit(0)).cast("bigint").alias("doublings"))


def forest_backups(edges: DataFrame, forest: DataFrame, leaders: DataFrame) -> DataFrame:
    """(src, dst, weight, cut_off, backup_src, backup_dst, backup_weight) for every forest edge.

    If the edge fails, `cut_off` vertices are in the smaller part of its tree, and the backup is the least of the
    other canonical `edges` that joins both parts; null if none does. `leaders` (id, leader) names the pieces.
    """
    tree = root_trees(forest, leaders)
    found = cheapest_replacements(tree, edges.join(forest.select("src", "dst"), ["src", "dst"], "left_anti"))
    sizes = leaders.groupBy("leader").agg(F.count("*").alias("vertices"))
    ends = (tree.join(sizes, "leader").join(found, "id", "left")
            .select(F.least("id", "parent").alias("src"), F.greatest("id", "parent").alias("dst"),
                    F.least("below", F.col("vertices") - F.col("below")).alias("cut_off"), "edge"))
    return forest.join(ends, ["src", "dst"]).select(
        "src", "dst", "weight", "cut_off", *[F.col(f"edge.{c}").alias(f"backup_{c}") for c in ("src", "dst", "weight")])


def classify_edges(edges: DataFrame, forest: DataFrame) -> DataFrame:
    """(src, dst, weight, state): 'branch' for forest edges, 'rejected' for the rest."""
    marks = forest.select("src", "dst", F.lit("branch").alias("mark"))
    return (edges.join(marks, ["src", "dst"], "left")
            .select("src", "dst", "weight", F.coalesce("mark", F.lit("rejected")).alias("state")))


def tree_neighbors(forest: DataFrame, all_vertices: DataFrame) -> DataFrame:
    """(id, neighbors): each vertex's forest neighbours ascending, empty if none."""
    both = forest.select(F.col("src").alias("id"), F.col("dst").alias("n")).unionByName(
        forest.select(F.col("dst").alias("id"), F.col("src").alias("n")))
    grouped = both.groupBy("id").agg(F.sort_array(F.collect_list("n")).alias("neighbors"))
    ids = endpoint_vertices(forest.select("src", "dst"), extra=all_vertices)
    return (ids.join(grouped, "id", "left")
            .select("id", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors")))


def forest_summary(forest: DataFrame, leaders: DataFrame) -> DataFrame:
    """(component, vertices, edges, weight) per connected piece named by its leader."""
    sizes = leaders.groupBy(F.col("leader").alias("component")).agg(F.count("*").alias("vertices"))
    lead = leaders.select(F.col("id").alias("src"), F.col("leader").alias("component"))
    totals = (forest.join(lead, "src").groupBy("component")
              .agg(F.count("*").alias("edges"), F.sum("weight").alias("weight")))
    return (sizes.join(totals, "component", "left")
            .select("component", "vertices", F.coalesce("edges", F.lit(0)).alias("edges"),
                    F.coalesce("weight", F.lit(0)).cast("bigint").alias("weight")))
