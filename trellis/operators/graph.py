"""Graph shaping: vertex sets, both-way edges, adjacency arrays, degrees and rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.operators.iterate import materialize


def vertices(edges: DataFrame, src: str = "src", dst: str = "dst",
             extra: DataFrame | None = None) -> DataFrame:
    """(id) for every distinct endpoint, plus the ids of `extra` (a one-column frame)."""
    ends = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("id"))
    if extra is not None:
        ends = ends.unionByName(extra.toDF("id"))
    return ends.filter(F.col("id").isNotNull()).distinct()


def symmetrize(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every edge in both directions, with all other columns carried; nothing is deduplicated."""
    rest = [c for c in edges.columns if c not in (src, dst)]
    flipped = edges.select(F.col(dst).alias(src), F.col(src).alias(dst), *rest)
    return edges.select(src, dst, *rest).unionByName(flipped)


def canonical_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected edges as (src, dst) with src <= dst, other columns carried."""
    rest = [c for c in edges.columns if c not in (src, dst)]
    return edges.select(F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst"), *rest)


def adjacency(edges: DataFrame, all_vertices: DataFrame | None = None,
              only_given: bool = False) -> DataFrame:
    """(id, neighbors, out_degree): sorted distinct out-neighbours of every vertex.

    Vertices are the endpoints of `edges` plus `all_vertices` (id), or with
    only_given just `all_vertices`; a vertex without out-edges gets an empty array
    and degree 0.
    """
    distinct_edges = edges.select("src", "dst").filter(F.col("dst").isNotNull()).distinct()
    grouped = (distinct_edges.groupBy(F.col("src").alias("id"))
               .agg(F.sort_array(F.collect_list("dst")).alias("neighbors")))
    if only_given and all_vertices is not None:
        ids = all_vertices.select("id").distinct()
    else:
        ids = vertices(distinct_edges, extra=all_vertices)
    return (ids.join(grouped, "id", "left")
            .select("id", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors"))
            .withColumn("out_degree", F.size("neighbors").cast("bigint")))


def degrees(edges: DataFrame, all_vertices: DataFrame | None = None) -> DataFrame:
    """(id, out_degree, in_degree) over distinct edges, for endpoints and `all_vertices`."""
    distinct_edges = edges.select("src", "dst").distinct()
    out_deg = distinct_edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))
    in_deg = distinct_edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))
    ids = vertices(distinct_edges, extra=all_vertices)
    return (ids.join(out_deg, "id", "left").join(in_deg, "id", "left")
            .select("id", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).alias("in_degree")))


def sequence_numbers(df: DataFrame, order: list[str], name: str = "seq") -> DataFrame:
    """`df` with a column `name` numbering its rows 0, 1, 2, ... in `order`.

    The rows are range-partitioned and sorted by `order` (a distributed sort, so no
    group of equal leading keys has to fit in one task), numbered within each
    partition by monotonically_increasing_id and shifted by the row counts of the
    partitions before. The sorted rows are checkpointed, so that the counts and the
    numbering read the same partition layout and nothing stays cached.
    """
    sorted_rows = materialize(df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mono"), 33)
    counts = (sorted_rows.groupBy(part.alias("_part"))
              .agg(F.count("*").alias("_n"), F.min("_mono").alias("_first")))
    before = counts.select("_part", "_first", F.coalesce(
        F.sum("_n").over(_running_before()), F.lit(0)).alias("_offset"))
    return (sorted_rows.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first"))
            .drop("_part", "_mono", "_first", "_offset"))


def _running_before():
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def ring_edges(members: DataFrame, ring: str = "ring_id", pos: str = "pos",
               node: str = "node_id", delay: str = "delay",
               max_window_rows: int = 2_000_000) -> DataFrame:
    """(ring_id, src, dst, delay): each member to the next in (pos, node) order, the last to the first.

    Exact repeated rows count once; a one-member ring gives a self-edge. Rings are
    ordered by one global sort and linked by an equi-join on consecutive sequence
    numbers, so a very large ring is spread over many tasks. When every ring has at
    most `max_window_rows` members (checked by one aggregate) a window per ring
    gives the same edges with fewer stages.
    """
    rows = members.select(F.col(ring).alias("ring_id"), F.col(pos).alias("pos"),
                          F.col(node).alias("src"), F.col(delay).alias("delay")).distinct()
    largest = rows.groupBy("ring_id").count().agg(F.max("count")).first()[0] or 0
    if largest <= max_window_rows:
        w = Window.partitionBy("ring_id").orderBy("pos", "src", "delay")
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return rows.select("ring_id", "src", F.coalesce(F.lead("src").over(w), F.first("src").over(whole)
                                                        ).alias("dst"), "delay")
    numbered = sequence_numbers(rows, ["ring_id", "pos", "src", "delay"])
    bounds = numbered.groupBy("ring_id").agg(F.min("seq").alias("first_seq"),
                                             F.max("seq").alias("last_seq"))
    with_next = (numbered.join(bounds, "ring_id")
                 .withColumn("next_seq", F.when(F.col("seq") == F.col("last_seq"), F.col("first_seq"))
                             .otherwise(F.col("seq") + 1)))
    targets = numbered.select(F.col("seq").alias("next_seq"), F.col("src").alias("dst"))
    return with_next.join(targets, "next_seq").select("ring_id", "src", "dst", "delay")
