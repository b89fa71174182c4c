"""Queries over the web link graph (page_links) and the text link matrix (link_matrix)."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trellis.operators.components import component_leaders
from trellis.operators.graph import adjacency, vertices
from trellis.operators.pagerank import pagerank, pagerank_rounds, pagerank_trace as trace_rounds, rounds_to_converge, settled_pagerank
from trellis.operators.strong import regions
from trellis.session import scratch_path, stable_root
from trellis.sinks.progress import last_finished_round, write_round
from trellis.sinks.text import read_back_lines, vertex_value_lines, write_lines, write_table
from trellis.sources.adjacency_matrix import matrix_adjacency, matrix_cell_report as cell_report
from trellis.sources.adjacency_matrix import matrix_edges as sparse_edges
from trellis.sources.tables import read_table

ROUNDS = 4
DAMPING = 0.85
REFRESH_CUTOFF = datetime(2026, 5, 23, tzinfo=timezone.utc)


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_links")


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return _links(spark, folder).select(F.col("src_page").alias("src"), F.col("dst_page").alias("dst"))


def _as_pages(ranks: DataFrame) -> DataFrame:
    return ranks.select(F.col("id").alias("page"), "rank")


def page_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    links = _links(spark, folder)
    counts = links.groupBy(F.col("dst_page").alias("page")).agg(
        F.countDistinct("src_page").alias("in_pages"), F.count("*").alias("in_links"))
    pages = vertices(_edges(spark, folder)).select(F.col("id").alias("page"))
    return (pages.join(counts, "page", "left")
            .select("page", F.coalesce("in_pages", F.lit(0)).alias("in_pages"),
                    F.coalesce("in_links", F.lit(0)).alias("in_links")))


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    links = _links(spark, folder)
    # a page links out many times; dropping repeats map-side shrinks the anti-join's shuffle
    sources = links.select(F.col("src_page").alias("page")).distinct()
    return (links.groupBy(F.col("dst_page").alias("page")).agg(F.count("*").alias("in_links"))
            .join(sources, "page", "left_anti"))


def page_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return adjacency(_edges(spark, folder))


def pagerank_standard(spark: SparkSession, folder: str) -> DataFrame:
    return _as_pages(pagerank(_edges(spark, folder), iterations=ROUNDS, damping=DAMPING, mode="standard"))


def pagerank_personalized(spark: SparkSession, folder: str, restart: list[int] | None = None) -> DataFrame:
    """Ranks that restart at the given pages, by default the ten with the most links pointing at them."""
    edges = _edges(spark, folder)
    if restart is None:
        pages = _most_linked(_links(spark, folder), 10).select(F.col("page").alias("id"))
    else:
        pages = spark.createDataFrame([(page,) for page in restart], "id bigint")
    return _as_pages(pagerank(edges, iterations=ROUNDS, damping=DAMPING, restart=pages))


def pagerank_inflow(spark: SparkSession, folder: str) -> DataFrame:
    return _as_pages(pagerank(_edges(spark, folder), iterations=ROUNDS, damping=DAMPING, mode="inflow"))


def pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    return _as_pages(pagerank(_edges(spark, folder), iterations=200, damping=DAMPING,
                              mode="standard", tolerance=1e-10))


def pagerank_convergence_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds until the total rank change is below 10^-1, ..., 10^-10, one row each."""
    digits = range(1, 11)
    rounds = rounds_to_converge(_edges(spark, folder), [10.0 ** -d for d in digits], DAMPING)
    return spark.createDataFrame(list(zip(digits, rounds)), "digits bigint, rounds bigint")


def pagerank_trace(spark: SparkSession, folder: str) -> DataFrame:
    return (trace_rounds(_edges(spark, folder), iterations=ROUNDS, damping=DAMPING)
            .select(F.col("id").alias("page"), "round", "rank"))


def top_pages(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    ranks = pagerank_standard(spark, folder)
    best = ranks.orderBy(F.desc("rank"), F.asc("page")).limit(count)
    # `best` holds at most `count` rows, so one ordered window over it is small
    numbered = best.select("page", "rank", F.row_number().over(
        Window.orderBy(F.desc("rank"), F.asc("page"))).cast("bigint").alias("position"))
    in_pages = (_links(spark, folder).join(numbered.select(F.col("page").alias("dst_page")), "dst_page",
                                           "left_semi")
                .groupBy(F.col("dst_page").alias("page")).agg(F.countDistinct("src_page").alias("in_pages")))
    return (numbered.join(in_pages, "page", "left")
            .select("page", "rank", "position", F.coalesce("in_pages", F.lit(0)).alias("in_pages")))


def _most_linked(links: DataFrame, count: int) -> DataFrame:
    return (links.groupBy(F.col("dst_page").alias("page")).agg(F.count("*").alias("in_links"))
            .orderBy(F.desc("in_links"), F.asc("page")).limit(count))


def landing_page_share(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    links = _links(spark, folder)
    total = links.select(F.count("*")).scalar()
    top = _most_linked(links, count)
    ranks = pagerank_standard(spark, folder)
    return (top.join(ranks, "page", "left")
            .select("page", "in_links", (F.col("in_links") / total).alias("share"), "rank"))


def write_rank_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "rank-lines")
    ranks = pagerank(_edges(spark, folder), iterations=ROUNDS, damping=DAMPING, mode="inflow")
    write_lines(vertex_value_lines(ranks, "rank"), output)
    return read_back_lines(spark, output)


def page_link_components(spark: SparkSession, folder: str) -> DataFrame:
    return component_leaders(_edges(spark, folder)).select(
        F.col("id").alias("page"), "leader", F.col("is_leader"))


def web_structure_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Where every page lies: in the strongly connected core of the web, before it, behind it or beside it."""
    output = output or scratch_path(spark, "web-structure")
    write_table(regions(_edges(spark, folder)).withColumnRenamed("id", "page"), output)
    return spark.read.parquet(output)


def rank_refresh_job(spark: SparkSession, folder: str, cutoff: datetime = REFRESH_CUTOFF,
                     output: str | None = None) -> DataFrame:
    """How the links crawled from `cutoff` on move every page's rank.

    The folder `output` gets the tables `before` (ranks as of the cutoff), `after`, for which the rounds start from
    those, and `moves`, which is returned.
    """
    output = output or scratch_path(spark, "rank-refresh")

    def written(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{output}/{name}")
        return spark.read.parquet(f"{output}/{name}")

    links = _links(spark, folder).withColumnsRenamed({"src_page": "src", "dst_page": "dst"})
    before = written(settled_pagerank(links.filter(F.col("crawled_at") < F.lit(cutoff)), damping=DAMPING), "before")
    after = written(settled_pagerank(links, before, DAMPING), "after")
    return written(after.join(before.withColumnRenamed("rank", "old_rank"), "id", "left").select(
        F.col("id").alias("page"), "old_rank", F.col("rank").alias("new_rank")), "moves")


def link_pagerank_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Standard PageRank of every crawled page, stored as a table."""
    output = output or scratch_path(spark, "link-pagerank")
    write_table(pagerank_standard(spark, folder), output)
    return spark.read.parquet(output)


def resumable_pagerank_job(spark: SparkSession, folder: str, rounds: int = 30,
                           state: str | None = None, output: str | None = None) -> DataFrame:
    """Standard PageRank for `rounds` rounds, storing every finished round under `state`.

    A run that finds finished rounds of the same links under `state` continues after the
    last one that it needs, so a stopped run ends with the same ranks as an uninterrupted
    one. Rounds of other links are kept apart by a fingerprint of the links. Without
    `state` the folder lies in the configured checkpoint folder, where later sessions find it.
    """
    hashed = F.xxhash64("src", "dst")
    links = _edges(spark, folder).agg(F.count("*"), F.bit_xor(hashed), F.sum(F.pmod(hashed, F.lit(1 << 31)))).first()
    key = hashlib.sha1(f"{tuple(links)}|{DAMPING}".encode()).hexdigest()[:16]
    state = f"{state or stable_root(spark) + '/trellis-resumable-pagerank'}/{key}"
    done = last_finished_round(spark, state, rounds)
    initial, first = None, 0
    if done is not None:
        first, path = done
        initial = spark.read.parquet(path)
    final = initial
    if first < rounds or final is None:
        for step in pagerank_rounds(_edges(spark, folder), iterations=rounds, damping=DAMPING,
                                    mode="standard", initial=initial, first_round=first):
            path = write_round(step.ranks, state, step.round)
            final = spark.read.parquet(path)
    output = output or scratch_path(spark, "resumable-pagerank")
    write_table(final.select(F.col("id").alias("page"), "rank", F.lit(rounds).cast("bigint").alias("round")),
                output)
    return spark.read.parquet(output)


# The link matrix.

def _matrix(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_matrix")


def read_adjacency_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return matrix_adjacency(_matrix(spark, folder))


def matrix_edges(spark: SparkSession, folder: str) -> DataFrame:
    return sparse_edges(_matrix(spark, folder))


def matrix_cell_report(spark: SparkSession, folder: str) -> DataFrame:
    return cell_report(_matrix(spark, folder))


def _matrix_ranks(spark: SparkSession, folder: str) -> DataFrame:
    rows = _matrix(spark, folder)
    edges = (matrix_adjacency(rows).select(F.col("id").alias("src"), F.explode("neighbors").alias("dst")))
    ids = rows.select(F.col("row_no").alias("id"))
    return pagerank(edges, ids, iterations=ROUNDS, damping=DAMPING, mode="inflow")


def matrix_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return _matrix_ranks(spark, folder)


def matrix_pagerank_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rank lines of four rounds of inflow PageRank over the text matrix."""
    output = output or scratch_path(spark, "matrix-rank-lines")
    write_lines(vertex_value_lines(_matrix_ranks(spark, folder), "rank"), output)
    return read_back_lines(spark, output)
