"""Streaming jobs: each reads a table as a stream, keeps its progress in a checkpoint
folder and maintains a result that, once every row has arrived, equals the batch
query over the whole table. No watermark is set, so late rows are never dropped.

Running totals live in the stream's own state, which Spark versions together with the read
position. The result tables are read from that state, so there is no second copy to keep in step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators.components import component_leaders, join_components
from trellis.operators.votes import resolve_votes
from trellis.session import scratch_path
from trellis.sources.edge_list import edge_line_rejects, parse_edge_lines
from trellis.streaming.source import aggregate_available, run_available, state_table, table_stream


def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def resolve_vote_stream(spark: SparkSession, source: str, output: str, n_voters: int = 5,
                        default: int | None = 0, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-item decisions from acknowledgements that stream in from `source`.

    The state at `<output>/_progress` holds every distinct (item, ballot, value, voter), so rows
    that are delivered again change nothing and a busy item is spread over its votes.
    """
    votes = table_stream(spark, source, max_files_per_trigger).groupBy("item_id", "ballot", "value", "voter").count()
    aggregate_available(votes, f"{output}/_progress")
    return resolve_votes(state_table(spark, f"{output}/_progress", votes.schema), n_voters, default)


def vote_resolution_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "vote-stream")
    return resolve_vote_stream(spark, _table(folder, "acceptances"), output)


def ingest_edge_line_stream(spark: SparkSession, source: str, output: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse edge lines as they arrive: valid edges to `<output>/edges`, rejects to
    `<output>/quarantine`. Both are Structured Streaming file sinks, which commit each
    batch exactly once, so a restart neither loses nor repeats a line."""
    lines = table_stream(spark, source, max_files_per_trigger).select("line_id", "line")
    sinks = [(parse_edge_lines(lines), "edges"), (edge_line_rejects(lines), "quarantine")]
    queries = [df.writeStream.format("parquet").option("path", f"{output}/{name}")
               .option("checkpointLocation", f"{output}/_progress_{name}")
               .trigger(availableNow=True).start() for df, name in sinks]
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{output}/edges")


def edge_line_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "edge-line-stream")
    return ingest_edge_line_stream(spark, _table(folder, "edge_lines"), output)


def link_count_stream(spark: SparkSession, source: str, output: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-page in-link counts kept while links stream in.

    The state counts links per (target, source) pair of pages: distinct linking pages stay exact
    and a page that everything links to is spread over its sources."""
    pairs = (table_stream(spark, source, max_files_per_trigger)
             .groupBy(F.col("dst_page").alias("page"), "src_page")
             .agg(F.count("*").alias("links"), F.max("crawled_at").alias("last_crawled")))
    aggregate_available(pairs, f"{output}/_progress")
    return (state_table(spark, f"{output}/_progress", pairs.schema).groupBy("page")
            .agg(F.sum("links").cast("bigint").alias("in_links"), F.count("src_page").alias("in_pages"),
                 F.max("last_crawled").alias("last_crawled")))


def link_in_degree_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "link-stream")
    return link_count_stream(spark, _table(folder, "page_links"), output)


def friend_edge_stream(spark: SparkSession, source: str, output: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct friend edges, with the earliest listing time, kept while lists stream in."""
    edges = (table_stream(spark, source, max_files_per_trigger)
             .select(F.col("member_id").alias("src"), F.explode("friend_ids").alias("dst"), "listed_at")
             .filter(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
             .groupBy("src", "dst").agg(F.min("listed_at").alias("first_listed")))
    aggregate_available(edges, f"{output}/_progress")
    return state_table(spark, f"{output}/_progress", edges.schema)


def friend_list_stream_edges(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "friend-stream")
    return friend_edge_stream(spark, _table(folder, "friend_lists"), output)


def leader_stream(spark: SparkSession, source: str, output: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """(id, leader, is_leader) of every node, kept while cables (end_a, end_b) stream in from `source`.

    `<output>/links` gains rows (id, leader), each saying that two nodes are connected. A micro-batch
    looks up its own nodes there, joins only the pieces that its cables touch and appends what that
    changed, so a cable inside a known piece adds nothing. Such rows stay true for good: a micro-batch
    that was cut off halfway and runs again may repeat some of them, but can't spoil the result.
    """
    links, schema = f"{output}/links", "id bigint, leader bigint"
    # the folder exists from the start, so that every micro-batch can read it
    spark.createDataFrame([], schema).write.mode("append").parquet(links)

    def batch(cables: DataFrame, epoch: int) -> None:
        known = cables.sparkSession.read.schema(schema).parquet(links)
        edges = cables.select(F.col("end_a").alias("src"), F.col("end_b").alias("dst"))
        join_components(known, edges).write.mode("append").parquet(links)

    run_available(table_stream(spark, source, max_files_per_trigger), batch, f"{output}/_progress")
    known = spark.read.schema(schema).parquet(links)
    return component_leaders(known.select(F.col("id").alias("src"), F.col("leader").alias("dst")))


def cable_leader_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "leader-stream")
    return leader_stream(spark, _table(folder, "cables"), output)
