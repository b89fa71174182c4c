"""Streams fed in several files with a restart in between, and text-file readers."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from trellis.operators.components import component_leaders
from trellis.operators.votes import resolve_votes
from trellis.sinks.text import read_back_lines, write_lines
from trellis.sources.edge_list import edge_line_rejects, parse_edge_lines
from trellis.streaming.jobs import (
    friend_edge_stream, ingest_edge_line_stream, leader_stream, link_count_stream, resolve_vote_stream)

from comparing import rows_of


def split_into_files(df, folder, parts):
    """Write `df` as `parts` files under `folder`, one call per file so each is its own batch."""
    pieces = df.randomSplit([1.0] * parts, seed=3)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def feed(spark, df, parts):
    """A source folder filled in two steps: first all but the last file, then the last."""
    staging = tempfile.mkdtemp(prefix="trellis-stream-staging-")
    source = tempfile.mkdtemp(prefix="trellis-stream-source-")
    files = split_into_files(df, staging, parts)

    def publish(paths):
        for path in paths:
            for name in os.listdir(path):
                if name.endswith(".parquet"):
                    os.link(os.path.join(path, name), os.path.join(source, f"{os.path.basename(path)}-{name}"))
    return source, files, publish


def acks(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, 1, 1, 7, t), (1, 1, 2, 7, t), (1, 1, 2, 7, t), (1, 2, 3, 9, t),
            (2, 1, 1, None, t), (3, 2, 1, 4, t), (3, 2, 2, 4, t), (3, 2, 3, 4, t - dt.timedelta(days=3)),
            (3, 1, 4, 5, t), (4, 5, 5, 1, t)]
    return spark.createDataFrame(rows * 3, "item_id bigint, ballot bigint, voter bigint, value bigint, accepted_at timestamp")


def test_vote_stream_restart_matches_batch(spark):
    log = acks(spark)
    source, files, publish = feed(spark, log, 3)
    out = tempfile.mkdtemp(prefix="trellis-stream-out-") + "/votes"
    publish(files[:2])
    resolve_vote_stream(spark, source, out, n_voters=5, max_files_per_trigger=1).collect()
    publish(files[2:])
    final = resolve_vote_stream(spark, source, out, n_voters=5, max_files_per_trigger=1)
    assert rows_of(final) == rows_of(resolve_votes(log, 5, 0))
    again = resolve_vote_stream(spark, source, out, n_voters=5)
    assert rows_of(again) == rows_of(final)


def test_edge_line_stream_exactly_once(spark):
    # made-up edge lines, some of them malformed
    lines = ["1 2 3 4", " 5\t6 -7 8 ", "", "1 2 3", "x 2 3 4", "1 2 3 99999999999999999999", "9 9 9 9"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)] * 1, "line_id bigint, line string")
    source, files, publish = feed(spark, df, 2)
    out = tempfile.mkdtemp(prefix="trellis-stream-out-") + "/edges"
    publish(files[:1])
    ingest_edge_line_stream(spark, source, out, max_files_per_trigger=1).collect()
    publish(files[1:])
    got = ingest_edge_line_stream(spark, source, out, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(parse_edge_lines(df))
    assert rows_of(spark.read.parquet(f"{out}/quarantine")) == rows_of(edge_line_rejects(df))


def test_link_and_friend_streams(spark):
    t = dt.datetime(2026, 2, 1)
    links = spark.createDataFrame(
        [(i, i % 3, 9, t + dt.timedelta(hours=i)) for i in range(12)] + [(99, 4, 4, t)],
        "link_id bigint, src_page bigint, dst_page bigint, crawled_at timestamp")
    source, files, publish = feed(spark, links, 3)
    out = tempfile.mkdtemp(prefix="trellis-stream-out-") + "/links"
    publish(files)
    got = {r["page"]: tuple(r)[1:] for r in link_count_stream(spark, source, out, 1).collect()}
    assert got == {9: (12, 3, t + dt.timedelta(hours=11)), 4: (1, 1, t)}
    lists = spark.createDataFrame(
        [(1, [2, 3, 1, None], t), (1, [2], t - dt.timedelta(days=1)), (2, None, t), (3, [], t)],
        "member_id bigint, friend_ids array<bigint>, listed_at timestamp")
    source, files, publish = feed(spark, lists, 2)
    out = tempfile.mkdtemp(prefix="trellis-stream-out-") + "/friends"
    publish(files)
    got = {(r["src"], r["dst"]): r["first_listed"] for r in friend_edge_stream(spark, source, out, 1).collect()}
    assert got == {(1, 2): t - dt.timedelta(days=1), (1, 3): t}


def test_totals_go_on_after_a_restart(spark):
    t = dt.datetime(2026, 3, 1)
    links = spark.createDataFrame(
        [(i, i % 7, i % 4, t + dt.timedelta(minutes=i)) for i in range(60)] * 2,
        "link_id bigint, src_page bigint, dst_page bigint, crawled_at timestamp")
    source, files, publish = feed(spark, links, 5)
    out = tempfile.mkdtemp(prefix="trellis-stream-out-") + "/links"
    publish(files[:3])
    link_count_stream(spark, source, out, 1).collect()
    publish(files[3:])
    got = link_count_stream(spark, source, out, 1)
    expected = links.groupBy(F.col("dst_page").alias("page")).agg(
        F.count("*").alias("in_links"), F.countDistinct("src_page").alias("in_pages"),
        F.max("crawled_at").alias("last_crawled"))
    assert rows_of(got) == rows_of(expected)
    log = acks(spark)
    source, files, publish = feed(spark, log, 5)
    out = tempfile.mkdtemp(prefix="trellis-stream-out-") + "/votes"
    publish(files)
    final = resolve_vote_stream(spark, source, out, n_voters=5, max_files_per_trigger=1)
    assert rows_of(final) == rows_of(resolve_votes(log, 5, 0))


def test_streams_without_rows_are_empty(spark):
    source = tempfile.mkdtemp(prefix="trellis-stream-source-")
    none = spark.createDataFrame([], "link_id bigint, src_page bigint, dst_page bigint, crawled_at timestamp")
    none.write.mode("append").parquet(source)
    assert link_count_stream(spark, source, f"{source}-out").count() == 0
    none.selectExpr("link_id", "src_page end_a", "dst_page end_b").write.parquet(f"{source}/cables")
    assert leader_stream(spark, f"{source}/cables", f"{source}-leaders").count() == 0


def test_leaders_while_cables_arrive(spark):
    rng = random.Random(4)
    # a long chain laid from its small end, so that leaders give way in every batch, among random pieces
    rows = [(0, i, i + 1) for i in range(40)] + [(1, 100 + rng.randrange(90), 100 + rng.randrange(90)) for _ in range(50)]
    rows += [(2, 500, 500), (2, 501, None), (2, None, None), (2, 40, 39)]
    batches = [rows[k:k + 10] + [(3, 190, 30), *rows[:3]] * (k >= 60) for k in range(0, len(rows), 10)]
    source = tempfile.mkdtemp(prefix="trellis-stream-source-")
    out, arrived = f"{source}-out", []
    for number, batch in enumerate(batches):
        arrived += batch
        (spark.createDataFrame(batch, "cable_id bigint, end_a bigint, end_b bigint").coalesce(1)
         .write.mode("append").parquet(source))
        if number % 4 == 3 or number == len(batches) - 1:
            found = leader_stream(spark, source, out, max_files_per_trigger=1)
            edges = spark.createDataFrame([row[1:] for row in arrived], "src bigint, dst bigint")
            assert rows_of(found) == rows_of(component_leaders(edges))
    links = spark.read.parquet(f"{out}/links")
    # lose half of what the last batches wrote and hand them over again, as after a stop halfway
    half = f"{source}-half"
    links.filter("id % 2 = 0 or leader < 40").write.parquet(f"{half}/links")
    assert rows_of(leader_stream(spark, source, half)) == rows_of(found)


def test_text_lines_round_trip(spark):
    out = tempfile.mkdtemp(prefix="trellis-out-") + "/lines"
    df = spark.createDataFrame([("('3', 0.012345678901)",), ("Node -4 : leader7",)], "line string")
    write_lines(df, out)
    assert rows_of(read_back_lines(spark, out)) == rows_of(df)
