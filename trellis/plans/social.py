"""Queries over the social graph: members, friend_lists and friend_lines."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.tokens import trim_white
from trellis.operators import friends as fr
from trellis.operators.cores import core_numbers
from trellis.operators.graph import adjacency
from trellis.operators.iterate import stored
from trellis.session import scratch_path
from trellis.sinks.text import read_back_lines, suggestion_lines, write_lines, write_table
from trellis.sources.adjacency_list import adjacency_line_rejects, parse_adjacency_lines
from trellis.sources.tables import read_table

K = 10
HUB_CAP = 100
BACKTEST_CUTOFF = datetime(2026, 4, 15, tzinfo=timezone.utc)
REFRESH_CUTOFF = datetime(2026, 5, 23, tzinfo=timezone.utc)


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "friend_lists")


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "members")


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return fr.friend_edges(_lists(spark, folder))


def _owners(spark: SparkSession, folder: str) -> DataFrame:
    return _lists(spark, folder).select(F.col("member_id").alias("id")).distinct()


def _member_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _members(spark, folder).select(F.col("member_id").alias("id"))


def friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _edges(spark, folder)


def mutual_friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fr.mutual_friend_counts(_edges(spark, folder))


def friend_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return fr.friend_candidates(_edges(spark, folder))


def suggest_friends(spark: SparkSession, folder: str) -> DataFrame:
    return fr.suggest_friends(_edges(spark, folder), K).select("id", "candidate", "mutual", "rank")


def suggestion_lists(spark: SparkSession, folder: str) -> DataFrame:
    edges = _edges(spark, folder)
    return fr.suggestion_lists(fr.suggest_friends(edges, K), edges, _owners(spark, folder))


def write_suggestions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "suggestion-lines")
    write_lines(suggestion_lines(suggestion_lists(spark, folder)), output)
    return read_back_lines(spark, output)


def friendless_members(spark: SparkSession, folder: str) -> DataFrame:
    edges = _edges(spark, folder)
    owners = _owners(spark, folder).withColumn("has_list", F.lit(True))
    listed_by = edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("listed_by"))
    ids = _member_ids(spark, folder).unionByName(owners.select("id")).distinct()
    return (ids.join(edges.select(F.col("src").alias("id")).distinct(), "id", "left_anti")
            .join(owners, "id", "left").join(listed_by, "id", "left")
            .select("id", F.coalesce("has_list", F.lit(False)).alias("has_list"),
                    F.coalesce("listed_by", F.lit(0)).alias("listed_by")))


def one_way_friendships(spark: SparkSession, folder: str) -> DataFrame:
    edges = _edges(spark, folder)
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    owners = _owners(spark, folder).select(F.col("id").alias("dst"), F.lit(True).alias("dst_has_list"))
    return (edges.join(back, ["src", "dst"], "left_anti").join(owners, "dst", "left")
            .select("src", "dst", F.coalesce("dst_has_list", F.lit(False)).alias("dst_has_list")))


def member_degrees(spark: SparkSession, folder: str) -> DataFrame:
    edges = _edges(spark, folder)
    members = _member_ids(spark, folder).withColumn("is_member", F.lit(True))
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))
    ids = (members.select("id").unionByName(_owners(spark, folder))
           .unionByName(edges.select(F.col("dst").alias("id"))).distinct())
    return (ids.join(out_deg, "id", "left").join(in_deg, "id", "left").join(members, "id", "left")
            .select("id", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("is_member", F.lit(False)).alias("is_member")))


def latest_friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(_lists(spark, folder))


def _latest(lists: DataFrame) -> DataFrame:
    latest = lists.groupBy("member_id").agg(F.max("listed_at").alias("listed_at"))
    entries = (lists.join(latest, ["member_id", "listed_at"])
               .select("member_id", F.explode("friend_ids").alias("f"))
               .filter(F.col("f").isNotNull() & (F.col("f") != F.col("member_id")))
               .distinct()
               .groupBy("member_id").agg(F.sort_array(F.collect_list("f")).alias("friend_ids")))
    return (latest.join(entries, "member_id", "left")
            .select("member_id", "listed_at",
                    F.coalesce("friend_ids", F.array().cast("array<bigint>")).alias("friend_ids")))


def member_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    ids = _member_ids(spark, folder).unionByName(_owners(spark, folder)).distinct()
    return adjacency(_edges(spark, folder), ids, only_given=True)


def symmetric_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    edges = _edges(spark, folder)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return fr.suggest_friends(both, K).select("id", "candidate", "mutual", "rank")


def capped_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return (fr.suggest_friends(_edges(spark, folder), K, owner_cap=HUB_CAP)
            .select("id", "candidate", "mutual", "rank"))


def suggestions_with_handles(spark: SparkSession, folder: str) -> DataFrame:
    handles = _members(spark, folder).select(
        F.col("member_id").alias("candidate"), trim_white(F.col("handle")).alias("handle"))
    return (fr.suggest_friends(_edges(spark, folder), K).join(handles, "candidate", "left")
            .select("id", "candidate", "rank", "mutual",
                    F.when(F.col("handle") != "", F.col("handle")).alias("handle")))


def sampled_mutual_friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fr.sampled_mutual_friend_counts(_edges(spark, folder), sample_size=HUB_CAP)


def member_suggestion_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every member's and every listed user's ordered suggestions, stored as a table."""
    edges = _edges(spark, folder)
    users = (_member_ids(spark, folder).unionByName(edges.select(F.col("src").alias("id")))
             .unionByName(edges.select(F.col("dst").alias("id"))))
    table = fr.member_suggestions(fr.suggest_friends(edges, K), users)
    output = output or scratch_path(spark, "member-suggestions")
    write_table(table, output)
    return spark.read.parquet(output)


def mutual_friend_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return fr.mutual_friend_histogram(_edges(spark, folder))


def suggestion_backtest_job(spark: SparkSession, folder: str, cutoff: datetime = BACKTEST_CUTOFF,
                            output: str | None = None) -> DataFrame:
    """How well suggestions from the lists before `cutoff` foretell later friends, stored as a table."""
    lists = _lists(spark, folder)
    earlier = F.coalesce(F.col("listed_at") < F.lit(cutoff), F.lit(False))
    output = output or scratch_path(spark, "suggestion-backtest")
    write_table(fr.backtest_suggestions(fr.friend_edges(lists.filter(earlier)),
                                        fr.friend_edges(lists.filter(~earlier)), K), output)
    return spark.read.parquet(output)


def suggestion_refresh_job(spark: SparkSession, folder: str, cutoff: datetime = REFRESH_CUTOFF,
                           output: str | None = None) -> DataFrame:
    """Users whose suggestions change when the lists from `cutoff` on come in, with the suggestions before and after.

    The folder `output` gets the tables `counts` (mutual friends) and `before` as of the cutoff, `after`, which takes
    over what the later lists don't touch, and `changes`, which is returned.
    """
    output = output or scratch_path(spark, "suggestion-refresh")

    def written(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{output}/{name}")
        return spark.read.parquet(f"{output}/{name}")

    lists = _lists(spark, folder)
    old, new = (stored(fr.friend_edges(_latest(part))) for part in (lists.filter(F.col("listed_at") < F.lit(cutoff)), lists))
    counts = written(fr.mutual_friend_counts(old), "counts")
    before = written(fr.suggested_ids(counts, old, K), "before")
    touched, fresh = fr.refresh_suggestions(counts, old, new, K)
    after = written(before.join(touched, "id", "left_anti").unionByName(fresh), "after")
    none = F.array().cast("array<bigint>")
    pairs = (touched.join(before.withColumnRenamed("suggestions", "old"), "id", "left")
             .join(after.withColumnRenamed("suggestions", "new"), "id", "left")
             .select("id", F.coalesce("old", none).alias("old_suggestions"), F.coalesce("new", none).alias("new_suggestions")))
    return written(pairs.filter("old_suggestions <> new_suggestions"), "changes")


def friend_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How deep every user sits in circles of friends who all know many of each other."""
    return core_numbers(_edges(spark, folder))


# Friend lists given as text lines.

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "friend_lines")


def read_adjacency_list(spark: SparkSession, folder: str) -> DataFrame:
    return parse_adjacency_lines(_lines(spark, folder))


def friend_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return adjacency_line_rejects(_lines(spark, folder))


def line_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    edges = fr.adjacency_edges(parse_adjacency_lines(_lines(spark, folder)))
    return fr.suggest_friends(edges, K).select("id", "candidate", "mutual", "rank")


def friend_suggestion_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Suggestion lines from friend-list text; malformed lines go to a quarantine table."""
    output = output or scratch_path(spark, "friend-suggestions")
    lines = _lines(spark, folder)
    write_table(adjacency_line_rejects(lines), f"{output}/quarantine")
    parsed = parse_adjacency_lines(lines)
    edges = fr.adjacency_edges(parsed)
    owners = parsed.select("id").distinct()
    lists = fr.suggestion_lists(fr.suggest_friends(edges, K), edges, owners)
    write_lines(suggestion_lines(lists), f"{output}/lines")
    return read_back_lines(spark, f"{output}/lines")
