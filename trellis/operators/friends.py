"""Friend suggestion: mutual-friend counts, candidates and per-user top-k.

Friend edges are directed: `b` in `a`'s list does not imply `a` in `b`'s. For users
x != y, mutual(x, y) is the number of distinct owners whose edges reach both, and a
candidate of x is any y with mutual >= 1 that x does not already list.

Counting pairs costs the sum of squared list lengths. So that not every pair has to be moved by itself, each
user is sent the lists that name it, as arrays of four bytes an entry, and its pairs are counted where they arrive:
a task sorts the entries of its users and counts equal neighbours.
A short list is sent to its entries straight from its row. A long one travels in blocks of about `block_size` entries,
which also split the join that deals them out, and the pairs of a user in very many lists are shared out among
several tasks by candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trellis.operators.iterate import SHUFFLE_PARTITIONS, stored

DEFAULT_BLOCK = 512
# Entries that one task sends out, pairs that one task counts, and pairs of one user that stay together.
SENT_PER_TASK = 20_000_000
PAIRS_PER_TASK = 5_000_000
PAIRS_PER_SHARE = 2_000_000
# Beyond this many partitions the scheduler's per-task overhead outweighs smaller tasks
MAX_PAIR_PARTITIONS = 100_000
# The weight that marks a user's own list among those that name it
LISTED = -1
# Counted pairs that a task hands back at once, apart from the rest of a user's
PAIRS_AT_ONCE = 500_000


def friend_edges(lists: DataFrame, owner: str = "member_id", friends: str = "friend_ids") -> DataFrame:
    """(src, dst): distinct edges from each owner to every non-null entry other than itself.

    An owner's edges share a partition, so that later steps need not move them again. The partitions are not
    merged: large ones would spill when they are sorted.
    """
    partitions = int(lists.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return (lists.select(F.col(owner).alias("src"), F.explode(friends).alias("dst"))
            .filter(F.col("dst").isNotNull() & F.col("src").isNotNull() & (F.col("dst") != F.col("src")))
            .repartition(partitions, "src").distinct())


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """(src, dst) edges of parsed adjacency rows (id, neighbors), self-mentions dropped."""
    return friend_edges(adjacency, owner="id", friends="neighbors")


def _owner_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.count("*").alias("deg"))


def _partitions(spark: SparkSession, pairs: int, per_task: int) -> int:
    """Partitions for `pairs` (measured), which adaptive execution would judge by their far smaller input."""
    floor = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(floor, min(MAX_PAIR_PARTITIONS, -(-pairs // per_task)))


def _lists(entries: DataFrame, block_size: int) -> DataFrame:
    """(src, deg, weight, block, parts array<struct<middle, mark, offsets>>): the lists of `entries`, in blocks if long.

    An id is the middle of its range of 2^32 ids plus an offset of four bytes.
    """
    def middle(entry: Column) -> Column:
        return F.shiftleft(F.shiftright(entry["dst"], 32), 32) + F.lit(1 << 31)

    def part(kind: Column) -> Column:
        same = F.filter("entries", lambda e: (middle(e) == kind["middle"]) & (e["mark"] == kind["mark"]))
        return F.struct(kind["middle"].alias("middle"), kind["mark"].alias("mark"),
                        F.transform(same, lambda e: (e["dst"] - kind["middle"]).cast("int")).alias("offsets"))

    block = F.pmod(F.xxhash64("dst"), _blocks(block_size)).cast("int")
    kinds = F.array_distinct(F.transform("entries", lambda e: F.struct(middle(e).alias("middle"), e["mark"].alias("mark"))))
    return (entries.groupBy("src", "deg", "weight", block.alias("block")).agg(F.collect_list(F.struct("dst", "mark")).alias("entries"))
            .select("src", "deg", "weight", "block", F.transform(kinds, part).alias("parts")))


def _blocks(block_size: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(F.col("deg") / F.lit(block_size))).cast("int")


def _members(lists: DataFrame, *columns: str) -> DataFrame:
    """(*columns, id, mark) for every entry of `lists`."""
    return (lists.select(*columns, F.explode("parts").alias("part"))
            .select(*columns, "part.middle", "part.mark", F.explode("part.offsets").alias("offset"))
            .select(*columns, (F.col("middle") + F.col("offset")).alias("id"), "mark"))


def _meetings(entries: DataFrame, block_size: int, listed: DataFrame | None = None) -> DataFrame:
    """`_dealt` for the lists that `entries` (src, dst, deg, weight, mark) and `listed` (src, dst, deg) make up."""
    if listed is not None:
        listed = _lists(listed.select("src", "dst", "deg", F.lit(LISTED).alias("weight"), F.lit(False).alias("mark")), block_size)
    return _dealt(stored(_lists(entries, block_size)), block_size, listed)


def _dealt(lists: DataFrame, block_size: int, listed: DataFrame | None = None) -> DataFrame:
    """(id, share, middle, offsets, weight, marked): the lists that name each user, as `middle` plus each of `offsets`.

    `lists` come from `_lists`, with the length of the list, what it adds to a pair and a mark of each entry;
    `marked` tells whether both users have it. The users' own lists, `listed`, come with the weight LISTED.
    The rows are partitioned by id and share, and a pair always has the same share. `lists` are read several times.
    """
    spark = lists.sparkSession
    blocks = _blocks(block_size)
    sizes = lists.select("deg", blocks.alias("blocks"), F.explode("parts.offsets").alias("offsets"))
    pairs, most = sizes.agg(F.sum(F.col("deg") * F.size("offsets")), F.max("blocks")).first()
    pairs = int(pairs or 0)
    met = _members(lists, "deg").groupBy("id").agg(F.sum("deg").alias("met")).filter(F.col("met") > PAIRS_PER_SHARE)
    shares = stored(met.select("id", F.ceil(F.col("met") / PAIRS_PER_SHARE).cast("int").alias("shares")))

    # a list of one block goes to its entries as it is, longer ones are joined block by block
    tasks = _partitions(spark, pairs, SENT_PER_TASK)
    sent = (lists.filter(blocks == 1).repartition(tasks, "src")
            .select("weight", "parts", F.explode("parts").alias("mine"))
            .select("weight", "parts", "mine.middle", "mine.mark", F.explode("mine.offsets").alias("offset"))
            .select((F.col("middle") + F.col("offset")).alias("id"), "mark", "weight", "parts"))
    if (most or 1) > 1:
        long = lists.filter(blocks > 1)
        sent = sent.unionByName(
            _members(long.withColumn("blocks", blocks), "src", "blocks")
            .select("src", "id", "mark", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
            .repartition(tasks, "src", "block").join(long.select("src", "block", "weight", "parts"), ["src", "block"])
            .select("id", "mark", "weight", "parts"))
    sent = (sent.select("id", "mark", "weight", F.explode("parts").alias("part"))
            .select("id", "part.middle", "part.offsets", "weight", (F.col("mark") & F.col("part.mark")).alias("marked")))
    if listed is not None:
        sent = sent.unionByName(listed.select(F.col("src").alias("id"), F.explode("parts").alias("part")).select(
            "id", "part.middle", "part.offsets", F.lit(LISTED).cast("bigint").alias("weight"), F.lit(False).alias("marked")))
    # at most pairs / PAIRS_PER_SHARE users have several shares
    shared = (sent.join(F.broadcast(shares), "id", "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
              .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))))
    own = F.when(F.col("shares") == 1, F.col("offsets")).otherwise(
        F.filter("offsets", lambda x: F.pmod(F.hash(x), F.col("shares")) == F.col("share")))
    return (shared.select("id", "share", "middle", own.alias("offsets"), "weight", "marked")
            .repartition(_partitions(spark, pairs, PAIRS_PER_TASK), "id", "share"))


def _count_pairs(batches: Iterator[pa.RecordBatch], k: int | None) -> Iterator[pa.RecordBatch]:
    """(id, candidate, mutual) from all lists (id, middle, offsets, own) of a task; with `k`, the best k of each id."""
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return

    def column(name: str) -> np.ndarray:
        return np.concatenate([batch[name].to_numpy(zero_copy_only=False) for batch in rows])

    ids, who = np.unique(column("id"), return_inverse=True)
    middles, where = np.unique(column("middle"), return_inverse=True)
    # a number for each id and middle, in their order; with an offset it makes up the number of a pair
    groups, group = np.unique(who * len(middles) + where, return_inverse=True)
    sizes = np.concatenate([batch["offsets"].value_lengths().to_numpy(zero_copy_only=False) for batch in rows])
    pairs = np.repeat(group << 32, sizes)
    pairs += np.concatenate([batch["offsets"].flatten().to_numpy(zero_copy_only=False) for batch in rows])
    own = np.repeat(column("own"), sizes)
    listed, pairs = np.sort(pairs[own]), pairs[~own]
    rows.clear()
    if not len(pairs):
        return
    pairs.sort()
    starts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
    mutual, pairs = np.diff(starts, append=len(pairs)), pairs[starts]
    at = np.minimum(np.searchsorted(pairs, listed), len(pairs) - 1)
    mutual[at[pairs[at] == listed]] = 0

    half, who = 1 << 31, groups // len(middles)
    start = 0
    while start < len(pairs):
        last = who[(pairs[min(start + PAIRS_AT_ONCE, len(pairs)) - 1] + half) >> 32]
        end = np.searchsorted(pairs, (np.searchsorted(who, last, "right") << 32) - half)
        group = (pairs[start:end] + half) >> 32
        user, count = who[group], mutual[start:end]
        candidate = middles[groups[group] % len(middles)] + pairs[start:end] - (group << 32)
        kept = np.flatnonzero((count > 0) & (candidate != ids[user]))
        if k is not None:  # candidates ascend, and a stable sort leaves them so among equal counts
            kept = kept[np.argsort((user[kept] << 32) - count[kept], kind="stable")]
            first = np.searchsorted(user[kept], user[kept])
            kept = kept[np.arange(len(kept)) - first < k]
        yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (ids[user], candidate, count)], ["id", "candidate", "mutual"])
        start = end


def _mutual_counts(edges: DataFrame, block_size: int, owner_cap: int | None, unlisted: bool = False,
                   k: int | None = None) -> DataFrame:
    """(id, candidate, mutual), with `unlisted` only for candidates that the user doesn't list.

    With `k` at least the best k candidates of each user are there, not all.
    """
    # an owner's edges meet in one task, where they are counted and made into a list
    sized = edges.select("src", "dst", F.count("*").over(Window.partitionBy("src")).alias("deg"),
                         F.lit(1).cast("bigint").alias("weight"), F.lit(False).alias("mark"))
    lists = stored(_lists(sized, block_size))
    counted = lists if owner_cap is None else lists.filter(F.col("deg") <= owner_cap)
    return (_dealt(counted, block_size, lists if unlisted else None)
            .select(F.col("id").cast("bigint"), "middle", "offsets", (F.col("weight") == LISTED).alias("own"))
            .mapInArrow(lambda batches: _count_pairs(batches, k), "id bigint, candidate bigint, mutual bigint"))


def mutual_friend_counts(edges: DataFrame, block_size: int = DEFAULT_BLOCK,
                         owner_cap: int | None = None) -> DataFrame:
    """(id, candidate, mutual) for every ordered pair with at least one common owner.

    `edges` must be distinct (src, dst) with src != dst. With `owner_cap`, owners
    with more than that many edges contribute no pairs.
    """
    return _mutual_counts(edges, block_size, owner_cap)


def friend_candidates(edges: DataFrame, block_size: int = DEFAULT_BLOCK,
                      owner_cap: int | None = None) -> DataFrame:
    """Mutual counts without pairs where the user already lists the candidate."""
    return _mutual_counts(edges, block_size, owner_cap, unlisted=True)


def top_candidates(candidates: DataFrame, k: int = 10) -> DataFrame:
    """(id, candidate, mutual, rank): the k best per id by mutual desc, then candidate asc.

    Filtering directly on row_number lets the planner insert a per-partition group
    limit before the shuffle, so at most k rows per id and map task are moved.
    """
    w = Window.partitionBy("id").orderBy(F.desc("mutual"), F.asc("candidate"))
    return (candidates.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .filter(F.col("rank") <= k))


def suggest_friends(edges: DataFrame, k: int = 10, block_size: int = DEFAULT_BLOCK,
                    owner_cap: int | None = None) -> DataFrame:
    """(id, candidate, mutual, rank): top-k non-friends of each user by mutual friends."""
    return top_candidates(_mutual_counts(edges, block_size, owner_cap, unlisted=True, k=k), k)


def suggestion_lists(suggestions: DataFrame, edges: DataFrame, owners: DataFrame) -> DataFrame:
    """(id, suggestions array<struct<rank, candidate>>) in rank order.

    Users with suggestions get their array; `owners` (id) with no edge and no
    suggestion get an empty one; users with edges but no candidate get no row. The
    suggestions are read twice, so they are stored rather than found twice.
    """
    suggestions = stored(suggestions)
    lists = (suggestions.groupBy("id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "candidate"))).alias("suggestions")))
    empty = F.array().cast("array<struct<rank:bigint,candidate:bigint>>")
    lonely = (owners.select("id").distinct()
              .join(edges.select(F.col("src").alias("id")).distinct(), "id", "left_anti")
              .join(suggestions.select("id").distinct(), "id", "left_anti")
              .select("id", empty.alias("suggestions")))
    return lists.unionByName(lonely)


def member_suggestions(suggestions: DataFrame, users: DataFrame) -> DataFrame:
    """(member_id, suggestions array<struct<rank, candidate, mutual>>) for every user id, empty if none."""
    lists = (suggestions.groupBy("id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "candidate", "mutual"))).alias("s")))
    empty = F.array().cast("array<struct<rank:bigint,candidate:bigint,mutual:bigint>>")
    return (users.select("id").distinct().join(lists, "id", "left")
            .select(F.col("id").alias("member_id"), F.coalesce("s", empty).alias("suggestions")))


def sampled_mutual_friend_counts(edges: DataFrame, sample_size: int = 100, seed: int = 17,
                                 block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """(id, candidate, mutual double, exact boolean): mutual counts estimated from sampled lists.

    An owner with more than `sample_size` edges keeps each edge independently with
    probability p = sample_size / degree (a hash of owner, friend and seed decides,
    so reruns agree); each pair it still produces counts 1 / p², which makes the
    estimate unbiased. Owners at or below the size keep every edge, so a pair is exact
    when one of its ids is in no longer list: no sampled list can then hold both.
    Pair work per owner is about sample_size².
    """
    sized = edges.join(_owner_degrees(edges), "src")
    p = F.least(F.lit(1.0), F.lit(float(sample_size)) / F.col("deg"))
    unit = F.pmod(F.xxhash64("src", "dst", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sampled = sized.filter(F.col("deg") > sample_size).select("dst", F.lit(True).alias("mark")).distinct()
    kept = (sized.withColumn("p", p).filter(unit < F.col("p")).join(sampled, "dst", "left")
            .select("src", "dst", F.ceil(F.col("deg") * F.col("p")).alias("deg"),
                    (F.lit(1.0) / (F.col("p") * F.col("p"))).alias("weight"), F.coalesce("mark", F.lit(False)).alias("mark")))
    met = (_meetings(stored(kept), block_size).select("id", "share", "middle", F.explode("offsets").alias("offset"), "weight", "marked")
           .select("id", "share", (F.col("middle") + F.col("offset")).alias("candidate"), "weight", "marked"))
    return (met.filter(F.col("id") != F.col("candidate")).groupBy("id", "share", "candidate")
            .agg(F.sum("weight").alias("mutual"), (~F.max("marked")).alias("exact"))
            .select("id", "candidate", "mutual", "exact"))


def mutual_friend_histogram(edges: DataFrame) -> DataFrame:
    """(from_count, users, pairs): how many users have 0, 1, 2-3, 4-7, ... mutual friends to count.

    A user's count is the sum of its row of `mutual_friend_counts`, found from list lengths
    alone: each owner that lists the user adds its other entries. `pairs` sums the counts.
    """
    met = edges.join(_owner_degrees(edges), "src").select(F.col("dst").alias("id"), (F.col("deg") - 1).alias("met"))
    owners = edges.select(F.col("src").alias("id"), F.lit(0).cast("bigint").alias("met"))
    counts = met.unionByName(owners).groupBy("id").agg(F.sum("met").alias("count"))
    # the highest set bit: exact where a logarithm of doubles is not
    low = F.when(F.col("count") == 0, F.lit(0)).otherwise(
        F.conv(F.rpad(F.lit("1"), F.length(F.bin("count")), "0"), 2, 10)).cast("bigint")
    return (counts.groupBy(low.alias("from_count"))
            .agg(F.count("*").alias("users"), F.sum("count").alias("pairs")))


def backtest_suggestions(known: DataFrame, later: DataFrame, k: int) -> DataFrame:
    """(rank, suggested, hits, hit_rate, recall) of suggestions from `known` edges against `later` ones.

    Only edges that `known` lacks count as new, and only users with a new edge are tested.
    recall is the share of all new edges that suggestions up to that rank foretold.
    """
    new = later.join(known, ["src", "dst"], "left_anti")
    found = (suggest_friends(known, k).select(F.col("id").alias("src"), F.col("candidate").alias("dst"), "rank")
             .join(new.select("src").distinct(), "src", "left_semi")
             .join(new.withColumn("hit", F.lit(1)), ["src", "dst"], "left"))
    by_rank = found.groupBy("rank").agg(F.count("*").alias("suggested"), F.count("hit").alias("hits"))
    # one row per rank, at most k
    so_far = F.sum("hits").over(Window.orderBy("rank"))
    return by_rank.select(F.col("rank").cast("bigint").alias("rank"), "suggested", "hits",
                          (F.col("hits") / F.col("suggested")).alias("hit_rate"),
                          (so_far / new.select(F.count("*")).scalar()).alias("recall"))


def suggested_ids(counts: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """(id, suggestions array) in rank order, from mutual-friend counts and the edges that they exclude."""
    listed = edges.select(F.col("src").alias("id"), F.col("dst").alias("candidate"))
    return (top_candidates(counts.join(listed, ["id", "candidate"], "left_anti"), k).groupBy("id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "candidate"))).alias("best"))
            .select("id", F.col("best.candidate").alias("suggestions")))


def count_changes(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Owners (id) whose edges differ, and what that adds to the mutual-friend counts: (id, candidate, mutual).

    Only the lists of those owners are counted, as they were and as they are.
    """
    both = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))
    owners = stored(both.groupBy("src", "dst").agg(F.sum("side").alias("side")).filter("side <> 0")
                    .select(F.col("src").alias("id")).distinct())
    own = owners.select(F.col("id").alias("src"))
    gone, come = (mutual_friend_counts(edges.join(own, "src", "left_semi")) for edges in (before, after))
    changes = (come.unionByName(gone.withColumn("mutual", -F.col("mutual")))
               .groupBy("id", "candidate").agg(F.sum("mutual").alias("mutual")).filter("mutual <> 0"))
    return owners, stored(changes)


def refresh_suggestions(counts: DataFrame, before: DataFrame, after: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Users (id) whose suggestions may have changed, and their suggestions on the edges `after`: (id, suggestions).

    `counts` are the mutual-friend counts on the edges `before`. Users whose lists and counts are as before are left out.
    """
    owners, changes = count_changes(before, after)
    touched = stored(owners.unionByName(changes.select("id")).distinct())
    now = (counts.join(touched, "id", "left_semi").unionByName(changes)
           .groupBy("id", "candidate").agg(F.sum("mutual").alias("mutual")).filter("mutual > 0"))
    return touched, suggested_ids(now, after, k)
