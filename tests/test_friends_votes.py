"""Friend suggestion and vote reconciliation on small hand-made tables."""

import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
from pyspark.sql import functions as F

from trellis.operators import friends as fr
from trellis.operators.votes import resolve_votes

LINES = ["1 2,3,4", "2 1,3,5", "3 1,2,5", "4 1", "5 2,3", "6", "7 8", "8 7"]


def test_salted_pairs_equal_plain_pairs(spark):
    # one long list next to short ones, so that salting splits it into many blocks
    rows = [(0, list(range(1, 200)))] + [(i, [i + 1, i + 2, 0]) for i in range(1, 60)]
    edges = fr.friend_edges(spark.createDataFrame(rows, "member_id bigint, friend_ids array<bigint>"))
    plain = {tuple(r) for r in fr.mutual_friend_counts(edges, block_size=10_000).collect()}
    salted = {tuple(r) for r in fr.mutual_friend_counts(edges, block_size=7).collect()}
    assert plain == salted and len(plain) > 199 * 198
    brute = Counter()
    for owner, friends in rows:
        brute.update(permutations(set(friends) - {owner}, 2))
    assert salted == {(x, y, c) for (x, y), c in brute.items()}


def test_pairs_are_counted_where_the_lists_arrive(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (2, 4)], "src bigint, dst bigint")
    for found in (fr.mutual_friend_counts(edges), fr.friend_candidates(edges), fr.sampled_mutual_friend_counts(edges)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        # the last exchange moves lists; one for the count would move every pair
        last = next(line for line in plan.splitlines() if "Exchange" in line)
        assert "(id#" in last and "share#" in last and "REPARTITION" in last


def test_users_in_many_lists_and_distant_ids(spark, monkeypatch):
    monkeypatch.setattr(fr, "PAIRS_PER_SHARE", 25)
    draw = random.Random(5)
    ids = [-(1 << 63), -(1 << 32) - 1, -1, 0, 1, (1 << 31) - 1, 1 << 31, (1 << 32) - 1, 1 << 32, 1009000999762, (1 << 63) - 1]
    rows = [(owner, draw.sample(ids, 4) + [7]) for owner in [*ids, *range(100, 130)]]
    edges = fr.friend_edges(spark.createDataFrame(rows, "member_id bigint, friend_ids array<bigint>"))
    brute = Counter()
    for owner, friends in rows:
        brute.update(permutations(set(friends) - {owner}, 2))
    assert {tuple(r) for r in fr.mutual_friend_counts(edges, block_size=2).collect()} == {(*p, c) for p, c in brute.items()}
    listed = {(owner, friend) for owner, friends in rows for friend in friends}
    assert sorted(map(tuple, fr.friend_candidates(edges, block_size=2).collect())) == sorted(
        (*p, c) for p, c in brute.items() if p not in listed)


def test_a_list_travels_whole_to_its_owner(spark):
    edges = fr.friend_edges(spark.createDataFrame([(1, [2, 3, 4, 5]), (2, [3, 4])], "member_id bigint, friend_ids array<bigint>"))
    sized = edges.join(edges.groupBy("src").agg(F.count("*").alias("deg")), "src")
    entries = sized.select("*", F.lit(1).cast("bigint").alias("weight"), F.lit(False).alias("mark"))
    own = fr._meetings(entries, 512, sized).filter(F.col("weight") == fr.LISTED)
    assert sorted((r.id, len(r.offsets)) for r in own.collect()) == [(1, 4), (2, 2)]


def test_only_long_lists_are_joined_to_their_entries(spark):
    edges = fr.friend_edges(spark.createDataFrame([(1, [2, 3, 4, 5]), (2, [3, 4])], "member_id bigint, friend_ids array<bigint>"))
    for block_size, joined in ((4, False), (3, True)):
        plan = fr.friend_candidates(edges, block_size)._jdf.queryExecution().executedPlan().toString()
        assert any("Exchange" in line and "block#" in line for line in plan.splitlines()) == joined


def test_best_candidates_of_a_task_are_the_first_of_all(monkeypatch):
    rng, seen, listed, rows = random.Random(8), Counter(), set(), []
    for _ in range(300):
        user, middle, own = rng.randrange(20), rng.choice([-(1 << 40), 0, 1 << 40]), rng.random() < 0.1
        offsets = rng.sample(range(-15, 15), 5)
        rows.append({"id": user, "middle": middle, "offsets": offsets, "own": own})
        pairs = [(user, middle + x) for x in offsets if middle + x != user]
        listed.update(pairs) if own else seen.update(pairs)
    schema = pa.schema([("id", pa.int64()), ("middle", pa.int64()), ("offsets", pa.list_(pa.int32())), ("own", pa.bool_())])
    batches = pa.Table.from_pylist(rows, schema).to_batches(max_chunksize=70)
    ranked = sorted((user, -n, other) for (user, other), n in seen.items() if (user, other) not in listed)
    monkeypatch.setattr(fr, "PAIRS_AT_ONCE", 50)
    for k in (None, 3):
        found = [(r["id"], -r["mutual"], r["candidate"]) for b in fr._count_pairs(iter(batches), k) for r in b.to_pylist()]
        assert sorted(found) == [r for i, r in enumerate(ranked) if k is None or i < k or ranked[i - k][0] != r[0]]


def test_sampled_counts_are_exact_for_short_lists_and_close_for_long(spark):
    rows = [(i, list(range(1000, 1400))) for i in range(40)] + [(100 + i, [1, 2, 3]) for i in range(5)]
    edges = fr.friend_edges(spark.createDataFrame(rows, "member_id bigint, friend_ids array<bigint>"))
    exact = {(r["id"], r["candidate"]): r["mutual"] for r in fr.mutual_friend_counts(edges).collect()}
    est = {(r["id"], r["candidate"]): r for r in fr.sampled_mutual_friend_counts(edges, sample_size=100).collect()}
    assert est[(1, 2)]["mutual"] == exact[(1, 2)] == 5 and est[(1, 2)]["exact"]
    long_pairs = [k for k in exact if k[0] >= 1000]
    total_exact = sum(exact[k] for k in long_pairs)
    total_est = sum(est[k]["mutual"] for k in long_pairs if k in est)
    assert abs(total_est - total_exact) / total_exact < 0.05


def test_vote_goldens(spark):
    rows = [(1, 1, 1, 7), (1, 1, 2, 7), (1, 2, 3, 9),
            (2, 1, 1, 7), (2, 1, 1, 7), (2, 1, 2, 8),
            (3, 1, 1, 7), (3, 1, 2, 7), (3, 2, 2, 9), (3, 2, 3, 9),
            (4, 1, 1, None), (4, 1, 2, None)]
    log = spark.createDataFrame(rows, "item_id bigint, ballot bigint, voter bigint, value bigint")
    got = {r["item_id"]: tuple(r)[1:] for r in resolve_votes(log, 3, 0).collect()}
    assert got == {1: ("decided", 1, 7, 9), 2: ("undecided", None, None, 7),
                   3: ("conflict", 1, 7, 9), 4: ("undecided", None, None, 0)}
