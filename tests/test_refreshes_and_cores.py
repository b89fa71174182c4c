"""Refreshed suggestions and ranks against full runs, and core numbers against peeling."""

import random

import numpy as np
import pytest
from trellis.operators.friends import friend_edges, mutual_friend_counts, refresh_suggestions, suggested_ids


def peeled_cores(pairs):
    near = {}
    for a, b in pairs:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    links, cores, k = {v: len(n) for v, n in near.items()}, {}, 0
    while near:
        least = min(near, key=lambda v: len(near[v]))
        k = max(k, len(near[least]))
        cores[least] = k
        for other in near.pop(least):
            near[other].discard(least)
    return sorted((v, links[v], cores[v]) for v in cores)


def test_refreshed_suggestions_equal_a_full_run(spark):
    rng = random.Random(8)
    before = {owner: rng.sample(range(40), rng.randrange(8)) for owner in range(50)}
    after = before | {3: [], 4: [1, 2, 5], 60: [4, 5, 6], 9: list(reversed(before[9]))}

    def edges(lists):
        return friend_edges(spark.createDataFrame(list(lists.items()), "member_id bigint, friend_ids array<bigint>"))

    def full(lists):
        return {r.id: r.suggestions for r in suggested_ids(mutual_friend_counts(edges(lists)), edges(lists), 5).collect()}

    touched, fresh = refresh_suggestions(mutual_friend_counts(edges(before)), edges(before), edges(after), 5)
    touched = {r.id for r in touched.collect()}
    kept = {user: ids for user, ids in full(before).items() if user not in touched}
    assert kept and kept | {r.id: r.suggestions for r in fresh.collect()} == full(after) != full(before)
