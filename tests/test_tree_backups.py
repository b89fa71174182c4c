"""Backups of forest edges and merge rounds against plain Python on random networks."""

import random
from math import ceil, log2

import pytest

from trellis.operators.components import component_leaders
from trellis.operators.spanning import canonical_edges, forest_backups, merge_effort, merge_rounds


def pieces(vertices, edges):
    """The largest vertex of each vertex's piece."""
    top = {v: v for v in vertices}

    def find(v):
        while top[v] != v:
            top[v] = top[top[v]]
            v = top[v]
        return v

    for _, a, b in edges:
        a, b = find(a), find(b)
        top[min(a, b)] = max(a, b)
    return {v: find(v) for v in vertices}


def borůvka(vertices, edges):
    """Forest, and by piece the rounds and doublings it takes."""
    group, forest, rounds = {v: v for v in vertices}, set(), []
    while True:
        picks = {}
        for edge in sorted(edges):
            a, b = group[edge[1]], group[edge[2]]
            if a != b:
                picks.setdefault(a, (edge, b, False))
                picks.setdefault(b, (edge, a, True))
        if not picks:
            break
        forest |= {edge for edge, _, _ in picks.values()}
        to = {g: g if has_dst and picks[other][0] == edge else other for g, (edge, other, has_dst) in picks.items()}

        def climb(g):
            steps = 0
            while to[g] != g:
                g, steps = to[g], steps + 1
            return g, steps

        depth = {}
        for g in to:
            root, steps = climb(g)
            depth[root] = max(depth.get(root, 0), steps)
        rounds.append({root: ceil(log2(steps)) for root, steps in depth.items()})
        group = {v: climb(g)[0] if g in to else g for v, g in group.items()}
    piece, effort = pieces(vertices, edges), {}
    for found in rounds:
        most = {}
        for root, doublings in found.items():
            most[piece[root]] = max(most.get(piece[root], 0), doublings)
        for p, doublings in most.items():
            n, total = effort.get(p, (0, 0))
            effort[p] = n + 1, total + doublings
    return forest, effort


@pytest.mark.parametrize("shape", ["random", "path", "star", "none"])
def test_backups_and_rounds(spark, shape):
    rng = random.Random(shape)
    n = 90
    pairs = {"random": [(rng.randrange(n), rng.randrange(n)) for _ in range(110)],
             "path": [(i, i + 1) for i in range(n)] + [(5, 70), (30, 34), (34, 35)],
             "star": [(0, i) for i in range(1, n)] + [(3, 4), (4, 9), (5, 5)], "none": [(1, 1)]}[shape]
    rows = [(a, b, rng.randrange(1, 9) if shape != "path" else i) for i, (a, b) in enumerate(pairs)]
    raw = spark.createDataFrame(rows, "src bigint, dst bigint, weight bigint")
    edges, leaders = canonical_edges(raw), component_leaders(raw)
    plain = {}
    for a, b, weight in rows:
        if a != b:
            key = min(a, b), max(a, b)
            plain[key] = min(weight, plain.get(key, weight))
    plain = {(w, a, b) for (a, b), w in plain.items()}
    vertices = {v for a, b, _ in rows for v in (a, b)}
    wanted, effort = borůvka(vertices, plain)
    forest, merges = merge_rounds(edges)
    assert {(r.weight, r.src, r.dst) for r in forest.collect()} == wanted
    piece = pieces(vertices, plain)
    assert {tuple(r) for r in merge_effort(merges, leaders).collect()} == {
        (p, list(piece.values()).count(p), *effort.get(p, (0, 0))) for p in set(piece.values())}
    backups = set()
    for weight, a, b in wanted:
        side = pieces(vertices, wanted - {(weight, a, b)})
        spare = min((e for e in plain - wanted if {side[e[1]], side[e[2]]} == {side[a], side[b]}), default=(None,) * 3)
        ends = list(side.values())
        backups.add((a, b, weight, min(ends.count(side[a]), ends.count(side[b])), spare[1], spare[2], spare[0]))
    assert {tuple(r) for r in forest_backups(edges, forest, leaders).collect()} == backups
