"""Strongly connected components, negative cycles and landmark distances against plain Python."""

import random

import pytest
from trellis.operators.strong import regions


def closure(pairs, ids):
    reach = {v: {v} for v in ids}
    while True:
        grown = {v: set().union(reach[v], *(reach[b] for a, b in pairs if a == v)) for v in ids}
        if grown == reach:
            return reach
        reach = grown


@pytest.mark.parametrize("links", [70, 34, 0])
def test_regions_around_the_core(spark, links):
    rng = random.Random(links)
    pairs = [(rng.randrange(45), rng.randrange(45)) for _ in range(links)] + [(1, 2), (2, 1), (2, 2), (60, 59), (59, 58), (58, 57)]
    ids = {v for pair in pairs for v in pair}
    reach = closure(pairs, ids)
    component = {v: max(w for w in reach[v] if v in reach[w]) for v in ids}
    sizes = list(component.values())
    core = max(ids, key=lambda v: (sizes.count(component[v]), component[v]))
    region = {v: "core" if component[v] == component[core] else "in" if core in reach[v] else "out" if v in reach[core] else "other"
              for v in ids}
    found = regions(spark.createDataFrame(pairs, "src bigint, dst bigint")).collect()
    assert sorted(map(tuple, found)) == sorted((v, component[v], region[v]) for v in ids)


def least_weights(arcs, source):
    dist = {source: 0}
    for _ in range(60):
        for _, a, b, cost in arcs:
            if a in dist and dist[a] + cost < dist.get(b, 10 ** 9):
                dist[b] = dist[a] + cost
    return dist
