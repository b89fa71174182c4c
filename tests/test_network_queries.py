"""Network queries on the real tables against plain-Python versions of the same rules."""

import os

import pytest

from trellis.plans import networks, rings, web

from test_graph_algorithms import kruskal, python_bellman_ford, union_find_leaders


def arc_rows(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/arcs.parquet").select("src", "dst", "weight").collect()]


def python_hops(rows, source, limit):
    """Synchronous rounds: least weight within r arcs, and the round of the last improvement."""
    dist, hops = {source: 0}, {source: 0}
    for r in range(1, limit + 1):
        new = dict(dist)
        for s, t, w in rows:
            if s in dist and (t not in new or dist[s] + w < new[t]):
                new[t] = dist[s] + w
        changed = [k for k in new if k not in dist or new[k] < dist[k]]
        for k in changed:
            hops[k] = r
        dist = new
        if not changed:
            break
    return dist, hops


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_arc_distance_queries(spark, sf001, which):
    folder = os.path.join(os.path.dirname(sf001), which)
    rows = arc_rows(spark, folder)
    nodes = {x for r in rows for x in r[:2]} | {1}
    dist, hops = python_hops(rows, 1, len(nodes) + 1)
    got = {r["id"]: r["dist"] for r in networks.shortest_distances(spark, folder).collect()}
    assert got == {v: dist.get(v) for v in nodes}
    (summary,) = networks.distance_rounds(spark, folder).collect()
    assert tuple(summary) == (len(dist), max(hops.values()), sum(dist.values()))
    limited, limited_hops = python_hops(rows, 1, 6)
    got = {r["id"]: (r["dist"], r["hops"]) for r in networks.hop_limited_distances(spark, folder).collect()}
    assert got == {v: (limited.get(v), limited_hops.get(v)) for v in nodes}
    unreached = {r["id"] for r in networks.unreachable_nodes(spark, folder).collect()}
    assert unreached == nodes - set(dist)


def test_negative_cycle_flags_on_arcs(spark, sf001):
    rows = arc_rows(spark, sf001)
    nodes = {x for r in rows for x in r[:2]}
    everywhere = {v: 0 for v in nodes}
    for _ in range(len(nodes)):
        changed = False
        for s, t, w in rows:
            if everywhere[s] + w < everywhere[t]:
                everywhere[t] = everywhere[s] + w
                changed = True
        if not changed:
            break
    (flags,) = networks.negative_cycle_check(spark, sf001).collect()
    assert flags["any_negative"] == changed
    assert flags["reachable_negative"] is False


def test_edge_line_distances(spark, sf001):
    edges = [(r["src"], r["dst"], r["weight"]) for r in networks.read_edge_list(spark, sf001).collect()]
    nodes = {x for r in edges for x in r[:2]} | {2}
    expected = python_bellman_ford(edges, 2, len(nodes))
    got = {r["id"]: r["dist"] for r in networks.edge_line_distances(spark, sf001).collect()}
    assert got == {v: expected.get(v) for v in nodes}


def test_cable_forest_queries(spark, sf001):
    cables = [tuple(r) for r in spark.read.parquet(f"{sf001}/cables.parquet")
              .select("end_a", "end_b", "cost").collect()]
    forest = kruskal(cables)
    assert {tuple(r) for r in networks.minimum_spanning_forest(spark, sf001).collect()} == forest
    nodes = {x for c in cables for x in c[:2]}
    leaders = union_find_leaders([c[:2] for c in cables], nodes)
    got = {r["id"]: r["leader"] for r in networks.cable_component_leaders(spark, sf001).collect()}
    assert got == leaders
    summary = {r["component"]: tuple(r)[1:] for r in networks.forest_summary(spark, sf001).collect()}
    expected = {}
    for v in nodes:
        size, edges, weight = expected.get(leaders[v], (0, 0, 0))
        expected[leaders[v]] = (size + 1, edges, weight)
    for a, b, w in forest:
        size, edges, weight = expected[leaders[a]]
        expected[leaders[a]] = (size, edges + 1, weight + w)
    assert summary == expected
    lines = {r["line"] for r in networks.cable_tree_job(spark, sf001).collect()}
    neighbours = {v: [] for v in nodes}
    for a, b, _ in forest:
        neighbours[a].append(b)
        neighbours[b].append(a)
    assert lines == {f"[{v}, [], [{', '.join(str(x) for x in sorted(n))}]]" for v, n in neighbours.items()}


def test_ring_and_page_components(spark, sf001):
    slots = spark.read.parquet(f"{sf001}/ring_slots.parquet").dropDuplicates().collect()
    by_ring = {}
    for s in slots:
        by_ring.setdefault(s["ring_id"], []).append((s["pos"], s["node_id"], s["delay"]))
    pairs = []
    for members in by_ring.values():
        members.sort()
        pairs += [(members[i][1], members[(i + 1) % len(members)][1]) for i in range(len(members))]
    nodes = {s["node_id"] for s in slots}
    leaders = union_find_leaders(pairs, nodes)
    lines = {r["line"] for r in rings.ring_election_job(spark, sf001).collect()}
    assert lines == {f"Node {v} : leader{leaders[v]}" for v in nodes}
    links = [tuple(r) for r in spark.read.parquet(f"{sf001}/page_links.parquet").select("src_page", "dst_page").collect()]
    pages = {x for p in links for x in p}
    got = {r["page"]: r["leader"] for r in web.page_link_components(spark, sf001).collect()}
    assert got == union_find_leaders(links, pages)
