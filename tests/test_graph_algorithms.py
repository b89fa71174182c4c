"""Iterative operators against small goldens and plain-Python algorithms."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trellis.operators.components import component_leaders
from trellis.operators.graph import ring_edges
from trellis.operators.spanning import canonical_edges, classify_edges, minimum_spanning_forest

from comparing import rows_of

SLOW = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def matrix_edges(spark, rows):
    pairs = [(i, j) for i, row in enumerate(rows) for j, c in enumerate(row.split(",")) if c == "1"]
    return (spark.createDataFrame(pairs, "src bigint, dst bigint"),
            spark.createDataFrame([(i,) for i in range(len(rows))], "id bigint"))


SIGNED = [(0, 1, 6), (0, 2, 3), (2, 1, -2), (1, 3, 4), (2, 3, 9), (3, 4, -5), (4, 5, 2), (0, 5, 8)]


def arcs(spark, rows):
    return spark.createDataFrame(rows, "src bigint, dst bigint, weight bigint")


def python_bellman_ford(rows, source, rounds):
    dist = {source: 0}
    for _ in range(rounds):
        new = dict(dist)
        for s, t, w in rows:
            if s in dist and (t not in new or dist[s] + w < new[t]):
                new[t] = dist[s] + w
        dist = new
    return dist


TREE_SAMPLE = [(1, 2, 4), (1, 3, 1), (2, 3, 2), (2, 4, 7), (3, 4, 5), (4, 5, 3), (3, 5, 6)]


def weighted(spark, rows):
    return canonical_edges(spark.createDataFrame(rows, "src bigint, dst bigint, weight bigint"))


def test_spanning_tree_golden(spark):
    edges = weighted(spark, TREE_SAMPLE)
    forest = {(r["src"], r["dst"]) for r in minimum_spanning_forest(edges).collect()}
    assert forest == {(1, 3), (2, 3), (3, 4), (4, 5)}
    states = {(r["src"], r["dst"]): r["state"] for r in classify_edges(edges, minimum_spanning_forest(edges)).collect()}
    assert [k for k, v in sorted(states.items()) if v == "rejected"] == [(1, 2), (2, 4), (3, 5)]


def kruskal(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    best = {}
    for a, b, w in rows:
        if a != b:
            key = (min(a, b), max(a, b))
            best[key] = min(w, best.get(key, w))
    out = set()
    for (a, b), w in sorted(best.items(), key=lambda kv: (kv[1], kv[0])):
        if find(a) != find(b):
            parent[find(a)] = find(b)
            out.add((a, b, w))
    return out


@SLOW
@given(st.lists(st.tuples(st.integers(-3, 12), st.integers(-3, 12), st.integers(-2, 3)), min_size=0, max_size=30))
def test_forest_matches_kruskal_with_ties(spark, rows):
    got = {tuple(r) for r in minimum_spanning_forest(weighted(spark, rows)).collect()} if rows else set()
    assert got == kruskal(rows)


def union_find_leaders(pairs, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    return {x: max(g) for g in groups.values() for x in g}


@SLOW
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=40))
def test_components_match_union_find(spark, pairs):
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = {r["id"]: r["leader"] for r in component_leaders(edges).collect()}
    assert got == union_find_leaders(pairs, {x for p in pairs for x in p})


def test_ring_golden_and_leaders(spark):
    slots = spark.createDataFrame(
        [(1, 10, 8, 2), (1, 25, 6, 1), (1, 30, 11, 1), (1, 70, 7, 3), (1, 70, 7, 3),
         (2, 7, -9, 1), (3, 1, -4, 1), (3, 2, -6, 2)],
        "ring_id bigint, pos bigint, node_id bigint, delay bigint")
    edges = {(r["src"], r["dst"]) for r in ring_edges(slots).collect()}
    assert edges == {(8, 6), (6, 11), (11, 7), (7, 8), (-9, -9), (-4, -6), (-6, -4)}
    leaders = {r["id"]: r["leader"] for r in component_leaders(ring_edges(slots)).collect()}
    assert leaders == {8: 11, 6: 11, 11: 11, 7: 11, -9: -9, -4: -4, -6: -4}
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    spread = {(r["src"], r["dst"]) for r in ring_edges(slots, max_window_rows=0).collect()}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached
    assert spread == edges


def test_resumed_pagerank_equals_uninterrupted(spark, tmp_path):
    from trellis.plans.web import resumable_pagerank_job
    folder = tmp_path / "data"
    rows = [(i, i, (i * 7) % 13, None, None) for i in range(40)] + [(99, 5, 5, None, None)]
    spark.createDataFrame(rows, "link_id bigint, src_page bigint, dst_page bigint, crawled_at timestamp, anchor string") \
        .coalesce(1).write.parquet(str(folder / "page_links.parquet"))
    state = str(tmp_path / "state")
    # a run stopped after three finished rounds, then restarted for all six
    resumable_pagerank_job(spark, str(folder), rounds=3, state=state, output=str(tmp_path / "a")).collect()
    resumed = {r["page"]: r["rank"] for r in resumable_pagerank_job(
        spark, str(folder), rounds=6, state=state, output=str(tmp_path / "b")).collect()}
    whole = {r["page"]: r["rank"] for r in resumable_pagerank_job(
        spark, str(folder), rounds=6, state=str(tmp_path / "fresh"), output=str(tmp_path / "c")).collect()}
    assert resumed.keys() == whole.keys()
    assert all(abs(resumed[k] - whole[k]) < 1e-15 for k in whole)
    assert abs(sum(whole.values()) - 1.0) < 1e-9

    def ranks(state):
        return {r["page"]: r["rank"] for r in resumable_pagerank_job(spark, str(folder), rounds=2, state=state).collect()}

    fewer = ranks(state)  # fewer rounds than are stored
    assert fewer == pytest.approx(ranks(str(tmp_path / "two"))) and fewer != pytest.approx(whole)
    spark.createDataFrame([(100, 7, 50, None, None)], "link_id bigint, src_page bigint, dst_page bigint, "
                          "crawled_at timestamp, anchor string").write.mode("append").parquet(str(folder / "page_links.parquet"))
    assert 50 in ranks(state)  # the links have changed


def test_components_leave_nothing_cached(spark):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 7)], "src bigint, dst bigint")
    assert rows_of(component_leaders(edges)) == [(1, 3, False), (2, 3, False), (3, 3, True), (7, 7, True)]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before
