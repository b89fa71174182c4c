"""Physical plans of the batch queries: no pair explosion by Cartesian product, no Python
evaluation, a per-partition group limit for top-k, and scans that read only the
columns a query needs."""

import contextlib
import io

import pytest

from trellis.plans import networks, rings, social, votes, web

BATCH_QUERIES = [
    social.friend_edges, social.mutual_friend_counts, social.friend_candidates, social.suggest_friends,
    social.suggestion_lists, social.friendless_members, social.one_way_friendships, social.member_degrees,
    social.latest_friend_lists, social.member_adjacency, social.read_adjacency_list,
    social.friend_line_rejects, web.page_in_degrees, web.dangling_pages, web.page_adjacency,
    web.matrix_edges, web.read_adjacency_matrix, web.matrix_cell_report, networks.read_edge_list,
    networks.edge_line_rejects, networks.arc_vertices, networks.symmetrize_cables,
    networks.cable_pair_conflicts, rings.ring_edges, rings.ring_order_check, votes.resolve_votes,
    votes.quorum_values, votes.latest_accepted_values, votes.duplicate_acknowledgements,
]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_cartesian_product_or_python(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan


def test_top_k_is_a_group_limit_before_the_shuffle(spark, sf001):
    plan = plan_text(social.suggest_friends(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(web.page_in_degrees(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("anchor" not in s and "crawled_at" not in s for s in schemas)
