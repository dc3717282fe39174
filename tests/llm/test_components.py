"""Tests for connected components and for clustering buckets without all-pairs comparison."""

import random
from itertools import combinations, pairwise

import pytest

from aerolake.llm import components as module
from aerolake.llm.components import (
    candidate_pairs,
    connected_components,
    cluster_bucket_members,
)
from aerolake.sources.scratch import Workspace
from aerolake.sources.tables import create_local_df
from tests.llm.support import reference_components
from tests.support import collect_sorted_rows


@pytest.fixture
def work(spark):
    with Workspace(spark, "test") as workspace:
        yield workspace


def make_edges(spark, edges):
    return create_local_df(
        spark, ({"a": a, "b": b} for a, b in edges), {"a": "bigint", "b": "bigint"}
    )


def make_bucket_members(spark, buckets):
    df = make_edges(
        spark, ((bucket, node) for bucket in buckets for node in buckets[bucket])
    )
    return df.toDF("bucket", "node").selectExpr("*", "struct(node) AS entry")


def without_roots(root_by_node):
    return sorted((node, root) for node, root in root_by_node.items() if node != root)


def test_finds_components_of_chain_star_and_random_graphs(spark, work):
    rng = random.Random(0)
    edges = [
        *pairwise(range(-60, 0)),
        *((900, leaf) for leaf in range(800, 900)),
        (7, 7),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    result = connected_components(make_edges(spark, edges), work)
    assert collect_sorted_rows(result) == without_roots(
        reference_components(range(-60, 901), edges)
    )


def test_comparison_count_stays_linear_when_first_hub_has_no_matches(spark, work):
    compared_pairs = []

    def match_all_except_first_node(pairs):
        compared_pairs.extend(collect_sorted_rows(pairs))
        return pairs.filter("a > 0")

    members = make_bucket_members(spark, {bucket: range(500) for bucket in range(3)})
    result = cluster_bucket_members(members, "true", match_all_except_first_node, work)
    assert collect_sorted_rows(result) == [(node, 1) for node in range(2, 500)]
    assert len(set(compared_pairs)) == len(compared_pairs) == 499 + 498


def test_tiled_comparison_finds_edges_between_non_hub_nodes(spark, work, monkeypatch):
    monkeypatch.setattr(module, "TILE", 7)
    rng = random.Random(1)
    buckets = {bucket: sorted(rng.sample(range(150), 30)) for bucket in range(6)}
    candidates = sorted(
        {pair for nodes in buckets.values() for pair in combinations(nodes, 2)}
    )
    edges = rng.sample(candidates, 90)
    members = make_bucket_members(spark, buckets)
    edges_df = make_edges(spark, edges)
    result = cluster_bucket_members(
        members, "true", lambda pairs: pairs.intersect(edges_df), work
    )
    assert collect_sorted_rows(result) == without_roots(
        reference_components(range(150), edges)
    )
    assert collect_sorted_rows(candidate_pairs(members, "true")) == candidates
