"""Exact connected components of similar items, avoiding all-pairs comparison within buckets.

Items are passed as *members*: rows of ``bucket``, ``node`` (a long) and ``entry``, a struct with
the node and any fields a cheap prefilter needs. Only items that share a bucket can be linked.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from aerolake.functions.sql import alias_exprs
from aerolake.llm.frames import aggregate_for_skew_join
from aerolake.operators.stacking import union_by_name
from aerolake.sources.scratch import Workspace

TILE = 2048
"""Members per tile side. Large buckets are split into tiles to spread the work across tasks."""

PAIRS_PER_MEMBER = 64
"""Up to this many unresolved pairs per member, filtering is cheaper than another hub round."""

Verifier = Callable[[DataFrame], DataFrame]


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable via ``a``-``b`` links.

    The smallest node itself is omitted. This alternates the large-star and small-star steps of
    Kiveris et al. (2014), which need few rounds even on long chains and never add an edge.
    """
    edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    previous = None
    while True:
        grandparents = aggregate_for_skew_join(
            edges, "node", lowest="min(parent)"
        ).toDF("parent", "lowest")
        large_star = edges.join(grandparents, "parent", "left").selectExpr(
            "node", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS moved"
        )
        small_star = large_star.join(
            aggregate_for_skew_join(large_star, "node", lowest="min(parent)"), "node"
        ).selectExpr(
            "if(parent = lowest, node, parent) AS node",
            "lowest AS parent",
            "moved OR parent != lowest AS moved",
        )
        distinct_edges = small_star.groupBy("node", "parent").agg(
            *alias_exprs(moved="max(moved)")
        )
        stored, metrics = workspace.store_measured(
            distinct_edges, moved="count_if(moved)"
        )
        if previous is not None:
            workspace.release(previous)
        previous, edges = stored, stored.drop("moved")
        if not metrics["moved"]:
            return edges.toDF("node", "component")


def cluster_bucket_members(
    members: DataFrame, prefilter: str, verify: Verifier, workspace: Workspace
) -> DataFrame:
    """Return the same :func:`connected_components` as verifying every pair in every bucket.

    Each bucket's hub, its minimum ``entry``, is compared with the other members and then removed.
    This clusters near-duplicates with one comparison per member. After that, only cross-component
    pairs matter; all of them are checked, so no connection is missed. No pair is verified
    twice.

    Args:
        prefilter: SQL predicate on entries ``a`` and ``b``. It must be true in at least one
            bucket for every linked pair.
        verify: filters candidate pairs of nodes ``a`` and ``b`` to those that are linked.
    """
    components = members.sparkSession.range(0).selectExpr(
        "id AS node", "id AS component"
    )
    checked_pairs: list[DataFrame] = []

    def merge_components(candidates: DataFrame) -> DataFrame:
        if checked_pairs:
            candidates = candidates.join(
                union_by_name(checked_pairs), ["a", "b"], "left_anti"
            )
        candidates, metrics = workspace.store_measured(candidates, pairs="count(*)")
        if not metrics["pairs"]:
            return components
        checked_pairs.append(candidates)
        links, metrics = workspace.store_measured(
            verify(candidates).select("a", "b"), links="count(*)"
        )
        return (
            connected_components(links.union(components), workspace)
            if metrics["links"]
            else components
        )

    hub_candidates = members
    num_unresolved = math.inf
    pair_budget = 0
    while True:
        spokes, metrics = workspace.store_measured(
            _pair_with_hubs(members, hub_candidates, prefilter), rows="count(*)"
        )
        pair_budget = pair_budget or PAIRS_PER_MEMBER * metrics["rows"]
        components = merge_components(
            _distinct_pairs(spokes.filter("hub IS NOT NULL"), "node", "hub")
        )
        prev_unresolved = num_unresolved
        members, num_unresolved = _find_unresolved_members(
            spokes, components, workspace
        )
        if num_unresolved <= pair_budget or num_unresolved > prev_unresolved / 2:
            return (
                merge_components(_find_cross_component_pairs(members, prefilter))
                if num_unresolved
                else components
            )
        hub_candidates = members.filter("is_outside")


def candidate_pairs(members: DataFrame, prefilter: str) -> DataFrame:
    """Return the distinct node pairs ``a`` < ``b`` that pass ``prefilter`` in any bucket."""
    with_sizes = members.join(
        aggregate_for_skew_join(members, "bucket", size="count(*)"), "bucket"
    )
    singletons = with_sizes.selectExpr(
        "*", "node AS component", "size AS outside", "true AS is_outside"
    )
    return _find_cross_component_pairs(singletons, prefilter)


def drop_redundant_buckets(postings: DataFrame) -> DataFrame:
    """Drop buckets that add no pairs: single-node buckets and duplicates of another's node set.

    Nodes must be hashes and must be unique within each bucket.
    """
    fingerprints = postings.groupBy("bucket").agg(
        *alias_exprs(nodes="bit_xor(node)", size="count(*)")
    )
    distinct_buckets = (
        fingerprints.filter("size > 1")
        .groupBy("nodes")
        .agg(*alias_exprs(bucket="min(bucket)"))
    )
    return postings.join(distinct_buckets, "bucket", "left_semi")


def join_pair_attributes(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join both nodes' attributes onto each pair, as ``a_<column>`` and ``b_<column>``."""
    for side in "ab":
        names = (side if name == "node" else f"{side}_{name}" for name in items.columns)
        pairs = pairs.join(items.toDF(*names), side)
    return pairs


def _pair_with_hubs(
    members: DataFrame, hub_candidates: DataFrame, prefilter: str
) -> DataFrame:
    """Return non-hub members with their bucket's ``hub``, or null if they fail ``prefilter``."""
    hubs = aggregate_for_skew_join(hub_candidates, "bucket", b="min(entry)")
    paired = members.selectExpr("bucket", "node", "entry AS a").join(hubs, "bucket")
    return paired.filter("node != b.node").selectExpr(
        "bucket", "node", "a AS entry", f"if({prefilter}, b.node, NULL) AS hub"
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, workspace: Workspace
) -> tuple[DataFrame, float]:
    """Return the members of multi-component buckets and an estimated cross-component pair count.

    Each member is annotated with its ``component``, its bucket's ``size``, the number of members
    ``outside`` the bucket's largest component, and whether it is one of them (``is_outside``).
    """
    labelled = members.join(components, "node", "left").selectExpr(
        "bucket", "node", "entry", "coalesce(component, node) AS component"
    )
    component_sizes = labelled.groupBy("bucket", "component").agg(
        *alias_exprs(n="count(*)")
    )
    agg_exprs = alias_exprs(
        size="sum(n)",
        outside="sum(n) - max(n)",
        largest="max(struct(n, component)).component",
    )
    buckets, metrics = workspace.store_measured(
        component_sizes.groupBy("bucket").agg(*agg_exprs).filter("outside > 0"),
        pairs="coalesce(sum(double(outside) * size), 0)",
    )
    unresolved = labelled.join(buckets, "bucket")
    return (
        unresolved.selectExpr("*", "component != largest AS is_outside"),
        metrics["pairs"],
    )


def _find_cross_component_pairs(members: DataFrame, prefilter: str) -> DataFrame:
    """Pair ``is_outside`` members with other components in a tiled join and apply ``prefilter``."""

    def assign_tile(count_col: str) -> str:
        return f"pmod(xxhash64(node), ceil({count_col} / {TILE}))"

    def explode_tiles(count_col: str) -> str:
        return f"explode(sequence(0L, ceil({count_col} / {TILE}) - 1))"

    left = members.filter("is_outside").selectExpr(
        "bucket",
        "entry AS a",
        "component AS a_component",
        f"{assign_tile('outside')} AS tile_row",
        f"{explode_tiles('size')} AS tile_column",
    )
    right = members.selectExpr(
        "bucket",
        "entry AS b",
        "component AS b_component",
        "is_outside",
        f"{explode_tiles('outside')} AS tile_row",
        f"{assign_tile('size')} AS tile_column",
    )
    pairs = left.join(right, ["bucket", "tile_row", "tile_column"])
    candidates = pairs.filter(
        f"(a_component < b_component OR NOT is_outside) AND ({prefilter})"
    )
    return _distinct_pairs(candidates, "a.node", "b.node")


def _distinct_pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    ordered = alias_exprs(a=f"least({one}, {other})", b=f"greatest({one}, {other})")
    return rows.select(*ordered).distinct()
