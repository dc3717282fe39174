"""Build a cosine-similarity nearest-neighbour graph with NN-descent (Dong et al. 2011).

A neighbour of a neighbour is likely a neighbour. Starting from random edges, each iteration joins
the graph with the vectors to co-locate every node's neighbourhood in one task, compares its members
pairwise, and keeps each node's best edges so far. Neighbourhood size is capped at twice the degree
regardless of a node's in-degree, and identical vectors are deduplicated into one node.

Spark's overhead is per row, and each iteration generates several times ``degree`` candidates per
node. Edges are therefore packed into arrays: one row per node when stored, and one row per block of
nodes when shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, expr, mode

from aerolake.functions.sql import alias_exprs
from aerolake.llm.arrays import (
    apply_in_slices,
    get_segment_ids,
    get_segment_positions,
    iter_slices,
    to_binaries,
    to_bytes,
    rebatch_by_key,
)
from aerolake.sources.scratch import Workspace, materialize

_RANDOM_GROUPINGS = 4
_PROPOSALS_PER_MEMBER = 3
_MEMBERS_PER_SLICE = 8192
_EDGES_PER_SLICE = 8192
_SLICES_PER_TRIM = 64
_NODES_PER_BLOCK = 512
_EDGE_COLUMNS = ["node", "neighbour", "similarity", "fresh"]
_LIST_COLUMNS = ["nodes", "neighbours", "similarities", "fresh"]
_LIST_SCHEMA = (
    "block long, nodes array<long>, neighbours array<long>, "
    "similarities array<float>, fresh array<boolean>"
)

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class NeighbourGraph:
    """A vector index whose two tables can be saved and reloaded as is.

    Attributes:
        members: ``vec_id``, ``vector``, ``norm`` and ``node`` of every indexed row.
        nodes: each ``node`` with its quantized ``code`` and its forward and reverse ``neighbours``.
        dimensions: the length of the vectors.
    """

    members: DataFrame
    nodes: DataFrame
    dimensions: int


def build_graph(
    vectors: DataFrame, degree: int = 48, tolerance: float = 0.15
) -> NeighbourGraph:
    """Index the (``vec_id``, ``embedding``) rows that pass :func:`filter_valid_vectors`.

    Vectors whose length differs from the most common length are also excluded.

    Args:
        degree: the number of neighbours to keep per node.
        tolerance: stop once an iteration replaces at most this fraction of the edges.
    """
    with Workspace(vectors.sparkSession, "neighbour-graph") as workspace:
        valid = workspace.store(filter_valid_vectors(vectors))
        dimensions = valid.select(
            mode(array_size("vector"), deterministic=True)
        ).first()[0]
        valid = valid.where(array_size("vector") == dimensions)
        distinct = valid.groupBy("vector").agg(*alias_exprs(node="min(vec_id)"))
        nodes, metrics = workspace.store_measured(
            with_quantized_vectors(distinct), rows="count(*)"
        )
        members = valid.join(nodes.select("vector", "node"), "vector")
        codes = nodes.select("node", "code")

        edges = _run_nn_descent(codes, metrics["rows"], degree, tolerance, workspace)
        edges_by_node = _add_reverse_edges(
            edges, degree, _get_block_count(metrics["rows"])
        ).groupBy("node")
        adjacency = edges_by_node.agg(*alias_exprs(neighbours="collect_set(neighbour)"))
        return NeighbourGraph(
            materialize(members, "graph-members"),
            materialize(codes.join(adjacency, "node", "left"), "graph-nodes"),
            dimensions or 0,
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``norm`` for rows with an id and a finite, positive norm.

    This drops vectors that are null, empty or zero, or contain a null or non-finite component.
    Duplicate ids keep the lexicographically smallest vector. Other columns are ignored.
    """
    doubles = vectors.select(
        *alias_exprs(vec_id="bigint(vec_id)", vector="embedding::array<double>")
    )
    with_norm = doubles.selectExpr(
        "*", "sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x)) AS norm"
    )
    valid = with_norm.where("vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')")
    deduplicated = valid.groupBy("vec_id").agg(
        *alias_exprs(least="min(struct(vector, norm))")
    )
    return deduplicated.select("vec_id", "least.*")


def with_quantized_vectors(df: DataFrame) -> DataFrame:
    """Add ``code``, the L2-normalised ``vector`` in float16, which is shuffled in its place."""

    def quantize(vectors: pa.Array) -> pa.Array:
        unit_vectors = _l2_normalise(
            vectors.flatten().to_numpy().reshape(len(vectors), -1)
        )
        offsets = np.arange(len(unit_vectors) + 1) * unit_vectors.shape[1]
        return to_binaries(unit_vectors.astype(np.float16).ravel(), offsets)

    return df.withColumn("code", apply_in_slices(quantize, "binary", col("vector")))


def dequantize_vectors(codes: pa.Array) -> np.ndarray:
    """Decode a non-empty array of codes into unit vectors."""
    float16_values = to_bytes(codes)[0].view(np.float16)
    return _l2_normalise(float16_values.astype(np.float32).reshape(len(codes), -1))


def top_n_per_key(df: DataFrame, key: str, order_by: str, n: int) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``. Spark also prunes them pre-shuffle."""
    rank = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS rank"
    return df.selectExpr("*", rank).where(f"rank <= {n}")


def _run_nn_descent(
    codes: DataFrame, n_nodes: int, degree: int, tolerance: float, workspace: Workspace
) -> DataFrame:
    """Return one packed row of best edges per node. The last iteration's edges are ``fresh``."""
    n_groups = max(n_nodes // (2 * degree), 1)
    n_blocks = _get_block_count(n_nodes)
    random_groups = codes.selectExpr(
        "*", f"explode(sequence(1, {_RANDOM_GROUPINGS})) AS deal"
    ).selectExpr(
        f"deal * {n_groups}L + pmod(xxhash64(node, deal), {n_groups}L) AS centre",
        "node",
        "code",
        "float('-inf') AS bar",
        "true AS fresh",
    )
    edges_per_grouping = -(-degree // min(n_groups, _RANDOM_GROUPINGS))
    edges = workspace.store(
        _select_top_edges(
            _propose_edges(random_groups, edges_per_grouping, degree, n_blocks),
            degree,
            n_blocks,
        )
    )
    while True:
        full_degree = edges.where(array_size("similarities") == degree)
        thresholds = full_degree.selectExpr(
            "nodes[0] AS node", "array_min(similarities) AS bar"
        )
        with_thresholds = workspace.store(
            codes.join(thresholds, "node", "left").fillna({"bar": float("-inf")})
        )
        neighbourhoods = _add_reverse_edges(edges, degree, n_blocks).toDF(
            "centre", "node", "fresh"
        )
        candidates = _propose_edges(
            neighbourhoods.join(with_thresholds, "node"),
            _PROPOSALS_PER_MEMBER,
            degree,
            n_blocks,
        )
        existing = edges.withColumn(
            "fresh", expr("array_repeat(false, size(neighbours))")
        )
        top_edges = _select_top_edges(existing.union(candidates), degree, n_blocks)
        update_rate = "sum(size(array_remove(fresh, false))) / sum(size(fresh))"
        updated_edges, metrics = workspace.store_measured(top_edges, fresh=update_rate)
        workspace.release(edges)
        workspace.release(with_thresholds)
        edges = updated_edges
        if (metrics["fresh"] or 0) <= tolerance:
            return edges


def _get_block_count(n_nodes: int) -> int:
    return n_nodes // _NODES_PER_BLOCK + 1


def _select_top_edges(edge_lists: DataFrame, degree: int, n_blocks: int) -> DataFrame:
    """Return one row per node with its top ``degree`` distinct edges."""

    def merge(batches: _Batches) -> _Batches:
        for batch in rebatch_by_key(_slice_batches(batches), "block"):
            top_edges = _prune_edges(_deduplicate_edges(_unpack_edges(batch)), degree)
            yield from _pack_edges(top_edges, n_blocks, "node").to_batches()

    return _repartition_and_sort(edge_lists, "block").mapInArrow(merge, _LIST_SCHEMA)


def _add_reverse_edges(edge_lists: DataFrame, degree: int, n_blocks: int) -> DataFrame:
    """Return each node's outgoing edges and top incoming edges, deduplicating mutual ones."""

    def reverse(batches: _Batches) -> _Batches:
        swapped_cols = ["neighbour", "node", "similarity", "fresh"]
        reversed_edges = (
            _unpack_edges(batch).rename_columns(swapped_cols)
            for batch in _slice_batches(batches)
        )
        return _prune_and_pack_edges(reversed_edges, degree, n_blocks)

    def merge(batches: _Batches) -> _Batches:
        for batch in rebatch_by_key(_slice_batches(batches), "block"):
            outgoing = _unpack_edges(batch.filter(batch["own"]))
            top_incoming = _prune_edges(
                _unpack_edges(batch.filter(pc.invert(batch["own"]))), degree
            )
            merged = _deduplicate_edges(pa.concat_tables([outgoing, top_incoming]))
            yield from merged.drop_columns("similarity").to_batches()

    incoming = edge_lists.mapInArrow(reverse, _LIST_SCHEMA)
    all_edges = edge_lists.selectExpr("*", "true AS own").union(
        incoming.selectExpr("*", "false AS own")
    )
    return _repartition_and_sort(all_edges, "block").mapInArrow(
        merge, "node long, neighbour long, fresh boolean"
    )


def _propose_edges(
    members: DataFrame, edges_per_member: int, degree: int, n_blocks: int
) -> DataFrame:
    def propose(batches: _Batches) -> _Batches:
        return _prune_and_pack_edges(
            _local_join(edges_per_member, batches), degree, n_blocks
        )

    return _repartition_and_sort(members, "centre").mapInArrow(propose, _LIST_SCHEMA)


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort so that each key's rows are contiguous within one partition."""
    return df.repartition(key).sortWithinPartitions(key)


def _local_join(edges_per_member: int, batches: _Batches) -> Iterator[pa.Table]:
    """Yield each member's closest candidates in its neighbourhood that improve on its worst edge.

    Pairs in which neither member is ``fresh`` have already been compared and are skipped.
    """
    chunks = (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_MEMBERS_PER_SLICE)
    )
    for members in rebatch_by_key(chunks, "centre"):
        sizes = _group_sizes(members["centre"])
        node, code, threshold, is_new = members.select(
            ["node", "code", "bar", "fresh"]
        ).columns
        nodes = _pad_segments(node, sizes, 0)
        thresholds = _pad_segments(threshold, sizes, np.inf)
        unit_vectors = _pad_segments(dequantize_vectors(code), sizes, 0)
        is_old = ~_pad_segments(is_new, sizes, False)

        similarities = unit_vectors @ unit_vectors.transpose(0, 2, 1)
        is_excluded = (
            is_old[:, :, None] & is_old[:, None, :]
            | np.isposinf(thresholds)[:, None, :]
        )
        similarities[is_excluded | np.eye(sizes.max(), dtype=bool)] = -np.inf
        for _ in range(edges_per_member):
            closest = similarities.argmax(axis=2, keepdims=True)
            top_scores = np.take_along_axis(similarities, closest, 2)[:, :, 0]
            np.put_along_axis(similarities, closest, -np.inf, 2)
            neighbours = np.take_along_axis(nodes, closest[:, :, 0], 1)
            is_better = top_scores > thresholds
            candidates = {
                "node": nodes[is_better],
                "neighbour": neighbours[is_better],
                "similarity": top_scores[is_better],
            }
            yield pa.table(candidates | {"fresh": np.ones(is_better.sum(), bool)})


def _prune_and_pack_edges(
    tables: Iterator[pa.Table], degree: int, n_blocks: int
) -> _Batches:
    """Pack edges into arrays, many slices at a time, keeping each node's top ``degree`` edges."""
    for chunk in batched(tables, _SLICES_PER_TRIM):
        edges = pa.concat_tables(chunk).select(_EDGE_COLUMNS)
        nodes, counts = np.unique_counts(edges["node"].to_numpy())
        exceeds_degree = pc.is_in(edges["node"], pa.array(nodes[counts > degree]))
        top_edges = _prune_edges(
            _deduplicate_edges(edges.filter(exceeds_degree)), degree
        )
        pruned = pa.concat_tables([top_edges, edges.filter(pc.invert(exceeds_degree))])
        yield from _pack_edges(pruned, n_blocks).to_batches()


def _deduplicate_edges(edges: pa.Table) -> pa.Table:
    """Deduplicate edges. An edge stays ``fresh`` only if all of its duplicates are."""
    grouped = edges.group_by(["node", "neighbour"], use_threads=False)
    merged = grouped.aggregate([("similarity", "max"), ("fresh", "all")])
    return merged.rename_columns(_EDGE_COLUMNS)


def _prune_edges(edges: pa.Table, degree: int) -> pa.Table:
    """Keep each node's top ``degree`` edges by similarity, breaking ties by lowest neighbour id."""
    sort_keys = [
        ("node", "ascending"),
        ("similarity", "descending"),
        ("neighbour", "ascending"),
    ]
    ranked = edges.combine_chunks().sort_by(sort_keys)
    return ranked.filter(get_segment_positions(_group_sizes(ranked["node"])) < degree)


def _pack_edges(edges: pa.Table, n_blocks: int, *extra_keys: str) -> pa.Table:
    """Pack edges into array columns, grouped by node block and any ``extra_keys``."""
    block_ids = pa.array(hash_array(edges["node"].to_numpy()) % n_blocks, pa.int64())
    grouped = edges.append_column("block", block_ids).group_by(
        ["block", *extra_keys], use_threads=False
    )
    edge_lists = grouped.aggregate([(name, "list") for name in _EDGE_COLUMNS])
    return edge_lists.drop_columns(extra_keys).rename_columns(["block", *_LIST_COLUMNS])


def _unpack_edges(edge_lists: pa.RecordBatch) -> pa.Table:
    return pa.table(
        [edge_lists[name].flatten() for name in _LIST_COLUMNS], _EDGE_COLUMNS
    )


def _slice_batches(batches: _Batches) -> _Batches:
    for batch in batches:
        for row_slice in iter_slices(batch["neighbours"], _EDGES_PER_SLICE):
            yield batch[row_slice]


def _group_sizes(sorted_keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.unique_counts(sorted_keys.to_numpy()).counts


def _pad_segments(
    values: np.ndarray | pa.Array, sizes: np.ndarray, fill_value: float
) -> np.ndarray:
    """Pad consecutive segments of ``values`` into rows of equal length."""
    values = np.asarray(values)
    padded = np.full(
        (len(sizes), sizes.max(), *values.shape[1:]), fill_value, values.dtype
    )
    padded[get_segment_ids(sizes), get_segment_positions(sizes)] = values
    return padded


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
