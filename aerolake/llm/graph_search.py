"""Greedy beam search over a neighbour graph, batched across all queries.

Each query is one row holding its beam: the best nodes visited so far. Each round joins the beam's
unexpanded nodes to their neighbours, joins in their quantized codes, and keeps the top nodes. The
search ends when no beam has an unexpanded node. Neither the graph nor the queries are broadcast.
"""

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, explode, lit

from aerolake.functions.sql import alias_exprs
from aerolake.llm.arrays import iter_slices
from aerolake.llm.frames import bounded_sample
from aerolake.llm.neighbour_graph import (
    NeighbourGraph,
    top_n_per_key,
    dequantize_vectors,
    filter_valid_vectors,
    with_quantized_vectors,
)
from aerolake.sources.scratch import Workspace, materialize

MAX_BEAM = 4096

_ENTRY_POINTS = 8
_EXPANSIONS_PER_ROUND = 128
_COMPONENTS_PER_SLICE = 1 << 19
_VECTORS_PER_BLOCK = 1024
_SCORE_TOLERANCE = 1e-12

_log = logging.getLogger(__name__)


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 5,
    beam: int = 96,
    min_recall: float = 0.93,
    recall_queries: int = 256,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's approximate top ``k``.

    The score is the double-precision cosine similarity of the original vectors, with ties broken
    by the smaller id. A row with the query's own id is excluded from the results but used as an
    entry point. If there are fewer than ``k`` candidates, all are returned. Queries that fail the
    index's vector validation produce no results.

    Args:
        queries: a DataFrame with ``vec_id`` and ``embedding`` columns.
        beam: the initial beam width, in nodes per query.
        min_recall: the beam width is doubled until :func:`measure_recall` reaches this value. If
            :data:`MAX_BEAM` is not enough, the search falls back to brute force. That is exact
            but slow, so a warning is logged; a higher-degree graph may avoid the fallback.
        recall_queries: the maximum number of queries sampled to measure recall.
    """
    with Workspace(queries.sparkSession, "graph-search") as workspace:
        query_vectors = workspace.store(
            with_quantized_vectors(_filter_valid_queries(graph, queries))
        )
        beams = query_vectors.selectExpr(
            "query_id",
            "code",
            "array()::array<long> AS nodes",
            "array()::array<float> AS scores",
            "array()::array<boolean> AS expanded",
            "array()::array<long> AS frontier",
        )
        beam, num_entry_points = max(beam, k + 1), max(_ENTRY_POINTS, k + 1)
        while True:
            beams = _beam_search(
                graph,
                beams,
                _select_entry_points(graph, query_vectors, num_entry_points),
                beam,
                workspace,
            )
            results = workspace.store(_rerank_exact(graph, query_vectors, beams, k))
            recall = measure_recall(graph, queries, results, k, recall_queries)
            level = logging.INFO if recall >= min_recall else logging.WARNING
            _log.log(level, "recall at %d is %.3f with a beam of %d", k, recall, beam)
            if recall >= min_recall:
                return materialize(results, "neighbours")
            if beam >= MAX_BEAM:
                _log.warning(
                    "the widest beam is not enough; comparing every query with all rows"
                )
                candidates = _scan_in_blocks(graph, query_vectors, k)
                return materialize(
                    _rerank_exact(graph, query_vectors, candidates, k), "neighbours"
                )
            beam, num_entry_points = min(2 * beam, MAX_BEAM), beam


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    max_queries: int = 256,
) -> float:
    """Measure recall@k of ``results`` against brute-force ground truth on a sample of queries.

    A tie with the last true neighbour counts as a hit. With no true neighbours, the recall is 1.
    """
    sample = bounded_sample(
        _filter_valid_queries(graph, queries), max_queries
    ).collect()
    if not sample:
        return 1.0
    query_ids = np.array([row.query_id for row in sample])
    unit_vectors = np.array([np.divide(row.vector, row.norm) for row in sample])
    exact_scores = graph.members.mapInArrow(
        partial(_brute_force_top_k, query_ids, unit_vectors, k),
        "query_id long, score double",
    )
    ground_truth = top_n_per_key(exact_scores, "query_id", "score DESC", k).groupBy(
        "query_id"
    )
    thresholds = ground_truth.agg(*alias_exprs(bar="min(score)", wanted="count(*)"))
    joined = thresholds.join(
        results.filter(col("query_id").isin(query_ids.tolist())), "query_id", "left"
    )
    hits = alias_exprs(hits=f"count_if(score >= bar - {_SCORE_TOLERANCE})")
    per_query = joined.groupBy("query_id", "wanted").agg(*hits)
    return per_query.selectExpr("coalesce(sum(hits) / sum(wanted), 1)").first()[0]


def _filter_valid_queries(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    valid_queries = filter_valid_vectors(queries).filter(
        array_size("vector") == graph.dimensions
    )
    return valid_queries.withColumnRenamed("vec_id", "query_id")


def _select_entry_points(
    graph: NeighbourGraph, query_vectors: DataFrame, count: int
) -> DataFrame:
    """Return ``query_id``, ``node`` rows: sampled entry points plus the query's own node, if any."""
    entry_points = [
        row.node for row in bounded_sample(graph.nodes.select("node"), count).collect()
    ]
    shared_entries = query_vectors.select(
        "query_id", explode(lit(entry_points).cast("array<long>")).alias("node")
    )
    self_entries = graph.members.selectExpr("vec_id AS query_id", "node")
    return shared_entries.union(
        self_entries.join(query_vectors, "query_id", "left_semi")
    )


def _beam_search(
    graph: NeighbourGraph,
    beams: DataFrame,
    candidates: DataFrame,
    width: int,
    workspace: Workspace,
) -> DataFrame:
    """Merge ``candidates`` into the beams, then expand the beams until they converge."""
    previous, candidates = None, candidates.distinct()
    while True:
        with_codes = candidates.join(graph.nodes.select("node", "code"), "node")
        by_query = with_codes.repartition("query_id").groupBy("query_id")
        candidate_lists = by_query.agg(
            *alias_exprs(offers="collect_list(struct(node, code))")
        )
        joined = beams.join(candidate_lists, "query_id", "left")
        updated_beams = joined.mapInArrow(
            partial(_update_beams, width), beams.schema.toNullable()
        )
        beams, metrics = workspace.store_measured(
            updated_beams, open="sum(size(frontier))"
        )
        if previous is not None:
            workspace.release(previous)
        if not metrics["open"]:
            return beams
        previous = beams
        frontier = beams.selectExpr("query_id", "explode(frontier) AS node")
        expanded = frontier.join(graph.nodes.select("node", "neighbours"), "node")
        agg_exprs = alias_exprs(
            nodes="array_distinct(flatten(collect_list(neighbours)))"
        )
        neighbours = expanded.groupBy("query_id").agg(*agg_exprs)
        candidates = neighbours.selectExpr("query_id", "explode(nodes) AS node")


def _update_beams(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each query's candidates into its beam and select the nodes to expand next."""
    for batch in batches:
        beams = batch.drop_columns("offers")
        rows = beams.to_pylist()
        for row, query_vector, candidates in zip(
            rows, dequantize_vectors(batch["code"]), batch["offers"], strict=True
        ):
            nodes = np.array(row["nodes"], np.int64)
            scores = np.array(row["scores"], np.float32)
            if candidates.is_valid:
                candidate_nodes, codes = candidates.values.flatten()
                is_new = ~np.isin(candidate_nodes, nodes)
                nodes = np.append(nodes, candidate_nodes.to_numpy()[is_new])
                scores = np.append(
                    scores, (dequantize_vectors(codes) @ query_vector)[is_new]
                )
            expanded = np.zeros(len(nodes), bool)
            expanded[: len(row["expanded"])] = row["expanded"]

            top_idx = np.lexsort((nodes, -scores))[:width]
            frontier_idx = top_idx[~expanded[top_idx]][:_EXPANSIONS_PER_ROUND]
            expanded[frontier_idx] = True
            row.update(
                nodes=nodes[top_idx], scores=scores[top_idx], expanded=expanded[top_idx]
            )
            row["frontier"] = nodes[frontier_idx]
        yield pa.RecordBatch.from_pylist(rows, beams.schema)


def _rerank_exact(
    graph: NeighbourGraph, query_vectors: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Rerank the rows of each beam's nodes by exact cosine similarity.

    Among duplicate vectors, only the ``k + 1`` smallest ids can reach the top ``k``.
    """
    top_members = top_n_per_key(graph.members, "node", "vec_id", k + 1).drop("rank")
    queries = query_vectors.selectExpr(
        "query_id", "vector AS query", "norm AS query_norm"
    )
    candidates = beams.join(queries, "query_id").select(
        *queries.columns, *alias_exprs(node="explode(nodes)")
    )
    dot_product = (
        "aggregate(zip_with(query, vector, (x, y) -> x * y), 0D, (sum, xy) -> sum + xy)"
    )
    scored = (
        candidates.join(top_members, "node")
        .filter("vec_id != query_id")
        .selectExpr(
            "query_id", "vec_id", f"{dot_product} / (query_norm * norm) AS score"
        )
    )
    ranked = top_n_per_key(scored, "query_id", "score DESC, vec_id", k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _scan_in_blocks(
    graph: NeighbourGraph, query_vectors: DataFrame, k: int
) -> DataFrame:
    """Return each ``query_id`` with its top ``nodes`` from every block of distinct vectors.

    Query blocks are cross joined with vector blocks and scored one pair at a time to bound memory.
    """
    queries = query_vectors.selectExpr("query_id AS id", "vector", "norm")
    nodes = graph.members.filter("vec_id = node").selectExpr(
        "node AS id", "vector", "norm"
    )
    num_query_blocks, num_node_blocks = (
        df.count() // _VECTORS_PER_BLOCK + 1 for df in (queries, nodes)
    )
    assign_tile = "pmod(xxhash64(id), {}L)".format
    explode_tiles = "explode(sequence(0L, {}L - 1))".format
    left = queries.selectExpr(
        "*",
        f"{assign_tile(num_query_blocks)} AS tile_row",
        f"{explode_tiles(num_node_blocks)} AS tile_column",
    )
    right = nodes.selectExpr(
        "*",
        f"{explode_tiles(num_query_blocks)} AS tile_row",
        f"{assign_tile(num_node_blocks)} AS tile_column",
    )

    def select_top_nodes(query_block: pa.Table, node_block: pa.Table) -> pa.Table:
        query_ids, top_nodes = [], []
        if len(query_block) and len(node_block):
            scores = _to_unit_vectors(query_block) @ _to_unit_vectors(node_block).T
            # Keep the top k + 1, since the query's own node may be among them, plus any ties.
            top_n = min(k + 1, len(node_block))
            thresholds = (
                np.partition(scores, -top_n, axis=1)[:, [-top_n]] - _SCORE_TOLERANCE
            )
            query_ids = query_block["id"].to_numpy()
            node_ids = node_block["id"].to_numpy()
            top_nodes = [node_ids[mask] for mask in scores >= thresholds]
        node_lists = pa.array(top_nodes, pa.list_(pa.int64()))
        return pa.table(
            {"query_id": pa.array(query_ids, pa.int64()), "nodes": node_lists}
        )

    tile_keys = ["tile_row", "tile_column"]
    tiles = left.groupBy(*tile_keys).cogroup(right.groupBy(*tile_keys))
    return tiles.applyInArrow(select_top_nodes, "query_id long, nodes array<long>")


def _to_unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return vectors / rows["norm"].to_numpy()[:, None]


def _brute_force_top_k(
    ids: np.ndarray, units: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each query's top ``k`` scores within a partition by brute force."""
    top_scores = np.full((len(ids), k), -np.inf)
    for batch in batches:
        for row_slice in iter_slices(batch["vector"], _COMPONENTS_PER_SLICE):
            rows = batch[row_slice]
            vectors = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
            scores = units @ vectors.T / rows["norm"].to_numpy()
            scores[ids[:, None] == rows["vec_id"].to_numpy()] = -np.inf
            top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[
                :, -k:
            ]
    is_valid = np.isfinite(top_scores).ravel()
    yield pa.record_batch(
        {"query_id": np.repeat(ids, k)[is_valid], "score": top_scores.ravel()[is_valid]}
    )
