"""Tests for k-NN graph construction and search against a brute-force reference."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from aerolake.functions.sql import alias_exprs
from aerolake.llm import graph_search, neighbour_graph, queries
from aerolake.llm.arrays import rebatch_by_key
from aerolake.llm.graph_search import measure_recall, nearest_neighbours
from aerolake.llm.neighbour_graph import top_n_per_key, build_graph
from aerolake.session import settings
from aerolake.sources.tables import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, data_folder, collect_sorted_rows


def make_vectors(spark, rows):
    schema = {"vec_id": "bigint", "embedding": "array<float>"}
    return create_local_df(
        spark, (dict(zip(schema, row, strict=True)) for row in rows), schema
    )


def cosine_similarities(query_vectors, vectors):
    normalized = [
        x / np.linalg.norm(x, axis=1, keepdims=True)
        for x in map(np.float64, (query_vectors, vectors))
    ]
    return normalized[0] @ normalized[1].T


def compute_recall(results, scores):
    ground_truth = np.argsort(-scores, axis=1)[:, :5]
    return np.mean([row.vec_id in ground_truth[row.query_id] for row in results])


def test_query_returns_true_neighbours_with_exact_scores(spark):
    folder = data_folder("sf0.1")
    embeddings = (
        queries.read_corpus_table(spark, folder, "embeddings")
        .orderBy("vec_id")
        .toPandas()
    )
    scores = cosine_similarities(*[np.stack(embeddings.embedding)] * 2)
    np.fill_diagonal(scores, -np.inf)
    results = (
        queries.nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect()
    )
    assert [row[:2] for row in results] == [
        (q, r) for q in embeddings.vec_id[::50] for r in range(1, 6)
    ]
    exact_scores = [scores[row.query_id, row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(exact_scores, abs=1e-14)
    assert (np.diff(np.reshape(exact_scores, (-1, 5))) <= 0).all()
    assert compute_recall(results, scores) >= 0.95


@pytest.fixture(scope="module")
def points():
    return np.random.default_rng(0).normal(size=(1500, 8)).astype(np.float32)


@pytest.fixture(scope="module")
def graph(spark, points):
    return build_graph(make_vectors(spark, enumerate(points)), degree=12)


def test_nn_descent_finds_most_true_edges_within_degree_limit(graph, points):
    ground_truth = np.argsort(-cosine_similarities(points, points), axis=1)[:, 1:6]
    adjacency = dict(graph.nodes.select("node", "neighbours").collect())
    assert len(adjacency) == len(points) and max(map(len, adjacency.values())) <= 24
    assert (
        np.mean([np.isin(ground_truth[node], adjacency[node]) for node in adjacency])
        > 0.9
    )


def test_beam_widens_until_min_recall_is_met(spark, graph, points, caplog):
    query_vectors = np.random.default_rng(1).normal(size=(60, 8)).astype(np.float32)
    query_df = make_vectors(spark, zip(range(-60, 0), query_vectors, strict=True))
    result_df = nearest_neighbours(graph, query_df, beam=1, min_recall=1)
    assert (
        compute_recall(result_df.collect(), cosine_similarities(query_vectors, points))
        == 1
    )
    assert "with a beam of 12" in caplog.text
    assert measure_recall(
        graph, query_df, result_df.where("rank > 2"), 5
    ) == pytest.approx(0.6)


def test_falls_back_to_exact_scan_when_max_beam_misses_recall(
    spark, graph, points, monkeypatch
):
    monkeypatch.setattr(graph_search, "MAX_BEAM", 6)
    isolated_nodes = graph.nodes.selectExpr(
        "node", "code", "array()::array<long> AS neighbours"
    )
    query_df = make_vectors(spark, enumerate(points))
    result_df = nearest_neighbours(
        replace(graph, nodes=isolated_nodes), query_df, beam=6
    )
    scores = cosine_similarities(points, points)
    np.fill_diagonal(scores, -np.inf)
    ground_truth = np.argsort(-scores, axis=1)[:, :5]
    expected = [
        (query_id, index + 1, vec_id)
        for (query_id, index), vec_id in np.ndenumerate(ground_truth)
    ]
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == expected


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [np.nan, 1], [np.inf, 1], [1, 2, 3]]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1, 0]),
        (10, [0, 2]),
        (10, [0, 2]),
        (11, [3, 4]),
    ]
    vectors = with_conflicting_columns(
        make_vectors(spark, rows + [(n, [1, 0]) for n in range(20, 320)])
    )
    query_df = vectors.where("vec_id <= 10 OR vec_id = 21")
    result_df = nearest_neighbours(build_graph(vectors), query_df, k=3)
    expected = [(10, 1, 11, 0.8), (10, 2, 20, 0), (10, 3, 21, 0)]
    assert_same_rows(
        result_df.collect(), [*expected, (21, 1, 20, 1), (21, 2, 22, 1), (21, 3, 23, 1)]
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = make_vectors(spark, [(n, [1, n]) for n in range(count)])
    actual = collect_sorted_rows(
        nearest_neighbours(build_graph(vectors), vectors), "query_id", "vec_id"
    )
    assert actual == [(a, b) for a in range(count) for b in range(count) if a != b]


def make_skewed_edges(count):
    """Generate edges with many duplicates and ties, a fifth of which start at node 0."""
    rng = np.random.default_rng(2)
    nodes, neighbours = rng.integers(-100, 100, (2, count)) * 1000
    nodes[::5] = 0
    similarities = np.float32(rng.integers(-4, 5, count) / 4)
    is_new = rng.random(count) < 0.7
    return pa.table(
        [nodes, neighbours, similarities, is_new], neighbour_graph._EDGE_COLUMNS
    )


def test_top_edge_selection_matches_sql_with_single_shuffle(spark, capsys):
    degree = 4
    num_blocks = 7
    edges = make_skewed_edges(3000)
    packed_edges = [
        neighbour_graph._pack_edges(pa.table(batch), num_blocks)
        for batch in edges.to_batches(500)
    ]
    packed_df = spark.createDataFrame(pa.concat_tables(packed_edges))
    merged_df = neighbour_graph._select_top_edges(packed_df, degree, num_blocks)
    merged_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1

    agg_exprs = alias_exprs(similarity="max(similarity)", fresh="min(fresh)")
    deduped_df = (
        spark.createDataFrame(edges).groupBy("node", "neighbour").agg(*agg_exprs)
    )
    outgoing_df = top_n_per_key(
        deduped_df, "node", "similarity DESC, neighbour", degree
    ).drop("rank")
    incoming_df = top_n_per_key(
        outgoing_df, "neighbour", "similarity DESC, node", degree
    )
    combined_df = outgoing_df.union(
        incoming_df.select("neighbour", "node", "similarity", "fresh")
    )
    neighbourhood_df = (
        combined_df.groupBy("node", "neighbour").agg(*agg_exprs).drop("similarity")
    )
    explode_expr = "inline(arrays_zip(nodes, neighbours, similarities, fresh))"
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert collect_sorted_rows(merged_df, explode_expr) == collect_sorted_rows(
            outgoing_df
        )
        assert collect_sorted_rows(
            neighbour_graph._add_reverse_edges(merged_df, degree, num_blocks)
        ) == collect_sorted_rows(neighbourhood_df)


def test_high_degree_node_is_pruned_before_shuffle():
    (packed_edges,) = neighbour_graph._prune_and_pack_edges(
        iter([make_skewed_edges(3000)]), 20, 7
    )
    assert len(packed_edges) == 7
    assert packed_edges["nodes"].flatten().to_pylist().count(0) == 20


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ([], []),
        ([[]], []),
        ([[-1, 2], [], [2], [2, 3, 4], [4]], [[-1], [2, 2, 2, 3], [4, 4]]),
    ],
)
def test_no_key_spans_two_batches(keys, expected):
    batches = (
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    )
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ] == expected


def test_nulls_and_duplicate_rows_add_no_edges(spark):
    rows = [(-1, [1, 0]), (2, [0, 1]), (3, [1, 1]), (3, [2, 1]), (4, [1, 0])]
    invalid_rows = [(None, [1, 2]), (5, None), (6, [])]
    nodes = build_graph(make_vectors(spark, 2 * rows + invalid_rows)).nodes
    expected = [(-1, [2, 3]), (2, [-1, 3]), (3, [-1, 2])]
    assert collect_sorted_rows(nodes, "node", "sort_array(neighbours)") == expected
