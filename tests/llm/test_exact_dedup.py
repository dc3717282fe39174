"""Tests for the digest index across incremental loads, sessions and interrupted writes."""

import re

import pytest

from aerolake.definitions import get_sql_definition
from aerolake.llm import queries
from aerolake.llm.exact_dedup import DIGEST, DigestIndex, deduplicate_against_index
from tests.llm.support import (
    make_docs,
    make_docs_with_ids,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "index"), buckets=4)


def entries(index):
    with index.table() as table_name:
        return collect_sorted_rows(index.spark.table(table_name), "keep_id")


def test_query_matches_sql_definition(spark, data_dir):
    result = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(
        result, get_sql_definition(queries, "exact_duplicates"), data_dir
    )


def test_normalises_only_ascii_whitespace_runs(spark, index):
    texts = ["a b", "a\t\r\n\x0b\x0c b", "a b", "A b", " a b", None, "", " "]
    actual = collect_sorted_rows(
        index.add(make_docs(spark, texts)), "doc_id", "keep_id"
    )
    assert actual == list(enumerate([0, 0, 2, 3, 4, 5, 5, 7]))


def test_incremental_load_deduplicates_against_index_and_is_idempotent(spark, index):
    index.add(make_docs_with_ids(spark, [(10, "old"), (11, "other")]))
    new_docs = make_docs_with_ids(spark, [(1, "old"), (3, "new"), (2, "new")])
    for _ in range(2):
        result = DigestIndex(spark.newSession(), index.path).add(new_docs)
        assert collect_sorted_rows(result, *RESULT_COLUMNS) == [
            (1, 10, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]
        assert entries(index) == [(2,), (10,), (11,)]
    with pytest.raises(ValueError, match="has 4 buckets"):
        DigestIndex(spark, index.path, buckets=8)


def test_replaying_load_restores_missing_index_file(spark, index, tmp_path):
    docs = make_docs(spark, map(str, range(40)))
    index.add(docs)
    next((tmp_path / "index").glob("*.parquet")).unlink()
    assert index.add(docs).filter("kept").count() == 40
    assert entries(index) == collect_sorted_rows(docs, "doc_id")


def test_join_avoids_index_shuffle_and_skips_index_sort_after_compaction(
    spark, index, tmp_path, capsys
):
    for load_id in range(2):
        index.add(make_docs(spark, (f"{load_id} {i}" for i in range(40))))
    compacted_index = index.compacted(str(tmp_path / "compacted"))
    assert entries(compacted_index) == entries(index)
    for digest_index, expected_sorts in ((index, 2), (compacted_index, 1)):
        digests = make_docs(spark, "ab").selectExpr(f"{DIGEST} AS digest")
        with digest_index.table() as table_name:
            digest_index.merge_join(digests, table_name, "left_anti").explain()
        plan_nodes = re.findall(
            r"SortMergeJoin|Exchange|Sort ", capsys.readouterr().out
        )
        assert sorted(plan_nodes) == [
            "Exchange",
            *["Sort "] * expected_sorts,
            "SortMergeJoin",
        ]


def test_handles_edge_case_rows(spark, index):
    long_text = make_text(200_000, "long")
    rows = [
        (None, "x"),
        (None, "alone"),
        (1, "x"),
        (1, "x"),
        (2, long_text),
        (3, long_text),
        (4, f"{long_text}."),
    ]
    docs = with_conflicting_columns(make_docs_with_ids(spark, rows))
    assert index.add(docs.limit(0)).collect() == []
    actual = collect_sorted_rows(
        deduplicate_against_index(docs, index), "doc_id", "left(text, 5)", "kept"
    )
    expected = [(None, "alone"), (1, "x"), (2, long_text[:5]), (4, long_text[:5])]
    assert actual == [(*row, "theirs") for row in expected]
