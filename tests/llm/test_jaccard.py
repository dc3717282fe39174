"""Tests for the shingle similarity join against a brute-force Jaccard reference."""

import re
from fractions import Fraction
from itertools import combinations

import pytest

from aerolake.definitions import get_sql_definition
from aerolake.llm import queries
from aerolake.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similarity_join,
)
from aerolake.llm.shingles import build_ordered_shingle_sets
from tests.llm.support import (
    reference_components,
    make_docs,
    make_docs_with_ids,
    make_near_duplicate,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tests.support import assert_matches_sql, collect_sorted_rows

_CHAIN_WORDS = make_words(400, "chain")
TEXTS = [
    *(
        None,
        "",
        " \n",
        "",
        "one two",
        "ONE\ttwo",
        "one two three",
        "É a b c d",
        "é a b c d",
    ),
    *("a b c d e f g h", "a b c d e f g h i", "a b c d e f g h", "x " * 9, "x " * 90),
    *(
        make_near_duplicate(make_text(size, size), seed % 5, seed)
        for size in (12, 60, 200)
        for seed in range(40)
    ),
    *(" ".join(_CHAIN_WORDS[start : start + 104]) for start in range(0, 290, 11)),
    *(
        f"{make_text(90, 'passage')} {make_text(suffix_size, (suffix_size, 'own'))}"
        for suffix_size in range(2, 30)
    ),
]


def reference_shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def reference_similar_pairs(sets, threshold):
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def test_query_matches_sql_definition(spark, data_dir):
    result = queries.near_duplicates(spark, data_dir)
    assert_matches_sql(result, get_sql_definition(queries, "near_duplicates"), data_dir)


def test_groups_match_brute_force_with_small_blocks(spark):
    sets = [reference_shingles(text, 5) for text in TEXTS]
    expected = reference_components(
        range(len(sets)), (pair[:2] for pair in reference_similar_pairs(sets, 0.8))
    )
    result = near_duplicate_groups(make_docs(spark, TEXTS), block_bytes=500)
    assert collect_sorted_rows(result) == [
        (doc_id, len(sets[doc_id]), root) for doc_id, root in expected.items()
    ]
    assert expected[10] == 9


@pytest.mark.parametrize(("threshold", "width"), [(0.8, 5), (0.35, 2), (1, 5)])
def test_similarity_join_returns_all_similar_pairs_of_distinct_sets(
    spark, threshold, width
):
    sets = [reference_shingles(text, width) for text in TEXTS]
    class_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    result = similarity_join(make_docs(spark, TEXTS), threshold, width)
    assert collect_sorted_rows(result.members, "doc_id", "class_id") == list(
        enumerate(class_ids)
    )
    expected = [
        pair
        for pair in reference_similar_pairs(sets, threshold)
        if {*pair[:2]} <= {*class_ids}
    ]
    assert (
        collect_sorted_rows(result.pairs, "a", "b", "intersection", "`union`")
        == expected
    )


def test_shingles_are_ordered_by_frequency_across_all_blocks(spark):
    texts = ["rare middling common", "rare", *["middling"] * 5, *["common"] * 20]
    sets_df = build_ordered_shingle_sets(
        make_docs(spark, texts), 1, Fraction(4, 5), block_bytes=100
    )
    shared_shingles = dict(sets_df.select("doc_id", "shared").collect())
    assert (
        shared_shingles[0]
        == shared_shingles[1] + shared_shingles[2] + shared_shingles[7]
    )


def test_handles_edge_case_rows(spark):
    long_text = make_text(150_000, "long")
    partial_overlap = f"{long_text[: len(long_text) // 2]} {make_text(75_000, 'end')}"
    rows = [
        (None, long_text),
        (1, long_text),
        (1, long_text),
        (2, make_near_duplicate(long_text, 50, 0)),
        (3, partial_overlap),
    ]
    docs = with_conflicting_columns(
        make_docs_with_ids(spark, [*rows, (4, None), (5, None)])
    )
    actual = collect_sorted_rows(drop_near_duplicates(docs), "doc_id", "component_id")
    assert actual == [(doc_id, "theirs") for doc_id in (None, 1, 1, 3, 4, 5)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_no_near_duplicates(spark, texts):
    result = near_duplicate_groups(make_docs(spark, texts))
    assert collect_sorted_rows(result) == [
        (doc_id, 0, doc_id) for doc_id in range(len(texts))
    ]
