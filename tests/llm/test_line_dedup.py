"""Tests for fuzzy line deduplication against a brute-force pairwise reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from aerolake.llm import line_dedup, line_screening
from aerolake.llm.line_dedup import (
    drop_repeated_lines,
    fingerprint_lines,
    pigeonhole_masks,
)
from aerolake.sources.scratch import Workspace
from tests.llm.support import (
    reference_components,
    make_docs,
    make_docs_with_ids,
    make_near_duplicate,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tests.support import collect_sorted_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def deduplicate_by_edit_similarity(lines, similarity="0.8"):
    def is_match(a, b):
        left, right = lines[a].split(), lines[b].split()
        return edit_distance(left, right) <= (1 - Fraction(similarity)) * max(
            len(left), len(right)
        )

    indices = range(len(lines))
    roots = reference_components(
        indices, (pair for pair in combinations(indices, 2) if is_match(*pair))
    )
    return [lines[index] for index in indices if roots[index] == index]


def collect_lines(docs):
    return [
        line
        for _, text in collect_sorted_rows(docs, "doc_id", "text")
        for line in text.splitlines()
    ]


def test_fingerprint_is_weighted_simhash_of_distinct_words(spark):
    lines = ["a", "The cat, the HAT!", make_text(60, 1), make_text(30_000, 2)]
    docs = make_docs(spark, lines)
    words_df = docs.selectExpr(r"explode(split(lower(text), r'\W')) AS word").distinct()
    hashes = dict(collect_sorted_rows(words_df, "word", "xxhash64(word)"))

    def simhash(line):
        distinct_words = set(re.findall(r"\w+", line.lower()))
        weighted_hashes = [
            (hashes[word], min(2 + len(word), 8)) for word in distinct_words
        ]
        bit_sums = (
            sum(w if bits >> bit & 1 else -w for bits, w in weighted_hashes)
            for bit in range(64)
        )
        return sum((bit_sum > 0) << bit for bit, bit_sum in enumerate(bit_sums))

    actual = collect_sorted_rows(
        fingerprint_lines(docs), "place.document.doc_id", "simhash"
    )
    assert [bits % 2**64 for _, bits in actual] == list(map(simhash, lines))


@pytest.mark.parametrize("lines", [0, 10**4, 10**7, 10**12])
def test_any_three_bit_flips_leave_one_blocking_key_unchanged(lines):
    masks = pigeonhole_masks(lines, 3)
    assert min(mask.bit_count() for mask in masks) >= lines.bit_length()
    for bits in combinations(range(0, 64, 2), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize(
    "keys_per_line", [8, 10**7], ids=["four_tables", "many_tables"]
)
def test_keeps_first_line_of_each_connected_component(
    spark, monkeypatch, keys_per_line
):
    monkeypatch.setattr(line_dedup, "_KEYS_PER_LINE", keys_per_line)
    lines = [
        make_near_duplicate(make_text(size, size), n % 3, n)
        for n in range(30)
        for size in (6, 40, 90)
    ]
    lines += [
        " ".join(make_words(40, 40)[::-1]),
        *(make_text(20, seed) for seed in range(29)),
    ]
    docs = make_docs(
        spark, ("\n".join(lines[start : start + 4]) for start in range(0, 120, 4))
    )
    simhashes = [
        row[-1] % 2**64
        for row in collect_sorted_rows(fingerprint_lines(docs), "place", "simhash")
    ]

    def is_match(a, b):
        left, right = lines[a].split(), lines[b].split()
        is_candidate = (simhashes[a] ^ simhashes[b]).bit_count() <= 3
        return is_candidate and 5 * edit_distance(left, right) <= max(
            len(left), len(right)
        )

    indices = range(len(lines))
    roots = reference_components(
        indices, (pair for pair in combinations(indices, 2) if is_match(*pair))
    )
    expected = [lines[index] for index in indices if roots[index] == index]
    assert collect_lines(drop_repeated_lines(docs)) == deduplicate_by_edit_similarity(
        lines
    )
    assert collect_lines(drop_repeated_lines(docs, max_bits=3)) == expected
    assert lines[90] in expected and simhashes[90] == simhashes[1]
    assert len(expected) < len(set(lines)) - 10


@pytest.mark.parametrize("similarity", ["0.8", "0.6", "0.5"])
def test_deduplication_depends_only_on_edit_similarity(spark, similarity):
    rng, lines = random.Random(0), []
    for size in (1, 3, 4, 5, 8, 9, 10, 15, 20, 57):
        words = make_words(size, size)
        with_substitutions = [
            "substitute" if n % 5 == 2 else word for n, word in enumerate(words)
        ]
        with_insertions = [
            f"{word} interjection" if n % 4 == 1 else word
            for n, word in enumerate(words)
        ]
        lines += map(" ".join, (words, with_substitutions, with_insertions))
        lines += [
            make_near_duplicate(make_text(size, size), size // divisor, divisor)
            for divisor in (2, 3, 4, 5)
        ]
    lines += [" ".join(rng.choices(["a", "bo", "cid"], k=n % 9 + 4)) for n in range(40)]
    deduped_df = drop_repeated_lines(make_docs(spark, lines), float(similarity))
    assert collect_lines(deduped_df) == deduplicate_by_edit_similarity(
        lines, similarity
    )


def test_superficially_similar_lines_are_not_compared_pairwise(spark, monkeypatch):
    # The lines with repeated words and the shared passage are synthetic.
    def make_repetitive_line(seed):
        words = ["the", "of", "and", "to", "in", *make_words(7, f"stutter {seed}")]
        return " ".join(word for word in words for _ in range(12))

    lines = [make_repetitive_line(seed) for seed in range(60)]
    lines += [
        f"{make_text(60, f'own {seed}')} {make_text(140, 'passage')}"
        for seed in range(60)
    ]
    lines += [
        f"{make_text(600, f'long {seed}')} {make_text(9, 'phrase')}"
        for seed in range(60)
    ]
    near_duplicates = [make_near_duplicate(line, 20, 0) for line in lines[::10]]
    pair_counts = []
    original_verify = line_dedup._verify

    def verify_spy(line_variants, similarity, pairs):
        pair_counts.append(pairs.count())
        return original_verify(line_variants, similarity, pairs)

    monkeypatch.setattr(line_dedup, "_verify", verify_spy)
    assert (
        collect_lines(drop_repeated_lines(make_docs(spark, lines + near_duplicates)))
        == lines
    )
    assert sum(pair_counts) < len(lines)


def test_oversized_buckets_do_not_lose_matches(spark, monkeypatch):
    monkeypatch.setattr(line_screening, "HUGE_BUCKET", 3)
    # The shared passage and the edited lines are synthetic.
    lines = [
        f"{make_text(seed % 12 + 2, seed)} {make_text(30, 'passage')}"
        for seed in range(36)
    ]
    for size in (60, 125, 260):
        words = make_words(size, f"size {size}")
        with_substitutions = [
            "substitute" if n % 5 == 2 else word for n, word in enumerate(words)
        ]
        with_insertions = [
            f"{word} interjection" if n % 4 == 1 else word
            for n, word in enumerate(words)
        ]
        below_threshold = [
            "other" if n % 5 == 4 or n == 0 else word for n, word in enumerate(words)
        ]
        lines += map(
            " ".join, (words, with_substitutions, with_insertions, below_threshold)
        )
    assert collect_lines(
        drop_repeated_lines(make_docs(spark, lines))
    ) == deduplicate_by_edit_similarity(lines)


def test_candidate_search_receives_near_duplicates_once_and_skips_common_phrases(
    spark, monkeypatch
):
    # The common phrase and the near-duplicates are synthetic.
    lines = [
        f"{make_text(90, seed)} notwithstanding aforementioned clauses"
        for seed in range(40)
    ]
    near_duplicates = [make_near_duplicate(line, 3, 0) for line in lines[:5]]
    posting_counts = []
    original_search = line_screening._with_a_partner

    def search_spy(postings, similarity):
        posting_counts.append(postings.count())
        return original_search(postings, similarity)

    monkeypatch.setattr(line_screening, "_with_a_partner", search_spy)
    assert (
        collect_lines(drop_repeated_lines(make_docs(spark, lines + near_duplicates)))
        == lines
    )
    assert sum(posting_counts) == 2 * len(near_duplicates)


def test_lines_sharing_only_common_shingles_still_match(spark):
    # The lines are synthetic: each variant has the maximum allowed number of edits, evenly spaced.
    lines = []
    for size in (20, 45, 100, 215):
        words = make_words(size, f"common {size}")
        lines.append(" ".join(words))
        for variant in range(10):
            new_words = (f"replacement{size}x{variant}x{n}" for n in range(size))
            with_substitutions = (
                next(new_words) if n % 5 == 2 else word for n, word in enumerate(words)
            )
            with_insertions = (
                f"{word} {next(new_words)}" if n % 4 == 3 else word
                for n, word in enumerate(words)
            )
            lines.append(
                " ".join(with_substitutions if variant % 2 else with_insertions)
            )
    assert collect_lines(drop_repeated_lines(make_docs(spark, lines))) == lines[::11]


def test_corpus_is_tokenized_once(spark, monkeypatch, capsys):
    plans, original_store = [], Workspace.store

    def store_spy(workspace, df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", store_spy)
    line = make_text(20, "once")
    assert collect_lines(
        drop_repeated_lines(make_docs(spark, [line, make_near_duplicate(line, 2, 0)]))
    ) == [line]
    assert sum("lower(" in plan for plan in plans) == 1


def test_candidate_search_shuffles_postings_once(
    spark, monkeypatch, capsys, without_broadcasts
):
    plans = []
    original_search = line_screening._with_a_partner

    def search_spy(postings, similarity):
        matched_df = original_search(postings, similarity)
        if matched_df.collect():
            matched_df.explain()
            plans.append(capsys.readouterr().out.split("== Initial Plan ==")[0])
        return matched_df

    monkeypatch.setattr(line_screening, "_with_a_partner", search_spy)
    line = make_text(40, "partner")
    assert collect_lines(
        drop_repeated_lines(make_docs(spark, [line, make_near_duplicate(line, 2, 0)]))
    ) == [line]
    assert {plan.count("- Exchange hashpartitioning(bucket") for plan in plans} == {1}


def test_intermediate_tables_use_no_dictionary_encoding_or_python_udfs(
    spark, monkeypatch, capsys
):
    encodings, original_store = set(), Workspace.store

    def store_spy(workspace, df):
        df.explain()
        stored_df = original_store(workspace, df)
        for metadata in map(pq.read_metadata, stored_df.inputFiles()):
            for row_group in metadata.to_dict()["row_groups"]:
                encodings.update(
                    *(column["encodings"] for column in row_group["columns"])
                )
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_spy)
    line = make_text(20, "plain")
    docs = make_docs(spark, [line, make_near_duplicate(line, 2, 0)] * 100)
    assert collect_lines(drop_repeated_lines(docs)) == [line]
    assert "PLAIN" in encodings and not any("DICTIONARY" in name for name in encodings)
    assert not re.search("EvalPython|InArrow|InPandas", capsys.readouterr().out)
    assert spark.conf.get("parquet.enable.dictionary", None) is None


def test_removes_near_duplicate_of_very_long_line(spark):
    line = make_text(300_000, "huge")
    deduped_df = drop_repeated_lines(
        make_docs(spark, [line, make_near_duplicate(line, 20, 0)])
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "n_lines_removed") == [
        (0, 0),
        (1, 1),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(make_text(5, seed) for seed in range(3000))
    rows = [
        (None, "No id."),
        (1, None),
        (2, ""),
        (3, "Hello, World!\r\n\n---\nhello   world\n\n---\nno ID\nÜber 7\n"),
        (4, "über 7\nhello world"),
        *[(5, "twice\nÜber 8\ntwice")] * 2,
        (6, f"{long_text}\n{long_text}\nthe end"),
    ]
    docs = with_conflicting_columns(make_docs_with_ids(spark, rows))
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == [*docs.columns, "n_lines_removed"]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_lines_removed") == [
        (None, "No id.", 0),
        (1, None, 0),
        (2, "", 0),
        (3, "Hello, World!\r\n\n---\n\n---\nÜber 7\n", 2),
        (4, "", 2),
        *[(5, "twice\nÜber 8", 1)] * 2,
        (6, f"{long_text}\nthe end", 3000),
    ]
    assert drop_repeated_lines(docs.limit(0)).collect() == []
