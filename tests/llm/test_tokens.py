"""Tests for token counts and byte-level BPE against the tokenizers library on unchunked texts."""

import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerolake.llm import bpe, queries, token_counts
from aerolake.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    make_docs_with_ids,
    make_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *" \n\t\u00a0'stdm1é.東\U0001f6eb",
    "re",
    "ll",
    "aa",
    "  ",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(tokenizer_file())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_batch_encoding_matches_reference_tokenizer(library, vocabulary, texts):
    ids = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == [encode_token_ids(library, text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_unicode_character_classes_match_reference_tokenizer(library, vocabulary):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 23),
    ]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}'s " for code_point in code_points
    )
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        encode_token_ids(library, text)
    ]


def test_decoding_invalid_id_sequences_matches_reference_tokenizer(
    spark, library, vocabulary
):
    sequences = np.random.default_rng(0).integers(0, 300, size=(50, 12)).tolist() + [
        [50256, 99999, 0]
    ]
    ids_df = spark.createDataFrame(
        enumerate([*sequences, None, [None, -1]]), "n int, ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences] + [
        "",
        "",
    ]
    assert collect_sorted_rows(bpe.decode(ids_df, vocabulary), "n", "decoded") == list(
        enumerate(expected)
    )


def test_edge_case_rows_round_trip(spark, library, vocabulary):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_text(400_000, "long")]),
        (None, "x"),
        *[(3, "twice")] * 2,
    ]
    docs = with_conflicting_columns(make_docs_with_ids(spark, rows))
    actual = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert [(row.doc_id, row.ids, row.decoded, row.node) for row in actual] == [
        (doc_id, encode_token_ids(library, text), text or "", "theirs")
        for doc_id, text in rows
    ]
    assert bpe.round_trip(docs.limit(0), vocabulary).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.load_vocabulary(tokenizer_file("word_bpe_49k.json"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=size)) for size in range(20, 900, 7)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        make_text(3000, 1),
        "<|endoftext|>" * 60,
        "x" * 128,
        "y " * 64,
    ]
    counts_df = count_tokens(make_docs(spark, texts), tokenizer_file(name), 64, 24)
    expected = [len(encode_token_ids(tokenizer, text)) for text in texts]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(expected)
    )


def test_chunk_overlap_widens_only_for_unaligned_texts(spark, library, monkeypatch):
    alignment_by_round = []
    original_splice = token_counts._splice

    def splice_spy(boundaries):
        alignment_by_round.append(
            collect_sorted_rows(original_splice(boundaries), "aligned")
        )
        return original_splice(boundaries)

    monkeypatch.setattr(token_counts, "_splice", splice_spy)
    texts = [make_text(600, 1), f"{make_text(300, 2)} {'ab' * 200} {make_text(300, 3)}"]
    counts_df = count_tokens(make_docs(spark, texts), tokenizer_file(), 256, 48)
    assert alignment_by_round == [[(False,), (True,)], [(True,)]]
    expected = [len(encode_token_ids(library, text)) for text in texts]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(expected)
    )


def test_counts_tokens_for_edge_case_rows(spark, library):
    long_text = make_text(9000, "huge")
    rows = [(None, long_text), (1, None), (2, long_text), (2, long_text), (3, "short")]
    docs = with_conflicting_columns(make_docs_with_ids(spark, rows))
    counts_df = count_tokens(docs, tokenizer_file())
    assert counts_df.columns == docs.columns
    expected = [
        (doc_id, len(encode_token_ids(library, text)), "theirs")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens", "digest") == expected
    assert count_tokens(docs.limit(0), tokenizer_file()).collect() == []


def test_corpus_queries_match_reference_tokenizer(spark, data_dir, library):
    docs = collect_sorted_rows(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    reference_rows = [
        (doc_id, text.encode(), encode_token_ids(library, text))
        for doc_id, text in docs
    ]
    assert collect_sorted_rows(queries.token_counts(spark, data_dir)) == [
        (doc_id, len(data), len(ids), len(ids) > 512)
        for doc_id, data, ids in reference_rows
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4"), data)),
        )
        for doc_id, data, ids in reference_rows
    ]
