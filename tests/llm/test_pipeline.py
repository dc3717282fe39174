"""Integration tests for the corpus pipeline, where each stage's output feeds the next."""

import numpy as np
import pytest
from pyspark.sql.functions import every
from tokenizers import Tokenizer

import corpus_pipeline
from aerolake.sources.scratch import materialize
from tests.llm.support import (
    make_docs_with_ids,
    make_text,
    tokenizer_file,
    with_conflicting_columns,
    make_words,
)
from tests.support import data_folder, collect_sorted_rows, run_sql

_SHARED_LINE = make_text(12, "shared")
_STORY = make_words(120, "story")

# The insults are synthetic test data.
PLANTED_DOCS = {
    1: f"{make_text(60, 1)} idiot moron {make_text(60, 2)} loser scum",
    2: f"{_SHARED_LINE}\n{make_text(50, 3)}",
    3: f"{make_text(50, 4)}\n{_SHARED_LINE.upper()}!",
    4: _SHARED_LINE,
    5: " ".join(_STORY),
    6: " ".join(_STORY[:60]) + "\n" + " ".join(_STORY[60:-1]),
    7: None,
    8: "",
    9: make_text(60_000, "long"),
}


def make_pipeline_docs(spark, rows):
    docs = with_conflicting_columns(make_docs_with_ids(spark, rows))
    metadata_exprs = (
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    return docs.selectExpr(
        "*", *metadata_exprs, "'theirs' AS topic", "'theirs' AS n_lines_removed"
    )


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir), name)
    return results


def test_each_stage_removes_expected_documents(spark, data_dir):
    docs = make_pipeline_docs(
        spark,
        [*PLANTED_DOCS.items(), (None, make_text(30, "no id")), (2, PLANTED_DOCS[2])],
    )
    results = run_stages(spark, docs, data_dir)
    ids = {
        name: [doc_id for (doc_id,) in collect_sorted_rows(results[name], "doc_id")]
        for name in results
    }
    assert ids["toxicity"] == [None, 2, 2, 3, 4, 5, 6, 7, 8, 9]
    assert ids["line_dedup"] == [None, 2, 2, 3, 5, 6, 7, 8, 9]
    assert ids["near_duplicates"] == [None, 2, 2, 3, 5, 7, 8, 9]
    assert set() < set(ids["mixing"]) < set(ids["near_duplicates"])
    assert ids["bpe"] == ids["mixing"]
    assert all(df.dtypes == docs.dtypes for df in list(results.values())[:-1])
    deduped_df = results["near_duplicates"].filter("doc_id = 3")
    assert collect_sorted_rows(deduped_df, "text", "n_chars") == [
        (make_text(50, 4), len(make_text(50, 4)))
    ]


def test_near_duplicate_with_several_edited_lines_is_fully_removed(spark, data_dir):
    # The document and its edited copy are synthetic.
    lines = [make_words(20, f"line {seed}") for seed in range(12)]
    edited_lines = [[*line[:9], "altered", *line[10:]] for line in lines[:4]] + lines[
        4:
    ]
    texts = ("\n".join(map(" ".join, doc_lines)) for doc_lines in (lines, edited_lines))
    docs = make_pipeline_docs(spark, enumerate(texts))
    stages = dict(corpus_pipeline.STAGES)
    original = collect_sorted_rows(docs.filter("doc_id = 0"), "doc_id", "text")
    for name in ("line_dedup", "near_duplicates"):
        docs = materialize(stages[name](spark, docs, data_dir), name)
    assert collect_sorted_rows(docs, "doc_id", "text") == original


def test_empty_corpus_produces_empty_output(spark):
    assert run_stages(spark, make_pipeline_docs(spark, []), data_folder("sf0.001"))[
        "bpe"
    ].isEmpty()


def test_output_decodes_to_clean_corpus(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.select(every("lossless")).first()[0]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.packed_ids, "<u4").tolist())
        for row in result_df.collect()
    }
    lines = [line for text in texts.values() for line in text.split("\n")]
    assert len(set(lines)) == len(lines)
    toxic_ids = (
        run_sql("SELECT doc_id FROM labels WHERE toxic = 1", data_dir)
        .column(0)
        .to_pylist()
    )
    assert len(texts.keys() & toxic_ids) < 0.15 * len(toxic_ids)
    assert len(texts) == pytest.approx(500, abs=100)
