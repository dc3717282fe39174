"""Tests for raking (against reference iterative proportional fitting) and mixture sampling."""

import numpy as np
import pytest

from aerolake.llm import queries
from aerolake.llm.mixing import (
    TemperatureTarget,
    calibrate_sampling_rates,
    sample_mixture,
    topic_by_keywords,
)
from tests.llm.support import (
    make_docs,
    make_docs_with_ids,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TARGETS = {
    "source": {"web": 4, "books": 3, "code": 3},
    "lang": {"en": 3, None: 2},
    "topic": {"news": 1, "other": 1},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents with correlated source, language and topic columns."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' ELSE 'code' END AS source",
        "if(id % 7 + id % 10 < 10, 'en', NULL) AS lang",
        "if(id % 11 + id % 7 < 7, 'news', 'other') AS topic",
        "1 + id % 13 AS size",
    )


def shares(pdf, group_col, value_col):
    sums = pdf.groupby(pdf[group_col].fillna("none"))[value_col].sum()
    return (sums / sums.sum()).to_dict()


def get_target_shares(column):
    weights = TARGETS[column]
    return {
        level or "none": weight / sum(weights.values())
        for level, weight in weights.items()
    }


def compute_sampled_cells(*args):
    cells = calibrate_sampling_rates(*args, tokens="size").toPandas()
    return cells.assign(sampled=cells.tokens * cells.probability)


def test_sampling_rates_match_reference_raking(corpus):
    cells = compute_sampled_cells(corpus, TARGETS, 0.2).fillna("none")
    fitted = cells.tokens.copy()
    for column in [*TARGETS] * 100:
        target_totals = (
            cells[column].map(get_target_shares(column)) * 0.2 * cells.tokens.sum()
        )
        fitted *= target_totals / fitted.groupby(cells[column]).transform("sum")
    assert list(cells.sampled) == pytest.approx(list(fitted), rel=1e-3)


def test_sample_matches_target_marginals_regardless_of_partitioning(corpus):
    sample_df, repartitioned_df = (
        sample_mixture(docs, TARGETS, 0.4, "size")
        for docs in (corpus, corpus.repartition(5))
    )
    sample_pdf = sample_df.toPandas()
    for column in TARGETS:
        assert shares(sample_pdf, column, "size") == pytest.approx(
            get_target_shares(column), abs=0.01
        )
    assert sample_pdf["size"].sum() == pytest.approx(0.4 * 7 * 60_000, rel=0.02)
    assert collect_sorted_rows(repartitioned_df, "doc_id") == collect_sorted_rows(
        sample_df, "doc_id"
    )


def test_rare_level_is_fully_sampled_and_unweighted_level_is_excluded(corpus):
    cells = compute_sampled_cells(
        corpus, {"source": {"web": 1, "books": 9}, "topic": TemperatureTarget(1)}, 0.5
    )
    assert shares(cells, "source", "sampled") == pytest.approx(
        {"web": 0.6, "books": 0.4}, abs=1e-3
    )
    assert set(cells.probability[cells.source == "books"]) == {1}


def test_temperature_sampling_flattens_distribution(corpus):
    actual = shares(
        compute_sampled_cells(corpus, {"source": TemperatureTarget(0.5)}, 0.3),
        "source",
        "sampled",
    )
    assert actual["web"] / actual["code"] == pytest.approx(np.sqrt(3), rel=1e-3)


def test_conflicting_marginals_are_logged(corpus, caplog):
    docs = corpus.selectExpr("*", "source AS twin")
    cells = compute_sampled_cells(
        docs, {"twin": TemperatureTarget(0), "source": TARGETS["source"]}, 0.2
    )
    assert shares(cells, "source", "sampled") == pytest.approx(
        get_target_shares("source")
    )
    assert "can't all be met" in caplog.text


def test_assigns_first_topic_with_keyword_anywhere_in_text(spark):
    texts = [None, "", f"{make_text(50_000, 1)} GOAL", "a vote on a goal"]
    topic = topic_by_keywords(
        {"politics": ["vote"], "sport": ["goal", "match"]}, "other"
    )
    actual = collect_sorted_rows(
        make_docs(spark, texts).withColumn("topic", topic), "doc_id", "topic"
    )
    assert actual == list(enumerate(["other", "other", "sport", "politics"]))


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, make_text(100_000, 1)),
    ]
    docs = with_conflicting_columns(make_docs_with_ids(spark, rows)).selectExpr(
        "*", "string(NULL) AS lang"
    )
    targets = {
        "lang": TemperatureTarget(0),
        "tokens": TemperatureTarget(0),
        "odd.name": {"theirs": 1},
    }
    actual = collect_sorted_rows(
        sample_mixture(docs, targets, 1), "doc_id", "probability", "node"
    )
    assert actual == [(doc_id, 1, "theirs") for doc_id, _ in rows]
    assert sample_mixture(docs.limit(0), targets, 1).collect() == []


def test_training_mix_meets_token_budget_and_upweights_low_resource_languages(
    spark, data_dir, capsys
):
    docs = queries.read_corpus_table(spark, data_dir, "documents").toPandas()
    docs["n_tokens"] = docs.text.str.split().str.len()
    sample_df = queries.mixed_sample(spark, data_dir)
    sample_pdf = sample_df.toPandas()
    assert sample_pdf.n_tokens.sum() == pytest.approx(
        0.6 * docs.n_tokens.sum(), rel=0.1
    )
    assert (
        shares(sample_pdf, "lang", "n_tokens")["en"]
        < shares(docs, "lang", "n_tokens")["en"] - 0.05
    )
    sample_df.explain()
    assert "Python" not in capsys.readouterr().out
