"""Tests for the quality and toxicity classifiers, evaluated on holdout documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from aerolake.llm import quality, queries
from aerolake.llm.passages import FEATURES, PASSAGE_WORDS
from aerolake.llm.quality import fit_quality, score_quality, with_attention
from aerolake.llm.toxicity import fit_toxicity, score_toxicity
from aerolake.llm.training import in_fold, sample_labelled_docs
from aerolake.sources.scratch import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    make_docs_with_ids,
    make_labels,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tests.support import data_folder, collect_sorted_rows

# Synthetic toxic terms and low-quality text for the tests.
INSULTS = ("blockhead", "numbskull", "nincompoop")
JUNK = " ".join(["BUY!!", "NOW!!"] * (PASSAGE_WORDS // 2))

OPERATORS = {
    "quality": (fit_quality, score_quality),
    "toxic": (fit_toxicity, score_toxicity),
}
QUERIES = {
    "quality": (queries.quality_scores, queries.QUALITY_HOLDOUT),
    "toxic": (queries.toxicity_scores, queries.TOXICITY_HOLDOUT),
}


def rude(seed, *insults):
    words = make_words(40 + seed % 60, seed)
    for i, insult in enumerate(insults):
        words[(seed + 17 * i) % len(words)] = insult
    return " ".join(words)


def make_text_with_junk_passage(seed, junk_index, passage_count=8):
    passages = [make_text(PASSAGE_WORDS, (seed, i)) for i in range(passage_count)]
    return " ".join(
        JUNK if i == junk_index else passage for i, passage in enumerate(passages)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_classifies_holdout_documents_accurately(spark, name):
    sf_dir = data_folder("sf0.1")
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    holdout_pdf = (
        QUERIES[name][0](spark, sf_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (holdout_pdf.predicted == (holdout_pdf.score >= 0.3)).all()
    assert (holdout_pdf.predicted == holdout_pdf[name]).mean() > 0.985
    assert (holdout_pdf.predicted == holdout_pdf[name]).groupby(
        holdout_pdf[name]
    ).mean().min() > 0.9


@pytest.mark.parametrize("name", QUERIES)
def test_holdout_labels_and_extra_columns_do_not_affect_scores(spark, name, tmp_path):
    sf_dir, (query, holdout) = data_folder("sf0.001"), QUERIES[name]
    docs, labels = (
        queries.read_corpus_table(spark, sf_dir, t) for t in ("documents", "labels")
    )
    flipped_label = when(in_fold(**holdout), 1 - col(name)).otherwise(col(name))
    labels.withColumn(name, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = dict(collect_sorted_rows(query(spark, sf_dir), "doc_id", "score"))
    assert dict(
        collect_sorted_rows(query(spark, str(tmp_path)), "doc_id", "score")
    ) == pytest.approx(expected)


def test_toxicity_model_detects_unseen_misspellings(spark):
    texts = [
        rude(n, INSULTS[n % 3], INSULTS[n % 2]) if n % 5 == 0 else rude(n)
        for n in range(500)
    ]
    model = fit_toxicity(
        make_docs(spark, texts), make_labels(spark, [1, 0, 0, 0, 0] * 100)
    )
    unseen_texts = [
        rude(501, "Blockheaad!", "numbskul"),
        rude(502, "nincompooop", "numskull"),
        rude(503, "BLOCKHEADS", "n1ncompoop"),
    ]
    assert min(model.scores(pa.array(unseen_texts)).to_pylist()) > 0.5
    assert max(model.scores(pa.array(map(rude, range(600, 700)))).to_pylist()) < 0.1


def test_toxicity_model_handles_low_resource_languages_with_few_labels(spark, data_dir):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    holdout_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(
        collect_sorted_rows(holdout_df.groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.04


def test_attention_locates_junk_passage_using_only_document_labels(spark):
    texts = [
        make_text_with_junk_passage(n, n % 8 if n % 3 == 0 else None)
        for n in range(300)
    ]
    model = fit_quality(make_docs(spark, texts), make_labels(spark, [0, 1, 1] * 100))
    unseen_docs = make_docs(
        spark,
        (
            make_text_with_junk_passage("new", junk_index, 30)
            for junk_index in (None, 0, 13, 29)
        ),
    )
    clean_row, *junk_rows = with_attention(
        score_quality(unseen_docs, model), model
    ).collect()
    assert clean_row.score > 0.9 and max(row.score for row in junk_rows) < 0.3
    assert [np.argmax(row.attention) for row in junk_rows] == [0, 13, 29]
    assert sum(clean_row.attention) == pytest.approx(1)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    params = quality._init_parameters(rng, np.ones(2))
    params["output"] = rng.normal(size=quality.ENCODING_SIZE)
    features = rng.random((9, FEATURES))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def loss(perturbed_params):
        scores = quality._forward(perturbed_params, features, sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in quality._compute_gradient(
        params, features, sizes, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss(params | {name: params[name] + step}) - loss(
            params | {name: params[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


@pytest.mark.parametrize("name", OPERATORS)
def test_fit_and_score_handle_edge_case_rows(spark, name):
    fit, score = OPERATORS[name]
    texts = [*EDGE_CASE_TEXTS, make_text(400_000, "long")]
    docs = make_docs_with_ids(
        spark, [*enumerate(texts), (None, "no id"), (4, texts[4])]
    )
    labels = make_labels(spark, [1, 0, None, 7, 1, 0, 1, 0, 1, 0, None, 1])
    docs, labels = with_conflicting_columns(docs), labels.union(labels)
    model = fit(docs, labels)
    scores = [row.score for row in score(docs, model).collect()]
    assert len(scores) == len(texts) + 2 and all(0 <= value <= 1 for value in scores)
    assert scores[:4] == pytest.approx([scores[0]] * 4)
    assert scores[4] == pytest.approx(scores[-1])
    assert score(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("name", "labels", "expected"),
    [
        ("quality", [], 0.5),
        ("toxic", [], 0.1),
        ("quality", [1, 1], 0.75),
        ("toxic", [0], 0.05),
    ],
)
def test_scores_are_constant_when_a_class_is_missing(spark, name, labels, expected):
    (fit, score), docs = OPERATORS[name], make_docs(spark, ["some text", None])
    scored_df = score(docs, fit(docs, make_labels(spark, labels)))
    assert [row.score for row in scored_df.collect()] == pytest.approx([expected] * 2)


def test_training_sample_is_bounded_and_weights_restore_class_proportions(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "repeat('x', 100) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 = 0) AS label")
    with Workspace(spark, "test") as workspace:
        sample = sample_labelled_docs(docs, labels, 200, 10**6, workspace)
        sampled_labels = sample.rows.toPandas().label.to_numpy()
        assert (
            sample_labelled_docs(docs, labels, 2000, 10_000, workspace).rows.count()
            < 130
        )
    assert list(np.bincount(sampled_labels)) == [100, 100]
    assert sample.weights(sampled_labels) @ sampled_labels == pytest.approx(0.1)
