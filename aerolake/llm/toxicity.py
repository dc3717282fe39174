"""A toxicity classifier based on averaged subword embeddings (Joulin et al. 2017).

Each word is represented by its character n-grams plus the word itself. A text's word vectors are
averaged, and a linear softmax layer maps the mean to a probability. The embeddings and the softmax
are trained jointly. An unseen misspelling shares most n-grams with the intended word, so it gets a
similar vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from aerolake.functions.sql import double_literal, alias_exprs
from aerolake.llm.arrays import (
    hash_strings,
    apply_in_slices,
    sizes_to_offsets,
    get_segment_ids,
    iter_slices,
    split_words,
    to_bytes,
    to_lists,
)
from aerolake.llm.training import (
    LabelledSample,
    Parameters,
    sample_labelled_docs,
    minimise,
)
from aerolake.sources.scratch import Workspace

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 22

NEUTRAL_WORDS = 100
"""Number of zero vectors added to smooth each mean, so one word can't flag a short text."""

MIN_EVIDENCE = 15.1
"""Minimum likelihood-ratio statistic for a subword to get an embedding (p = 0.0001)."""

# Characters trimmed from both ends of a word.
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿‘’“”„…"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CLASS_PRIORS = np.array([0.9, 0.1])
_STEPS, _RATE, _DECAY = 400, 0.3, 3e-6


class _SubwordMatrix(NamedTuple):
    """A sparse (COO) matrix of subword counts per text, divided by the smoothed word count."""

    texts: np.ndarray
    subwords: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the hashed subwords in ``buckets`` and a harmless/toxic softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        features = _build_subword_matrix(self.buckets, texts)
        means = _sparse_dense_matmul(
            features.texts,
            features.subwords,
            features.shares,
            self.embeddings,
            len(texts),
        )
        return pa.array(_softmax(means @ self.weights + self.bias)[:, 1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 128 << 20,
    max_subwords: int = 8192,
    dimensions: int = 16,
) -> ToxicityModel:
    """Train on the texts in ``docs`` labelled 1 or 0 in ``labels`` (``doc_id``, ``label``).

    Spark selects the discriminative subwords and reduces the sample to those features; all other
    subwords have a zero vector. Without examples of both classes, every text gets the same score,
    which is 0.1 if there are no labels at all.

    Args:
        max_rows: maximum number of training rows, split equally between the classes.
        max_bytes: limit on the total text size of the sample.
        max_subwords: maximum number of subword embeddings.
        dimensions: embedding size.
    """
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        sample = sample_labelled_docs(docs, labels, max_rows, max_bytes, workspace)
        buckets = _select_toxic_subwords(sample.rows, max_subwords, workspace)
        schema = "subwords array<long>, shares array<double>"
        features_col = apply_in_slices(
            partial(_extract_subword_features, buckets), schema, col("text")
        )
        examples = sample.rows.select(
            "doc_id", "label", features_col.alias("bag")
        ).toArrow()
    examples = examples.sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    ).flatten()
    subwords, frequencies = (
        examples[f"bag.{name}"].combine_chunks() for name in ("subwords", "shares")
    )
    text_indices = get_segment_ids(subwords.value_lengths().to_numpy())
    features = _SubwordMatrix(
        text_indices, subwords.flatten().to_numpy(), frequencies.flatten().to_numpy()
    )
    return _train(buckets, features, examples["label"].to_numpy(), sample, dimensions)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic. No other column is read.

    Null and empty texts score the same as a text with none of the model's subwords. Each row is
    scored independently, including duplicates.
    """
    return docs.withColumn(
        "score", apply_in_slices(model.scores, "double", col("text"))
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` is below ``threshold``, preserving all columns."""
    return docs.filter(apply_in_slices(model.scores, "double", col("text")) < threshold)


def _hash_subwords(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hash buckets, first for whole words and then for each n-gram size."""
    normalised = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    delimited = pc.binary_join_element_wise("<", normalised, ">", "")
    shift = np.uint64(64 - BUCKET_BITS)
    yield np.arange(len(words)), (hash_strings(delimited) >> shift).view(np.int64)

    code_points = np.frombuffer(
        to_bytes(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_ids = get_segment_ids(pc.utf8_length(delimited).to_numpy())
    hashes = code_points * _HASH_MULTIPLIER
    for size in range(2, NGRAM_SIZES.stop):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            valid_starts = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[size - 1 :]
            )
            yield word_ids[valid_starts], (hashes[valid_starts] >> shift).view(np.int64)


def _build_subword_matrix(buckets: np.ndarray, texts: pa.Array) -> _SubwordMatrix:
    """Build the feature matrix, indexing each subword by its position in the sorted ``buckets``.

    Each distinct word is split into subwords only once.
    """
    words = split_words(texts)
    is_selected = np.zeros(1 << BUCKET_BITS, bool)
    is_selected[buckets] = True
    matches = [
        (word_ids << 32 | bucket_ids)[is_selected[bucket_ids]]
        for word_ids, bucket_ids in _hash_subwords(words.distinct)
    ]
    matches = np.sort(np.concatenate(matches))
    matches_per_word = np.bincount(matches >> 32, minlength=len(words.distinct))
    subwords_by_word = to_lists(
        np.searchsorted(buckets, matches & 0xFFFFFFFF),
        sizes_to_offsets(matches_per_word),
    )
    subwords = subwords_by_word.take(words.codes).flatten().to_numpy()
    text_indices = np.repeat(words.owners, matches_per_word[words.codes])
    packed_coords, counts = np.unique(text_indices << 32 | subwords, return_counts=True)
    rows = packed_coords >> 32
    return _SubwordMatrix(
        rows, packed_coords & 0xFFFFFFFF, counts / (words.counts[rows] + NEUTRAL_WORDS)
    )


def _extract_subword_features(buckets: np.ndarray, texts: pa.Array) -> pa.Array:
    features = _build_subword_matrix(buckets, texts)
    offsets = sizes_to_offsets(np.bincount(features.texts, minlength=len(texts)))
    list_arrays = [
        to_lists(features.subwords, offsets),
        to_lists(features.shares, offsets),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["subwords", "shares"])


def _count_buckets_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each bucket in a partition's harmless and toxic documents.

    Each word counts once per document. Repetition adds no evidence, whereas a stem shared by many
    distinct words is detectable even in a language with only two toxic documents.
    """
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = split_words(batch["text"][row_slice])
            doc_word_pairs, _ = np.unique(
                words.owners << 32 | words.codes, return_counts=True
            )
            labels = batch["label"][row_slice].to_numpy()[doc_word_pairs >> 32]
            vocab_size = len(words.distinct)
            doc_freqs = np.bincount(
                labels * vocab_size + (doc_word_pairs & 0xFFFFFFFF),
                minlength=2 * vocab_size,
            )
            doc_freqs = doc_freqs.astype(np.int32).reshape(2, vocab_size)
            for word_ids, bucket_ids in _hash_subwords(words.distinct):
                for label in (0, 1):
                    np.add.at(counts[label], bucket_ids, doc_freqs[label, word_ids])
    used_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": used_buckets,
            "harmless": counts[0, used_buckets],
            "toxic": counts[1, used_buckets],
        }
    )


def _select_toxic_subwords(
    sample_df: DataFrame, max_subwords: int, workspace: Workspace
) -> np.ndarray:
    """Select the buckets most associated with the toxic class by Dunning's log-likelihood ratio."""
    partial_counts_df = sample_df.mapInArrow(
        _count_buckets_by_class, "bucket long, harmless int, toxic int"
    )
    counts_df, metrics = workspace.store_measured(
        partial_counts_df.groupBy("bucket").agg(
            *alias_exprs(harmless="sum(harmless)", toxic="sum(toxic)")
        ),
        share="coalesce(sum(toxic) / sum(harmless + toxic), 0)",
    )
    toxic_share = double_literal(metrics["share"])

    def build_llr_term(count_col: str, expected_share: str) -> str:
        expected = f"(harmless + toxic) * ({expected_share})"
        return f"coalesce(2 * {count_col} * ln(try_divide({count_col}, {expected})), 0)"

    llr = expr(
        f"{build_llr_term('toxic', toxic_share)} + {build_llr_term('harmless', f'1 - {toxic_share}')}"
    )
    candidates_df = counts_df.filter(
        f"toxic * (1 - {toxic_share}) > 2 * harmless * {toxic_share}"
    )
    selected_df = (
        candidates_df.filter(llr >= MIN_EVIDENCE)
        .orderBy(llr.desc(), "bucket")
        .limit(max_subwords)
    )
    return np.array(sorted(row.bucket for row in selected_df.collect()), np.int64)


def _train(
    buckets: np.ndarray,
    features: _SubwordMatrix,
    labels: np.ndarray,
    sample: LabelledSample,
    dimensions: int,
) -> ToxicityModel:
    initial_params = {
        "embeddings": np.zeros((len(buckets), dimensions)),
        "weights": np.random.default_rng(0).normal(size=(dimensions, 2)),
        "bias": np.log(sample.class_sizes + _CLASS_PRIORS),
    }
    if len(set(labels)) < 2:
        return ToxicityModel(buckets, **initial_params)
    targets = np.eye(2)[labels]
    sample_weights = sample.weights(labels)[:, None]

    def compute_gradients(params: Parameters) -> Parameters:
        # Projecting before averaging gives the same logits from two columns instead of many.
        projected = params["embeddings"] @ params["weights"]
        logits = _sparse_dense_matmul(
            features.texts, features.subwords, features.shares, projected, len(labels)
        )
        errors = (_softmax(logits + params["bias"]) - targets) * sample_weights
        subword_grads = _sparse_dense_matmul(
            features.subwords, features.texts, features.shares, errors, len(buckets)
        )
        return {
            "embeddings": subword_grads @ params["weights"].T
            + _DECAY * params["embeddings"],
            "weights": params["embeddings"].T @ subword_grads
            + _DECAY * params["weights"],
            "bias": errors.sum(axis=0),
        }

    return ToxicityModel(
        buckets, **minimise(initial_params, compute_gradients, _STEPS, _RATE)
    )


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse (COO) matrix with ``num_rows`` rows by a dense matrix."""
    return np.column_stack(
        [
            np.bincount(rows, values * dense_col[columns], num_rows)
            for dense_col in dense.T
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
