"""A quality classifier using attention-based multiple-instance learning (Ilse et al. 2018).

Labels are per document, but quality problems may be confined to a few passages. Each passage is
encoded by a dense layer, gated attention assigns the passages weights, and the weighted mean of
their encodings is scored. The model is trained end to end on the document labels.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aerolake.llm.arrays import (
    apply_in_slices,
    sizes_to_offsets,
    get_segment_ids,
    get_segment_positions,
    to_binaries,
    to_bytes,
    to_lists,
)
from aerolake.llm.passages import FEATURES, extract_passage_features
from aerolake.llm.training import (
    LabelledSample,
    Parameters,
    sample_labelled_docs,
    minimise,
    sigmoid,
)
from aerolake.sources.scratch import Workspace

ENCODING_SIZE = 32
ATTENTION_SIZE = 16

_STEPS = 800
_DOCUMENTS_PER_STEP = 64
_RATE = 0.02
_DECAY = 1e-4


class _Activations(NamedTuple):
    """Forward-pass outputs. ``pooled`` and ``scores`` are per document, the rest per passage."""

    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Weights of the passage encoder, the gated attention and the output layer."""

    parameters: Parameters

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        return pa.array(
            _forward(self.parameters, *extract_passage_features(texts)).scores
        )

    def attention(self, texts: pa.Array) -> pa.Array:
        """Return each text's attention weights in passage order; they sum to 1."""
        features, passage_counts = extract_passage_features(texts)
        return to_lists(
            _forward(self.parameters, features, passage_counts).attention,
            sizes_to_offsets(passage_counts),
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_bytes: int = 32 << 20
) -> QualityModel:
    """Train on the ``docs`` that ``labels`` (``doc_id``, ``label``) marks good (1) or bad (0).

    Unless both classes are present, the model predicts a constant: 0.5 if there are no labels.

    Args:
        max_rows: the maximum number of training rows, split evenly between the classes.
        max_bytes: the maximum size of the sampled text; its features take about twice as much.
    """
    with Workspace(docs.sparkSession, "quality") as workspace:
        sample = sample_labelled_docs(docs, labels, max_rows, max_bytes, workspace)
        packed = apply_in_slices(_extract_packed_features, "binary", col("text"))
        examples = sample.rows.select(
            "doc_id", "label", packed.alias("features")
        ).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    data, offsets = to_bytes(examples["features"].combine_chunks())
    features = data.view(np.float32).reshape(-1, FEATURES)
    passage_counts = np.diff(offsets) // (FEATURES * features.itemsize)
    return _train(features, passage_counts, examples["label"].to_numpy(), sample)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality.

    No other column is read. Null and empty texts are scored as one empty passage. Every row is
    scored independently, including duplicates.
    """
    return docs.withColumn(
        "score", apply_in_slices(model.scores, "double", col("text"))
    )


def with_attention(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``attention``, the weight of each passage in the document's score."""
    return docs.withColumn(
        "attention", apply_in_slices(model.attention, "array<double>", col("text"))
    )


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    features, passage_counts = extract_passage_features(texts)
    return to_binaries(features.ravel(), sizes_to_offsets(passage_counts) * FEATURES)


def _forward(
    params: Parameters, features: np.ndarray, passage_counts: np.ndarray
) -> _Activations:
    offsets = sizes_to_offsets(passage_counts)[:-1]
    doc_indices = get_segment_ids(passage_counts)
    encodings = np.tanh(features @ params["encoder"] + params["encoder_bias"])
    contents = np.tanh(encodings @ params["content"])
    gates = sigmoid(encodings @ params["gate"])
    logits = (contents * gates) @ params["attention"]
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, offsets)[doc_indices])
    attention = exp_logits / np.add.reduceat(exp_logits, offsets)[doc_indices]
    pooled = np.add.reduceat(attention[:, None] * encodings, offsets)
    scores = sigmoid(pooled @ params["output"] + params["output_bias"])
    return _Activations(encodings, contents, gates, attention, pooled, scores)


def _compute_gradient(
    params: Parameters,
    features: np.ndarray,
    passage_counts: np.ndarray,
    labels: np.ndarray,
) -> Parameters:
    """Compute the gradient of the mean log loss by backpropagation."""
    activations = _forward(params, features, passage_counts)
    doc_indices = get_segment_ids(passage_counts)
    errors = (activations.scores - labels) / len(labels)
    weighted_errors = errors[doc_indices] * activations.attention
    grad_logits = weighted_errors * (
        (activations.encodings - activations.pooled[doc_indices]) @ params["output"]
    )
    grad_gated = np.outer(grad_logits, params["attention"])
    grad_contents = grad_gated * activations.gates * (1 - activations.contents**2)
    grad_gates = (
        grad_gated * activations.contents * activations.gates * (1 - activations.gates)
    )
    grad_encodings = (1 - activations.encodings**2) * (
        np.outer(weighted_errors, params["output"])
        + grad_contents @ params["content"].T
        + grad_gates @ params["gate"].T
    )
    return {
        "encoder": features.T @ grad_encodings,
        "encoder_bias": grad_encodings.sum(axis=0),
        "content": activations.encodings.T @ grad_contents,
        "gate": activations.encodings.T @ grad_gates,
        "attention": grad_logits @ (activations.contents * activations.gates),
        "output": errors @ activations.pooled,
        "output_bias": errors.sum(keepdims=True),
    }


def _init_parameters(rng: np.random.Generator, class_sizes: np.ndarray) -> Parameters:
    """Initialise the weights so that every text scores the smoothed positive-class prior."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return {
        "encoder": init_weights(FEATURES, ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": init_weights(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": init_weights(ENCODING_SIZE, ATTENTION_SIZE),
        "attention": init_weights(ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "output_bias": np.diff(np.log(class_sizes + 1)),
    }


def _train(
    features: np.ndarray,
    passage_counts: np.ndarray,
    labels: np.ndarray,
    sample: LabelledSample,
) -> QualityModel:
    rng = np.random.default_rng(0)
    initial_params = _init_parameters(rng, sample.class_sizes)
    if len(set(labels)) < 2:
        return QualityModel(initial_params)
    offsets = sizes_to_offsets(passage_counts)
    sample_weights = sample.weights(labels)

    def compute_batch_gradient(params: Parameters) -> Parameters:
        batch = rng.choice(len(labels), _DOCUMENTS_PER_STEP, p=sample_weights)
        rows = np.repeat(offsets[batch], passage_counts[batch]) + get_segment_positions(
            passage_counts[batch]
        )
        grads = _compute_gradient(
            params, features[rows], passage_counts[batch], labels[batch]
        )
        return {name: grad + _DECAY * params[name] for name, grad in grads.items()}

    return QualityModel(minimise(initial_params, compute_batch_gradient, _STEPS, _RATE))
