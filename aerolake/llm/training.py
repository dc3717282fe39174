"""Shared training utilities: fold assignment, bounded labelled sampling and an optimiser."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32

from aerolake.functions.sql import alias_exprs
from aerolake.llm.frames import bounded_sample, uniform_draw
from aerolake.operators.stacking import union_by_name
from aerolake.sources.scratch import Workspace

Parameters = dict[str, np.ndarray]

_MOMENTUM, _MEMORY, _EPSILON = 0.9, 0.99, 1e-8


class LabelledSample(NamedTuple):
    """A sample of labelled training documents.

    Attributes:
        rows: the sampled ``doc_id``, ``label`` and ``text``.
        class_sizes: number of documents labelled 0 and 1 before sampling.
    """

    rows: DataFrame
    class_sizes: np.ndarray

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights that sum to 1 and restore the original class proportions."""
        return (
            self.class_sizes[labels]
            / np.bincount(labels)[labels]
            / self.class_sizes.sum()
        )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a row belongs to ``fold``, based on a deterministic hash of ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    workspace: Workspace,
) -> LabelledSample:
    """Sample up to ``max_rows / 2`` whole documents per class, downsampled to about ``max_bytes``.

    Labels other than 0 or 1 and labels with an unmatched ``doc_id`` are ignored. Only the sampled
    ids are broadcast, and only the sampled texts are shuffled.
    """
    valid_labels_df = labels.filter("label IN (0, 1)").selectExpr(
        "doc_id", "int(label) AS label"
    )
    matched_df, class_counts = workspace.store_measured(
        valid_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi"),
        zeros="count_if(label = 0)",
        ones="count_if(label = 1)",
    )
    sampled_labels_df = union_by_name(
        bounded_sample(matched_df.filter(f"label = {label}"), max_rows // 2)
        for label in (0, 1)
    )
    texts_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    sample_df, metrics = workspace.store_measured(
        texts_df.groupBy("doc_id", "label").agg(
            *alias_exprs(text="coalesce(max(text), '')")
        ),
        size="greatest(sum(octet_length(text)), 1)",
    )
    downsampled_df = sample_df.filter(
        uniform_draw("doc_id") < max_bytes / metrics["size"]
    )
    return LabelledSample(
        downsampled_df, np.array([class_counts["zeros"], class_counts["ones"]])
    )


def minimise(
    initial_params: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    learning_rate: float,
) -> Parameters:
    """Run Adam (Kingma and Ba 2015) with a learning rate that decays linearly to zero."""
    params = {name: value.copy() for name, value in initial_params.items()}
    first_moments = {
        name: np.zeros_like(value) for name, value in initial_params.items()
    }
    second_moments = {
        name: np.zeros_like(value) for name, value in initial_params.items()
    }
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - _MEMORY**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for name, grad in gradient_fn(params).items():
            first_moments[name] += (1 - _MOMENTUM) * (grad - first_moments[name])
            second_moments[name] += (1 - _MEMORY) * (grad**2 - second_moments[name])
            params[name] -= (
                step_size
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + _EPSILON)
            )
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
