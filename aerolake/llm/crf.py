"""A linear-chain conditional random field with binary labels (Lafferty et al. 2001)."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from aerolake.llm.training import Parameters, minimise

Item = Sequence[str]
"""The names of the active features for one element of a chain."""

_PIECE_LENGTH = 48
_STEPS, _RATE, _DECAY = 120, 0.3, 3e-5


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF that scores a label sequence as the sum of emission and transition scores.

    Attributes:
        weights: each feature's contribution to the score when its item is labelled true.
        transitions: the score of each pair of adjacent labels, indexed ``[previous][next]``.
    """

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, chain: Iterable[Item]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        emissions = [
            sum(self.weights.get(name, 0.0) for name in item) for item in chain
        ]
        if not emissions:
            return []
        score_false = 0.0
        score_true = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            best_false = max(
                (score_false + false_to_false, False),
                (score_true + true_to_false, True),
            )
            best_true = max(
                (score_false + false_to_true, False), (score_true + true_to_true, True)
            )
            backpointers.append((best_false[1], best_true[1]))
            score_false = best_false[0]
            score_true = best_true[0] + emission
        labels = [score_true >= score_false]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(chains: Iterable[Sequence[tuple[Item, bool]]]) -> LinearChainCRF:
    """Fit a CRF by L2-regularised maximum likelihood. With no data, it predicts all labels true.

    Long chains are split into chunks so that they all fit in one array with little padding.
    """
    chunks = [chunk for chain in chains for chunk in batched(chain, _PIECE_LENGTH)]
    shape = (len(chunks), _PIECE_LENGTH)
    mask = np.zeros(shape, bool)
    labels = np.zeros(shape, np.int64)
    feature_index: dict[str, int] = {}
    item_ids, feature_ids = [], []
    for row, chunk in enumerate(chunks):
        for pos, (item, label) in enumerate(chunk):
            mask[row, pos], labels[row, pos] = True, label
            item_ids += [row * _PIECE_LENGTH + pos] * len(item)
            feature_ids += [
                feature_index.setdefault(name, len(feature_index)) for name in item
            ]
    item_ids, feature_ids = np.array(item_ids, np.int64), np.array(
        feature_ids, np.int64
    )
    transition_ids = (2 * labels[:, :-1] + labels[:, 1:])[mask[:, 1:]]
    observed_transitions = np.bincount(transition_ids, minlength=4).reshape(2, 2)
    num_items = max(mask.sum(), 1)

    def compute_gradient(params: Parameters) -> Parameters:
        emissions = np.bincount(
            item_ids, params["weights"][feature_ids], mask.size
        ).reshape(shape)
        marginals, expected_transitions = compute_marginals(
            emissions, mask, params["transitions"]
        )
        grads = {
            "weights": np.bincount(
                feature_ids, (marginals - labels).ravel()[item_ids], len(feature_index)
            ),
            "transitions": expected_transitions - observed_transitions,
        }
        return {
            name: grad / num_items + _DECAY * params[name]
            for name, grad in grads.items()
        }

    initial_params = {
        "weights": np.zeros(len(feature_index)),
        "transitions": np.zeros((2, 2)),
    }
    fitted = minimise(initial_params, compute_gradient, _STEPS, _RATE)
    weights = dict(zip(feature_index, fitted["weights"].tolist(), strict=True))
    return LinearChainCRF(weights, fitted["transitions"].tolist())


def compute_marginals(
    emissions: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each item's P(true) and the expected transition counts using forward-backward.

    Each row of ``emissions`` is one chain, right-padded where ``mask`` is false.
    """
    label_scores = np.stack([np.zeros_like(emissions), emissions], axis=2).astype(float)
    forward = label_scores.copy()
    backward = np.zeros_like(label_scores)
    for pos in range(1, emissions.shape[1]):
        path_scores = forward[:, pos - 1, :, None] + transitions
        forward[:, pos] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for pos in range(emissions.shape[1] - 1, 0, -1):
        path_scores = (
            transitions + (label_scores[:, pos] + backward[:, pos])[:, None, :]
        )
        log_beta = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
        backward[:, pos - 1] = log_beta * mask[:, pos, None]

    log_z = np.logaddexp.reduce(forward[:, :1] + backward[:, :1], axis=2, keepdims=True)
    prefix_scores = (forward - log_z)[:, :-1][mask[:, 1:]]
    suffix_scores = (label_scores + backward)[:, 1:][mask[:, 1:]]
    expected_transitions = np.exp(
        prefix_scores[:, :, None] + transitions + suffix_scores[:, None, :]
    ).sum(axis=0)
    return (
        np.exp(np.where(mask, (forward + backward - log_z)[:, :, 1], -np.inf)),
        expected_transitions,
    )
