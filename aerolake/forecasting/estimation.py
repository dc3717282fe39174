"""Executor-side model fitting: vectorized least squares over many short time series.

A candidate pairs one series with one model form. Arrays have the axes (month or parameter, trial,
candidate), so a single NumPy call advances a thousand fits by one month. Each candidate's result
is independent of the other candidates in its batch.
"""

import copy
from collections.abc import Iterator
from types import SimpleNamespace
from typing import Self

import numpy as np
import pandas as pd

from aerolake.forecasting.family import Family
from aerolake.forecasting.profiles import VARIANCE_EPSILON

ESTIMATES = {
    "parameters": "map<string,double>",
    "aicc": "double",
    "path": "array<double>",
    "deviations": "array<double>",
}
"""Columns added by estimation: ``path`` is the forecast and ``deviations`` its standard errors."""

TOLERANCE = 1e-7
"""A fit converges when its relative loss reduction stays below this for consecutive iterations."""

MONTHS_PER_CHUNK = 100_000

_CONVERGENCE_STEPS = 3
_STEPS_BEFORE_FAILING = 500
_FINITE_DIFF_STEP = 1e-6
_DAMPING_TRIALS = np.array([[0.03], [0.3], [3.0], [30.0]])


def estimate(
    candidates: pd.DataFrame, family: Family, horizon: int, tolerance: float = TOLERANCE
) -> pd.DataFrame:
    """Fit one or more candidates and return them with the :data:`ESTIMATES` columns added.

    ``aicc`` is NaN for failed fits: those that do not converge or have a non-finite forecast.
    """
    with np.errstate(all="ignore"):
        chunks = _chunk_by_length(candidates)
        return pd.concat(
            _estimate_chunk(chunk, family, horizon, tolerance) for chunk in chunks
        )


def _estimate_chunk(
    chunk: pd.DataFrame, family: Family, horizon: int, tolerance: float
) -> pd.DataFrame:
    batch = _CandidateBatch(chunk, family, horizon)
    parameters, sse = batch.fit(tolerance)
    forecast, unit_stderr = batch.project(parameters)
    scale, n_obs, n_params = (
        chunk[name].to_numpy() for name in ("scale", "scored", "size")
    )
    # Floor the variance so that exact fits tie on likelihood and AICc selects the simplest.
    variance = np.maximum(sse / n_obs, VARIANCE_EPSILON) * scale**2
    penalty = 2 * (n_params + 1) * n_obs / (n_obs - n_params - 2)
    aicc = n_obs * (np.log(2 * np.pi * variance) + 1) + penalty
    return chunk.assign(
        parameters=[
            {
                name: value
                for name, value, is_free in zip(family.parameters, values, free)
                if is_free
            }
            for values, free in zip(parameters.T.tolist(), chunk["free"], strict=True)
        ],
        aicc=np.where(np.isfinite(aicc + forecast + unit_stderr).all(0), aicc, np.nan),
        path=list((forecast * scale).T),
        deviations=list((unit_stderr * scale * np.sqrt(sse / (n_obs - n_params))).T),
    )


def _chunk_by_length(candidates: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Yield chunks of similar-length series to limit padding, sized to bound task memory."""
    for _, bucket in candidates.groupby(candidates["n"].to_numpy() // 64):
        size = max(1, MONTHS_PER_CHUNK // bucket["n"].max())
        yield from (
            bucket.iloc[start : start + size] for start in range(0, len(bucket), size)
        )


class _CandidateBatch:
    def __init__(self, chunk: pd.DataFrame, family: Family, horizon: int) -> None:
        def get_column(name: str) -> np.ndarray:
            return np.ascontiguousarray(np.array(chunk[name].tolist()).T)

        self.family, self.horizon = family, horizon
        self.form = SimpleNamespace(
            **{name: get_column(name) for name in family.inputs}
        )
        self.n = get_column("n")
        self.relative = get_column("relative_errors")
        self.start = get_column("start")
        self.free = get_column("free")
        self.low = np.where(
            self.free, [[p.low] for p in family.parameters.values()], self.start
        )
        self.high = np.where(
            self.free, [[p.high] for p in family.parameters.values()], self.start
        )

        self.month = np.arange(self.n.max() + horizon)[:, None, None]
        self.known = self.month < self.n
        self.scored = (self.known & (self.month >= get_column("warm_up")))[:-horizon]
        self.values = np.zeros(self.known.shape)
        self.values.T[self.known.T] = np.concatenate(chunk["y"].tolist())

    def fit(self, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
        """Run bounded Levenberg-Marquardt and return parameters and sums of squared errors (SSE).

        Converged candidates are dropped from the active set. The SSE is NaN without convergence.
        """
        params = self.start.copy()
        sse = np.full(len(self.n), np.nan)
        active_batch = self
        indices = np.arange(len(self.n))
        damping = np.full(len(indices), 0.1)
        stall_count = np.zeros(len(indices), int)
        for _ in range(_STEPS_BEFORE_FAILING):
            params[:, indices], damping, prev_loss, loss = active_batch._step(
                params[:, indices], damping
            )
            has_improved = prev_loss - loss > tolerance * (prev_loss + VARIANCE_EPSILON)
            stall_count = np.where(has_improved, 0, stall_count + 1)
            if not (active := stall_count < _CONVERGENCE_STEPS).all():
                sse[indices[~active]] = loss[~active]
                indices = indices[active]
                damping = damping[active]
                stall_count = stall_count[active]
                active_batch = active_batch._only(active)
            if not len(indices):
                break
        return params, sse

    def project(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each month's forecast and its standard error, assuming unit error variance.

        Trial 0 is the point forecast. Trial j perturbs the error j months ahead to measure its
        impulse response in later months. The forecast variance sums the variances of all responses.
        """
        trial = np.arange(self.horizon + 1)[:, None]
        shocks = _FINITE_DIFF_STEP * (self.month == self.n + trial - 1)
        predictions = self._predict(
            np.repeat(parameters[:, None], len(trial), axis=1), shocks
        )
        scales = np.broadcast_to(self._error_sizes(predictions), predictions.shape)
        future_idx = (self.n + trial[:-1])[:, None]
        paths, scales = (
            np.take_along_axis(arr, future_idx, 0) for arr in (predictions, scales)
        )
        responses = (paths[:, 1:] - paths[:, :1]) / _FINITE_DIFF_STEP + np.eye(
            self.horizon
        )[..., None]
        return paths[:, 0], np.linalg.norm(responses * scales[:, 0], axis=1)

    def _only(self, mask: np.ndarray) -> Self:
        subset = copy.copy(self)
        for name in ("n", "relative", "low", "high", "known", "scored", "values"):
            setattr(subset, name, getattr(self, name).compress(mask, axis=-1))
        inputs = vars(self.form).items()
        subset.form = SimpleNamespace(
            **{name: x.compress(mask, axis=-1) for name, x in inputs}
        )
        return subset

    def _step(self, params: np.ndarray, damping: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run one iteration and return the new parameters, new damping, old loss and new loss."""
        dampings = _DAMPING_TRIALS * damping
        indices = np.arange(len(damping))
        loss, trials = self._trial_steps(params, dampings)
        trial_losses = np.fmin((self._residuals(trials) ** 2).sum(0), np.inf)
        best = trial_losses.argmin(0)
        has_improved = trial_losses[best, indices] < loss
        return (
            np.where(has_improved, trials[:, best, indices], params),
            np.where(has_improved, dampings[best, indices], 100 * dampings[-1]).clip(
                1e-8, 1e8
            ),
            loss,
            np.where(has_improved, trial_losses[best, indices], loss),
        )

    def _trial_steps(
        self, params: np.ndarray, dampings: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the current loss and the parameters after a Gauss-Newton step for each damping."""
        n_params = len(params)
        perturbed = self._residuals(
            params[:, None]
            + _FINITE_DIFF_STEP * np.eye(n_params, n_params + 1, 1)[..., None]
        )
        residuals = perturbed[:, 0]
        jacobian = (perturbed[:, 1:] - perturbed[:, :1]) / _FINITE_DIFF_STEP
        neg_gradient = -np.einsum("mpc,mc->pc", jacobian, residuals)
        is_free = np.where(neg_gradient > 0, params < self.high, params > self.low)
        scale = is_free / (np.linalg.norm(jacobian, axis=0) + 1e-9)
        hessian = np.nan_to_num(
            np.einsum("mpc,mqc->pqc", jacobian, jacobian) * scale * scale[:, None]
        )
        damped_hessians = hessian.T + dampings[..., None, None] * np.eye(n_params)
        steps = (
            np.linalg.solve(damped_hessians, (neg_gradient * scale).T[..., None])[
                ..., 0
            ]
            * scale.T
        )
        trials = np.clip(params.T + steps, self.low.T, self.high.T)
        return (residuals**2).sum(0), np.ascontiguousarray(trials.transpose(2, 0, 1))

    def _residuals(self, parameters: np.ndarray) -> np.ndarray:
        predictions = self._predict(parameters, np.zeros(len(self.scored)))
        errors = self.values[: len(self.scored)] - predictions
        return np.where(self.scored, errors / self._error_sizes(predictions), 0)

    def _error_sizes(self, predictions: np.ndarray) -> np.ndarray | float:
        """Return error scales, normalized by the geometric mean to keep likelihoods comparable."""
        if not self.relative.any():
            return 1.0
        log_predictions = np.log(
            np.where(self.scored, predictions[: len(self.scored)], 1)
        )
        geometric_mean = np.exp(log_predictions.sum(0) / self.scored.sum(0))
        return np.where(self.relative, np.abs(predictions) / geometric_mean, 1)

    def _predict(self, parameters: np.ndarray, future_errors: np.ndarray) -> np.ndarray:
        """Predict one month per entry of ``future_errors``, using them after a series ends."""
        named_params = SimpleNamespace(
            **dict(zip(self.family.parameters, parameters, strict=True))
        )
        recursion = self.family.recursion(named_params, self.form)
        predictions = []
        error = None
        for month, future_error in enumerate(future_errors):
            predictions.append(recursion.send(error))
            error = np.where(
                self.known[month], self.values[month] - predictions[-1], future_error
            )
        return np.array(predictions)
