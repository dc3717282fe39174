"""Ordinary least squares from sufficient statistics.

Spark sums the cross-products of every pair of variables, and the coefficients are solved from
those sums. MLlib does the same, but returns arbitrary coefficients and no standard errors when
features are collinear, as delay causes can easily be. This module returns the minimum-norm
solution for a singular design matrix.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame

from aerolake.functions.sql import double_literal, alias_exprs, quoted
from aerolake.regression.design import FEATURES, INTERCEPT, TARGET

COLLINEARITY_TOLERANCE = 1e-11
"""Eigenvalues of the feature correlation matrix at or below this are treated as zero."""

_ROUNDING_TOLERANCE = 64 * np.finfo(float).eps


def moment_sums(variables: Sequence[str], weight: str | None = None) -> list[Column]:
    """Build the aggregate expressions for :meth:`Moments.of`. Variables must not contain nulls."""
    terms = ["1D", *(f"double({quoted(name)})" for name in variables)]
    weight_sql = f"({weight}) * " if weight else ""
    products = (
        f"sum({weight_sql}{a} * {b})"
        for a, b in combinations_with_replacement(terms, 2)
    )
    varies = (f"min({term}) < max({term})" for term in terms[1:])
    return alias_exprs(
        n_obs="count(*)",
        products=f"array({', '.join(products)})",
        varies=f"array({', '.join(varies)})",
    )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a least-squares fit.

    Attributes:
        products: the cross-product (Gram) matrix of a column of ones followed by the variables.
        varies: for each variable, whether it takes more than one value.
        centred: the cross-product matrix of the mean-centred variables.
    """

    n: int
    products: np.ndarray
    varies: np.ndarray
    centred: np.ndarray

    @classmethod
    def of(cls, sums: Mapping) -> Self:
        """Build an instance from one row of :func:`moment_sums` aggregates."""
        size = len(sums["varies"]) + 1
        upper = np.zeros((size, size))
        if sums["n_obs"]:
            upper[np.triu_indices(size)] = sums["products"]
        products = upper + np.triu(upper, 1).T
        return cls.from_products(
            sums["n_obs"], products, np.array(sums["varies"], dtype=bool)
        )

    @classmethod
    def from_products(cls, n: int, products: np.ndarray, varies: np.ndarray) -> Self:
        sums = products[0, 1:]
        centred = products[1:, 1:] - np.outer(sums, sums) / (products[0, 0] or 1)
        return cls(n, products, varies, centred * np.outer(varies, varies))

    @property
    def means(self) -> np.ndarray:
        return self.products[0, 1:] / self.products[0, 0]

    @property
    def has_lost_digits(self) -> bool:
        """Whether centring lost precision because a variable's mean is large for its spread."""
        has_low_variance = np.diag(self.centred) < 1e-4 * np.diag(self.products)[1:]
        return bool((has_low_variance & self.varies).any())

    def transformed(self, matrix: np.ndarray, offsets: np.ndarray) -> Self:
        """Return the moments of ``matrix @ variables + offsets``."""
        affine = np.eye(len(offsets) + 1)
        affine[1:] = np.column_stack([offsets, matrix])
        centred = matrix @ self.centred @ matrix.T
        return Moments(
            self.n, affine @ self.products @ affine.T, np.diag(centred) > 0, centred
        )

    def pick(self, indices: Sequence[int]) -> Self:
        """Return the moments of the variables at ``indices``, in the given order."""
        indices, gram_idx = list(indices), [0, *(i + 1 for i in indices)]
        products = self.products[gram_idx][:, gram_idx]
        centred = self.centred[indices][:, indices]
        return Moments(self.n, products, self.varies[indices], centred)


@dataclass(frozen=True)
class Solution:
    """A least-squares solution with the intercept first. Estimates are NaN for empty input.

    Attributes:
        inverse: the pseudo-inverse of the design's Gram matrix.
        tss: the centred total sum of squares.
        unexplained: ``tss`` minus the explained sum of squares. Cancellation limits its accuracy
            to about 1e-13 of ``tss``; use :attr:`FittedModel.rss` for the precise value.
    """

    coefficients: np.ndarray
    inverse: np.ndarray
    rank: int
    unexplained: np.float64
    tss: np.float64


def solve(moments: Moments) -> Solution:
    """Regress the last variable on an intercept and all the others."""
    n_coefs = len(moments.varies)
    if not moments.n:
        nan_matrix = np.full((n_coefs, n_coefs), np.nan)
        return Solution(
            nan_matrix[0], nan_matrix, 0, nan_matrix[0, 0], nan_matrix[0, 0]
        )

    # Centre and scale first so that collinearity detection is independent of the feature units.
    centred, means = moments.centred, moments.means
    scale = np.sqrt(np.diag(centred)[:-1].clip(0))
    varying = np.flatnonzero(scale)
    correlation = centred[np.ix_(varying, varying)] / np.outer(
        scale[varying], scale[varying]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    basis = np.zeros((n_coefs - 1, len(varying)))
    basis[varying] = eigenvectors / scale[varying, None]
    is_nonzero = eigenvalues > COLLINEARITY_TOLERANCE
    slope_inverse = (basis[:, is_nonzero] / eigenvalues[is_nonzero]) @ basis[
        :, is_nonzero
    ].T
    slopes = slope_inverse @ centred[:-1, -1]

    uncentre = np.vstack([-means[:-1], np.eye(n_coefs - 1)])
    coefficients = uncentre @ slopes
    coefficients[0] += means[-1]
    inverse = uncentre @ slope_inverse @ uncentre.T
    inverse[0, 0] += 1 / moments.products[0, 0]

    # Project out the null space, which does not affect predictions, for the minimum-norm solution.
    null_space = uncentre @ np.hstack(
        [basis[:, ~is_nonzero], np.eye(n_coefs - 1)[:, scale == 0]]
    )
    projection = np.eye(n_coefs) - null_space @ np.linalg.solve(
        null_space.T @ null_space, null_space.T
    )

    tss = centred[-1, -1]
    return Solution(
        coefficients=projection @ coefficients,
        inverse=projection @ inverse @ projection,
        rank=1 + int(is_nonzero.sum()),
        unexplained=np.maximum(tss - slopes @ centred[:-1, -1], 0),
        tss=tss,
    )


@dataclass(frozen=True)
class FittedModel:
    """A fitted least-squares model and its training data."""

    rows: DataFrame
    features: Sequence[str]
    target: str
    moments: Moments
    solution: Solution

    @property
    def n(self) -> int:
        return self.moments.n

    @property
    def coefficients(self) -> dict[str, float]:
        return dict(
            zip((INTERCEPT, *self.features), self.solution.coefficients, strict=True)
        )

    @cached_property
    def rss(self) -> np.float64:
        """The residual sum of squares, computed in an extra pass; NaN for empty input."""
        if 0 < self.n == self.solution.rank:
            return np.float64(0)
        (total,) = self.residuals().selectExpr("sum(residual * residual)").first()
        return np.float64(total)

    @property
    def has_residuals(self) -> bool:
        """Whether the residuals exceed the floating-point rounding error of the model terms."""
        scale = np.append(self.solution.coefficients, 1) ** 2 @ np.diag(
            self.moments.products
        )
        return bool(
            self.n > self.solution.rank and self.rss > _ROUNDING_TOLERANCE**2 * scale
        )

    def residuals(self, df: DataFrame | None = None) -> DataFrame:
        """Add ``fitted`` and ``residual`` columns to ``df`` (the training data by default)."""
        df = self.rows if df is None else df
        fitted_df = df.selectExpr(
            "*", f"{build_prediction_sql(self.coefficients)} AS fitted"
        )
        return fitted_df.selectExpr("*", f"{quoted(self.target)} - fitted AS residual")


def fit(
    df: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET
) -> FittedModel:
    """Fit ordinary least squares with an intercept. The features and target must be non-null."""
    variables = [*features, target]
    agg_exprs = moment_sums(variables)
    moments = Moments.of(df.agg(*agg_exprs).first())
    if moments.has_lost_digits:
        means = zip(variables, moments.means, strict=True)
        deviations = {
            name: f"{quoted(name)} - {double_literal(mean)}" for name, mean in means
        }
        centred_moments = Moments.of(
            df.select(*alias_exprs(**deviations)).agg(*agg_exprs).first()
        )
        moments = replace(moments, centred=centred_moments.centred)
    return FittedModel(df, features, target, moments, solve(moments))


def build_prediction_sql(coefficients: Mapping[str, float | None]) -> str:
    """Build SQL for a linear model's prediction; null if the model had no training rows."""
    if any(finite_or_none(value) is None for value in coefficients.values()):
        return "double(NULL)"
    terms = (
        double_literal(value) + ("" if name == INTERCEPT else f" * {quoted(name)}")
        for name, value in coefficients.items()
    )
    return f"({' + '.join(terms)})"


def finite_or_none(value: float | None) -> float | None:
    """Return the value as a Python float, or None if it is missing, NaN or infinite."""
    return float(value) if value is not None and np.isfinite(value) else None
