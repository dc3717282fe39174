"""Fit one regression per group without shuffling a group's rows into a single partition."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from aerolake.functions.sql import schema_to_ddl, alias_exprs, quoted
from aerolake.operators.joins import lookup_join
from aerolake.regression.design import FEATURES, INTERCEPT, TARGET
from aerolake.regression.least_squares import Moments, moment_sums, solve
from aerolake.schemas import Schema
from aerolake.sources.scratch import materialize


def fit_per_group(
    df: DataFrame,
    key: str,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    min_rows: int = 30,
) -> DataFrame:
    """Return the row count, coefficients, RMSE and R-squared of each group.

    Groups with fewer than ``min_rows`` rows report only the count.

    Map-side aggregation avoids data skew: even a hub with a third of all flights reaches the
    solver as one small row of sums. The first pass computes each group's means and initial slopes.
    The second regresses the resulting residuals on the centred features, which avoids the loss of
    precision caused by a large offset or a near-perfect fit.
    """
    variables = [*features, target]
    stat_cols = [*(f"coef_{name}" for name in (INTERCEPT, *features)), "rmse", "r2"]

    def fit_initial(sums: dict) -> list:
        moments = Moments.of(sums)
        return [moments.means, solve(moments).coefficients[1:], moments.varies[-1]]

    def refine_fit(sums: dict) -> list:
        if sums["n_obs"] < min_rows:
            return [sums["n_obs"], *[np.nan] * len(stat_cols)]
        centred_moments = Moments.of(sums)
        to_target = np.eye(len(variables))
        to_target[-1, :-1] = sums["_slopes"]
        solution = solve(centred_moments.transformed(to_target, sums["_means"]))
        rss = solve(centred_moments).unexplained
        r2 = 1 - rss / solution.tss if sums["_varies"] else np.nan
        return [sums["n_obs"], *solution.coefficients, np.sqrt(rss / sums["n_obs"]), r2]

    initial_schema = {
        "_means": "array<double>",
        "_slopes": "array<double>",
        "_varies": "boolean",
    }
    raw_sums = df.groupBy(key).agg(*moment_sums(variables))
    initial_fits = materialize(
        _map_group_sums(raw_sums, key, fit_initial, initial_schema), "draft-fits"
    )
    centred_exprs = {
        name: f"({quoted(name)} - _means[{i}])" for i, name in enumerate(variables)
    }
    fitted_terms = (
        f"_slopes[{i}] * {centred_exprs[name]}" for i, name in enumerate(features)
    )
    centred_exprs[target] = " - ".join([centred_exprs[target], *fitted_terms])
    centred_sums = (
        lookup_join(df, initial_fits, {key: key}, "inner", match_nulls=True)
        .select(key, *alias_exprs(**centred_exprs))
        .groupBy(key)
        .agg(*moment_sums(variables))
    )
    joined_df = lookup_join(
        centred_sums, initial_fits, {key: key}, "inner", match_nulls=True
    )
    return _map_group_sums(
        joined_df,
        key,
        refine_fit,
        {"n_obs": "bigint", **dict.fromkeys(stat_cols, "double")},
    )


def _map_group_sums(
    sums_df: DataFrame, key: str, func: Callable[[dict], list], schema: Schema
) -> DataFrame:
    """Apply ``func`` to each group's sums, returning the key and the columns in ``schema``."""

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = pd.DataFrame(
                map(func, batch.to_dict("records")), columns=list(schema)
            )
            yield batch[[key]].join(results)

    return sums_df.mapInPandas(
        map_batches, schema_to_ddl({key: dict(sums_df.dtypes)[key], **schema})
    )
