"""Test the regression and its diagnostics against NumPy results on the full design matrix."""

import datetime
from statistics import NormalDist
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array, lit
from aerolake.regression import inference, queries, residuals
from aerolake.regression.classifier import label_flights, train_late_arrival
from aerolake.regression.design import (
    FEATURES,
    TARGET,
    select_complete_cases,
    is_up_to_month,
)
from aerolake.regression.grouped import fit_per_group
from aerolake.regression.least_squares import fit
from aerolake.regression.robust import huber_table
from tests.support import (
    make_airlines,
    make_airports,
    data_folder,
    make_flights,
    collect_sorted_rows,
    run_sql,
)

COMPLETE_CASE_FILTER = "cancelled = 0 AND COLUMNS('_delay$|^distance$') IS NOT NULL"


def close(expected):
    return pytest.approx(expected, rel=1e-7, abs=1e-7)


def fit_reference_ols(cases: pd.DataFrame):
    x = np.column_stack([np.ones(len(cases)), cases[list(FEATURES)]])
    y = cases[TARGET].to_numpy()
    coef, _, rank, _ = np.linalg.lstsq(x, y)
    e = y - x @ coef
    r2 = 1 - e.var() / y.var() if y.var() else None
    return SimpleNamespace(
        x=x, y=y, n=len(y), coef=coef, rank=rank, e=e, r2=r2, cases=cases
    )


def make_random_cases(n=120, **overrides):
    """Generate random flights; ``overrides`` sets columns or derives them from other columns."""
    rng = np.random.default_rng(3)
    cases = pd.DataFrame(rng.gamma(2, 20, size=(n, len(FEATURES))), columns=FEATURES)
    cases["distance"] *= 30
    cases[TARGET] = (
        4 + cases.drop(columns="distance").sum(axis=1) + 5 * rng.standard_t(2, n)
    )
    return cases.assign(**overrides)


def fit_cases(spark, cases):
    return fit(
        select_complete_cases(
            make_flights(spark, *cases.to_dict("records")), "record_id"
        )
    )


@pytest.fixture(scope="module", params=["generated", "odd_rows"])
def data_dir(request, spark, tmp_path_factory):
    """Provide the generated dataset or a small one with duplicates, nulls and invalid values."""
    if request.param == "generated":
        return data_folder("sf0.01")
    base_rows = make_random_cases(1200, month=np.arange(1200) % 13 + 1).to_dict(
        "records"
    )
    edge_cases = [
        {"cancelled": 1},
        {"cancelled": 2},
        {"weather_delay": None},
        {"arrival_delay": None},
        {"origin_airport": "lax "},
        {"departure_delay": -900, "arrival_delay": -700},
    ]
    on_time_rows = [
        {"month": n % 13, "departure_delay": -n % 9 - 8} for n in range(600)
    ]
    flights = make_flights(
        spark,
        *base_rows,
        *[base_rows[0]] * 600,
        *(base_rows[1] | edge_case for edge_case in edge_cases),
        *(flight | {"arrival_delay": 0, "distance": 500} for flight in on_time_rows),
    )
    folder = tmp_path_factory.mktemp("odd-rows")
    pq.write_table(flights.toArrow(), folder / "flights.parquet")
    pq.write_table(
        make_airlines(spark, "AA", "AA").toArrow(), folder / "airlines.parquet"
    )
    pq.write_table(make_airports(spark, "LAX").toArrow(), folder / "airports.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def truth(data_dir):
    cases = run_sql(
        f"FROM flights WHERE {COMPLETE_CASE_FILTER} ORDER BY record_id", data_dir
    )
    return fit_reference_ols(cases.to_pandas())


EDGE_CASE_DESIGNS = {
    "full_rank": {},
    "zero_feature": {"security_delay": 0.0},
    "constant_feature": {"distance": 733.1},
    "copied_feature": {"weather_delay": lambda cases: cases.airline_delay},
    "summed_features": {
        "departure_delay": lambda df: df.airline_delay + df.distance / 9 + 2
    },
}


@pytest.mark.parametrize("design", EDGE_CASE_DESIGNS)
def test_singular_designs_use_minimum_norm_solution(spark, design):
    cases = make_random_cases(**EDGE_CASE_DESIGNS[design])
    expected = fit_reference_ols(cases)
    model = fit_cases(spark, cases)
    table = inference.coefficient_table(model).toPandas()
    variance = expected.e @ expected.e / (expected.n - expected.rank)
    std_errors = np.sqrt(
        variance * (np.linalg.pinv(expected.x, rcond=1e-12) ** 2).sum(axis=1)
    )
    assert model.solution.rank == expected.rank
    assert list(table.coef) == close(expected.coef)
    assert list(table.std_err) == close(std_errors)
    summary = inference.fit_summary(model).first()
    assert (summary.condition_number is None) == (expected.rank < 8)


def test_fit_preserves_precision_with_large_offset(spark):
    shifted = fit_cases(
        spark, make_random_cases(weather_delay=lambda cases: cases.weather_delay + 1e8)
    )
    assert list(shifted.solution.coefficients[1:]) == close(
        fit_reference_ols(make_random_cases()).coef[1:]
    )


def nearly_exact(cases):
    noise = 1e-5 * np.random.default_rng(4).normal(size=len(cases))
    return 4 + cases[list(FEATURES)].sum(axis=1) + noise


def test_nearly_exact_fit_preserves_small_errors(spark):
    cases = make_random_cases(**{TARGET: nearly_exact})
    rmse = fit_reference_ols(cases).e.std()
    model = fit_cases(spark, cases)
    table = inference.coefficient_table(model).toPandas()
    assert table.rmse[0] == pytest.approx(rmse, rel=1e-6)
    assert (table.std_err > 0).all() and table.t_value.notna().all()
    grouped = fit_per_group(model.rows.withColumn("group", lit(1)), "group")
    assert grouped.first().rmse == pytest.approx(rmse, rel=1e-6)


def test_grouped_fit_preserves_precision_with_large_offset(spark):
    shifted = fit_cases(
        spark, make_random_cases(weather_delay=lambda cases: cases.weather_delay + 1e8)
    )
    actual = fit_per_group(shifted.rows.withColumn("group", lit(1)), "group").first()
    expected = fit_reference_ols(make_random_cases())
    assert actual[3:] == close((*expected.coef[1:], expected.e.std(), expected.r2))


def test_inference_matches_mllib(spark):
    model = fit_cases(spark, make_random_cases(40))
    vectors = model.rows.withColumn("features", array_to_vector(array(*FEATURES)))
    expected = LinearRegression(labelCol=TARGET, solver="normal").fit(vectors).summary
    table = inference.coefficient_table(model).toPandas()
    assert list(table.t_value) == close(np.roll(expected.tValues, 1))
    assert list(table.p_value) == pytest.approx(np.roll(expected.pValues, 1), abs=1e-10)
    # 2.036933 is the two-sided 5% critical value of Student's t with 32 degrees of freedom.
    assert list((table.ci_high - table.coef) / table.std_err) == pytest.approx(
        [2.036933] * 8
    )
    assert inference.fit_summary(model).first().adj_r2 == close(expected.r2adj)


def test_gold_regression_includes_duplicates_from_join_fanout(spark, data_dir):
    gold_sql = f"""
        SELECT flights.* FROM (FROM flights WHERE {COMPLETE_CASE_FILTER}) flights
        LEFT JOIN airlines ON airlines.iata_code = flights.airline
        LEFT JOIN airports origin ON origin.iata_code = origin_airport
        LEFT JOIN airports destination ON destination.iata_code = destination_airport
    """
    expected = fit_reference_ols(run_sql(gold_sql, data_dir).to_pandas())
    table = queries.delay_regression(spark, data_dir).toPandas()
    assert list(table.coef) == close(expected.coef)
    fit_metrics = list(table.loc[0, ["n_obs", "r2", "rmse"]])
    assert fit_metrics == close([expected.n, expected.r2, expected.e.std()])


def test_summary_and_metrics(spark, data_dir, truth):
    log_likelihood = truth.n * (np.log(NormalDist(0, truth.e.std()).pdf(0)) - 0.5)
    summary = queries.ols_summary(spark, data_dir).first()
    assert summary[:4] == close((truth.n, 7, truth.n - 8, truth.r2))
    assert summary.f_stat == close(truth.r2 / (1 - truth.r2) * (truth.n - 8) / 7)
    assert summary.aic == close(16 - 2 * log_likelihood)
    assert summary.bic == close(8 * np.log(truth.n) - 2 * log_likelihood)
    assert summary.condition_number == close(np.linalg.cond(truth.x))
    observed_and_fitted = np.concatenate([truth.y, truth.y - truth.e])
    expected = (
        truth.n,
        truth.e.std(),
        truth.r2,
        observed_and_fitted.min(),
        observed_and_fitted.max(),
    )
    assert tuple(queries.ols_metrics(spark, data_dir).first()) == close(expected)


def test_residuals_and_spread_match_reference(spark, data_dir, truth):
    actual = queries.ols_residuals(spark, data_dir).toPandas().sort_values("record_id")
    assert list(actual.residual) == close(truth.e)
    bands = (
        pd.Series(truth.e)
        .groupby((truth.y - truth.e) // 30 * 30)
        .agg(["count", "mean", "std"])
    )
    spread = (
        queries.residual_spread(spark, data_dir).toPandas().sort_values("band_start")
    )
    np.testing.assert_allclose(spread, bands.reset_index(), atol=1e-7)


def test_robust_standard_errors_match_sandwich_estimator(spark, data_dir, truth):
    influence = np.linalg.pinv(truth.x) * truth.e
    expected = np.sqrt((influence**2).sum(axis=1) * truth.n / (truth.n - 8))
    assert list(queries.ols_robust_errors(spark, data_dir).toPandas().std_err) == close(
        expected
    )


def test_omnibus_statistic_matches_published_example(spark):
    # The weights of eleven men, from Shapiro and Wilk (1965); their K-squared is 13.0343.
    weights = "148D, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236"
    df = spark.sql(f"SELECT posexplode(array({weights})) AS (record_id, y), 0D AS x")
    actual = residuals.residual_tests(fit(df, ["x"], "y")).first()
    assert (actual.omnibus, actual.omnibus_pvalue) == pytest.approx(
        (13.034263, 0.0014779), abs=1e-6
    )
    assert actual.jarque_bera == pytest.approx(6.982848, abs=1e-6)


def test_residual_sample_is_uniform_fixed_size_and_partition_independent(
    spark, data_dir, truth
):
    cases = queries.complete_cases(spark, data_dir)
    first, second = (
        residuals.residual_sample(fit(df), size=1000).toPandas()
        for df in (cases, cases.repartition(5))
    )
    assert set(first.record_id) == set(second.record_id)
    assert first.record_id.nunique() == len(first) == 1000
    assert np.mean(first.record_id < truth.cases.record_id.median()) == pytest.approx(
        0.5, abs=0.05
    )
    low_residual_ids = truth.cases.record_id[
        np.argsort(truth.e, kind="stable")[: truth.n // 2]
    ]
    assert first.record_id.isin(low_residual_ids).mean() == pytest.approx(0.5, abs=0.05)
    assert queries.residual_sample(spark, data_dir).count() == min(5000, truth.n)


def test_collinearity(spark, data_dir, truth):
    correlation = np.corrcoef(truth.x[:, 1:].T)
    for row in queries.feature_collinearity(spark, data_dir).collect():
        i = FEATURES.index(row.feature)
        j = FEATURES.index(row.other_feature)
        assert row[2:] == close((correlation[i, j], np.linalg.inv(correlation)[i, i]))
    cases = make_random_cases(
        **EDGE_CASE_DESIGNS["copied_feature"], **EDGE_CASE_DESIGNS["constant_feature"]
    )
    table = inference.collinearity(fit_cases(spark, cases))
    null_vif_features = set(collect_sorted_rows(table.where("vif IS NULL"), "feature"))
    assert null_vif_features == {("airline_delay",), ("weather_delay",), ("distance",)}
    assert table.where("correlation IS NULL").count() == 12


def test_per_airport_fits_match_reference(spark, data_dir, truth):
    groups = dict(list(truth.cases.groupby("origin_airport")))
    actual = queries.ols_by_airport(spark, data_dir).collect()
    assert {row[:2] for row in actual} == {
        (name, len(rows)) for name, rows in groups.items()
    }
    for row in actual:
        expected = fit_reference_ols(groups[row.origin_airport])
        assert row[2:] == (
            close((*expected.coef, expected.e.std(), expected.r2))
            if expected.n >= 30
            else (None,) * 10
        )


def test_constant_target_has_null_r2(spark):
    flights = make_flights(
        spark, *make_random_cases(arrival_delay=20.1).to_dict("records")
    )
    actual = fit_per_group(select_complete_cases(flights, "airline"), "airline").first()
    assert (actual.coef_const, actual.rmse, actual.r2) == (close(20.1), 0, None)


def test_holdout_months_are_excluded_from_training(spark, data_dir, truth):
    is_test = ((truth.cases.year == 2015) & (truth.cases.month > 9)).to_numpy()
    errors = truth.y - truth.x @ fit_reference_ols(truth.cases[~is_test]).coef
    for row in queries.ols_holdout(spark, data_dir).collect():
        split_mask = is_test == (row.split == "test")
        mse = np.mean(errors[split_mask] ** 2)
        r2 = 1 - mse / truth.y[split_mask].var()
        assert row[1:] == close(
            (split_mask.sum(), mse**0.5, abs(errors[split_mask]).mean(), r2)
        )


def test_empty_split_is_reported_with_null_metrics(spark):
    cases = select_complete_cases(
        make_flights(spark, *make_random_cases().to_dict("records")), "year"
    )
    errors = residuals.compute_holdout_errors(cases, "(year <= 2015)")
    assert collect_sorted_rows(errors.where("split = 'test'")) == [
        ("test", 0, None, None, None)
    ]


def fit_huber_irls(ols_fit):
    delta = 1.345 * ols_fit.e.std()
    coef = ols_fit.coef
    for _ in range(500):
        sqrt_weights = np.sqrt(
            delta / np.maximum(abs(ols_fit.y - ols_fit.x @ coef), delta)
        )
        coef = np.linalg.lstsq(
            ols_fit.x * sqrt_weights[:, None], ols_fit.y * sqrt_weights
        )[0]
    return coef


def test_huber_regression_matches_reference_irls(spark, data_dir, truth):
    table = queries.robust_delay_regression(spark, data_dir).toPandas()
    assert list(table.coef) == close(fit_huber_irls(truth))
    assert list(table.ols_coef) == close(truth.coef)
    assert table.delta[0] == close(1.345 * truth.e.std())


def test_huber_regression_handles_feature_nonzero_only_for_outliers(spark):
    cases = make_random_cases(security_delay=0.0, **EDGE_CASE_DESIGNS["copied_feature"])
    cases.loc[:2, "security_delay"] = [10.0, 11.0, 12.0]
    cases.loc[:2, TARGET] += [3000, -2000, 9000]
    table = huber_table(fit_cases(spark, cases)).toPandas()
    assert list(table.coef) == pytest.approx(
        fit_huber_irls(fit_reference_ols(cases)), abs=1e-5
    )


@pytest.mark.parametrize("n", [0, 1, 8])
def test_insufficient_rows_return_nulls_without_raising(spark, n):
    model = fit_cases(spark, make_random_cases(n))
    assert set(
        collect_sorted_rows(inference.coefficient_table(model), "n_obs", "p_value")
    ) == {(n, None)}
    assert collect_sorted_rows(
        inference.fit_summary(model), "n_obs", "f_stat", "aic"
    ) == [(n, None, None)]
    assert collect_sorted_rows(residuals.residual_tests(model)) == [(n, *[None] * 7)]
    assert residuals.error_metrics(model).first().rmse == (close(0) if n else None)
    assert (
        residuals.normal_plot(model).count()
        == residuals.residual_sample(model).count()
        == n
    )
    assert residuals.approximate_normal_plot(model).count() == (199 if n else 0)
    assert (huber_table(model).count(), inference.collinearity(model).count()) == (
        8,
        42,
    )


def test_classifier_halves_baseline_brier_score(spark, data_dir):
    scored = queries.late_arrival_classifier(spark, data_dir).toPandas()
    assert scored.probability.between(0, 1).all()
    assert np.mean(
        (scored.probability - scored.is_late) ** 2
    ) < 0.5 * scored.is_late.var(ddof=0)


@pytest.mark.parametrize("arrivals", [[], [0, 15], [0, 16]])
def test_classifier_returns_valid_probabilities_with_degenerate_training_data(
    spark, arrivals
):
    rows = [
        {"departure_delay": delay, "arrival_delay": delay, "distance": 100}
        for delay in arrivals
    ]
    outlier = {
        "month": 12,
        "departure_delay": 1e300,
        "arrival_delay": 0,
        "distance": -1e300,
    }
    flights = label_flights(make_flights(spark, *rows, outlier))
    probability_expr = train_late_arrival(
        flights.where(is_up_to_month(datetime.date(2015, 9, 1)))
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(flights, probability_expr)
    )
