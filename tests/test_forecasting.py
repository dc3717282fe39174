"""Tests for forecasts on synthetic series and forecast accuracy on holdout months."""

import datetime
import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from aerolake.forecasting import estimation, queries, selection
from aerolake.forecasting.arima import ARIMA
from aerolake.forecasting.backtest import backtest
from aerolake.forecasting.ets import ETS
from aerolake.forecasting.profiles import profile_series
from aerolake.forecasting.selection import forecast, select_models
from aerolake.forecasting.series import Schedule, fill_gaps, monthly_counts
from aerolake.sources.tables import create_local_df, read_table
from tests.support import make_flights, collect_sorted_rows, run_sql

SCHEDULE = Schedule(datetime.date(2015, 9, 1))
MODELS = ("ets", "arima", "theta")


def make_seasonal_series(months):
    return 500 + 2 * months + 100 * np.sin(2 * np.pi * months / 12)


def make_autoregressive_series(noise, phi):
    values = [0.0]
    for shock in noise:
        values.append(phi * values[-1] + shock)
    return 100 + np.array(values[1:])


_NOISE = np.random.default_rng(4).normal(size=300)
SERIES = {
    "constant": np.full(9, 7.0),
    "long_constant": np.full(33, 1.0),
    "line": 10 + 3 * np.arange(9.0),
    "long_line": 1 + np.arange(33.0),
    "faint_line": 1e7 + np.arange(12.0),
    "seasonal": make_seasonal_series(np.arange(57)) + 3 * _NOISE[:57],
    "young_seasonal": make_seasonal_series(np.arange(23)),
    "noise": 100 + 5 * _NOISE,
    "autoregression": make_autoregressive_series(5 * _NOISE, 0.4),
    "walk": 300 + np.cumsum(5 * _NOISE),
    "spike": np.where(np.arange(30) == 20, 1e6, 50 + _NOISE[:30]),
    "closed": np.r_[np.full(10, 40.0), np.zeros(20)],
    "short": np.array([3.0, 5.0]),
    "single": np.array([4.0]),
}


def make_series_df(spark, series):
    rows = []
    for name, values in series.items():
        months = pd.date_range(
            end=SCHEDULE.train_end, periods=len(values), freq="MS"
        ).date
        rows += pd.DataFrame({"unique_id": name, "ds": months, "y": values}).to_dict(
            "records"
        )
    return create_local_df(
        spark, rows, {"unique_id": "string", "ds": "date", "y": "double"}
    )


def index_by_series(df, *extra_index_cols):
    return (
        df.toPandas().set_index(["unique_id", "model", *extra_index_cols]).sort_index()
    )


@pytest.fixture(scope="module")
def forecasts(spark):
    return index_by_series(forecast(make_series_df(spark, SERIES), SCHEDULE), "horizon")


@pytest.fixture(scope="module")
def chosen(spark):
    return index_by_series(select_models(make_series_df(spark, SERIES), SCHEDULE))


def test_fill_gaps_zero_fills_from_first_month_of_each_series(spark):
    months = [
        ("AA", 6),
        ("AA", 6),
        ("AA", 8),
        ("AA", 13),
        ("AA", 10),
        ("BB", 9),
        ("CC", 10),
    ]
    flights = make_flights(
        spark, *({"airline": code, "month": month} for code, month in months)
    )
    series = fill_gaps(monthly_counts(flights, "airline"), SCHEDULE.train_end)
    assert collect_sorted_rows(series, "unique_id", "month(ds)", "y", "is_gap") == [
        ("AA", 6, 2, False),
        ("AA", 7, 0, True),
        ("AA", 8, 1, False),
        ("AA", 9, 0, True),
        ("BB", 9, 1, False),
    ]


def test_profile_series_detects_differencing_orders(spark):
    series = {
        name: SERIES[name]
        for name in ("line", "long_line", "noise", "seasonal", "walk")
    }
    profiles = profile_series(
        make_series_df(spark, series | {"square": np.arange(40.0) ** 2}), 12
    )
    assert collect_sorted_rows(
        profiles, "unique_id", "seasonal_differences", "differences"
    ) == [
        ("line", 0, 1),
        ("long_line", 0, 1),
        ("noise", 0, 0),
        ("seasonal", 1, 0),
        ("square", 0, 2),
        ("walk", 0, 1),
    ]


def count_kpss_differences(values, max_order=2):
    """Return the differencing order selected by a reference implementation of the KPSS test."""
    e = values - values.mean()
    lags = int(3 * np.sqrt(len(values)) / 13)
    long_run = e @ e + 2 * sum(
        (1 - k / (lags + 1)) * e[k:] @ e[:-k] for k in range(1, lags + 1)
    )
    if max_order and np.mean(np.cumsum(e) ** 2) > 0.463 * long_run:
        return 1 + count_kpss_differences(np.diff(values), max_order - 1)
    return 0


def test_differencing_order_matches_kpss_reference(spark):
    rng = np.random.default_rng(5)
    series = {
        f"{length} {phi}": make_autoregressive_series(rng.normal(size=length), phi)
        for length in range(9, 200, 7)
        for phi in (0, 0.7, 1, 1.05)
    }
    profiles = profile_series(make_series_df(spark, series), season=100)
    expected = sorted(
        (name, count_kpss_differences(values)) for name, values in series.items()
    )
    assert collect_sorted_rows(profiles, "unique_id", "differences") == expected


def test_all_series_have_finite_forecasts_within_prediction_intervals(forecasts):
    assert len(forecasts) == len(SERIES) * len(MODELS) * SCHEDULE.horizon
    assert np.isfinite(forecasts.hi_90).all()
    assert forecasts.forecast.between(forecasts.lo_90, forecasts.hi_90).all()


@pytest.mark.parametrize("model", MODELS)
class TestKnownSeries:
    def test_constant_series_has_constant_forecast(self, forecasts, model):
        for name in ("constant", "long_constant"):
            assert list(forecasts.forecast[name, model]) == pytest.approx(
                [SERIES[name][0]] * 9
            )

    def test_extrapolates_upward_trend(self, forecasts, model):
        for name in ("line", "long_line", "faint_line"):
            assert (
                np.diff([SERIES[name][-1], *forecasts.forecast[name, model]]) > 0
            ).all()

    def test_extrapolates_seasonality(self, forecasts, model):
        expected = make_seasonal_series(np.arange(57, 66))
        assert list(forecasts.forecast["seasonal", model]) == pytest.approx(
            expected, rel=0.06
        )

    def test_interval_width_matches_noise_scale(self, forecasts, model):
        scaled_width = (forecasts.hi_90 - forecasts.forecast) / (1.645 * 5)
        assert list(scaled_width["noise", model]) == pytest.approx(np.ones(9), rel=0.15)
        assert list(scaled_width["walk", model]) == pytest.approx(
            np.sqrt(np.arange(1, 10)), rel=0.15
        )

    def test_closed_route_forecast_is_near_zero(self, forecasts, model):
        assert list(forecasts.forecast["closed", model]) == pytest.approx(
            [0] * 9, abs=0.1
        )

    def test_only_short_series_fall_back_to_naive_forecast(
        self, forecasts, chosen, model
    ):
        fallbacks = chosen.xs(model, level="model").query("is_fallback")
        assert list(fallbacks.index) == ["short", "single"]
        assert list(forecasts.forecast["short", model]) == pytest.approx([5] * 9)


def test_model_selection_recovers_true_specs_and_parameters(chosen):
    arima = chosen.loc["autoregression", "arima"]
    assert arima.spec.startswith(
        f"ARIMA(1,{count_kpss_differences(SERIES['autoregression'])},"
    )
    assert arima.parameters["ar1"] == pytest.approx(0.4, abs=0.1)
    assert chosen.parameters["walk", "ets"]["alpha"] > 0.9
    assert chosen.spec["seasonal", "ets"].endswith("A,A)")
    assert chosen.spec["young_seasonal", "ets"].endswith(",N)")
    assert "(0,0,0)[12]" in chosen.spec["young_seasonal", "arima"]


def test_forecast_is_independent_of_other_series_and_holdout_data(spark, forecasts):
    holdout = spark.sql("SELECT 'seasonal', DATE'2015-10-01', 1e9")
    result = forecast(
        make_series_df(spark, {"seasonal": SERIES["seasonal"]}).union(holdout), SCHEDULE
    )
    expected = list(forecasts.forecast["seasonal"])
    assert list(index_by_series(result, "horizon").forecast) == pytest.approx(
        expected, rel=1e-5
    )


def test_fit_failure_does_not_affect_other_series(spark):
    series = {"line": SERIES["line"], "broken": np.r_[np.nan, np.nan, np.ones(10)]}
    result = select_models(make_series_df(spark, series), SCHEDULE, [ETS])
    assert collect_sorted_rows(result, "unique_id", "is_fallback") == [
        ("broken", True),
        ("line", False),
    ]


def test_models_are_fitted_without_outlier_removal(spark, monkeypatch):
    histories = []

    def profile_series_spy(history, season):
        histories.append(collect_sorted_rows(history, "ds", "y"))
        return profile_series(history, season)

    monkeypatch.setattr(selection, "profile_series", profile_series_spy)
    counts = make_series_df(spark, {"spike": SERIES["spike"]}).where("month(ds) != 3")
    select_models(counts, SCHEDULE, [ETS])
    assert histories == [
        collect_sorted_rows(fill_gaps(counts, SCHEDULE.train_end), "ds", "y")
    ]
    assert max(y for _, y in histories[0]) == 1e6


def test_forecast_is_stable_under_small_change_in_outlier(spark):
    series = {str(peak): np.r_[np.full(31, 100.0), peak, 100] for peak in (320, 321)}
    result = index_by_series(
        forecast(make_series_df(spark, series), SCHEDULE), "horizon"
    )
    assert list(result.hi_90["321"]) == pytest.approx(
        list(result.hi_90["320"]), rel=0.01
    )


def test_tighter_tolerance_does_not_change_selected_specs(spark, data_dir):
    counts = monthly_counts(read_table(spark, data_dir, "flights"), "origin_airport")
    baseline, tighter = (
        index_by_series(
            select_models(counts, SCHEDULE, tolerance=estimation.TOLERANCE / divisor)
        )
        for divisor in (1, 100)
    )
    assert list(baseline.spec) == list(tighter.spec)
    assert list(baseline.aicc.dropna()) == pytest.approx(
        list(tighter.aicc.dropna()), abs=0.01
    )


def test_non_convergence_triggers_fallback(spark, monkeypatch):
    monkeypatch.setattr(estimation, "_STEPS_BEFORE_FAILING", 2)
    result = select_models(make_series_df(spark, {"walk": SERIES["walk"]}), SCHEDULE)
    assert collect_sorted_rows(result, "is_fallback") == [(True,)] * 3


@pytest.mark.parametrize(
    ("ar", "ma"),
    [((0.6, -0.7), (0.7, 0.6)), ((0.2, -0.5, -0.5), ())],
    ids=["2,2", "3,0"],
)
def test_selects_high_order_arima_models(spark, ar, ma):
    noise = np.random.default_rng(1).normal(size=(200, 8))
    values = np.zeros((200, 8))
    for t in range(3, len(values)):
        lagged_values = values[t - 1 :: -1][: len(ar)]
        shocks = noise[t - 1 :: -1][: len(ma)]
        values[t] = np.dot(ar, lagged_values) + np.dot(ma, shocks) + noise[t]
    counts = make_series_df(
        spark, {str(i): 100 + series for i, series in enumerate(values.T)}
    )
    spec_counts = Counter(
        row.spec[:12] for row in select_models(counts, SCHEDULE, [ARIMA]).collect()
    )
    assert spec_counts.most_common()[0][0] == f"ARIMA({len(ar)},0,{len(ma)})"


def test_backtest_refits_at_each_cutoff(spark):
    # This short series falls back to a naive forecast: 30 for the first fold, 12 for the second.
    counts = make_series_df(spark, {"short": [10, 12, 20, 8, 30, 31, 32, 27]})
    errors = np.array([12 - 20, 12 - 8, 12 - 30, 30 - 31, 30 - 32, 30 - 27])
    result = backtest(counts, Schedule(datetime.date(2015, 6, 1)), folds=5)
    result = result.where("model = 'ets'").first()
    assert result[:5] == pytest.approx(
        ("short", "ets", 6, abs(errors).mean(), errors.mean())
    )


def test_prediction_interval_coverage_over_full_year_backtest(spark, data_dir):
    result = queries.forecast_backtest(spark, data_dir).toPandas()
    assert result.test_months.max() == 12
    assert (result.bias.abs() <= result.mae + 1e-9).all()
    assert (result.groupby("model").coverage_pct.mean() > 75).all()


def held_out(data_dir, series_id):
    """Return holdout actuals and absolute naive (last-value) forecast errors for each series."""
    sql = f"""
        WITH counts AS (
            SELECT
                {series_id} AS unique_id,
                histogram(month) FILTER (year = 2015) AS flown
            FROM flights GROUP BY ALL
        )
        SELECT
            unique_id, make_date(2015, month, 1) AS ds,
            coalesce(flown[month], 0)::DOUBLE AS flown_then,
            abs(flown_then - coalesce(flown[9], 0)) AS naive_error
        FROM (SELECT *, unnest([10, 11, 12]) AS month FROM counts)
    """
    return run_sql(sql, data_dir).to_pandas()


@pytest.mark.parametrize(
    ("query", "series_id"),
    [
        (queries.forecast_ets, "origin_airport"),
        (queries.forecast_arima, "origin_airport"),
        (queries.forecast_theta, "origin_airport || ' -> ' || destination_airport"),
    ],
)
def test_each_model_outperforms_naive_baseline(spark, data_dir, query, series_id):
    result = query(spark, data_dir).toPandas().merge(held_out(data_dir, series_id))
    assert abs(result.forecast - result.flown_then).sum() < result.naive_error.sum()
    assert result.flown_then.between(result.lo_90, result.hi_90).mean() > 0.8


def test_airline_reports_are_consistent_and_match_source_counts(spark, data_dir):
    wide = queries.forecast_all(spark, data_dir).toPandas()
    assert (wide.actual.isna() == (wide.split == "future")).all()
    holdout = wide.merge(held_out(data_dir, "airline"))
    assert list(holdout.actual) == list(holdout.flown_then)
    for model in MODELS:
        assert (
            abs(holdout[model] - holdout.actual).sum()
            <= 1.5 * holdout.naive_error.sum()
        )
        covered = holdout.actual.between(
            holdout[f"{model}_lo_90"], holdout[f"{model}_hi_90"]
        )
        assert covered.mean() >= 0.6

    ranking = queries.forecast_mae(spark, data_dir).toPandas()
    assert (
        ranking.groupby("modelo").mae.sum() <= 1.5 * holdout.naive_error.sum() / 3
    ).all()
    for airline, models in ranking.sort_values(["mae", "modelo"]).groupby("unique_id"):
        airline_rows = holdout[holdout.unique_id == airline]
        errors = [
            abs(airline_rows[model] - airline_rows.actual).mean()
            for model in models.modelo
        ]
        assert (list(models.mae), list(models.mae_rank)) == (
            pytest.approx(errors),
            [1, 2, 3],
        )

    specs = queries.forecast_specs(spark, data_dir).toPandas()
    assert len(specs) == len(ranking) == 3 * wide.unique_id.nunique()
    fitted = specs[(specs.model == "ets") & ~specs.is_fallback]
    assert all(
        0 < json.loads(parameters)["alpha"] < 1 for parameters in fitted.parameters
    )


def test_best_model_forecast_uses_model_with_lowest_mae(spark, data_dir):
    outlook = queries.best_model_forecast(spark, data_dir).toPandas()
    min_mae_cols = outlook[["mae_arima", "mae_ets", "mae_theta"]].idxmin(axis=1)
    assert list("mae_" + outlook.best_model) == list(min_mae_cols)
    assert set(outlook.groupby("unique_id").size()) == {6}
    assert outlook.ds.min() == datetime.date(2016, 1, 1)
    best_mae = (
        outlook.groupby("unique_id")[[f"mae_{model}" for model in MODELS]]
        .min()
        .min(axis=1)
    )
    naive_mae = (
        held_out(data_dir, "origin_airport").groupby("unique_id").naive_error.mean()
    )
    assert best_mae.sum() < naive_mae[best_mae.index].sum()


def test_best_demand_forecast_mae_is_below_five_percent(spark, data_dir, caplog):
    result = queries.demand_forecast(spark, data_dir).toPandas()
    holdout = result.merge(held_out(data_dir, "'vuelos_mensuales'"))
    assert (len(result), result.is_best.sum(), len(holdout)) == (27, 9, 9)
    assert list(holdout.actual) == list(holdout.flown_then)
    assert (
        result.mae[result.is_best].max()
        == result.mae.min()
        < 0.05 * result.actual.mean()
    )
    assert "arima selected ARIMA(" in caplog.text


def test_demand_outlook_includes_actuals_and_forecasts(spark, data_dir):
    result = queries.demand_outlook(spark, data_dir).toPandas().sort_values("ds")
    sql = (
        "SELECT count(*) FROM flights WHERE month BETWEEN 1 AND 12 GROUP BY year, month"
    )
    counts = run_sql(f"{sql} ORDER BY year, month", data_dir).column(0).to_pylist()
    assert list(result.split) == ["train"] * 33 + ["test"] * 3 + ["future"] * 6
    assert list(result.actual.dropna()) == counts
    holdout = result[result.split == "test"]
    for model in MODELS:
        in_interval = result[model].between(
            result[f"{model}_lo_90"], result[f"{model}_hi_90"]
        )
        assert list(in_interval) == list(result.split != "train")
    errors = [abs(holdout[model] - holdout.actual).mean() for model in MODELS]
    assert min(errors) < 0.15 * holdout.actual.mean()
