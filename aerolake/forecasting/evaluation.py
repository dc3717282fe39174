"""Evaluate forecasts on the holdout period, which is used for model selection but never fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aerolake.forecasting.series import Schedule
from aerolake.functions.sql import inline_rows, alias_exprs, text_literal

TIE_MARGIN = 1e-9
"""Baseline errors within this tolerance are treated as tied."""

_SERIES_WINDOW = "OVER (PARTITION BY unique_id)"


def score(
    forecasts_df: DataFrame, counts_df: DataFrame, schedule: Schedule
) -> DataFrame:
    """Add each month's ``split`` and ``actual`` and each model's ``mae`` to the forecasts.

    ``actual`` is 0 for test months without flights and null for future months. ``is_best`` flags
    the model with the lowest MAE for each series, breaking ties alphabetically.
    """
    is_test = f"horizon <= {schedule.test_months}"
    holdout_df = counts_df.filter(
        f"{schedule.months_ahead} BETWEEN 1 AND {schedule.test_months}"
    )
    mae_sql = "avg(abs(actual - forecast)) OVER (PARTITION BY unique_id, model)"
    best_model_sql = f"min_by(model, struct(mae, model)) {_SERIES_WINDOW}"
    return (
        forecasts_df.join(holdout_df, ["unique_id", "ds"], "left")
        .selectExpr(
            "* EXCEPT (y)",
            f"if({is_test}, 'test', 'future') AS split",
            f"if({is_test}, coalesce(y, 0), NULL) AS actual",
        )
        .repartition("unique_id")
        .selectExpr("*", f"{mae_sql} AS mae")
        .selectExpr("*", f"model = {best_model_sql} AS is_best")
    )


def pivot_forecasts_by_model(
    scored_df: DataFrame, models: Sequence[str], schedule: Schedule
) -> DataFrame:
    """Pivot to one row per series and month, with each model's forecast and bounds as columns."""
    columns = {}
    for model in models:
        columns[model] = _model_value_sql(model, "forecast")
        columns |= {
            f"{model}_{bound}": _model_value_sql(model, bound)
            for bound in schedule.bounds
        }
    return scored_df.groupBy("unique_id", "ds", "horizon", "split", "actual").agg(
        *alias_exprs(**columns)
    )


def rank_models(scored_df: DataFrame, schedule: Schedule) -> DataFrame:
    """Rank each series' models by MAE, pivoting test actuals and forecasts into columns."""
    month_columns = {
        f"{name}_{month}": f"max(if(horizon = {month}, {name}, NULL))"
        for name in ("actual", "forecast")
        for month in range(1, schedule.test_months + 1)
    }
    rank_sql = (
        "row_number() OVER (PARTITION BY unique_id ORDER BY mae, modelo) AS mae_rank"
    )
    return (
        scored_df.groupBy("unique_id", *alias_exprs(modelo="model"))
        .agg(*alias_exprs(**month_columns, mae="max(mae)"))
        .selectExpr("*", rank_sql)
    )


def select_best_forecast(
    scored_df: DataFrame, models: Sequence[str], schedule: Schedule
) -> DataFrame:
    """Return the future forecasts of each series' best model, with every model's test MAE."""
    mae_columns = {
        f"mae_{model}": f"{_model_value_sql(model, 'mae')} {_SERIES_WINDOW}"
        for model in models
    }
    return (
        scored_df.select("*", *alias_exprs(**mae_columns))
        .filter("is_best AND split = 'future'")
        .selectExpr(
            "unique_id",
            "ds",
            "model AS best_model",
            *mae_columns,
            "forecast",
            *schedule.bounds,
        )
    )


def compute_baseline_errors(counts_df: DataFrame, schedule: Schedule) -> DataFrame:
    """Compute the test MAE of three naive baselines used to benchmark the models.

    ``last`` repeats the last training value and ``mean`` repeats the training mean. ``seasonal``
    repeats the last seasonal cycle, falling back to the last value where history is too short.
    """

    def build_actual_sql(offset: int) -> str:
        return f"coalesce(sum(if(ahead = {offset}, y, NULL)), 0)"

    def build_seasonal_naive_sql(horizon: int) -> str:
        offset = (horizon - 1) % schedule.season + 1 - schedule.season
        return f"if(min(ahead) <= {offset}, {build_actual_sql(offset)}, {build_actual_sql(0)})"

    def build_mae_sql(forecasts: list[str]) -> str:
        errors = (
            f"abs({build_actual_sql(horizon)} - {forecast})"
            for horizon, forecast in enumerate(forecasts, start=1)
        )
        return f"({' + '.join(errors)}) / {len(forecasts)}"

    train_months_sql = "(1 - min(ahead))"
    horizons = range(1, schedule.test_months + 1)
    baselines = {
        "last": [build_actual_sql(0)] * len(horizons),
        "mean": [f"try_divide(sum(if(ahead <= 0, y, 0)), {train_months_sql})"]
        * len(horizons),
        "seasonal": [build_seasonal_naive_sql(horizon) for horizon in horizons],
    }
    baseline_rows_sql = inline_rows(
        {
            "modelo": text_literal(name),
            "train_months": train_months_sql,
            "mae": build_mae_sql(forecasts),
        }
        for name, forecasts in baselines.items()
    )
    return (
        counts_df.selectExpr("*", f"{schedule.months_ahead} AS ahead")
        .groupBy("unique_id")
        .agg(expr(baseline_rows_sql))
        .filter("train_months > 0")
        .selectExpr("*", f"mae <= min(mae) {_SERIES_WINDOW} + {TIE_MARGIN} AS ties")
        .selectExpr(
            "* EXCEPT (ties)",
            f"modelo = min(if(ties, modelo, NULL)) {_SERIES_WINDOW} AS is_best",
        )
    )


def _model_value_sql(model: str, column: str) -> str:
    return f"max(if(model = {text_literal(model)}, {column}, NULL))"
