"""Rolling-origin backtesting, since a single short holdout can overstate a model's accuracy."""

from pyspark.sql import DataFrame

from aerolake.forecasting.evaluation import score
from aerolake.forecasting.selection import forecast
from aerolake.forecasting.series import Schedule
from aerolake.functions.sql import alias_exprs


def backtest(counts_df: DataFrame, schedule: Schedule, folds: int = 4) -> DataFrame:
    """Compute MAE, bias and interval coverage per series and model over consecutive test periods.

    The first fold uses the given schedule, and each subsequent fold ends one test period earlier.
    Folds are represented as additional time-shifted series so that a single job refits them all.
    """
    shifted_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, {folds - 1:d})) AS fold"
    ).select(
        *alias_exprs(
            unique_id="struct(unique_id AS series, fold)",
            ds=f"add_months(ds, fold * {schedule.test_months})",
            y="y",
        )
    )
    lower_col, upper_col = schedule.bounds
    metrics = alias_exprs(
        test_months="count(*)",
        mae="avg(abs(forecast - actual))",
        bias="avg(forecast - actual)",
        coverage_pct=f"100 * avg(int(actual BETWEEN {lower_col} AND {upper_col}))",
    )
    test_df = score(forecast(shifted_df, schedule), shifted_df, schedule).filter(
        "split = 'test'"
    )
    return test_df.groupBy(*alias_exprs(unique_id="unique_id.series"), "model").agg(
        *metrics
    )
