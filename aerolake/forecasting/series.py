"""Monthly time series in long format: ``unique_id``, the month start date ``ds``, and ``y``."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame

from aerolake.functions.flights import IS_REAL_MONTH
from aerolake.functions.sql import alias_exprs


@dataclass(frozen=True)
class Schedule:
    """Configuration for the training, test and future periods and the prediction intervals.

    Attributes:
        train_end: the first day of the last training month.
        level: the coverage of the prediction interval, in percent.
    """

    train_end: datetime.date
    test_months: int = 3
    future_months: int = 6
    season: int = 12
    level: int = 90

    def __post_init__(self) -> None:
        if self.train_end.day != 1:
            raise ValueError(
                f"train_end must be the first day of a month, not {self.train_end}"
            )
        if self.test_months < 1 or self.future_months < 0:
            raise ValueError(
                "there must be a test month, and future_months can't be negative"
            )

    @property
    def horizon(self) -> int:
        return self.test_months + self.future_months

    @property
    def bounds(self) -> tuple[str, str]:
        """The column names of the lower and upper prediction bounds."""
        return f"lo_{self.level}", f"hi_{self.level}"

    @property
    def months_ahead(self) -> str:
        """SQL for the number of months from the last training month to ``ds``."""
        return f"int(months_between(ds, DATE'{self.train_end}'))"


def monthly_counts(
    df: DataFrame, series_id: str, count_expr: str = "count(*)"
) -> DataFrame:
    """Count flights per series and month, ignoring invalid months. Gaps are not filled.

    Args:
        series_id: SQL expression that identifies a row's series.
        count_expr: SQL aggregate that counts flights; ``sum(total_flights)`` for a Silver table.
    """
    return (
        df.filter(IS_REAL_MONTH)
        .groupBy(*alias_exprs(unique_id=series_id), "year", "month")
        .agg(*alias_exprs(ds="make_date(year, month, 1)", y=f"double({count_expr})"))
        .drop("year", "month")
    )


def fill_gaps(counts_df: DataFrame, last_month: datetime.date) -> DataFrame:
    """Zero-fill each series from its first month through ``last_month``, flagging ``is_gap``."""
    end_date = f"DATE'{last_month}'"
    next_observed_month = f"lead(ds, 1, add_months({end_date}, 1)) OVER (PARTITION BY unique_id ORDER BY ds)"
    filled_columns = alias_exprs(
        ds="add_months(ds, step)", y="if(step = 0, y, 0)", is_gap="step > 0"
    )
    return (
        counts_df.filter(f"ds <= {end_date}")
        .selectExpr("*", f"int(months_between({next_observed_month}, ds)) AS months")
        .selectExpr("*", "explode(sequence(0, months - 1)) AS step")
        .select("unique_id", *filled_columns)
    )


def split_series(counts_df: DataFrame, schedule: Schedule) -> DataFrame:
    """Fill gaps through the latest month across all series and label rows ``train`` or ``test``."""
    (last_month,) = counts_df.selectExpr("max(ds)").first()
    split_expr = f"if({schedule.months_ahead} <= 0, 'train', 'test') AS split"
    return fill_gaps(counts_df, last_month or schedule.train_end).selectExpr(
        "*", split_expr
    )
