"""Tests for scalar expressions: parsing, rounding, dates, labels and distributions."""

import csv
import datetime
import math
from decimal import ROUND_HALF_UP, Decimal
from statistics import NormalDist

import pytest

from aerolake.functions import distributions, flights, ratios
from aerolake.functions.sql import double_literal, quoted, text_literal
from aerolake.sources.tables import create_local_df


def evaluate(spark, expression, values, data_type="string", name="x"):
    df = create_local_df(spark, ({name: value} for value in values), {name: data_type})
    return [row[0] for row in df.selectExpr(expression).collect()]


# The malformed values below are synthetic test data.
VALID_NUMBERS = {
    "12": 12,
    " 12 ": 12,
    "+12": 12,
    "-0012": -12,
    "12.": 12,
    ".5": 0.5,
    "1.2000e+01": 12,
    "1E-2": 0.01,
    "12345678901": 12345678901,
    "1e308": 1e308,
}
INVALID_NUMBERS = [None, "", " ", "NA", "NaN", "Infinity", "inf", "1e999", "9" * 400]
INVALID_NUMBERS += ["3d", "3f", "0x10", "1,204", "--", "-", ".", "1e", "1 2"]
INVALID_NUMBERS += ["\t12", "12\n", "\u221212", "\u0661\u0662"]


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    text = "it's \\ `odd`"
    df = spark.sql(
        f"SELECT {text_literal(text)} AS {quoted(text)}, {double_literal(0.1 + 0.2)}"
    )
    assert (df.columns[0], *df.first()) == (text, text, 0.1 + 0.2)


def test_rounded_ratio_matches_decimal_half_up_rounding(spark):
    totals = range(-2010, 2011, 5)
    expected = [
        float((Decimal(x) / 1000).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for x in totals
    ]
    assert (
        evaluate(spark, ratios.rounded_ratio("x", "1000"), totals, "bigint") == expected
    )
    fractional = evaluate(
        spark, ratios.rounded_ratio("x", "1"), [1.005, 1e300], "double"
    )
    assert fractional == [1.01, 1e300]


def test_zero_or_null_divisor_returns_null(spark):
    for function in (
        ratios.ratio,
        ratios.percent,
        ratios.rounded_ratio,
        ratios.rounded_percent,
    ):
        assert evaluate(spark, function("1", "x"), [0, None], "int") == [None, None]


@pytest.mark.usefixtures("any_ansi_mode")
def test_invalid_dates_return_null(spark):
    parts = [
        (2016, 2, 29),
        (2015, 2, 29),
        (2015, 13, 1),
        (2015, 1, 0),
        (2**31 - 1, 1, 1),
    ]
    rows = (dict(zip(("year", "month", "day"), date, strict=True)) for date in parts)
    dates = create_local_df(
        spark, rows, {"year": "int", "month": "int", "day": "int"}
    ).repartition(1)
    result = [row[0] for row in dates.selectExpr(flights.FLIGHT_DATE).collect()]
    assert result == [datetime.date(2016, 2, 29), None, None, None, None]


def test_hhmm_parsing_requires_one_to_four_digits(spark):
    values = ["5", "0005", "2575", "07:05", "12345", " 5", "5\n", "", None]
    result = evaluate(
        spark, flights.SCHEDULED_DEPARTURE_HHMM, values, name="scheduled_departure"
    )
    assert result == [5, 5, 2575] + [None] * 6


def test_unknown_codes_have_no_label(spark):
    months = evaluate(spark, flights.MONTH_LABEL, [1, 12, 0, 13, -1], "int", "month")
    causes = evaluate(
        spark, flights.CAUSE_LABEL, ["B", "b", "E"], name="cancellation_reason"
    )
    assert (months, causes) == (
        ["Ene", "Dic", None, None, None],
        ["Weather", None, None],
    )


def test_normal_quantiles_match_standard_library(spark):
    levels = [1e-300, 1e-13, 1e-5, 0.07, 0.08, 0.5, 0.9, 0.93, 1 - 1e-12]
    result = evaluate(spark, distributions.normal_quantile("x"), levels, "double")
    assert result == pytest.approx(
        [NormalDist().inv_cdf(level) for level in levels], rel=1e-14
    )


@pytest.mark.parametrize(
    ("df", "critical"),
    [(1, 12.7062047), (5, 2.5705818), (30, 2.0422725), (10**12, 1.9599640)],
)
def test_t_critical_values_match_published_tables(df, critical):
    assert distributions.t_critical(0.95, df) == pytest.approx(critical, abs=1e-7)


@pytest.mark.parametrize("statistic", [1e-9, 0.3, 1, 1.8, 2.5, 4, 5.3, 7, 40])
def test_tail_probabilities_match_closed_forms(statistic):
    cauchy = 1 - 2 * math.atan(statistic) / math.pi
    normal = math.erfc(statistic / math.sqrt(2))
    assert distributions.t_two_sided(statistic, 1) == pytest.approx(cauchy, abs=1e-12)
    assert distributions.t_two_sided(-statistic, 10**12) == pytest.approx(
        normal, abs=1e-10
    )
    for denominator_dof in (3, 400, 10**5, 10**9):
        expected = math.exp(
            -denominator_dof / 2 * math.log1p(2 * statistic / denominator_dof)
        )
        result = distributions.f_upper_tail(statistic, 2, denominator_dof)
        assert result == pytest.approx(expected, abs=1e-10)
