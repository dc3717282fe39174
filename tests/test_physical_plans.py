"""Tests for physical plan properties that affect scalability but are not visible in results."""

import re

import pytest
from aerolake.quality import queries as quality
from aerolake.regression import queries as regression
from aerolake.reports import queries as reports


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (quality.check_types, 1),
        (regression.ols_residuals, 0),
        (regression.ols_by_airport, 1),
        (reports.approx_delay_quantiles, 1),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, query, shuffles):
    assert steps(plan_of(query), "Exchange") == shuffles


@pytest.mark.usefixtures("without_broadcasts")
def test_duplicate_detection_avoids_join_when_keys_cannot_be_broadcast(plan_of):
    assert not re.search("Join|Generate", plan_of(quality.duplicate_flights))
