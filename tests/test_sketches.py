"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter, defaultdict

import pytest

from covermart.definitions import get_definition, inline_dependencies
from covermart.rules import DIGITAL_PLANS
from covermart.sketches.audiences import approx_buyer_counts, approx_plan_overlap
from covermart.sketches.distributions import (
    ACCOUNT_COLUMNS,
    PERCENTILES,
    approx_dominant_accounts,
    approx_premium_quantiles,
)
from tests.support import rows_of, run_sql


@pytest.fixture(params=["large_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_buyer_counts(spark, folder):
    digital_sales = run_sql(
        folder, inline_dependencies("SELECT * FROM purchase_history WHERE is_digital")
    )
    groups = defaultdict(list)
    for plan, day, client in rows_of(
        digital_sales, "plan_code", "issue_date", "cli_num"
    ):
        for period in (
            f"{day:%Y-%m}",
            f"{day.year} Q{(day.month + 2) // 3}",
            f"{day.year}",
            "all",
        ):
            groups[plan, period].append(client)
            groups["all", period].append(client)
    expected = [
        (*key, len(group), about(len(set(group))))
        for key, group in sorted(groups.items())
    ]
    assert rows_of(approx_buyer_counts(spark, folder)) == expected


def test_plan_overlap(spark, folder):
    audiences = defaultdict(set)
    history = run_sql(folder, get_definition("purchase_history"))
    for plan, client in rows_of(history, "plan_code", "cli_num"):
        audiences[plan].add(client)
    result = rows_of(approx_plan_overlap(spark, folder))
    expected_pairs = sorted(
        (a, b) for a in audiences for b in audiences if a in DIGITAL_PLANS and a != b
    )
    assert [row[:2] for row in result] == expected_pairs
    for digital_plan, other_plan, *sizes, overlap in result:
        buyers = audiences[digital_plan]
        other_buyers = audiences[other_plan]
        assert sizes == [
            about(len(buyers)),
            about(len(other_buyers)),
            about(len(buyers | other_buyers)),
        ]
        assert abs(overlap - len(buyers & other_buyers)) <= max(
            2, 0.03 * len(buyers | other_buyers)
        )


def test_premium_quantiles(spark, folder):
    premiums_sql = inline_dependencies(
        "SELECT plan_code_base, year(issue_date), annual_premium FROM policy_facts"
        " WHERE is_valid AND issue_date IS NOT NULL AND annual_premium IS NOT NULL"
    )
    groups = defaultdict(list)
    for plan, year, premium in rows_of(run_sql(folder, premiums_sql)):
        groups[plan, year].append(float(premium))
    result = rows_of(approx_premium_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in result} == {
        key: len(group) for key, group in groups.items()
    }
    for plan, year, n, *estimates in result:
        assert estimates == sorted(estimates)
        for percentile, estimate in zip(PERCENTILES, estimates, strict=True):
            min_rank = max(math.floor(n * (percentile - 1) / 100), 1)
            max_rank = min(math.ceil(n * (percentile + 1) / 100) + 1, n)
            assert (
                groups[plan, year][min_rank - 1]
                <= estimate
                <= groups[plan, year][max_rank - 1]
            )


def test_dominant_accounts(spark, folder):
    expected = []
    for account_column in ACCOUNT_COLUMNS:
        table, column = account_column.split(".")
        values = (
            run_sql(folder, f"SELECT {column} FROM {table}")[column]
            .drop_null()
            .to_pylist()
        )
        heavy_hitters = [
            (value, n) for value, n in Counter(values).items() if 100 * n >= len(values)
        ]
        expected += [
            (account_column, value, n, len(values)) for value, n in heavy_hitters
        ]
    assert rows_of(approx_dominant_accounts(spark, folder)) == sorted(expected)
