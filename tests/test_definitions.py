"""Test each built-in query against its reference SQL definition."""

import pytest

from covermart.definitions import get_definition, statements
from covermart.queries import discover_queries
from tests.support import assert_same_table, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in statements()]
SKEW_SENSITIVE_QUERIES = [
    "mart_refresh",
    "submission_report",
    "purchase_history",
    "premium_audit_sample",
    "holdings_at_sale",
    "upsell_agent_handoff",
    "agent_self_purchases",
    "mart_overcount_audit",
    "upsell_replacements",
]


def assert_matches_definition(spark, name, folder):
    assert_same_table(
        QUERIES[name](spark, folder), run_sql(folder, get_definition(name))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, any_dir, name):
    assert_matches_definition(spark, name, any_dir)


@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
@pytest.mark.usefixtures("as_on_a_cluster")
def test_result_is_unchanged_when_hot_keys_are_split(spark, sample_dir, name):
    assert_matches_definition(spark, name, sample_dir)


@pytest.mark.parametrize(
    "name", [n for n, q in QUERIES.items() if ".steps." not in q.__module__]
)
def test_query_handles_empty_sources(spark, empty_dir, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_definition(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
