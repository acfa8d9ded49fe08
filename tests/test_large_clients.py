"""Data skew tests for a client with thousands of digital and non-digital policies.

This client's sale-upsell pairs far outnumber those of all other clients.
"""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from covermart import Book
from covermart.plans import mart, report
from covermart.plans.follow_on import FollowOns
from covermart.queries import discover_queries
from covermart.rules import CLOSING_DATE
from tests.odd_book import make_edge_case_tables
from tests.support import make_purchase_tables, write_book

SUMMARY_QUERIES = (
    "dashboard_sales_cube",
    "dashboard_buyer_profile",
    "upsell_product_flows",
    "mart_overcount_audit",
    "mart_report_reconciliation",
)


def write_book_with_large_client(folder, policies_per_plan):
    tables = make_edge_case_tables(seed=1)
    purchases = [
        ("firm", plan, start_date + timedelta(n % 40))
        for plan, start_date in (
            ("BIC01", date(2023, 1, 1)),
            ("WL001", date(2023, 3, 1)),
        )
        for n in range(policies_per_plan)
    ]
    for name, rows in (
        make_purchase_tables(purchases) | {"customers": [{"cli_num": "firm"}]}
    ).items():
        tables[name] += rows
    return write_book(folder, **tables)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_book_with_large_client(tmp_path_factory.mktemp("firm"), 2000)


@pytest.mark.parametrize("build", [report.build_report, mart.build_mart])
@pytest.mark.parametrize("broadcast_limit", ["10m", "8k"])
def test_pairs_are_balanced_across_partitions(
    spark, folder, configure, build, broadcast_limit
):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = build(Book.from_folder(spark, folder), CLOSING_DATE)
    partition_sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    assert sum(partition_sizes) > 4_000_000
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


def test_summaries_do_not_enumerate_pairs(spark, folder, monkeypatch):
    monkeypatch.delattr(FollowOns, "pairs")
    for name in SUMMARY_QUERIES:
        assert not discover_queries()[name](spark, folder).isEmpty()


def test_summary_inputs_scale_linearly_with_policy_count(spark, folder, tmp_path):
    for source_dir, num_policies in (
        (write_book_with_large_client(tmp_path, 500), 500),
        (folder, 2000),
    ):
        follow_ons = mart.build_follow_ons(
            Book.from_folder(spark, source_dir), CLOSING_DATE
        )
        sales_df = follow_ons.counted_sales().filter("cli_num = 'firm'")
        upsells_df = follow_ons.credited_upsells().filter("cli_num = 'firm'")
        assert sales_df.selectExpr("count(*)", "sum(copies)").first() == (
            num_policies,
            num_policies**2,
        )
        assert upsells_df.selectExpr("count(*)", "sum(size(waits))").first() == (
            2 * num_policies,
            40 * num_policies,
        )
