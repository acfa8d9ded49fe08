"""Tests for job shuffle behavior when tables are too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from covermart import Book, Database
from covermart.audits.keys import find_duplicate_keys
from covermart.audits.reconciliation import mart_report_reconciliation
from covermart.dashboards.mart_views import dashboard_sales_cube
from covermart.definitions import get_definition
from covermart.jobs import report as report_jobs
from covermart.jobs.mart import MartRefresh, restart_mart
from covermart.operators import joins
from covermart.plans import mart
from covermart.rules import CLOSING_DATE
from covermart.streaming import feed, ownership
from covermart.streaming import policies as policy_streams
from tests import support
from tests.support import assert_same_table, make_link, rows_of, run_sql


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def get_planned_shuffles(df):
    """Return the partitioning keys and input columns of each shuffle in the physical plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchanges = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan)
    return [
        [set(re.findall(r"(\w+)#", part)) for part in reversed(pair)]
        for pair in exchanges
    ]


@pytest.fixture
def shuffles(monkeypatch):
    """Record the planned shuffles of every DataFrame written to Parquet during the test."""
    recorded = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **options):
        recorded.extend(get_planned_shuffles(writer._df))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return recorded


def count_shuffles_after_valuation(shuffles):
    """Count the shuffles that partition full-width sales rows by client or by month."""
    downstream_keys = {"cli_num", "_period", "_left_piece", "issue_month", "pol_iss_dt"}
    return sum(
        keys <= downstream_keys and "marketplace_order_id" in columns
        for keys, columns in shuffles
    )


@pytest.fixture
def small_book(make_book):
    purchases = [
        ("C1", "BIC01", "2023-01-01"),
        ("C1", "WL001", "2023-06-30"),
        ("C1", "WL001", "2023-07-01"),
        ("C2", "BIC01", "2023-02-01"),
    ]
    customers = [{"cli_num": "C1"}, {"cli_num": "C2"}]
    return make_book(customers=customers, **support.make_purchase_tables(purchases))


def test_duplicate_keys_are_counted_in_bounded_partitions(spark, tmp_path):
    links = [make_link(f"P{n // 3}", f"C{n // 2}") for n in range(6000)]
    links += [make_link("scheme", f"C{n // 2}") for n in range(4000)]
    folder = support.write_book(tmp_path, policy_clients=links)
    book = Book.from_folder(spark, folder)
    regular_df, hot_df = joins.split_for_aggregation(
        book.policy_clients, ["pol_num"], 200
    )
    sizes = (
        regular_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) <= 200
    assert hot_df.count() == 4000
    assert_same_table(
        find_duplicate_keys(book, 200),
        run_sql(folder, get_definition("join_fanout_audit")),
    )


def test_restart_shuffles_stored_sales_once(spark, small_book, shuffles):
    database = Database.scratch(spark)
    MartRefresh.begin(small_book, database, CLOSING_DATE).store_stages()
    mart_df = restart_mart(small_book, database)
    assert rows_of(mart_df, "pol_num", "cc_upsell") == [
        ("P0000", "P0001"),
        ("P0003", None),
    ]
    assert count_shuffles_after_valuation(shuffles) == 1


def test_prefilter_with_many_keys_does_not_shuffle_table(spark, shuffles):
    df = spark.range(200_000).selectExpr("string(id) AS pol_num", "id AS detail")
    filtered_df = joins.prefilter(
        df, spark.range(0, 200_000, 5).selectExpr("string(id) AS pol_num")
    )
    assert filtered_df.filter("detail % 5 = 0").count() == 40_000
    assert filtered_df.count() < 48_000
    assert not any("detail" in columns for _, columns in shuffles)


def test_semi_join_is_exact_across_key_types(spark):
    df = spark.range(100_000)
    for key_expr in ("id", "int(id) AS id"):
        matched_df = joins.semi_join(
            df, spark.range(0, 100_000, 2).selectExpr(key_expr)
        )
        assert matched_df.selectExpr("count(*)", "max(id % 2)").first() == (50_000, 0)


def test_anti_join_is_exact_and_most_unmatched_rows_bypass_join(spark):
    df = spark.range(200_000).selectExpr("id", "string(nullif(id, 1)) AS pol_num")
    keys_df = df.filter("id % 5 = 0 OR id = 1").select("pol_num")
    unmatched_df = joins.anti_join(df, keys_df)
    counts_df = unmatched_df.selectExpr(
        "count(*)", "count(DISTINCT pol_num)", "count_if(id % 5 = 0)"
    )
    assert counts_df.first() == (160_000, 159_999, 0)
    assert joins.split_by_key_membership(df, keys_df)[0].count() < 48_000


def test_store_report_shuffles_valued_sales_once(small_book, tmp_path, shuffles):
    report_df = report_jobs.store_report(
        small_book, str(tmp_path / "report"), CLOSING_DATE
    )
    assert rows_of(report_df, "pol_num", "cc_upsell") == [
        ("P0000", "P0001"),
        ("P0003", None),
    ]
    assert count_shuffles_after_valuation(shuffles) == 1


def test_sales_cube_prunes_unused_columns_before_shuffle(spark, odd_dir, shuffles):
    cube_df = dashboard_sales_cube(spark, odd_dir)
    assert_same_table(cube_df, run_sql(odd_dir, get_definition("dashboard_sales_cube")))
    assert count_shuffles_after_valuation(shuffles) == 0


def test_reconciliation_prunes_unused_columns_before_shuffle(spark, odd_dir, shuffles):
    result_df = mart_report_reconciliation(spark, odd_dir)
    assert_same_table(
        result_df, run_sql(odd_dir, get_definition("mart_report_reconciliation"))
    )
    assert count_shuffles_after_valuation(shuffles) == 0


def test_feed_nbv_shuffles_only_policies_in_batch(make_book, shuffles):
    policies = [support.make_policy(f"P{n}", "BIC01", "2023-01-01") for n in range(3)]
    book = make_book(
        policies=policies, submissions=[{"pol_num": "P1"}, {"pol_num": "P9"}]
    )
    assert rows_of(feed.compute_feed_nbv(book), "pol_num", "plan_code") == [
        ("P1", "BIC01"),
        ("P9", None),
    ]
    assert sum("plan_code_base" in columns for _, columns in shuffles) == 1
    assert not any("marketplace_order_id" in columns for _, columns in shuffles)


def test_report_diff_does_not_shuffle_value_columns(spark):
    def make_report(values):
        return spark.sql(
            f"SELECT DATE '2023-01-05' AS pol_iss_dt, * FROM VALUES {values} t(a, b)"
        )

    before_df = make_report("('x', NULL), ('x', NULL), ('x', 'yz'), ('null', '')")
    after_df = make_report(
        "('x', NULL), (NULL, 'x'), ('xy', 'z'), (NULL, ''), ('x', 'yz')"
    )
    diff_df = report_jobs.diff_reports_by_month(before_df, after_df)
    assert rows_of(diff_df.drop("issue_month")) == [(4, 5, 3, 2)]
    assert not any("a" in columns for _, columns in get_planned_shuffles(diff_df))


def test_stored_links_are_shuffled_only_for_merge(spark, odd_dir, shuffles):
    matches_df = ownership.stream_ownership_changes(spark, odd_dir)
    assert_same_table(
        matches_df, run_sql(odd_dir, get_definition("stream_ownership_changes"))
    )
    assert not any({"latest", "batch"} <= columns for _, columns in shuffles)


def test_agent_lookups_run_before_feed_join(small_book):
    planned_shuffles = get_planned_shuffles(mart.anchors(small_book, CLOSING_DATE))
    agent_keys = {"agt_code", "monthend_dt", "wa_cd_1"}
    agent_shuffle_columns = [
        columns for keys, columns in planned_shuffles if keys <= agent_keys
    ]
    assert agent_shuffle_columns
    assert not any(
        "marketplace_order_id" in columns for columns in agent_shuffle_columns
    )


def test_purchases_are_prefiltered_to_match_candidates_before_pairing(
    spark, tmp_path, monkeypatch
):
    def make_purchases(num_clients, kind, offset_days):
        return spark.range(0, num_clients, 1, 1).selectExpr(
            "string(id) AS cli_num",
            f"concat(id, '+{offset_days}') AS pol_num",
            f"DATE '2023-01-01' + int(id % 200) + {offset_days} AS issue_date",
            f"{kind == 'digital'} AS is_digital",
            "1 AS premium",
            "true AS owned",
        )

    def spy_upsell_pairs(*dfs):
        input_counts.extend(df.count() for df in dfs)
        return original_upsell_pairs(*dfs)

    sales_df = make_purchases(5000, "digital", 0)
    input_counts = []
    original_upsell_pairs = policy_streams.upsell_pairs
    tables = policy_streams.MatchTables(str(tmp_path), sales_df)
    monkeypatch.setattr(policy_streams, "upsell_pairs", spy_upsell_pairs)
    tables.apply(
        make_purchases(200, "other", 180).union(make_purchases(200, "other", 181)), 0
    )
    tables.apply(sales_df, 1)
    tables.apply(make_purchases(200, "other", 1), 2)
    days_to_upsell_df = tables.read().selectExpr(
        "datediff(upsell_date, anchor_date) AS days"
    )
    assert rows_of(days_to_upsell_df.groupBy("days").count()) == [(1, 200), (180, 200)]
    assert max(input_counts) < 500


def test_hot_keys_of_large_joins_are_found_without_counting_every_key(
    spark, monkeypatch
):
    def spy_screen(rows, keys):
        candidate_dfs.append(original_screen(rows, keys))
        return candidate_dfs[-1]

    candidate_dfs, original_screen = [], joins.screen
    monkeypatch.setattr(joins, "screen", spy_screen)
    df = spark.range(300_000).selectExpr("if(id < 2000, 0, id) AS pol_num")
    left_hot_keys, _ = joins.HotKeys.measure_pairs(df, df, ["pol_num"])
    assert len(left_hot_keys.pieces) == 1
    assert 4000 <= candidate_dfs[0].count() < 5000
