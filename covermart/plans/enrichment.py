"""Joins that enrich policies with owners, submissions, agents and rates.

Source tables contain duplicate keys. These joins keep every match and do not deduplicate.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, last_day

from covermart.functions.dates import in_recent_years, quarter_label
from covermart.functions.margins import margins_by_route
from covermart.operators.joins import lookup_join, many_to_many_join
from covermart.operators.temporal import join_effective_rates
from covermart.rules import RATE_MONTHS
from covermart.sources.book import Book


def filter_recent_book(book: Book, run_date: date, years_back: int) -> Book:
    """Filter the book at scan time to recent policies and the scorecard months they can join to."""
    return book.replace(
        policies=book.policies.filter(
            in_recent_years("pol_iss_dt", run_date, years_back)
        ),
        agent_scorecard=book.agent_scorecard.filter(
            in_recent_years("monthend_dt", run_date, years_back)
        ),
    )


def get_owner_links(book: Book, active_only: bool) -> DataFrame:
    """Return ``pol_num`` and ``cli_num`` for each owner link, optionally only the active ones."""
    status_sql = " AND rec_status = 'A'" if active_only else ""
    return book.policy_clients.filter(f"link_typ = 'O'{status_sql}").select(
        "pol_num", "cli_num"
    )


def with_owners(policies: DataFrame, book: Book, active_only: bool) -> DataFrame:
    """Add ``cli_num``, with one row per owner link. Policies without an owner link are dropped."""
    owners = get_owner_links(book, active_only)
    return lookup_join(owners, policies, ["pol_num"], "inner", like=book.policy_clients)


def feed_rows(book: Book) -> DataFrame:
    """Return submissions with amount and location renamed to ``feed_amt`` and ``feed_location``."""
    return book.submissions.withColumnsRenamed(
        {"batch_trxn_amt": "feed_amt", "agent_location_code": "feed_location"}
    )


def with_submissions(
    rows: DataFrame, book: Book, like: DataFrame | None = None
) -> DataFrame:
    """Left-join ``feed_rows`` on policy number, producing one row per matching submission."""
    return many_to_many_join(rows, feed_rows(book), ["pol_num"], "left", like=like)


def get_first_imports(book: Book) -> DataFrame:
    """Return the timestamp and ``source`` of the earliest import for each policy in the feed."""
    return (
        book.submissions.filter("pol_num IS NOT NULL AND api_import_time IS NOT NULL")
        .groupBy("pol_num")
        .agg(expr("min(struct(api_import_time, source IS NULL, source)) AS earliest"))
        .select("pol_num", "earliest.api_import_time", "earliest.source")
    )


def with_writing_location(rows: DataFrame, book: Book) -> DataFrame:
    """Add ``loc_code``, the location of the policy's writing agent."""
    agents = book.agents.withColumnRenamed("agt_code", "wa_cd_1")
    return lookup_join(rows, agents, ["wa_cd_1"], like=book.policies)


def with_region_head(rows: DataFrame, book: Book) -> DataFrame:
    """Add ``rh_code`` and ``rh_name`` for each region head matching the row's ``loc_code``."""
    locations = book.locations.withColumnRenamed("loc_cd", "loc_code")
    return lookup_join(rows, locations, ["loc_code"], like=book.agents)


def with_agent_tier(rows: DataFrame, book: Book) -> DataFrame:
    """Add the servicing agent's ``agent_tier`` as of the issue month end, defaulting to Unknown."""
    keyed = rows.withColumn("monthend_dt", last_day("pol_iss_dt"))
    return (
        lookup_join(
            keyed, book.agent_scorecard, ["agt_code", "monthend_dt"], like=book.policies
        )
        .drop("monthend_dt")
        .withColumn("agent_tier", expr("coalesce(agent_tier, 'Unknown')"))
    )


def with_product_group(rows: DataFrame, book: Book) -> DataFrame:
    """Add the plan's ``nbv_factor_group``."""
    groups = book.plan_map.selectExpr("plan_code AS plan_code_base", "nbv_factor_group")
    return lookup_join(rows, groups, ["plan_code_base"], like=book.policies)


def with_default_margins(rows: DataFrame, book: Book) -> DataFrame:
    """Add the plan's ``default_margins``, by route."""
    defaults = _select_rates(book.plan_map).withColumnRenamed(
        "margins", "default_margins"
    )
    return lookup_join(rows, defaults, ["plan_code_base"], like=book.policies)


def with_quarter_rates(rows: DataFrame, book: Book, quarters_back: int) -> DataFrame:
    """Add ``margin_qtr``, ``quarters_back`` quarters before issue, and its plan ``margins``."""
    rates = _select_rates(
        book.margin_history, "effective_qtr", "effective_qtr AS margin_qtr"
    )
    keyed = rows.withColumn("margin_qtr", quarter_label("pol_iss_dt", quarters_back))
    return lookup_join(
        keyed, rates, ["plan_code_base", "margin_qtr"], like=book.policies
    )


def with_effective_rates(rows: DataFrame, book: Book) -> DataFrame:
    """Add the plan's ``margins`` in effect on the issue date, with their ``effective_date``."""
    return join_effective_rates(
        rows,
        _select_rates(book.margin_history, "effective_date"),
        key="plan_code_base",
        day="date(pol_iss_dt)",
        start="effective_date",
        months=RATE_MONTHS,
        like=book.policies,
    )


def with_agent_context(rows: DataFrame, book: Book) -> DataFrame:
    """Add the servicing agent's tier, and the writing agent's location and region head."""
    return with_region_head(
        with_writing_location(with_agent_tier(rows, book), book), book
    )


def policy_agent_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy with its agent tier, location and region head, one row per combination."""
    book = Book.from_folder(spark, data_dir)
    return with_agent_context(book.policies, book).selectExpr(
        "pol_num",
        "agent_tier",
        "loc_code AS agent_location_code",
        "rh_code AS agent_code_level_6",
        "rh_name AS agent_name_level_6",
    )


def _select_rates(df: DataFrame, *columns: str) -> DataFrame:
    rates = df.withColumn("margins", margins_by_route())
    return rates.selectExpr("plan_code AS plan_code_base", *columns, "margins")
