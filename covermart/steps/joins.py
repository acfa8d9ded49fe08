"""Individual joins, showing the columns each adds and the rows it duplicates or drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.codes import is_digital
from covermart.operators.joins import lookup_join
from covermart.operators.temporal import join_following
from covermart.plans import customers, enrichment, report
from covermart.plans.follow_on import FollowOns
from covermart.plans.purchases import filter_valid_sales
from covermart.rules import MARGIN_ROUTES, MART_UPSELL, UPSELL_DAYS
from covermart.sources.book import Book

_MARGINS = [f"margins.{route} AS nbv_margin_{route}" for route in MARGIN_ROUTES]


def policy_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per policy and current or past owner link, dropping unmatched policies."""
    book = Book.from_folder(spark, data_dir)
    joined_df = enrichment.with_owners(book.policies, book, active_only=False)
    return joined_df.select("pol_num", "cli_num", "plan_code_base")


def identity_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count agent records per matched customer; multiple matches fan out their rows in the mart."""
    matches_df = customers.find_agent_customers(Book.from_folder(spark, data_dir))
    return matches_df.groupBy("cli_num").agg(expr("count(*) AS agent_records"))


def policy_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join policies to the feed: one row per match, or one row with nulls if unmatched."""
    book = Book.from_folder(spark, data_dir)
    joined_df = enrichment.with_submissions(book.policies, book)
    return joined_df.select(
        "pol_num", "source", "api_import_time", "feed_amt", "feed_location"
    )


def writing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the location of each policy's writing agent, who may differ from its servicing agent."""
    book = Book.from_folder(spark, data_dir)
    joined_df = enrichment.with_writing_location(book.policies, book)
    return joined_df.select("pol_num", "wa_cd_1", "loc_code")


def region_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join policies to the region heads of their writing location, one row per match."""
    book = Book.from_folder(spark, data_dir)
    policy_locations_df = enrichment.with_writing_location(book.policies, book)
    joined_df = enrichment.with_region_head(policy_locations_df, book)
    return joined_df.select("pol_num", "loc_code", "rh_code", "rh_name")


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join policies to their plan's product groups, one row per match."""
    book = Book.from_folder(spark, data_dir)
    joined_df = enrichment.with_product_group(book.policies, book)
    return joined_df.select("pol_num", "plan_code_base", "nbv_factor_group")


def issue_month_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join policies to scorecards on servicing agent and issue month, one row per match."""
    book = Book.from_folder(spark, data_dir)
    joined_df = enrichment.with_agent_tier(book.policies, book)
    return joined_df.select("pol_num", "agt_code", "agent_tier")


def quarter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join policies to the quarterly margins used by the mart, one row per match."""
    book = Book.from_folder(spark, data_dir)
    policy_rates_df = enrichment.with_quarter_rates(
        book.policies, book, MART_UPSELL.lagged_quarters
    )
    return policy_rates_df.selectExpr(
        "pol_num", "margin_qtr", "effective_qtr", *_MARGINS
    )


def effective_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join policies to the effective-dated margins used by the report, one row per match."""
    book = Book.from_folder(spark, data_dir)
    policy_rates_df = enrichment.with_effective_rates(book.policies, book)
    return policy_rates_df.selectExpr("pol_num", "effective_date", *_MARGINS)


def buyer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join digital policies to their owner's gender, age and city, dropping unknown owners."""
    book = Book.from_folder(spark, data_dir)
    demographics_df = book.customers.select("cli_num", "sex_code", "cur_age", "city")
    return lookup_join(_get_digital_sales(book), demographics_df, ["cli_num"], "inner")


def buyer_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join digital policies to their owner's total current holdings."""
    book = Book.from_folder(spark, data_dir)
    holdings_df = customers.aggregate_holdings(book).withColumnRenamed(
        "po_num", "cli_num"
    )
    return lookup_join(_get_digital_sales(book), holdings_df, ["cli_num"])


def buyer_earlier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join digital policies to their owner's first purchase date if it precedes the issue date."""
    book = Book.from_folder(spark, data_dir)
    first_purchases_df = customers.get_first_purchases(book).withColumnRenamed(
        "po_num", "cli_num"
    )
    is_earlier = expr("frst_iss_dt < pol_iss_dt")
    return lookup_join(
        _get_digital_sales(book), first_purchases_df, ["cli_num"], condition=is_earlier
    )


def buyer_new_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new-customer flag to digital policies."""
    book = Book.from_folder(spark, data_dir)
    return customers.with_new_customer_flag(
        _get_digital_sales(book), book, "pol_iss_dt"
    )


def customer_agent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the agent flag to every customer, repeating the row for each matching agent record."""
    book = Book.from_folder(spark, data_dir)
    agent_customers_df = customers.find_agent_customers(book)
    return customers.with_agent_flag(
        book.customers.select("cli_num"), agent_customers_df
    )


def following_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join digital policies to each valid non-digital policy of the owner in the upsell window."""
    book = Book.from_folder(spark, data_dir)
    non_digital_df = filter_valid_sales(book.policies).filter("NOT is_digital")
    candidates_df = enrichment.with_owners(
        non_digital_df, book, active_only=True
    ).selectExpr("cli_num", "pol_num AS later_pol_num", "issue_date AS later_dt")
    sales_df = _get_digital_sales(book)
    return join_following(
        sales_df, candidates_df, "cli_num", "pol_iss_dt", "later_dt", UPSELL_DAYS
    )


def credited_upsells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute upsell amounts to digital policies of any date, using the report's rules."""
    book = Book.from_folder(spark, data_dir)
    return FollowOns.of(_get_digital_sales(book), report.build_candidates(book)).pairs()


def _get_digital_sales(book: Book) -> DataFrame:
    """Return digital policies of any status and date, one row per active owner link."""
    joined_df = enrichment.with_owners(
        book.policies.filter(is_digital()), book, active_only=True
    )
    return joined_df.selectExpr("cli_num", "pol_num", "date(pol_iss_dt) AS pol_iss_dt")
