"""Derived columns, shown alongside the source columns they are computed from."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_date,
    datediff,
    floor,
    last_day,
    lit,
    month,
    months_between,
    substring,
    to_date,
    year,
)

from covermart.functions import dates, margins, money, segments
from covermart.plans import enrichment
from covermart.plans.customers import aggregate_holdings
from covermart.plans.valuation import with_value
from covermart.rules import MART_UPSELL, REPORT_UPSELL
from covermart.sources.book import Book


def dashboard_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias policy columns to the names used in the mart and the report."""
    return _select_policy_fields(
        spark,
        data_dir,
        agent_code=col("agt_code"),
        plan_code=col("plan_code_base"),
        vers_num=col("vers_num_base"),
        policy_effective_date=col("pol_eff_dt"),
        policy_status_code=col("pol_stat_cd"),
    )


def plan_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each policy's plan family from the first three characters of its plan code."""
    family = substring("plan_code_base", 1, 3)
    return _select_policy_fields(spark, data_dir, "plan_code_base", plan_family=family)


def issue_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's issue date, which starts the upsell window."""
    return _select_policy_fields(
        spark, data_dir, "pol_iss_dt", issue_date=to_date("pol_iss_dt")
    )


def issue_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's issue month (1-12)."""
    return _select_policy_fields(
        spark, data_dir, "pol_iss_dt", issue_month=month("pol_iss_dt")
    )


def issue_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's issue quarter in the format used by the margin history."""
    quarter = dates.quarter_label("pol_iss_dt")
    return _select_policy_fields(spark, data_dir, "pol_iss_dt", issue_qtr=quarter)


def issue_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's issue year."""
    return _select_policy_fields(
        spark, data_dir, "pol_iss_dt", issue_year=year("pol_iss_dt")
    )


def years_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar years since issue, as the lookback filter would for a run today."""
    year_diff = year(current_date()) - year("pol_iss_dt")
    return _select_policy_fields(spark, data_dir, "pol_iss_dt", years_back=year_diff)


def backdating_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days from the effective date to the issue date, which starts the upsell window."""
    days = datediff("pol_iss_dt", "pol_eff_dt")
    return _select_policy_fields(
        spark, data_dir, "pol_iss_dt", "pol_eff_dt", backdated_days=days
    )


def reporting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's month-end reporting date in the mart."""
    return _select_policy_fields(
        spark, data_dir, "pol_iss_dt", reporting_date=last_day("pol_iss_dt")
    )


def margin_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter the mart uses to look up each policy's margins."""
    quarter = dates.quarter_label("pol_iss_dt", MART_UPSELL.lagged_quarters)
    return _select_policy_fields(spark, data_dir, "pol_iss_dt", margin_qtr=quarter)


def payment_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's raw payment mode and its interval in months."""
    return _select_policy_fields(
        spark, data_dir, "pmt_mode", mode_months=money.mode_months()
    )


def annual_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's annual premium to six decimal places, as used in valuations."""
    annual_premium = money.annual_premium()
    return _select_policy_fields(
        spark, data_dir, "pmt_mode", "mode_prem", annual_premium=annual_premium
    )


def shown_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's annual premium, rounded for the mart and for the report."""
    mart_amount = money.reported_premium(2)
    report_amount = money.reported_premium(0)
    return _select_policy_fields(
        spark, data_dir, mart_amount=mart_amount, report_amount=report_amount
    )


def upsell_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium each policy would be credited with as an upsell."""
    return _select_policy_fields(
        spark, data_dir, "pmt_mode", "mode_prem", ape_upsell=money.upsell_ape()
    )


def premium_formula_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upsell APE minus the annual premium, in currency units."""
    premium_diff = (money.upsell_ape() - money.annual_premium() * 1000).cast(
        money.MONEY
    )
    return _select_policy_fields(spark, data_dir, "pmt_mode", formula_gap=premium_diff)


def rate_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each effective rate at policy issue, in fractional months."""
    book = Book.from_folder(spark, data_dir)
    rate_age = months_between(to_date("pol_iss_dt"), "effective_date").alias("rate_age")
    policy_rates_df = enrichment.with_effective_rates(book.policies, book)
    return policy_rates_df.select("pol_num", "effective_date", rate_age)


def whole_rate_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round rate ages down to whole months, which determine when a rate expires."""
    return rate_ages(spark, data_dir).withColumn("rate_age", floor("rate_age"))


def channel_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's mart margin with the channel and location codes that determine it."""
    book = Book.from_folder(spark, data_dir)
    valued_df = with_value(
        enrichment.with_writing_location(book.policies, book), book, MART_UPSELL
    )
    return valued_df.select("pol_num", "dist_chnl_cd", "loc_code", "route", "margin")


def margin_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's report margin alongside its effective-dated and default margins."""
    book = Book.from_folder(spark, data_dir)
    valued_df = with_value(
        enrichment.with_writing_location(book.policies, book), book, REPORT_UPSELL
    )
    return valued_df.select(
        "pol_num",
        margins.route_margin(REPORT_UPSELL, "margins").alias("dated_margin"),
        margins.route_margin(REPORT_UPSELL, "default_margins").alias("default_margin"),
        "margin",
    )


def customer_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's tenure in years since their first policy."""
    ages_df = Book.from_folder(spark, data_dir).customers.select(
        "cli_num", "cur_age", "frst_iss_age"
    )
    return ages_df.withColumn("tenure", segments.tenure())


def tiers_by_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the VIP tier each owner qualifies for on holdings alone, regardless of tenure."""
    holdings_df = aggregate_holdings(Book.from_folder(spark, data_dir)).select(
        "po_num", "tot_ape"
    )
    return holdings_df.withColumn("vip_cat", segments.vip_category(years="NULL"))


def agent_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agent identity records with the agent flag applied to matching customers."""
    return Book.from_folder(spark, data_dir).agent_identities.withColumn(
        "agt_ind", lit("Y")
    )


def feed_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's case count, defaulting nulls to 1."""
    submissions_df = Book.from_folder(spark, data_dir).submissions
    return submissions_df.selectExpr(
        "pol_num", "case_count AS reported", "coalesce(case_count, 1) AS cases"
    )


def _select_policy_fields(
    spark: SparkSession, data_dir: str, *source_cols: str, **derived_cols: Column
) -> DataFrame:
    policies_df = Book.from_folder(spark, data_dir).policies
    return policies_df.withColumns(derived_cols).select(
        "pol_num", *source_cols, *derived_cols
    )
