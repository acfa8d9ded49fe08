"""The submission report: valid recent digital sales, their NBV and their follow-on purchases."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from covermart.functions.codes import is_digital, is_valid_sale
from covermart.functions.segments import new_customer_flag
from covermart.plans import enrichment
from covermart.plans.customers import get_first_purchases, with_new_customer_flag
from covermart.plans.follow_on import (
    FollowOns,
    join_buyers_and_upsells,
    build_upsell_candidates,
)
from covermart.plans.valuation import with_value
from covermart.rules import (
    CLOSING_DATE,
    REPORT_ANCHOR,
    REPORT_UPSELL,
    REPORT_YEARS_BACK,
)
from covermart.sources.book import Book

COLUMNS = (
    "source",
    "api_import_time",
    "cli_num",
    "pol_num",
    "agent_code",
    "agent_tier",
    "agent_location_code",
    "batch_trxn_dt",
    "batch_trxn_amt",
    "marketplace_order_id",
    "plan_code",
    "vers_num",
    "pol_iss_dt",
    "policy_effective_date",
    "policy_status_code",
    "case_status",
    "agent_code_level_6",
    "case_count",
    "reporting_date",
    "cc_upsell",
    "iss_dt_upsell",
    "ape_upsell",
    "new_ind",
    "nbv",
    "nbv_upsell",
)
_COLUMN_ALIASES = {
    "agt_code": "agent_code",
    "plan_code_base": "plan_code",
    "vers_num_base": "vers_num",
    "pol_eff_dt": "policy_effective_date",
    "pol_stat_cd": "policy_status_code",
}


def anchors(book: Book, run_date: date) -> DataFrame:
    """Return valid recent digital policies with active owners and the feed's location and dates."""
    return _build_anchors(
        enrichment.filter_recent_book(book, run_date, REPORT_YEARS_BACK)
    )


def _build_anchors(book: Book) -> DataFrame:
    """Build anchor sales, joining tiers while rows are narrow, then shuffling once by policy."""
    return (
        book.policies.filter(is_digital() & is_valid_sale())
        .transform(enrichment.with_agent_tier, book)
        .transform(enrichment.with_owners, book, active_only=True)
        .transform(enrichment.with_submissions, book, like=book.policy_clients)
        .transform(with_value, book, REPORT_ANCHOR)
        .selectExpr(
            "source",
            "date(api_import_time) AS api_import_time",
            "cli_num",
            "pol_num",
            "agt_code",
            "agent_tier",
            "feed_location AS agent_location_code",
            "batch_trxn_dt",
            "cast(annual_premium AS decimal(28,0)) AS batch_trxn_amt",
            "marketplace_order_id",
            "plan_code_base",
            "vers_num_base",
            "dist_chnl_cd",
            "date(pol_iss_dt) AS pol_iss_dt",
            "pol_eff_dt",
            "pol_stat_cd",
            "case_status",
            "agent_code_level_6",
            "coalesce(case_count, 1) AS case_count",
            "nbv",
            "reporting_date",
        )
        .distinct()
    )


def build_candidates(book: Book) -> DataFrame:
    """Build upsell candidates for active owners."""
    return build_upsell_candidates(
        book, REPORT_UPSELL, active_owners_only=True
    ).selectExpr(
        "cli_num", "pol_num", "pol_iss_dt", "agt_code", "ape_upsell", "nbv_upsell"
    )


def follow_ons(
    book: Book, run_date: date, columns: Collection[str] = COLUMNS
) -> FollowOns:
    """Build the report's sales and upsells, pruning sales to client, issue date and ``columns``.

    Policies issued before the earliest possible sale cannot be upsells, so they skip valuation.
    """
    recent_book = enrichment.filter_recent_book(book, run_date, REPORT_YEARS_BACK)
    sales = with_new_customer_flag(_build_anchors(recent_book), book, "pol_iss_dt")
    renamed = sales.withColumnsRenamed(_COLUMN_ALIASES)
    required_columns = [
        name for name in renamed.columns if name in {"cli_num", "pol_iss_dt", *columns}
    ]
    return FollowOns.of(renamed.select(required_columns), build_candidates(recent_book))


def build_report(book: Book, run_date: date | None = None) -> DataFrame:
    """Build the report as of ``run_date`` (default today), one row per digital sale and upsell."""
    recent_book = enrichment.filter_recent_book(
        book, run_date or date.today(), REPORT_YEARS_BACK
    )
    first_purchases = get_first_purchases(book).withColumnRenamed("po_num", "cli_num")
    return (
        join_buyers_and_upsells(
            _build_anchors(recent_book),
            first_purchases,
            "left",
            build_candidates(recent_book),
        )
        .withColumn("new_ind", new_customer_flag("pol_iss_dt"))
        .withColumnsRenamed(_COLUMN_ALIASES)
        .select(*COLUMNS)
    )


def report_anchors(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return the report's digital sales with owner, feed details, agent tier and NBV."""
    return anchors(Book.from_folder(spark, data_dir), run_date)


def report_upsell_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's upsell candidates with premium and NBV."""
    return build_candidates(Book.from_folder(spark, data_dir))


def submission_report(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Build the submission report from the sources in ``data_dir``."""
    return build_report(Book.from_folder(spark, data_dir), run_date)
