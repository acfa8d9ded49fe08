"""Reconcile datasets that describe the same policies and classify their discrepancies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.codes import is_digital, is_valid_sale
from covermart.plans.enrichment import get_owner_links
from covermart.plans.follow_on import FollowOns
from covermart.plans.mart import build_follow_ons as mart_follow_ons
from covermart.plans.report import follow_ons as report_follow_ons
from covermart.rules import CLOSING_DATE, MART_YEARS_BACK
from covermart.sources.book import Book

# Wrapping values in arrays stops min and max from ignoring nulls, which sort first. The snapshot
# therefore matches the policy system if and only if its min and max wrapped values both match.
_DISCREPANCY_CHECKS = {
    "not_in_snapshot": "snapshot_rows = 0",
    "not_in_policies": "is_known IS NULL",
    "repeated": "snapshot_rows > 1",
    "status_differs": "is_known AND (low_status != status OR high_status != status)",
    "date_differs": "is_known AND (low_date != issued OR high_date != issued)",
    "owner_differs": "is_known AND has_stranger",
}


def compare_mart_and_report(
    mart: FollowOns, report: FollowOns, run_date: date
) -> DataFrame:
    """Compare row counts and value per policy and owner in either dataset, and classify mismatches."""
    key_cols = ("pol_num", "cli_num", "plan_code", "policy_status_code", "pol_iss_dt")
    outcome_expr = f"""CASE
        WHEN mart_rows = 0 AND year(pol_iss_dt) < {run_date.year - MART_YEARS_BACK}
            THEN 'issue_year'
        WHEN mart_rows = 0 THEN 'no_customer'
        WHEN report_rows = 0 AND NOT is_listed THEN 'plan_not_listed'
        WHEN report_rows = 0 AND is_valid IS NOT TRUE THEN 'status_excluded'
        WHEN report_rows = 0 THEN 'owner_inactive'
        WHEN mart_nbv <=> report_nbv THEN 'same_nbv'
        ELSE 'nbv_differs'
    END"""
    return (
        mart.counted_sales()
        .selectExpr(*key_cols, "nbv", "copies", "true AS in_mart")
        .union(report.counted_sales().selectExpr(*key_cols, "nbv", "copies", "false"))
        .groupBy(*key_cols)
        .agg(
            expr("sum(if(in_mart, copies, 0)) AS mart_rows"),
            expr("sum(if(in_mart, 0, copies)) AS report_rows"),
            expr("max(if(in_mart, nbv, NULL)) AS mart_nbv"),
            expr("max(if(in_mart, NULL, nbv)) AS report_nbv"),
        )
        .withColumns(
            {
                "is_listed": is_digital("plan_code"),
                "is_valid": is_valid_sale("policy_status_code"),
            }
        )
        .selectExpr(
            "pol_num",
            "cli_num",
            "mart_rows",
            "report_rows",
            "mart_nbv",
            "report_nbv",
            f"{outcome_expr} AS outcome",
        )
    )


def compare_snapshot(book: Book) -> DataFrame:
    """Return one row per policy and discrepancy between the snapshot and the policy system.

    The snapshot is aggregated to one row per policy before it is joined to the policies, which
    avoids duplicate join keys.
    """
    owners = (
        get_owner_links(book, active_only=True)
        .selectExpr("pol_num", "cli_num AS po_num", "true AS is_owner")
        .distinct()
    )
    snapshot = (
        book.policy_snapshot.groupBy("pol_num", "po_num", "pol_stat_cd", "frst_iss_dt")
        .count()
        .join(owners, ["pol_num", "po_num"], "left")
        .groupBy("pol_num")
        .agg(
            expr("sum(count) AS snapshot_rows"),
            expr("bool_or(is_owner IS NULL) AS has_stranger"),
            expr("min(array(pol_stat_cd)) AS low_status"),
            expr("max(array(pol_stat_cd)) AS high_status"),
            expr("min(array(frst_iss_dt)) AS low_date"),
            expr("max(array(frst_iss_dt)) AS high_date"),
        )
    )
    policies = book.policies.selectExpr(
        "pol_num",
        "array(pol_stat_cd) AS status",
        "array(date(pol_iss_dt)) AS issued",
        "true AS is_known",
    )
    findings = ", ".join(
        f"if({check}, '{name}', NULL)" for name, check in _DISCREPANCY_CHECKS.items()
    )
    return (
        snapshot.join(policies, "pol_num", "full")
        .fillna({"snapshot_rows": 0})
        .selectExpr(
            "pol_num", f"explode(array({findings})) AS finding", "snapshot_rows"
        )
        .filter("finding IS NOT NULL")
    )


def mart_report_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Reconcile the mart with the submission report for each sale."""
    book = Book.from_folder(spark, data_dir)
    comparison_cols = ("pol_num", "plan_code", "policy_status_code", "nbv")
    mart = mart_follow_ons(book, run_date, comparison_cols)
    report = report_follow_ons(book, run_date, comparison_cols)
    return compare_mart_and_report(mart, report, run_date)


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the policies with the snapshot used for VIP tiers and new-customer flags."""
    return compare_snapshot(Book.from_folder(spark, data_dir))
