"""Deduplicated purchases and the per-client aggregates used by downstream analyses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_date

from covermart.functions.codes import is_digital, is_valid_sale
from covermart.functions.money import MONEY, reported_premium, total
from covermart.operators.joins import deduplicate_for_join, lookup_join
from covermart.operators.ordering import add_running_columns
from covermart.plans.enrichment import get_owner_links
from covermart.rules import UPSELL_DAYS
from covermart.sources.book import Book


def filter_valid_sales(policies: DataFrame, details: Sequence[str] = ()) -> DataFrame:
    """Return valid policies that have a plan and an issue date. Null premiums default to 0."""
    return (
        policies.filter(is_valid_sale())
        .filter("plan_code_base IS NOT NULL AND pol_iss_dt IS NOT NULL")
        .withColumns({"is_digital": is_digital(), "premium": reported_premium()})
        .selectExpr(
            "pol_num",
            "plan_code_base AS plan_code",
            "date(pol_iss_dt) AS issue_date",
            "is_digital",
            "coalesce(premium, 0) AS premium",
            *details,
        )
    )


def build_purchases(
    book: Book, up_to: date | None = None, details: Sequence[str] = ()
) -> DataFrame:
    """Return one row per valid sale and active owner, crediting each co-owner in full.

    Args:
        up_to: Exclude purchases issued after this date.
        details: Additional columns of ``policies`` to include.
    """
    sales = filter_valid_sales(book.policies, details)
    if up_to:
        sales = sales.filter(f"issue_date <= DATE '{up_to}'")
    links = get_owner_links(book, active_only=True)
    owners = deduplicate_for_join(links, ["pol_num"], like=book.policy_clients)
    return lookup_join(owners, sales, ["pol_num"], "inner", like=book.policy_clients)


def aggregate_daily_purchases(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases by client and ``issue_date``, adding an epoch ``day`` for range frames.

    Each client has at most one row per calendar day, so per-client window partitions stay small
    even when a corporate client heavily skews the purchases.
    """
    return (
        purchases.groupBy("cli_num", "issue_date")
        .agg(
            expr("count_if(is_digital) AS digital"),
            expr("count_if(NOT is_digital) AS others"),
            total("if(is_digital, NULL, premium)").alias("other_premium"),
            expr(
                "min(if(is_digital, struct(pol_num, plan_code, premium), NULL)) AS opener"
            ),
            expr("max(if(is_digital, pol_num, NULL)) AS closer"),
        )
        .withColumn("day", unix_date("issue_date"))
    )


def build_buyer_journeys(purchases: DataFrame) -> DataFrame:
    """Return one row per digital buyer, summarizing activity around their first digital purchase.

    ``plan_code``, ``start_pol_num``, ``start_premium`` and ``start_date`` describe that purchase.
    ``prior_purchases`` and ``prior_premium`` cover non-digital purchases on or before its date.
    ``days_to_upsell`` counts the days to the next non-digital purchase after that date, with no
    upper bound, and ``upsell_premium`` sums non-digital premiums within the upsell window.
    """
    start_day_sql = "min(if(digital > 0, day, NULL)) OVER (PARTITION BY cli_num)"
    return (
        aggregate_daily_purchases(purchases)
        .withColumn("since", expr(f"day - {start_day_sql}"))
        .filter("since IS NOT NULL")
        .groupBy("cli_num")
        .agg(
            expr("min(if(since = 0, opener.plan_code, NULL)) AS plan_code"),
            expr("min(if(since = 0, opener.pol_num, NULL)) AS start_pol_num"),
            expr("min(if(since = 0, opener.premium, NULL)) AS start_premium"),
            expr("min(if(since = 0, issue_date, NULL)) AS start_date"),
            expr("sum(if(since <= 0, others, 0)) AS prior_purchases"),
            total("if(since <= 0, other_premium, NULL)").alias("prior_premium"),
            expr("min(if(since > 0 AND others > 0, since, NULL)) AS days_to_upsell"),
            total(f"if(since BETWEEN 1 AND {UPSELL_DAYS}, other_premium, NULL)").alias(
                "upsell_premium"
            ),
        )
    )


def with_purchase_sequence(purchases: DataFrame) -> DataFrame:
    """Number each client's purchases by date and policy, adding day gaps and running premium."""
    return add_running_columns(
        purchases,
        group="cli_num",
        order=["issue_date", "pol_num"],
        sums=["premium"],
        previous=["issue_date"],
    ).selectExpr(
        "cli_num",
        "pol_num",
        "plan_code",
        "issue_date",
        "is_digital",
        "premium",
        "position AS purchase_no",
        "datediff(issue_date, previous_issue_date) AS days_since_previous",
        f"cast(running_premium AS {MONEY}) AS running_premium",
    )


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's purchases, numbered chronologically."""
    return with_purchase_sequence(build_purchases(Book.from_folder(spark, data_dir)))
